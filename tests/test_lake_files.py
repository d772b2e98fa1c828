"""Lake folders of text files: write, read back with line numbers, list, and name lists."""

import os
import time

from pyspark.sql import functions as F
from orderflow.plans.refresh import LakeStore


def test_landed_batches_can_be_read_without_counting_their_lines(spark, scratch):
    store = LakeStore(spark, os.path.join(scratch, "lake"))
    orders = spark.createDataFrame([(1, "header"), (2, "b"), (2, "a")], "line_no int, value string")
    store.write_batch(3, orders, orders.limit(1))
    numbered, plain = store.batch_lines(3), store.batch_lines(3, numbered=False)
    assert plain.schema.simpleString() == numbered.schema.simpleString()
    assert sorted(plain.collect(), key=str) == sorted(numbered.withColumn("line_no", F.lit(None)).collect(), key=str)
    shuffles = lambda df: "Exchange" in df._jdf.queryExecution().executedPlan().toString()
    assert shuffles(numbered) and not shuffles(plain)
