"""Small helpers shared by the corpus operators: result columns, work tables, groups of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.llm.words import PIECE_BYTES, cut, utf8
from orderflow.session import work_dir


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of the frame has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that it was running.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def annotate(df: DataFrame, text: str, into: str, kind: tuple[str, pa.DataType],
             function: Callable[[list[bytes]], pa.Array], keep: list[str] | None = None,
             piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Add column `into`, computed by `function` from the UTF-8 bytes of whole texts (null: empty).

    `kind` is the column's type for Spark (DDL) and for Arrow. `keep` names the input
    columns to return, all by default; an input column called `into` is replaced. `function`
    gets about `piece_bytes` of text at a time, or one longer text.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() != into.lower()]
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias("\0text"))
    ddl, arrow_type = kind
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(into, T._parse_datatype_string(ddl))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Only the texts of one piece are copied out of the batch, which may be large.
            sizes = pc.fill_null(pc.binary_length(batch.column(len(kept))), 0).to_pylist()
            for piece in cut(sizes, piece_bytes):
                part = batch.slice(piece.start, piece.stop - piece.start)
                result = function(utf8(part.column(len(kept)))).cast(arrow_type)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], result], names=[*kept, into])

    return source.mapInArrow(run, schema)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however often later steps use them.

    Spark otherwise copies an expression into each place that names its column, lambda
    functions included. A one-row generator keeps the steps apart.
    """
    kept = [c for c in df.columns if c.lower() not in {name.lower() for name in columns}]
    row = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(*(F.col(f"`{c}`") for c in kept), F.inline(F.array(row)))
