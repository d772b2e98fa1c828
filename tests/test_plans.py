"""Physical plans keep the properties the jobs rely on at scale."""

import os

from orderflow.plans import jobs
from orderflow.plans import lake as lk
from orderflow.plans import refresh as rf
from orderflow.sources.tables import ShopTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_checks_broadcast_and_never_shuffle_the_orders(spark, data_root):
    plan = _plan(jobs.run_order_orphans(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "ReadSchema: struct<order_id:bigint,user_id:bigint,product_id:bigint>" in plan


def test_extraction_cursor_reaches_the_scan(spark, data_root):
    t = ShopTables(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(rf.extract_new_orders(t.order_rows, t.lake_lines))
    assert "PushedFilters: [IsNotNull(ordered_at), GreaterThan(ordered_at," in plan


def test_each_lake_line_is_parsed_once(spark, data_root):
    t = ShopTables(spark, os.path.join(data_root, "sf0.01"))
    # One JSON schema for each table that is read; a line is parsed with that of its own table.
    for df, tables in [(lk.clean_lake_orders(t.lake_lines), 1), (lk.lake_rejects(t.lake_lines), 2),
                       (lk.lake_file_inventory(t.lake_lines), 2), (rf.parsed_rows(t.lake_lines), 2)]:
        plan = _plan(df)
        assert plan.count("from_json(") == tables and plan.count("from_csv(") == 1


def test_warehouse_outputs_share_one_parse(spark, data_root, scratch, monkeypatch):
    parsed, parse = [], rf.parsed_rows
    monkeypatch.setattr(rf, "parsed_rows", lambda *args: parsed.append(parse(*args)) or parsed[-1])
    w = rf.Warehouse(spark, scratch, orders_table="plan_o", completions_table="plan_c")
    w.rebuild(ShopTables(spark, os.path.join(data_root, "sf0.001")).lake_lines, quarantine=w.path("rejects"))
    assert len(parsed) == 1
    # Valid rows are kept without their text.
    assert parsed[0].where("problem is null and value is not null").count() == 0
    assert w.orders().count() + w.completions().count() == parsed[0].where("problem is null").count()


def test_views_are_aggregated_before_the_category_join(spark, data_root):
    plan = _plan(jobs.run_category_daily_views(spark, os.path.join(data_root, "sf0.01")))
    join_at = plan.index("BroadcastHashJoin")
    assert "partial_count" in plan[join_at:]
