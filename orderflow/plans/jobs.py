"""Batch jobs over a data folder of the shop's tables.

Each ``run_*`` function takes a session and the folder holding the tables as
``<name>.parquet`` and returns the job's result as a DataFrame.  Jobs that
write (warehouse tables, quarantine, lake batches, operational appends) write
into a fresh folder under the session's shared checkpoint root, and return
what they wrote.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.functions.envelope import COMPLETIONS_TABLE, ORDERS_TABLE
from orderflow.operators import catalog, constraints, order_metrics, orders, pairs, view_metrics, visits
from orderflow.plans import lake as lk
from orderflow.plans import refresh as rf
from orderflow.plans import upkeep
from orderflow.session import stored, work_dir
from orderflow.sources.jdbc import JdbcTable
from orderflow.sources.tables import ShopTables

# Emit time stamped on newly landed records by the registered refresh jobs
# (2026-04-01T00:00:00Z), so that their results are repeatable.
DEFAULT_EMIT_MS = 1775001600000
# Clock of the registered completion job.
DEFAULT_NOW = _dt.datetime(2026, 4, 1, tzinfo=_dt.timezone.utc)

# Clock of the registered order cycle and of its time limits.
CYCLE_CLOCK = _dt.datetime(2026, 3, 31, tzinfo=_dt.timezone.utc)


def _t(spark: SparkSession, data_dir: str) -> ShopTables:
    return ShopTables(spark, data_dir)


# ---------------------------------------------------------------- operational tables

def run_pending_orders(spark, data_dir):
    t = _t(spark, data_dir)
    return orders.pending_orders(t.order_rows, t.completion_rows)


def run_completion_orphans(spark, data_dir):
    t = _t(spark, data_dir)
    return orders.completion_orphans(t.completion_rows, t.order_rows)


def run_order_orphans(spark, data_dir):
    t = _t(spark, data_dir)
    return orders.order_orphans(t.order_rows, t.members, t.product_rows)


def run_order_status_mismatch(spark, data_dir):
    t = _t(spark, data_dir)
    return orders.order_status_mismatch(t.order_rows, t.completion_rows)


def run_open_orders_by_status(spark, data_dir):
    return orders.open_orders_by_status(_t(spark, data_dir).order_rows)


def run_sample_open_orders(spark, data_dir, k: int = 1, seed: int = 42):
    return orders.sample_open_orders(_t(spark, data_dir).order_rows, k, seed)


def run_sample_products(spark, data_dir, k: int = 1, seed: int = 42):
    return orders.sample_products(_t(spark, data_dir).product_rows, k, seed)


def run_constraint_report(spark, data_dir):
    t = _t(spark, data_dir)
    return constraints.constraint_report(t.members, t.product_rows, t.order_rows, t.completion_rows)


def run_order_request_rejects(spark, data_dir):
    t = _t(spark, data_dir)
    return orders.order_request_rejects(t.order_requests, t.members, t.product_rows)


def run_append_orders(spark, data_dir, now=orders.INTAKE_CLOCK, out_dir: str | None = None,
                      target: JdbcTable | None = None):
    """Accept order requests and append them to the operational orders table; rejected requests go apart.

    The intake folder records which request got which order id, so a rerun
    against the same folder takes no request twice.  With ``target``, the
    orders table of the database, ids continue after its largest one, and
    recorded orders that it doesn't have yet are inserted.  A run that stopped
    in between is finished by the next.
    """
    t = _t(spark, data_dir)
    out = out_dir or work_dir(spark, "order-intake")
    intake = os.path.join(out, "orders")
    taken = spark.read.parquet(intake) if rf._exists(spark, intake) else None
    existing = t.order_rows if target is None else target.read(spark)
    new = orders.append_orders(t.order_requests, existing, t.members, t.product_rows, now, taken)
    new.write.mode("append").parquet(intake)
    orders.order_request_rejects(t.order_requests, t.members, t.product_rows) \
        .write.mode("overwrite").parquet(os.path.join(out, "rejected_requests"))
    recorded = spark.read.parquet(intake)
    if target is not None:
        target.append_once(recorded.drop("request_id"), "order_id")
    return recorded


def run_complete_pending_orders(spark, data_dir, now=DEFAULT_NOW, out_dir: str | None = None,
                                target: JdbcTable | None = None):
    """Completions for every pending order, appended to the operational completions table in one write.

    With ``target``, the completions table of the database, its rows count as
    the existing completions and the new ones are inserted there.
    """
    t = _t(spark, data_dir)
    if target is not None:
        new = stored(orders.complete_pending_orders(t.order_rows, target.read(spark), now), "completions")
        target.append_once(new, "order_id")
        return new
    out = os.path.join(out_dir or work_dir(spark, "completions"), "completions")
    existing = t.completion_rows
    if rf._exists(spark, out):
        existing = existing.select("order_id").unionByName(spark.read.parquet(out).select("order_id"))
    new = orders.complete_pending_orders(t.order_rows, existing, now)
    new.write.mode("append").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- order reports

def run_member_order_summary(spark, data_dir):
    t = _t(spark, data_dir)
    return order_metrics.member_order_summary(t.members, t.order_rows, t.completion_rows)


def run_daily_order_funnel(spark, data_dir):
    t = _t(spark, data_dir)
    return order_metrics.daily_order_funnel(t.order_rows, t.completion_rows)


def run_completion_latency_by_category(spark, data_dir):
    t = _t(spark, data_dir)
    return order_metrics.completion_latency_by_category(t.order_rows, t.completion_rows, t.product_rows)


def run_approx_completion_latency_quantiles(spark, data_dir):
    t = _t(spark, data_dir)
    return order_metrics.approx_completion_latency_quantiles(t.order_rows, t.completion_rows, t.product_rows)


def run_daily_pending_backlog(spark, data_dir):
    t = _t(spark, data_dir)
    return order_metrics.daily_pending_backlog(t.order_rows, t.completion_rows)


def run_completion_sla_breaches(spark, data_dir, now=CYCLE_CLOCK, limit_hours: int = 24):
    t = _t(spark, data_dir)
    return order_metrics.completion_sla_breaches(t.order_rows, t.completion_rows, t.product_rows, now, limit_hours)


def run_cohort_retention(spark, data_dir):
    return order_metrics.cohort_retention(_t(spark, data_dir).order_rows)


# ---------------------------------------------------------------- catalog

def run_clean_catalog_names(spark, data_dir):
    return catalog.clean_catalog_names(_t(spark, data_dir).catalog_names)


def run_build_catalog(spark, data_dir, seed: int = 42, out_dir: str | None = None):
    """Build the catalog, write it as headed CSV in id order and as the products table.

    Ids number all names, so a rerun with other names gives other ids; it
    replaces the rows of the run before instead of adding to them.
    """
    out = out_dir or work_dir(spark, "catalog")
    path = os.path.join(out, "products")
    catalog.build_catalog(_t(spark, data_dir).catalog_names, seed).write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)
    catalog.write_catalog_csv(result, os.path.join(out, "product_list_csv"))
    return result


def run_sync_catalog(spark, data_dir, out_dir: str | None = None, target: JdbcTable | None = None):
    """Add the list names that the products table lacks, and return all products.

    New products are recorded in ``out_dir``, so a rerun against the same
    folder adds none twice.  With ``target``, the products table of the
    database, recorded products that it doesn't have yet are inserted.
    """
    t = _t(spark, data_dir)
    path = os.path.join(out_dir or work_dir(spark, "catalog-sync"), "added_products")
    products = t.product_rows if target is None else target.read(spark).select(*schemas.PRODUCTS.fieldNames())
    if rf._exists(spark, path):
        products = products.unionByName(spark.read.parquet(path)).dropDuplicates(["product_id"])
    new = stored(catalog.new_products(t.catalog_names, products), "new-products")
    new.write.mode("append").parquet(path)
    if target is not None:
        target.append_once(spark.read.parquet(path), "product_id")
    return products.withColumn("added", F.lit(False)).unionByName(new.withColumn("added", F.lit(True)))


# ---------------------------------------------------------------- keyed pairs

def run_digit_keys(spark, data_dir):
    return pairs.digit_keys(_t(spark, data_dir).pair_events)


def run_weighted_key_totals(spark, data_dir):
    return pairs.weighted_key_totals(_t(spark, data_dir).pair_events)


def run_format_key_totals(spark, data_dir):
    return pairs.format_key_totals(_t(spark, data_dir).pair_events)


def run_tumbling_key_sums(spark, data_dir):
    return pairs.tumbling_key_sums(_t(spark, data_dir).pair_events)


def run_sorted_values_by_key(spark, data_dir):
    return pairs.sorted_values_by_key(_t(spark, data_dir).pair_events)


def run_tumbling_sorted_values(spark, data_dir):
    return pairs.tumbling_sorted_values(_t(spark, data_dir).pair_events)


def run_latest_value_map(spark, data_dir):
    return pairs.latest_value_map(_t(spark, data_dir).pair_events)


def run_swap_pairs(spark, data_dir):
    return pairs.swap_pairs(_t(spark, data_dir).pair_events)


def run_value_tokens(spark, data_dir):
    return pairs.value_tokens(_t(spark, data_dir).pair_events)


def run_regex_matched_keys(spark, data_dir):
    return pairs.regex_matched_keys(_t(spark, data_dir).pair_events)


# ---------------------------------------------------------------- view messages

def run_decode_view_messages(spark, data_dir):
    return view_metrics.decode_view_messages(_t(spark, data_dir).view_messages)


def run_view_message_rejects(spark, data_dir, out_dir: str | None = None):
    """Undecodable messages, written to a quarantine folder."""
    out = os.path.join(out_dir or work_dir(spark, "view-quarantine"), "rejects")
    view_metrics.view_message_rejects(_t(spark, data_dir).view_messages).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_tag_view_windows(spark, data_dir):
    return view_metrics.tag_view_windows(_t(spark, data_dir).view_messages)


def run_publish_view_events(spark, data_dir, out_dir: str | None = None):
    """Re-encode valid events and write them out as messages, one folder per topic."""
    out = os.path.join(out_dir or work_dir(spark, "publish"), "messages")
    events = view_metrics.publish_view_events(_t(spark, data_dir).view_messages)
    from orderflow.sources.messages import publish_messages
    publish_messages(events, {"format": "parquet", "path": out})
    return spark.read.parquet(out).select("topic", "key", "value")


def run_view_to_order_conversion(spark, data_dir):
    t = _t(spark, data_dir)
    return view_metrics.view_to_order_conversion(t.view_messages, t.order_rows)


def run_top_viewed_products_daily(spark, data_dir):
    return view_metrics.top_viewed_products_daily(_t(spark, data_dir).view_messages)


def run_category_daily_views(spark, data_dir):
    t = _t(spark, data_dir)
    return view_metrics.category_daily_views(t.view_messages, t.product_rows)


def run_order_view_status_share(spark, data_dir):
    t = _t(spark, data_dir)
    return view_metrics.order_view_status_share(t.view_messages, t.order_rows, t.completion_rows)


def run_member_view_activity(spark, data_dir):
    t = _t(spark, data_dir)
    return view_metrics.member_view_activity(t.view_messages, t.members)


def run_order_view_counts(spark, data_dir):
    t = _t(spark, data_dir)
    return view_metrics.order_view_counts(t.view_messages, t.order_rows)


def run_order_view_orphans(spark, data_dir):
    t = _t(spark, data_dir)
    return view_metrics.order_view_orphans(t.view_messages, t.order_rows)


def run_approx_distinct_viewers_per_product(spark, data_dir):
    return view_metrics.approx_distinct_viewers_per_product(_t(spark, data_dir).view_messages)


def run_view_sessions(spark, data_dir):
    return visits.view_sessions(_t(spark, data_dir).view_messages)


def run_attribute_orders_to_views(spark, data_dir):
    t = _t(spark, data_dir)
    return visits.attribute_orders_to_views(t.order_rows, t.view_messages)


def run_session_funnel(spark, data_dir):
    t = _t(spark, data_dir)
    return visits.session_funnel(t.members, t.view_messages, t.order_rows)


def run_also_viewed_products(spark, data_dir):
    t = _t(spark, data_dir)
    return visits.also_viewed_products(t.view_messages, t.product_rows)


# ---------------------------------------------------------------- lake

def run_parse_lake_envelopes(spark, data_dir):
    return lk.parse_lake_envelopes(_t(spark, data_dir).lake_lines)


def run_clean_lake_orders(spark, data_dir, out_dir: str | None = None):
    """Rebuild the warehouse orders table from the lake, rejects apart; return the table."""
    w = rf.Warehouse(spark, out_dir or work_dir(spark, "warehouse"))
    w.rebuild(_t(spark, data_dir).lake_lines, quarantine=w.path("quarantine"), tables=(ORDERS_TABLE,))
    return w.orders()


def run_clean_lake_completions(spark, data_dir, out_dir: str | None = None):
    """Rebuild the warehouse completions table from the lake, rejects apart; return the table."""
    w = rf.Warehouse(spark, out_dir or work_dir(spark, "warehouse"))
    w.rebuild(_t(spark, data_dir).lake_lines, quarantine=w.path("quarantine"), tables=(COMPLETIONS_TABLE,))
    return w.completions()


def run_lake_rejects(spark, data_dir, out_dir: str | None = None):
    """Rejected lake record lines, written to a quarantine folder."""
    out = os.path.join(out_dir or work_dir(spark, "lake-quarantine"), "rejects")
    lk.lake_rejects(_t(spark, data_dir).lake_lines).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_lake_pending_orders(spark, data_dir, out_dir: str | None = None):
    """Clean both lake tables into the warehouse, then answer from the warehouse tables."""
    w = rf.Warehouse(spark, out_dir or work_dir(spark, "warehouse"))
    lines = _t(spark, data_dir).lake_lines
    w.rebuild(lines, quarantine=w.path("quarantine"))
    return lk.lake_pending_orders(w.orders(), w.completions())


def run_lake_file_inventory(spark, data_dir):
    return lk.lake_file_inventory(_t(spark, data_dir).lake_lines)


def run_next_batch_id(spark, data_dir):
    return lk.next_batch_id(_t(spark, data_dir).lake_lines)


def run_latest_lake_file(spark, data_dir):
    return lk.latest_lake_file(_t(spark, data_dir).lake_lines)


def run_lake_batch_freshness(spark, data_dir):
    return lk.lake_batch_freshness(_t(spark, data_dir).lake_lines)


def run_duplicate_lake_records(spark, data_dir):
    return lk.duplicate_lake_records(_t(spark, data_dir).lake_lines)


def run_lake_source_reconciliation(spark, data_dir):
    t = _t(spark, data_dir)
    return lk.lake_source_reconciliation(t.lake_lines, t.order_rows)


# Headed CSV that keeps null apart from '' (null is written as \N) and keeps values unpadded.
LEGACY_CSV = {"header": "true", "nullValue": "\\N", "escape": '"',
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def run_positional_parse_orders(spark, data_dir, out_dir: str | None = None):
    """The legacy positional route, written as headed CSV in five files."""
    out = os.path.join(out_dir or work_dir(spark, "legacy"), "orders_csv")
    lk.positional_parse_orders(_t(spark, data_dir).lake_lines).repartition(5) \
        .write.mode("overwrite").options(**LEGACY_CSV).csv(out)
    return spark.read.schema("order_id string, user_id string, product_id string, ordered_at string") \
        .options(**LEGACY_CSV).csv(out)


def run_positional_parse_completions(spark, data_dir, out_dir: str | None = None):
    """The legacy positional route for completions, written as headed CSV in five files."""
    out = os.path.join(out_dir or work_dir(spark, "legacy"), "completed_orders_csv")
    lk.positional_parse_completions(_t(spark, data_dir).lake_lines).repartition(5) \
        .write.mode("overwrite").options(**LEGACY_CSV).csv(out)
    return spark.read.schema("order_id string, completed_at string").options(**LEGACY_CSV).csv(out)


def run_warehouse_preview(spark, data_dir, n: int = 5, out_dir: str | None = None):
    """A handful of rows of the warehouse orders table in ``out_dir``.

    Where the table hasn't been built yet, the first valid lake records are
    parsed instead; the limit ends the scan early.
    """
    w = rf.Warehouse(spark, out_dir or work_dir(spark, "warehouse"))
    if w.has_table(w.orders_table):
        return spark.read.schema(schemas.WAREHOUSE_ORDERS).option("recursiveFileLookup", "true") \
            .parquet(w.path(w.orders_table)).limit(int(n))
    records = lk.lake_records(_t(spark, data_dir).lake_lines, tables=(ORDERS_TABLE,), few=True)
    return lk.clean_lake_orders(records).limit(int(n))


def run_extract_new_orders(spark, data_dir):
    t = _t(spark, data_dir)
    return rf.extract_new_orders(t.order_rows, t.lake_lines)


def run_extract_new_completions(spark, data_dir):
    t = _t(spark, data_dir)
    return rf.extract_new_completions(t.completion_rows, t.lake_lines)


def run_cursor_missed_rows(spark, data_dir):
    t = _t(spark, data_dir)
    return rf.cursor_missed_rows(t.order_rows, t.completion_rows, t.lake_lines)


def run_export_envelope(spark, data_dir, emitted_at_ms: int = DEFAULT_EMIT_MS):
    return rf.export_envelope(_t(spark, data_dir).order_rows, emitted_at_ms)


def run_land_next_batch(spark, data_dir, emitted_at_ms: int = DEFAULT_EMIT_MS, out_dir: str | None = None):
    """Land the new order rows as the next numbered lake file; return its lines."""
    t = _t(spark, data_dir)
    store = rf.LakeStore(spark, os.path.join(out_dir or work_dir(spark, "lake"), "lake"))
    n, lines = rf.land_next_batch(t.order_rows, t.lake_lines, emitted_at_ms)
    store.write_batch(n, lines)
    return store.batch_lines(n)


def run_refresh_warehouse(spark, data_dir, emitted_at_ms: int = DEFAULT_EMIT_MS, out_dir: str | None = None):
    """One refresh cycle over the lake; returns the warehouse orders table after it."""
    t = _t(spark, data_dir)
    out = out_dir or work_dir(spark, "refresh")
    store = rf.LakeStore(spark, os.path.join(out, "lake"))
    w = rf.Warehouse(spark, os.path.join(out, "warehouse"))
    return rf.refresh_warehouse(t.order_rows, t.completion_rows, t.lake_lines, store, w, emitted_at_ms)


def run_order_cycle(spark, data_dir, now=CYCLE_CLOCK, emitted_at_ms: int = DEFAULT_EMIT_MS, out_dir: str | None = None):
    """Take in order requests, complete all pending orders, and land both as one lake batch; return its records.

    The steps run in sequence on the tables in ``data_dir`` and what earlier
    runs added in ``out_dir``.  After a stop, a rerun against the same folder
    goes on where it stopped; a rerun without new requests lands no record.
    """
    t = _t(spark, data_dir)
    out = out_dir or work_dir(spark, "order-cycle")
    taken = run_append_orders(spark, data_dir, now, out_dir=out)
    all_orders = t.order_rows.unionByName(taken.drop("request_id"))
    path = os.path.join(out, "completions")
    existing = t.completion_rows.unionByName(spark.read.parquet(path)) if rf._exists(spark, path) else t.completion_rows
    stored(orders.complete_pending_orders(all_orders, existing, now), "completions").write.mode("append").parquet(path)
    store = rf.LakeStore(spark, os.path.join(out, "lake"))
    warehouse = rf.Warehouse(spark, os.path.join(out, "warehouse"))
    landed = rf.refresh_cycle(all_orders, t.completion_rows.unionByName(spark.read.parquet(path)), t.lake_lines, store, warehouse, emitted_at_ms)
    records = lk.lake_records(store.batch_lines(landed["batch_id"], numbered=False))
    return records.select("batch_id", "table_name", "order_id", "user_id", "product_id",
                          F.coalesce("ordered_at", "completed_at").alias("occurred_at"), "status")


def run_catch_up_refresh(spark, data_dir, emitted_at_ms: int = DEFAULT_EMIT_MS, out_dir: str | None = None):
    """Refresh cycles of one 12-hour slice each until the lake has caught up."""
    t = _t(spark, data_dir)
    out = out_dir or work_dir(spark, "catch-up")
    store = rf.LakeStore(spark, os.path.join(out, "lake"))
    w = rf.Warehouse(spark, os.path.join(out, "warehouse"))
    return rf.catch_up_refresh(t.order_rows, t.completion_rows, t.lake_lines, store, w, emitted_at_ms)


def run_compact_lake(spark, data_dir, out_dir: str | None = None):
    """Rewrite the lake as few large files with one copy of each record; return its records."""
    store = rf.LakeStore(spark, os.path.join(out_dir or work_dir(spark, "compacted"), "lake"))
    upkeep.compact_lake(store, _t(spark, data_dir).lake_lines)
    return lk.parse_lake_envelopes(store.lines()).select("table_name", "record_id", "emitted_at", "payload")


def run_repair_extract(spark, data_dir, emitted_at_ms: int = DEFAULT_EMIT_MS, out_dir: str | None = None):
    """Land source rows that were committed late as an extra batch, and bring the warehouse up to date."""
    t = _t(spark, data_dir)
    out = out_dir or work_dir(spark, "repair")
    return upkeep.repair_extract(t.order_rows, t.completion_rows, t.lake_lines, rf.LakeStore(spark, os.path.join(out, "lake")),
                                 rf.Warehouse(spark, os.path.join(out, "warehouse")), emitted_at_ms)


def run_erase_users(spark, data_dir, users: tuple[int, ...] = (1,), out_dir: str | None = None):
    """Write all tables without the given users' rows, rebuild the warehouse from the remaining lake, and report."""
    t = _t(spark, data_dir)
    out = out_dir or work_dir(spark, "erasure")
    names = ("members", "order_rows", "order_requests", "completion_rows", "view_messages", "lake_lines")
    report = upkeep.erase_users({name: getattr(t, name) for name in names}, list(users), out)
    rf.Warehouse(spark, os.path.join(out, "warehouse")).rebuild(_t(spark, out).lake_lines)
    return report


def run_merge_order_state(spark, data_dir, out_dir: str | None = None):
    """Merge the lake's records into the order-state table and return its published view.

    Rerunning with the same ``out_dir`` merges into the same table, which
    changes nothing for the same lake.
    """
    store = rf.OrderStateStore(spark, os.path.join(out_dir or work_dir(spark, "order-state"), "state"))
    merged = store.merge(rf.order_state_updates(_t(spark, data_dir).lake_lines))
    return rf.order_state_view(merged)
