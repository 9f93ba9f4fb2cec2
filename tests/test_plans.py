"""Plan shape: no Python UDFs, no Cartesian products, filters reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from stockroom import jobs

READ_ONLY = [
    "city_stock", "category_listing", "product_search", "product_search_page", "listing_below_price_with_size",
    "price_as_of", "price_rank", "stock_by_offer", "stock_value_by_city", "resolve_line_costs",
    "price_order_lines", "category_sales_month", "vendor_sales_summary", "top_products_by_city_month",
    "shipment_fulfilment", "approx_buyers_per_product", "line_value_quantiles", "category_stock_rollup",
    "check_unique", "check_foreign_keys", "check_ranges", "check_enums", "check_type_categories",
    "product_spec_columns", "product_spec_filter", "product_term_index", "product_text_search",
    "duplicate_customer_emails", "customer_orders", "store_assortment", "vendor_stock_report",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_or_cartesian_steps(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for step in FORBIDDEN:
        assert step not in plan, f"{name} plans a {step}"


def test_city_filter_and_date_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.city_stock(spark, sf0001))
    assert "PushedFilters: [IsNotNull(cityname), EqualTo(cityname," in plan
    assert "LessThanOrEqual(fromdate,2023-06-30)" in plan


def test_newest_price_keeps_only_top_rows_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.price_as_of(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _exchange_inputs(plan: str, key_prefix: str) -> list[str]:
    """Input lines of the exchanges whose partitioning starts with ``key_prefix``."""
    blocks = plan.split("\n\n")
    return [
        line for block in blocks if "Exchange" in block.splitlines()[0]
        and any(a.startswith("Arguments: " + key_prefix) for a in block.splitlines())
        for line in block.splitlines() if line.startswith("Input")
    ]


@pytest.mark.parametrize("name,key", [
    ("vendor_sales_summary", "hashpartitioning(salesorderid#"),
    ("city_stock", "hashpartitioning(productid#"),
])
def test_repeated_rows_collapse_before_their_shuffle(spark, sf0001, name, key):
    """A group of copies is reduced inside each task: the exchange on the
    de-duplication key carries partial-aggregate buffers, not raw rows."""
    inputs = _exchange_inputs(_plan(getattr(jobs, name)(spark, sf0001)), key)
    assert inputs and any("valueSet" in line for line in inputs)


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_step_gathers_all_rows_into_one_partition(spark, sf0001, name):
    # Join filters, which Spark may add by itself, merge one sketch from each task and no rows.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.optimizer.runtime.bloomFilter.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        plan = _plan(getattr(jobs, name)(spark, sf0001))
    finally:
        for key in settings:
            spark.conf.unset(key)
    for block in plan.split("\n\n"):
        lines = block.splitlines()
        if lines and "Exchange" in lines[0]:
            assert not any("SinglePartition" in line for line in lines), f"{name}: {lines[0]}"


def test_lines_of_a_best_seller_are_dealt_into_parts(spark, sf0001):
    """The join on the offer is keyed by a part of its lines too, so one offer never fills a task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.price_order_lines(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert any("hashpartitioning(productid" in line and "_part" in line for line in plan.splitlines())


def test_looking_ahead_reads_no_row_once_for_every_row_before_it(spark):
    from stockroom.operators.lookup import ceiling_lookup

    plan = _plan(ceiling_lookup(spark.range(9), "id", spark.range(5).withColumnRenamed("id", "key"), "key")).lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_running_total_moves_its_rows_once_after_storing_them(spark):
    """Runs take over a few rows, so these go to the runs instead of meeting them in a shuffle of their own."""
    from stockroom.operators.running import running_total

    rows = spark.range(500).selectExpr("id as g", "id as i", "id as n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(running_total(rows, ["g"], ["i"], "n", "total"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_restock_plan_reads_recent_shipments_and_computes_stock_once(spark, sf0001, monkeypatch):
    from stockroom.plans import fulfilment

    queues, match = [], fulfilment.match_queues
    monkeypatch.setattr(fulfilment, "match_queues", lambda *args: queues.append(args[:2]) or match(*args))
    jobs.store_restock_plan(spark, sf0001)
    needs, depots = map(_plan, queues[0])
    assert "GreaterThan(shipdate,2023-10-02)" in needs and "IsNotNull(salesorderid)" in needs
    assert len(queues) == 2 and not any("bin_stock.parquet" in _plan(rows) for pair in queues for rows in pair)
    assert not any("shipment_line.parquet" in _plan(rows) for rows in queues[1])


def test_order_totals_pick_current_orders_once(spark, sf0001):
    from stockroom.plans.orders import orders_with_totals
    from stockroom.sources.tables import Tables

    assert "shop_order.parquet" not in _plan(orders_with_totals(Tables(spark, sf0001), "2023-12-31"))


def test_order_totals_look_up_prices_only_where_no_stored_cost_stands(spark, sf0001):
    from stockroom.plans.orders import orders_with_totals
    from stockroom.sources.tables import Tables

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        blocks = _plan(orders_with_totals(Tables(spark, sf0001), "2023-12-31")).split("\n\n")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The lines are read twice: those whose cost stands, and those that need a price, which alone are dealt into parts.
    assert sum(") Filter" in block and "unitcost" in block and "orderstatus" in block for block in blocks) == 2


def test_orders_are_paired_in_more_parts_as_their_lines_grow(spark, sf0001, monkeypatch):
    from stockroom.plans import demand

    monkeypatch.setattr(demand, "LINES_A_PART", 100)
    parts = spark.read.parquet(f"{sf0001}/order_line.parquet").count() // 100 + 1
    assert parts > 8 and _plan(jobs.also_bought_products(spark, sf0001)).count(f", {parts}), REPARTITION_BY_NUM") >= 2


def test_references_are_checked_without_sorting_or_joining_their_keys(spark, sf0001):
    plan = _plan(jobs.check_foreign_keys(spark, sf0001))
    assert "HashAggregate" in plan and "Join" not in plan and "Sort" not in plan
