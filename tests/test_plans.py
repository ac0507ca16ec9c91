"""Plan shape: no cartesian product, nested-loop join or Python evaluation."""

from __future__ import annotations

import contextlib
import io

import pytest

from orderlake import jobs

BATCH_JOBS = [
    "user_sales", "product_sales", "order_lines_enriched", "orders_with_users", "order_calendar",
    "nest_order_documents", "decode_order_messages", "explode_order_lines", "topic_scan",
    "merge_orders_backlog", "merge_order_details_backlog", "quarantine_report", "replay_conflicts",
    "message_key_mismatches", "late_order_months", "user_lifetime_value", "monthly_revenue_rollup",
    "top_products_by_revenue", "cohort_retention", "frequent_product_pairs",
    "delivery_time_percentiles", "stock_coverage", "first_orders", "user_order_gaps",
    "running_monthly_revenue", "rfm_scores", "orders_before_registration",
    "duplicate_user_emails", "store_constraint_violations", "orphan_references", "order_totals",
    "order_total_mismatches", "price_snapshot_drift", "mart_reconciliation", "max_keys",
    "lookup_ordered_products", "category_paths", "product_sales_by_root_category",
    "approx_unique_buyers", "approx_distinct_orders_per_product", "approx_delivery_quantiles",
    "approx_heavy_products", "assign_keys", "product_demand_forecast",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_forbidden_operator(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.user_sales(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,loyalty_status:string>" in plan
    assert "first_name" not in plan and "email" not in plan
