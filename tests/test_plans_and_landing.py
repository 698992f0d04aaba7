"""Plan shape of the marts, and CSV landing edge cases."""

from __future__ import annotations

import os

import pytest

from conftest import write_snapshot
from marketlens.plans import marts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "run",
    [marts.run_mart_review_sentiment, marts.run_mart_delivery_impact, marts.run_mart_seller_quality,
     marts.run_mart_regional_gaps, marts.run_yearly_order_rating],
)
def test_marts_have_no_python_udf_or_cartesian_product(spark, data_dir, run):
    plan = _plan(run(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_status_filter_reaches_the_orders_scan(spark, data_dir):
    df = marts.run_mart_delivery_impact(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan


# The CSV text below is made up for the test: a quoted line break, a doubled
# quote, a trailing backslash, padding spaces and NA/null literals.
SELLERS_CSV = (
    'seller_state,seller_city,seller_zip_code_prefix,seller_id\n'
    'SP,"sao\npaulo",01001,s1\n'
    'RJ,"say ""hi""",NA,s2\n'
    'MG, belo \\,null,s3\n'
    ',,,s4\n'
)
