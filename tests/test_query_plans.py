"""Tests for the physical plan properties that determine whether a query scales."""

import inspect
import re

import pytest

from tillworks.insights import queries as insights
from tillworks.kpis import queries as kpis
from tillworks.quality import queries as quality
from tillworks.reports import queries as reports
from tillworks.selections import queries as selections

QUERIES = {
    name: function
    for module in (kpis, reports, selections, quality, insights)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}


@pytest.fixture
def plan_of(spark, sample_folder, capsys):
    def explain(query):
        query(spark, sample_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", QUERIES)
def test_no_cross_join_python_udf_or_forced_broadcast(plan_of, configure, name):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.findall(
        "CartesianProduct|Broadcast|EvalPython", plan_of(QUERIES[name])
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (kpis.low_stock_products, "LessThan(stock_quantity,10)"),
        (selections.completed_order_users, "EqualTo(status,completed)"),
        (selections.new_skus, "EqualTo(topic,products)"),
        (quality.check_durations, "GreaterThan(view_duration,300)"),
    ],
)
def test_filters_are_pushed_down(plan_of, query, pushed):
    assert any(
        pushed in filters for filters in re.findall("PushedFilters: .*", plan_of(query))
    )


def test_unused_columns_are_pruned(plan_of):
    assert (
        re.findall("ReadSchema: (.*)", plan_of(kpis.conversion_funnel))
        == ["struct<product_id:string>"] * 3
    )


@pytest.mark.parametrize(
    "query", [kpis.revenue_growth, kpis.churn_rate, insights.revenue_by_period]
)
def test_table_is_scanned_once(plan_of, query):
    assert plan_of(query).count("ReadSchema") == 1


def test_filters_do_not_duplicate_payload_parsing_or_validation(plan_of):
    plan = plan_of(selections.new_skus)
    assert plan.count("from_json(") == plan.count("(?:true|false)") == 1
