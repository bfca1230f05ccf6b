"""Report tables over small made-up price plans with ties, empty revenue and missing descriptions."""

import pytest

from pricelens.operators import plan_reports

PLAN = "sku long, sku_desc string, price_change_pct double, revenue_change_pct double, original_revenue double, optimized_revenue double"


@pytest.fixture(scope="module")
def plan(spark):
    rows = [
        (1, "FRESH WINGS", 10.0, 50.0, 100.0, 150.0),
        (2, None, 10.0, 50.0, 200.0, 300.0),
        (3, "TEN CHARS.", -5.0, -10.0, 50.0, 45.0),
        (4, "食堂のとてもおいしい鶏肉", 0.0, 0.0, 0.0, 0.0),
        (5, "", 30.0, -10.0, 10.0, 9.0),
    ]
    return spark.createDataFrame(rows, PLAN)


def found(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_revenue_impact_adds_up_the_plan(plan):
    assert found(plan_reports.revenue_impact(plan), "*") == [(360.0, 504.0, 144.0, pytest.approx(40.0), 5)]


def test_revenue_impact_of_worthless_products_is_zero_percent(plan):
    assert found(plan_reports.revenue_impact(plan.where("sku = 4")), "revenue_change_pct", "n_skus") == [(0.0, 1)]


def test_revenue_by_category_keeps_categories_apart(spark):
    rows = [("RETAIL", 10.0, 15.0), ("RETAIL", 10.0, 15.0), ("SCHOOL", 0.0, 5.0), ("HOTEL", 8.0, 4.0)]
    plans = spark.createDataFrame(rows, "customer_category string, original_revenue double, optimized_revenue double")
    got = sorted(found(plan_reports.revenue_by_category(plans), "*"))
    assert got == [("HOTEL", 8.0, 4.0, -50.0), ("RETAIL", 20.0, 30.0, 50.0), ("SCHOOL", 0.0, 5.0, 0.0)]


def test_movers_take_both_ends_with_ties_by_sku(plan):
    got = found(plan_reports.top_bottom_movers(plan, k=1), "grp", "sku")
    assert sorted(got) == [("bottom", 5), ("top", 1)]
    got = found(plan_reports.top_bottom_movers(plan, k=2), "grp", "sku")
    assert sorted(got) == [("bottom", 3), ("bottom", 5), ("top", 1), ("top", 2)]


def test_movers_of_a_short_plan_are_all_rows(plan):
    assert sorted(found(plan_reports.top_bottom_movers(plan, k=3), "grp", "sku")) == [("all", s) for s in range(1, 6)]


def test_ranking_is_by_signed_change_then_sku(plan):
    assert sorted(found(plan_reports.revenue_ranking(plan), "rank", "sku")) == [(1, 1), (2, 2), (3, 4), (4, 3), (5, 5)]
    assert sorted(found(plan_reports.revenue_ranking(plan, limit=2), "rank", "sku")) == [(1, 1), (2, 2)]


def test_price_change_impact_sizes_and_labels(plan):
    got = {sku: (size, label) for sku, size, label in found(plan_reports.price_change_impact(plan), "sku", "point_size", "label")}
    assert got == {
        1: (150.0, "FRESH WING..."),
        2: (300.0, ""),
        3: (75.0, "TEN CHARS."),
        4: (0.0, "食堂のとてもおいしい..."),
        5: (15.0, ""),
    }


def test_price_change_histogram_counts_every_product_once(plan):
    bins = {b: n for b, n in found(plan_reports.price_change_histogram(plan), "bin", "count")}
    # From -5 to 30 in steps of 1.75: 0 falls into the third bin, 10 into the ninth, the largest into the last.
    assert len(bins) == 20 and {b: n for b, n in bins.items() if n} == {1: 1, 3: 1, 9: 2, 20: 1}


@pytest.fixture(scope="module")
def sweep(spark):
    rows = [
        ("baseline", 1, 10.0, 5.0, 100.0, 105.0),
        ("baseline", 2, 0.0, 0.0, 100.0, 100.0),
        ("wide", 1, 20.0, 30.0, 100.0, 130.0),
        ("wide", 3, 20.0, 10.0, 100.0, 110.0),
    ]
    return spark.createDataFrame(rows, "scenario_id string, " + PLAN.replace("sku_desc string, ", ""))


def test_scenarios_are_compared_on_common_products_by_whole_totals(sweep):
    assert found(plan_reports.compare_scenarios(sweep), "*") == [("wide", 1, 10.0, 20.0, 5.0, 30.0, 35.0)]


def test_scenario_summary_lists_invalid_scenarios_too(spark, sweep):
    scenarios = spark.createDataFrame(
        [("baseline", -0.5, 2.0, 0.05), ("wide", -0.5, 3.0, 0.5), ("upside_down", 0.2, 0.1, 0.05)],
        "scenario_id string, lower_change double, upper_change double, band double",
    )
    got = found(plan_reports.scenario_revenue_summary(scenarios, sweep), "*")
    assert sorted(got) == [
        ("baseline", -0.5, 2.0, 0.05, True, 2, 200.0, 205.0, 2.5, 0.0),
        ("upside_down", 0.2, 0.1, 0.05, False, 0, None, None, None, None),
        ("wide", -0.5, 3.0, 0.5, True, 2, 200.0, 240.0, 20.0, 35.0),
    ]
