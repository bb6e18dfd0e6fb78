"""End-to-end job tests on three small synthetic datasets with hand-calculated results."""

import datetime as dt

import pytest

from tests.datasets import NAN, write_tables
from tests.support import assert_same_rows, read_output_table
from tillbook.catalog import discover_jobs
from tillbook.sources.schemas import SCHEMAS

COMMERCE_TABLES = {
    "products": [
        (1, "Streetwear", "Everyday", "S", 100, 60),
        (2, "Streetwear", "Everyday", "M", 50, 40),
        (3, "Outdoor", "Balanced", "L", 200, 100),
    ],
    "shop_orders": [
        (1, 1, "2022-01-10", "delivered", "card", "01", 1),
        (2, 1, "2022-02-10", "delivered", "cash", "02", 1),
        (3, 2, "2022-01-20", "cancelled", "card", "01", 1),
        (4, 2, "2020-03-01", "delivered", "card", "01", 1),
        (5, 3, "2022-01-21", "CANCELLED", "cash", "99", 1),
    ],
    "order_items": [
        (1, 1, 2, 50, 10, "P1"),
        (1, 3, 1, 150, 30, None),
        (2, 1, 1, 55, 20, "P1"),
        (2, 2, 1, 40, 40, None),
        (3, 2, 3, 50, 0, ""),
        (4, 3, 1, 200, 0, None),
    ],
    "order_returns": [
        ("R1", 1, 1, None, "size"),
        ("R1", 1, 1, None, "size"),
        ("R2", 2, 2, None, "colour"),
        ("R3", 1, 9, None, "size"),
    ],
    "payments": [(1, 1, 100), (2, 1, -20), (3, 6, 90), (4, 6, None), (5, 0, None)],
    "inventory": [
        (1, 2022, 1, "Streetwear", "Everyday", 100, 10, 2, 16, 300.0, 0.1, 1),
        (1, 2022, 2, "Streetwear", "Everyday", 80, 0, 4, 15, 100.0, 0.3, 0),
        (3, 2022, 1, "Outdoor", "Balanced", 40, 6, 10, 0, 20.0, 0.8, 0),
    ],
    "daily_sales": [
        (1, "2021-01-05", 100),
        (1, "2022-01-05", 200),
        (1, "2022-02-05", 50),
    ],
    "promotions": [("P1", None, None, None, "2022-01-01", "2022-01-31"), ("P2",)],
    "zip_regions": [("01", "North"), ("02", "South")],
}
EXPECTED_COMMERCE_RESULTS = {
    "margin_by_segment": [("Balanced", 1, 0.5, 1), ("Everyday", 2, 0.3, 2)],
    "streetwear_return_reasons": [("size", 2, 1), ("colour", 1, 2)],
    "promo_line_share": [(6, 3, 50)],
    "revenue_by_region": [("North", 600, 1), ("South", 95, 2)],
    "cancelled_payment_methods": [("card", 1, 1)],
    "return_rate_by_size": [
        ("S", 2, 2, 1, 1),
        ("M", 2, 1, 0.5, 2),
        ("L", 2, None, None, 3),
    ],
    "payment_by_installments": [(6, 90, 1), (1, 40, 2), (0, None, 3)],
    "below_cost_by_product": [(1, 2, 0, 2, 100), (2, 0, 1, 1, 0), (3, 0, 2, 2, 0)],
    "below_cost_split": [(2, 3, 5, 40)],
    "phantom_inventory": [
        (2022, "Outdoor", 0, 1, 0, None, None, None),
        (2022, "Streetwear", 1, 1, 50, 10, 2, 100),
    ],
    "segment_risk_matrix": [
        ("Everyday", 0.2, 200, 600, "risk"),
        ("Balanced", 0.8, 20, 2000, "efficient"),
    ],
    "revenue_trend": [
        (1, 2021, 100, None, 150, 1),
        (1, 2022, 250, None, 150, 1),
        (1, 2023, None, 400, 150, 1),
        (1, 2024, None, 550, 150, 1),
        (1, 2025, None, 700, 150, 1),
    ],
    "seasonal_stockout": [(1, 8, 11.5, False, 150), (2, 15, 11.5, True, 50)],
    "promo_leakage": [(100, 30, 10, 30, 10)],
    "dead_capital": [(2022, 1, 6000, 10_000, 60), (2022, 2, 0, 4800, 0)],
    "audit_lock": [(1, 2022, 1, "Streetwear", 100, 16)],
    "no_stacking_repricing": [
        (1, 1, "P1", 10, False, 0, 10),
        (1, 3, None, 30, True, 30, 0),
        (2, 1, "P1", 20, False, 0, 20),
        (2, 2, None, 40, True, 40, 0),
        (4, 3, None, 0, True, 0, 0),
    ],
    "budget_reallocation": [("Everyday", 600, 300), ("Balanced", 600, 900)],
    "seasonal_replenishment": [
        (1, 1, 1.5, 5, 7.5),
        (1, 2, 0.5, 5, 2.5),
        (3, 1, 1.5, 6, 9),
        (3, 2, 0.5, 6, 3),
    ],
    "product_loss_chain": [(1, 1, 1, 1, 1, 20, 10)],
    "campaign_leakage": [("P1", 2, 1, 30, 30, 1), ("P2", 0, 0, 0, 0, 0)],
    "cohort_retention_curves": [
        ("promo", 2022, 0, 1, 1, 2, 245, 100, 245),
        ("organic", 2020, 0, 1, 1, 1, 200, 100, 200),
        ("organic", 2020, 1, 1, 0, 0, 0, 0, 200),
        ("organic", 2020, 2, 1, 0, 0, 0, 0, 200),
    ],
}

# March, April and May have 100, 200 and 400 sessions, with conversion rates of 3%, 1% and 2%.
_DELIVERED_ORDER_DATES = ["2021-03-01"] * 3 + ["2022-04-01"] * 2 + ["2022-05-01"] * 8
TRAFFIC_TABLES = {
    "web_traffic": [
        (1, "2021-03-01", "organic_search", 40, 0.2),
        (1, "2021-03-01", "referral", 60, 0.5),
        (1, "2022-04-01", "organic_search", 60, 0.4),
        (1, "2022-04-01", "direct", 60, None),
        (1, "2022-04-01", "referral", 80, 0.5),
        (1, "2022-05-01", "organic_search", 80, NAN),
        (1, "2022-05-01", "referral", 320, 0.5),
    ],
    "shop_orders": [
        *(
            (n, 1, date, "delivered", None, None, 1)
            for n, date in enumerate(_DELIVERED_ORDER_DATES)
        ),
        (99, 1, "2022-04-02", "cancelled", None, None, 1),
    ],
    "order_returns": [("A", 0), ("B", 0), ("C", 1), ("C", 1), ("D", 99)],
    "daily_sales": [(1, "2022-04-01", 70)],
}
EXPECTED_TRAFFIC_RESULTS = {
    "bounce_by_source": [
        ("organic_search", 0.3, 1),
        ("referral", 0.5, 2),
        ("direct", None, 3),
    ],
    "monthly_conversion": [
        (1, 3, 100, 3, 3, 3, 3, None),
        (1, 4, 200, 2, 3, 1, 1.5, 70),
        (1, 5, 400, 8, 8, 2, 2, None),
    ],
    "peak_low_months": [(1, "peak", 5, 400, 2, None), (1, "low", 3, 100, 3, None)],
    "intent_mix": [
        *(
            (1, month, "high", *high)
            for month, *high in [(3, 40, 40), (4, 120, 60), (5, 80, 20)]
        ),
        *(
            (1, month, "low", *low)
            for month, *low in [(3, 60, 60), (4, 80, 40), (5, 320, 80)]
        ),
    ],
    "channel_mix": [
        (1, "month", 3, "organic_search", 40, 40),
        (1, "month", 3, "referral", 60, 60),
        (1, "month", 4, "organic_search", 60, 30),
        (1, "month", 4, "direct", 60, 30),
        (1, "month", 4, "referral", 80, 40),
        (1, "month", 5, "organic_search", 80, 20),
        (1, "month", 5, "referral", 320, 80),
        (1, "year", 2021, "organic_search", 40, 40),
        (1, "year", 2021, "referral", 60, 60),
        (1, "year", 2022, "organic_search", 140, 70 / 3),
        (1, "year", 2022, "direct", 60, 10),
        (1, "year", 2022, "referral", 400, 200 / 3),
    ],
    # With one degree of freedom, a correlation of 0.5 has a p-value of 2/3.
    "organic_share_cvr_fit": [(1, 3, 0.5, 2 / 3, 0.05, 0.5)],
    "intent_cvr_fit": [(1, 3, -0.5, 2 / 3, -0.025, 3, False)],
    "traffic_return_fit": [(1, 2, -1, None, -0.5, 150)],
    "organic_share_year_over_year": [
        (1, 3, None, None, 40, None),
        (1, 4, None, None, None, 30),
        (1, 5, None, None, None, 20),
    ],
    "peak_share_gap": [(1, 25, 40, -15)],
    "organic_share_trend": [
        (
            1,
            year,
            {2021: 40, 2022: 70 / 3}.get(year),
            40 - (year - 2021) * 50 / 3,
            -50 / 3,
        )
        for year in range(2013, 2025)
    ],
    "organic_share_scenarios": [
        ("status_quo", 25, 1.75, 10.5, 0, 10 / 6),
        ("target_30", 30, 2.0, 12.0, 1.5, 10 / 6),
        ("target_32", 32, 2.1, 12.6, 2.1, 10 / 6),
        ("target_34", 34, 2.2, 13.2, 2.7, 10 / 6),
    ],
}

# Store 1 has sales on Lunar New Year's Day and one summer day per year, with Friday and Tuesday
# swapped between years. Revenue is 0.5 and 1.5 times the yearly mean in 2021, and 0.25 and 1.75
# times in 2022. Store 2 has sales on two Tuesdays, a Sunday and a Wednesday.
DAILY_SALES_TABLES = {
    "daily_sales": [
        (1, "2021-02-12", 50),
        (1, "2021-06-01", 150),
        (1, "2022-02-01", 100),
        (1, "2022-06-03", 700),
        (2, "2022-02-01", 10),
        (2, "2022-06-07", 30),
        (2, "2022-06-05", 60),
        (2, "2022-06-08", 60),
    ]
}
_EXPECTED_UNWEIGHTED = [3 / 8, 13 / 12, 37 / 24, 8 / 13, 32 / 37, 18 / 13, 42 / 37]
_EXPECTED_WEIGHTED = [
    127 / 352,
    16 / 19,
    22 / 19,
    209 / 254,
    152 / 127,
    57 / 32,
    133 / 88,
]


def create_data_dir(tmp_path_factory, tables):
    records = {
        name: [dict(zip(SCHEMAS[name], row)) for row in tables[name]] for name in tables
    }
    return write_tables(tmp_path_factory.mktemp("worked"), records)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return create_data_dir(tmp_path_factory, COMMERCE_TABLES)


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    return create_data_dir(tmp_path_factory, TRAFFIC_TABLES)


@pytest.fixture(scope="module")
def ledger(tmp_path_factory):
    return create_data_dir(tmp_path_factory, DAILY_SALES_TABLES)


@pytest.mark.parametrize("name", EXPECTED_COMMERCE_RESULTS)
def test_commerce_job_returns_expected_rows(spark, shop, name):
    assert_same_rows(
        discover_jobs()[name](spark, shop).collect(), EXPECTED_COMMERCE_RESULTS[name]
    )


@pytest.mark.parametrize("name", EXPECTED_TRAFFIC_RESULTS)
def test_traffic_job_returns_expected_rows(spark, site, name):
    assert_same_rows(
        discover_jobs()[name](spark, site).collect(), EXPECTED_TRAFFIC_RESULTS[name]
    )


def test_depletion_curve_remaining_stock_after_12_months(spark, shop):
    curve_df = discover_jobs()["depletion_curve"](spark, shop).filter(
        "category = 'Streetwear'"
    )
    assert_same_rows(
        curve_df.filter("months_ahead = 12").select("scenario", "remaining").collect(),
        [
            ("status_quo", 144),
            ("markdown_40", 72),
            ("markdown_50", 36),
            ("markdown_60", 0),
        ],
    )


def test_profit_report_writes_company_level_tables(spark, shop, tmp_path):
    headlines_df = discover_jobs()["profit_inventory_report"](spark, shop, tmp_path)
    expected = {
        "headlines": headlines_df.collect(),
        "phantom_inventory": [(1, 2, 100 / 3, 10, 2, 100)],
        "revenue_trend": [
            row[1:] for row in EXPECTED_COMMERCE_RESULTS["revenue_trend"]
        ],
    }
    assert {("gross", 545), ("profit", 25), ("revenue_2025", 700)} <= set(
        expected["headlines"]
    )
    for name, rows in expected.items():
        assert_same_rows(read_output_table(spark, tmp_path, name).collect(), rows)


def test_traffic_report_writes_company_level_tables(spark, site, tmp_path):
    discover_jobs()["traffic_conversion_report"](spark, site, tmp_path)
    tables_matching_single_store = (
        "peak_low_months intent_mix channel_mix organic_share_year_over_year peak_share_gap "
        "organic_share_trend"
    )
    expected = {
        table: [row[1:] for row in EXPECTED_TRAFFIC_RESULTS[table]]
        for table in tables_matching_single_store.split()
    }
    expected["inputs"] = [
        ("web_traffic", 7, 2021, 2022),
        ("shop_orders", 14, 2021, 2022),
        ("order_returns", 5, None, None),
        ("daily_sales", 1, 2022, 2022),
    ]
    expected["hypothesis_tests"] = [
        ("organic", 3, 0.5, 2 / 3, 0.05, 0.5, False),
        ("intent", 3, -0.5, 2 / 3, -0.025, 3, False),
        ("returns", 2, -1, None, -0.5, 150, False),
    ]
    for name, rows in expected.items():
        assert_same_rows(read_output_table(spark, tmp_path, name).collect(), rows)
    april_df = read_output_table(spark, tmp_path, "monthly_sheet").filter("month = 4")
    assert_same_rows(
        april_df.collect(), [(4, 200, 2, 1, 70, 30, 60, 50, 0.5, -0.5, -1)]
    )
