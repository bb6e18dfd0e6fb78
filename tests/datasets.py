"""Synthetic source tables for the tests."""

import datetime as dt
import itertools
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.functions.dates import LUNAR_NEW_YEAR_DATES
from tillbook.sources.schemas import MONEY, SCHEMAS

NAN = float("nan")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    MONEY: pa.decimal128(18, 4),
}


def build_arrow_table(name, rows):
    """Build a source table from dicts. Missing columns are null; dates and money may be strings."""

    def cast_value(value, dtype):
        if value is not None and dtype == MONEY:
            return Decimal(str(value))
        return (
            dt.date.fromisoformat(value)
            if dtype == "date" and isinstance(value, str)
            else value
        )

    return pa.table(
        {
            column: pa.array(
                [cast_value(row.get(column), dtype) for row in rows],
                _ARROW_TYPES[dtype],
            )
            for column, dtype in SCHEMAS[name].items()
        }
    )


def write_tables(data_dir, tables):
    """Write all source tables to ``data_dir`` and return its path. Omitted tables are empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def get_date_range(start, end):
    start, end = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def generate_edge_case_tables(seed):
    """Generate tables with nulls, ties, zeros, duplicates, orphan IDs, skew and outlier dates."""
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def skewed_key(max_key):
        return 1 if rng.random() < 0.35 else choice_or_null(*range(1, max_key + 1))

    def random_date():
        year = rng.choice([2010, 2013, 2016, 2019, 2020, 2021, 2022, 2022, 2023, 2026])
        return dt.date(year, rng.randint(1, 12), rng.choice([1, 2, 9, 15, 28]))

    def random_category():
        return choice_or_null("Streetwear", "Outdoor", "streetwear", "Dạ hội", "")

    def random_segment():
        return choice_or_null(
            "Everyday", "Activewear", "Balanced", "Standard ", "Ｚ", "😀"
        )

    def generate_rows(name, count, make_row):
        return [dict(zip(SCHEMAS[name], make_row(i))) for i in range(1, count + 1)]

    def make_order(i):
        status = choice_or_null(
            "delivered",
            "delivered",
            "delivered",
            "cancelled",
            "Delivered",
            "delivered ",
        )
        date = None if rng.random() < 0.08 else random_date()
        store_id = rng.choice([1] * 20 + [2] * 8 + [3, 4, 9])
        customer_id = skewed_key(70)
        payment_method = choice_or_null("card", "Card", "")
        return (
            i,
            customer_id,
            date,
            status,
            payment_method,
            choice_or_null("01", "1", "02", "03", ""),
            store_id,
        )

    def make_order_item(_):
        price = choice_or_null(0, 5, 10, "10.0001", 30)
        discount = choice_or_null(0, 0, 1, "2.5", -1)
        promo_id = choice_or_null(None, None, None, "P1", "P2", "P3", "unknown", "")
        return (
            skewed_key(320),
            skewed_key(28),
            choice_or_null(-1, 0, 1, 1, 2, 3),
            price,
            discount,
            promo_id,
        )

    def make_product(i):
        attributes = (
            random_category(),
            random_segment(),
            choice_or_null("S", "M", "L", "XL", "m"),
        )
        return i, *attributes, choice_or_null(0, 10, 20), choice_or_null(5, 10, 25)

    def make_customer(i):
        return i, choice_or_null("18", "30", ""), choice_or_null(random_date())

    def make_payment(_):
        return skewed_key(320), choice_or_null(0, 2, 10, 12), choice_or_null(-5, 10, 10)

    def make_return(i):
        reason = choice_or_null(
            "size", "Size", " size ", "", 'a "b", c\\', "two\nlines", "#", "é", "é"
        )
        return (
            f"R{i}",
            skewed_key(320),
            skewed_key(28),
            choice_or_null(random_date()),
            reason,
        )

    def make_inventory_snapshot(i):
        quantities = (
            choice_or_null(-3, 0, 10, 40),
            choice_or_null(0, 5, 8),
            choice_or_null(0, 1, 9),
            choice_or_null(0, 0, 3, 15, 16),
        )
        rates = choice_or_null(0.0, 30.0, 90.0, 700.0, NAN), choice_or_null(
            0.1, 0.3, 0.7, NAN
        )
        return (
            *snapshot_keys[i - 1],
            random_category(),
            random_segment(),
            *quantities,
            *rates,
            choice_or_null(0, 1, 1, 2),
        )

    def make_traffic_row(_):
        source = choice_or_null(
            *["organic_search"] * 2, "direct", "referral", "paid_search", "bot"
        )
        store_id = rng.choice([1] * 30 + [2] * 10 + [3, 3, 5])
        return (
            store_id,
            random_date(),
            source,
            choice_or_null(0, 10, 30, 30, 70),
            choice_or_null(0.25, 0.5, NAN),
        )

    def make_promotion(i):
        start = random_date()
        end = start + dt.timedelta(days=rng.choice([-3, 0, 4, 35, 400]))
        return f"P{i}", None, None, None, choice_or_null(start), choice_or_null(end)

    years = (2010, 2019, 2021, 2022, 2023)
    product_months = list(itertools.product(range(1, 29), years, range(1, 13)))
    snapshot_keys = rng.sample(product_months, 700)
    items = generate_rows("order_items", 700, make_order_item)
    returns = generate_rows("order_returns", 120, make_return)
    regions = {"01": "North", "1": "north", "02": None, "": "Đảo"}
    return {
        "shop_orders": generate_rows("shop_orders", 300, make_order),
        "order_items": items + items[:40] + items[:1] * 300,
        "products": generate_rows("products", 25, make_product),
        "shop_customers": generate_rows("shop_customers", 60, make_customer),
        "payments": generate_rows("payments", 40, make_payment),
        "order_returns": returns + returns[:20] + returns[:1] * 60,
        "inventory": generate_rows("inventory", 700, make_inventory_snapshot),
        "web_traffic": generate_rows("web_traffic", 400, make_traffic_row)
        + [{"store_id": 6, "date": random_date()}],
        "daily_sales": _generate_edge_case_daily_sales(rng),
        "promotions": generate_rows("promotions", 12, make_promotion),
        "zip_regions": [
            {"zip": zip_code, "region": region} for zip_code, region in regions.items()
        ],
        "later_sales": [
            {
                "store_id": store_id,
                "date": date,
                "revenue": choice_or_null(-7, 0, 90),
                "cogs": choice_or_null("0.1", 60),
            }
            for store_id in range(1, 10)
            for date in rng.sample(get_date_range("2022-12-01", "2024-08-01"), 40)
        ],
    }


def generate_sparse_tables(seed):
    """Downsample the edge-case tables so that most groups have at most two rows."""
    rng = random.Random(seed)
    sample_sizes = {
        "web_traffic": 22,
        "inventory": 9,
        "order_items": 40,
        "payments": 4,
        "daily_sales": 40,
    }
    return {
        name: rng.sample(rows, sample_sizes.get(name, len(rows)))
        for name, rows in generate_edge_case_tables(seed).items()
    }


def generate_seasonal_tables(seed):
    """Generate seasonal sales, with outliers and gaps, for three stores of very different sizes."""
    rng = random.Random(seed)
    new_year_dates = {
        day.year: day for day in map(dt.date.fromisoformat, LUNAR_NEW_YEAR_DATES)
    }

    def simulate_revenue(base_revenue, date):
        offset = (date - new_year_dates[date.year]).days
        holiday_factor = (
            0
            if offset == 0
            else 0.4 if 0 < offset < 6 else 1.7 if -12 < offset < 0 else 1
        )
        is_weekend = date.weekday() > 4
        is_spring = 3 < date.month < 7
        seasonal_factor = (
            holiday_factor * (1.3 if is_weekend else 0.9) * (1.4 if is_spring else 1)
        )
        outlier_factor = rng.choices([1, 3, -0.3], [400, 1, 1])[0]
        return round(
            base_revenue
            * 1.05 ** (date.year - 2017)
            * seasonal_factor
            * outlier_factor
            * rng.gauss(1, 0.08),
            2,
        )

    def make_sales_row(store_id, base_revenue, date):
        revenue = simulate_revenue(base_revenue, date)
        cogs = (
            None if rng.random() < 0.01 else round(revenue * rng.uniform(0.7, 0.8), 2)
        )
        return {"store_id": store_id, "date": date, "revenue": revenue, "cogs": cogs}

    stores = {1: (100, "2022-12-31"), 2: (50_000, "2022-12-31"), 3: (900, "2020-12-31")}
    later_sales_stores = {1: (100, "2023-01-01"), 4: (7000, "2023-01-10")}
    return {
        "daily_sales": [
            make_sales_row(store_id, base_revenue, date)
            for store_id, (base_revenue, end_date) in stores.items()
            for date in get_date_range("2017-01-01", end_date)
            if rng.random() < 0.97
        ],
        "promotions": [
            {"promo_id": "P", "start_date": "2019-11-18", "end_date": "2019-11-30"}
        ],
        "later_sales": [
            make_sales_row(store_id, base_revenue, date)
            for store_id, (base_revenue, start_date) in later_sales_stores.items()
            for date in get_date_range(start_date, "2024-07-01")
        ],
    }


def _generate_edge_case_daily_sales(rng):
    def noisy_amount(_):
        return rng.choice([None, 0, -7, 1000] + [rng.randint(50, 150)] * 30)

    def amount_with_closures(date):
        is_closed = date.weekday() == 6 or date.isoformat() in LUNAR_NEW_YEAR_DATES
        return 0 if is_closed else rng.randint(1, 99)

    def constant_amount(_):
        return "0.1"

    def zero_sum_amount(date):
        return ("0.1", "0.2", "-0.3")[date.day - 1]

    def sample_dates(dates, fraction):
        return [date for date in dates if rng.random() < fraction]

    store_specs = [
        (
            sample_dates(get_date_range("2010-06-01", "2025-03-01"), 0.25),
            noisy_amount,
            noisy_amount,
        ),
        (
            get_date_range("2020-01-01", "2022-06-30"),
            amount_with_closures,
            noisy_amount,
        ),
        (get_date_range("2021-01-01", "2022-03-01"), constant_amount, lambda _: None),
        (get_date_range("2022-03-01", "2022-03-03"), zero_sum_amount, constant_amount),
        (get_date_range("2019-01-01", "2019-02-10"), noisy_amount, noisy_amount),
        (
            get_date_range("2021-12-20", "2022-01-05"),
            lambda d: None if d.year == 2022 else 5,
            noisy_amount,
        ),
        (get_date_range("2021-12-20", "2022-01-05"), lambda _: -4, lambda _: 0),
    ]
    return [
        {
            "store_id": store_id,
            "date": date,
            "revenue": revenue_fn(date),
            "cogs": cogs_fn(date),
        }
        for store_id, (dates, revenue_fn, cogs_fn) in enumerate(store_specs, start=1)
        for date in dates
    ]
