"""Source table schemas in SQL types, with the grain and constraints of each table.

Apart from the keys noted here, all columns are nullable. Referential integrity is not guaranteed.
"""

from collections.abc import Iterable, Mapping

Schema = dict[str, str]

MONEY = "decimal(18,4)"

SCHEMAS: dict[str, Schema] = {
    # One row per order_id; store_id is never null.
    "shop_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "order_status": "string",
        "payment_method": "string",
        "zip": "string",
        "store_id": "bigint",
    },
    # Order lines. There is no primary key; identical rows are separate lines, not duplicates.
    "order_items": {
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": MONEY,
        "discount_amount": MONEY,
        "promo_id": "string",
    },
    # Raw CSV lines. Rows with the same file_name and line_no are duplicates.
    "order_item_csv": {"file_name": "string", "line_no": "bigint", "line": "string"},
    # One row per product_id. price is the list price and cogs is the unit cost.
    "products": {
        "product_id": "bigint",
        "category": "string",
        "segment": "string",
        "size": "string",
        "price": MONEY,
        "cogs": MONEY,
    },
    # One row per customer_id.
    "shop_customers": {
        "customer_id": "bigint",
        "age_group": "string",
        "signup_date": "date",
    },
    # Zero or more rows per order.
    "payments": {"order_id": "bigint", "installments": "int", "payment_value": MONEY},
    # Returned order lines. Rows with the same return_id are duplicates.
    "order_returns": {
        "return_id": "string",
        "order_id": "bigint",
        "product_id": "bigint",
        "return_date": "date",
        "return_reason": "string",
    },
    # Month-end snapshots, one row per product_id, year and month.
    "inventory": {
        "product_id": "bigint",
        "year": "int",
        "month": "int",
        "category": "string",
        "segment": "string",
        "stock_on_hand": "bigint",
        "units_received": "bigint",
        "units_sold": "bigint",
        "stockout_days": "int",
        "days_of_supply": "double",
        "sell_through_rate": "double",
        "overstock_flag": "int",
    },
    # Batches of web sessions; store_id and date are never null.
    "web_traffic": {
        "store_id": "bigint",
        "date": "date",
        "traffic_source": "string",
        "sessions": "bigint",
        "bounce_rate": "double",
    },
    # Sales ledger, one row per store_id and date.
    "daily_sales": {
        "store_id": "bigint",
        "date": "date",
        "revenue": MONEY,
        "cogs": MONEY,
    },
    # Sales after the historical period, with the same schema and grain as daily_sales.
    "later_sales": {
        "store_id": "bigint",
        "date": "date",
        "revenue": MONEY,
        "cogs": MONEY,
    },
    # Dates that need a company-level forecast.
    "forecast_horizon": {"date": "date"},
    # One row per year, with the date of Lunar New Year.
    "new_year_calendar": {"year": "int", "new_year": "date"},
    # One row per promo_id. Both dates are inclusive.
    "promotions": {
        "promo_id": "string",
        "promo_name": "string",
        "promo_type": "string",
        "discount_value": "double",
        "start_date": "date",
        "end_date": "date",
        "applicable_category": "string",
        "promo_channel": "string",
        "stackable_flag": "int",
        "min_order_value": "bigint",
    },
    # One row per zip.
    "zip_regions": {"zip": "string", "region": "string"},
}


class InputError(ValueError):
    """Raised when an input is missing or invalid. The message names the input and the cause."""


def get_declared_schema(
    table: str, columns: Iterable[str] = (), schemas: Mapping[str, Schema] = SCHEMAS
) -> Schema:
    """Return the declared schema of a source table, restricted to ``columns`` if given."""
    schema = schemas[table]
    return {name: schema[name] for name in columns or schema}


def require_columns(
    source: str, available: Iterable[str], required: Iterable[str]
) -> None:
    """Raise :class:`InputError` if ``source`` is missing a required column (case-insensitive)."""
    available = list(available)
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise InputError(
            f"{source} lacks the needed column(s) {', '.join(missing)}; "
            f"it has {', '.join(available) or 'none'}"
        )
