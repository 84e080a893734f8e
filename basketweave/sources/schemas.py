"""Schemas and schema validation for the input tables."""

from pyspark.sql import DataFrame

from basketweave.functions.money import PRICE
from basketweave.settings import TAXONOMY_LEVELS

Columns = dict[str, str]

SALES: Columns = {
    "product_id": "bigint",
    "time_id": "bigint",
    "customer_id": "bigint",
    "promotion_id": "bigint",
    "store_id": "bigint",
    "store_sales": "double",
    "store_cost": "double",
    "unit_sales": "double",
}
PRODUCTS: Columns = {"product_id": "bigint", "product_class_id": "bigint"}
CLASSES: Columns = {
    "product_class_id": "bigint",
    **dict.fromkeys(TAXONOMY_LEVELS, "string"),
}
PRICES: Columns = {"srp": PRICE, "wholesale_price": PRICE, "inventory_cost": PRICE}
PRICE_LIST: Columns = {"product_id": "bigint", "categories": "string", **PRICES}
DICTIONARY: Columns = {"category_id": "bigint", "category_name": "string"}

TABLES: dict[str, Columns] = {
    "sales_fact": {**SALES, "loaded_at": "timestamp_ntz"},
    "sales_feed": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "products": PRODUCTS,
    "product_classes": CLASSES,
    "price_list": PRICE_LIST,
    "category_list": DICTIONARY,
    "shoppers": {
        "customer_id": "bigint",
        "card_tier": "string",
        "home_store_id": "bigint",
    },
    "calendar_days": {"time_id": "bigint", "the_date": "date"},
    "pickup_sales": {**SALES, "loaded_at": "timestamp_ntz"},
    "promotions": {
        **dict.fromkeys(["promotion_id", "category_id", "store_id"], "bigint"),
        **dict.fromkeys(["first_day", "last_day"], "date"),
        "discount_pct": "bigint",
    },
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def require_columns(df: DataFrame, columns: Columns, source: str) -> None:
    """Raise a ``SchemaError`` listing all missing or mistyped columns, if there are any."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in columns.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
