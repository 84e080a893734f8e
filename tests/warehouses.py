"""Small warehouse datasets for the tests. All rows, including the malformed ones, are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from basketweave.sources.schemas import SALES, TABLES

Tables = dict[str, list[tuple]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

# Labels that expose bugs in CSV dialect handling, trimming, normalization or UTF-16 sort order.
EDGE_CASE_LABELS = [
    "Tea",
    "tea",
    " Tea ",
    " ",
    "Nuts, Seeds",
    '7" Pizzas',
    '"',
    "Back\\slash\\",
    "Two\nLines",
    "Ros\u00e9",
    "Rose\u0301",
    "\uff3a wide",
    "\U0001f950 Bakes",
    "#1 Picks",
    "null",
    "category_name",
    "Hampers " * 700,
]

_VALID_SALE_LINE = "3,5,70000000001,0,2,4.5000,2.2500,3.0000"
EDGE_CASE_FEED_LINES = {
    ",".join(SALES): "header",
    '"product_id" ,x': "header",
    None: "blank",
    ' "" \r': "blank",
    _VALID_SALE_LINE: "ok",
    f"{_VALID_SALE_LINE}\r": "ok",
    '"4.0", 9999 ,123456789012345678,,2,-1.5,,-1': "ok",
    "5,6,,,1,,,": "ok",
    f"{_VALID_SALE_LINE}\n": "bad_number",
    "3,5,7.0E+10,0,2,1,1,1": "bad_number",
    "3,5,1234567890123456789,0,2,1,1,1": "bad_number",
    "3,5,1,0,2,NaN,1,1": "bad_number",
    "3,5,1,0,2,1.23456,1,1": "bad_number",
    "\u0663,5,1,0,2,1,1,1": "bad_number",
    ",5,1,0,2,n/a,1,1": "bad_number",
    ",5,1,0,2,1,1,1": "missing_key",
    ",,,,,,,": "missing_key",
    f"{_VALID_SALE_LINE},": "field_count",
    "3;5;1;0;2;1;1;1": "field_count",
}


def write(output_dir: Path, tables: Tables) -> str:
    """Write every warehouse table as Parquet, empty if not provided, and return the directory."""
    for name, columns in TABLES.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _maybe_null(rng: random.Random, value: object, null_rate: float = 0.06) -> object:
    return None if rng.random() < null_rate else value


def _generate_price_list(rng: random.Random) -> list[tuple]:
    def generate_price() -> object:
        return _maybe_null(rng, Decimal(rng.randrange(20, 900)) / 100)

    def make_category_ids(product_id: int) -> str:
        return f"{100 + product_id % 4}-{product_id % 12}"

    edge_case_category_ids = {
        1: None,
        2: "",
        3: "007-7-103",
        4: "5000000000-4",
        5: "999",
    }
    rows = [
        (
            p,
            edge_case_category_ids.get(p, make_category_ids(p)),
            generate_price(),
            generate_price(),
            generate_price(),
        )
        for p in range(1, 46)
    ]
    price_exceeding_double_precision = Decimal("1234567890123456.78")
    return [*rows, (2**40, "", price_exceeding_double_precision, Decimal("0.01"), None)]


def _generate_sales(rng: random.Random, customer_ids: list[int]) -> list[tuple]:
    def make_sale(product_id: int, day: int, customer_id: int | None) -> tuple:
        units = rng.choice([1, 1, 2, 3, 0, -1, 0.5, 2.9, -1.5])
        price = (1 + product_id % 7) * rng.choice([1, 1, 1, 0.545, 0.575, 10, 0.01])
        amounts = [
            round(price * units, 4),
            round(price * units * 0.61, 4),
            float(units),
        ]
        loaded_at = datetime(2024, 1, 1, 23, 59) + timedelta(
            day % 400 + rng.choice([1, 1, 7, 8, 50])
        )
        promotion_id = _maybe_null(rng, rng.choice([0, 0, 3]))
        nullable_amounts = [_maybe_null(rng, amount) for amount in amounts]
        return (
            product_id,
            day,
            customer_id,
            promotion_id,
            rng.randrange(3),
            *nullable_amounts,
            loaded_at,
        )

    days = [*range(0, 366, 13), 181, 182, 273, 274, 9999]
    rows = []
    for customer_id in customer_ids[4:]:
        preferred_products = [p for p in range(1, 50) if p % 4 == customer_id % 4]
        for day in rng.sample(days, rng.randrange(1, 7)):
            products = rng.choices(preferred_products, k=rng.randrange(3)) + [
                rng.randrange(1, 53)
            ]
            rows += [make_sale(p, day, _maybe_null(rng, customer_id)) for p in products]
    uncategorized_rows = [
        make_sale(p, 13, c) for c in customer_ids[:3] for p in (1, 2, 2**40)
    ]
    large_basket_rows = [
        make_sale(rng.randrange(1, 30), 26, customer_ids[10]) for _ in range(300)
    ]
    zero_unit_rows = [(44, 13, None, 0, 1, 1.0, 1.0, 0.0, datetime(2024, 2, 1))]
    niche_pair_rows = [
        make_sale(p, day, customer_ids[20]) for day in days[:15] for p in (70, 71)
    ]
    rows = [row for row in rows if row[0] != 44]
    duplicates = rows[:40] + rows[50:51] * 200
    return (
        rows
        + duplicates
        + uncategorized_rows
        + large_basket_rows
        + zero_unit_rows
        + niche_pair_rows
    )


def _generate_promotions(rng: random.Random) -> list[tuple]:
    """Generate overlapping and duplicate promotions, some with nulls or inverted date ranges."""

    def make_promotion() -> tuple:
        start_date = date(2023, 12, 1) + timedelta(rng.randrange(400))
        category_id = rng.choice([*range(8), 100, 101, 555])
        values = rng.randrange(6), category_id, rng.randrange(4), start_date
        values += start_date + timedelta(rng.randrange(-5, 90)), rng.choice([5, 10, 25])
        return tuple(_maybe_null(rng, value, 0.02) for value in values)

    promotions = [make_promotion() for _ in range(150)]
    return [
        *promotions,
        *promotions[:20],
        (3, 9, 1, date(1900, 1, 1), date(9999, 12, 31), 5),
    ]


def make_edge_case_tables() -> Tables:
    """Build tables with nulls, duplicates, skewed keys, unmatched IDs and edge-case strings."""
    rng = random.Random(7)
    labels = [*EDGE_CASE_LABELS, None, ""]
    customer_ids = [-5, 0, *range(70_000_000_000, 70_000_000_128)]
    tiers = ["trade", "Trade", "trade ", "", None]
    shoppers = [
        (customer_id, rng.choice(tiers), _maybe_null(rng, customer_id % 3 + 2**33))
        for customer_id in customer_ids[2:-6]
    ]
    late_feed_rows = [
        ("c.csv", 1, f"6,26,{customer_ids[10]},0,1,2,1,2"),
        ("d.csv", 1, ""),
    ]
    feed_rows = [
        (file_name, line_number, text)
        for file_name in ("a.csv", "b.csv")
        for line_number, text in enumerate(EDGE_CASE_FEED_LINES, 1)
    ]
    product_classes = [
        (c, label, *rng.choices(labels, k=2), "Food") for c, label in enumerate(labels)
    ]
    return {
        "product_classes": [
            *product_classes,
            (50, None, "", None, None),
            (51, "Unsold", "Tea", "Tea", "Drink"),
            (52, "Wicks", "Lamps", None, "Home"),
            (53, "Lamp Oil", "Lamps", None, "Home"),
        ],
        "products": [
            *[(p, p % 21) for p in range(1, 48)],
            *[(48, 50), (49, None), (60, 3), (70, 52), (71, 53), (2**40, 4)],
        ],
        "price_list": _generate_price_list(rng),
        "category_list": [
            *zip([*range(11), 100, 101, 103], EDGE_CASE_LABELS),
            (5_000_000_000, "Retired | for good"),
        ],
        "shoppers": [(-5, "only blank baskets", 1), *shoppers, (99, "never bought", 7)],
        "calendar_days": [
            (day, date(2024, 1, 1) + timedelta(day)) for day in range(366)
        ],
        "sales_fact": _generate_sales(rng, customer_ids),
        "sales_feed": [*feed_rows, *feed_rows[:25], *late_feed_rows],
        "pickup_sales": _generate_sales(rng, customer_ids),
        "promotions": _generate_promotions(rng),
    }


def make_unlabeled_tables() -> Tables:
    """Build the edge-case tables with all labels and categories removed."""
    tables = make_edge_case_tables()
    return tables | {
        "product_classes": [
            (row[0], None, "", None, "") for row in tables["product_classes"]
        ],
        "price_list": [(row[0], None, *row[2:]) for row in tables["price_list"]],
        "category_list": [],
    }
