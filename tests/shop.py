"""A synthetic warehouse small enough to compute expected results by hand."""

from datetime import date
from pathlib import Path

from martwright.model import (
    CITY,
    CUSTOMER,
    PRODUCT,
    REGION,
    STATE,
    SUBCATEGORY,
    Dimension,
)
from tests.builders import OPEN_END_DATE, write_source_tables

START = date(2022, 1, 3)
CHANGE = date(2024, 12, 31)
ALWAYS = (START, OPEN_END_DATE, True)
BEFORE = (START, CHANGE, False)
NOW = (CHANGE, OPEN_END_DATE, True)

_LOOKUP_COLUMNS = (
    "member_key",
    "dimension",
    "member_name",
    "eff_start_date",
    "eff_end_date",
    "is_current",
)
_LOOKUP = (
    (1, "country", "Norland", *ALWAYS),
    (2, "country", "Oldland", *BEFORE),
    (5, "category", "Kitchen", *ALWAYS),
    (6, "category", "Garden", *ALWAYS),
    (10, "segment", "Household", *ALWAYS),
    (11, "segment", "Trade", *ALWAYS),
    (15, "ship_mode", "Ground", *ALWAYS),
)

# Fenmark moved to the Coast region. Ashby references its new version, while Brill still
# references the expired one. Cookware moved from the Garden category to Kitchen.
DIMENSION_VERSIONS = {
    REGION: ((20, "Coast", 1, *ALWAYS), (21, "Hills", 2, *ALWAYS)),
    STATE: ((30, "Fenmark", 20, *NOW), (29, "Fenmark", 21, *BEFORE)),
    CITY: (
        (39, "Ashby", "00101", 29, *BEFORE),
        (40, "Ashby", "00101", 30, *NOW),
        (41, "Brill", "00202", 29, *ALWAYS),
        (42, "Lost", "00303", 999, *ALWAYS),
    ),
    SUBCATEGORY: ((49, "Cookware", 6, *BEFORE), (50, "Cookware", 5, *NOW)),
    PRODUCT: (
        (54, "P-1", "Iron Pot", 49, *BEFORE),
        (55, "P-1", "Steel Pot", 50, *NOW),
        (56, "P-2", None, 49, *ALWAYS),
    ),
    CUSTOMER: (
        (59, "C-1", "Ada Vole", 11, *BEFORE),
        (60, "C-1", "Ada Vole", 10, *NOW),
        (61, "C-2", "Bo Wren", 10, *ALWAYS),
        (62, "C-2", "Bo Finch", 11, *ALWAYS),
        (63, None, "Nobody", 10, *ALWAYS),
    ),
}


def make_fact_row(
    row_id: str | None = "1", sales: float | None = 100.0, **overrides: object
) -> dict:
    """Build the fact row for the default sales line, with optional column overrides."""
    return {
        "row_id": row_id,
        "order_id": "O-1",
        "order_date_key": 20260105,
        "ship_date_key": 20260107,
        "customer_key": 60,
        "product_key": 55,
        "city_key": 40,
        "ship_mode_key": 15,
        "quantity": 2,
        "sales": sales,
        "discount": 0.25,
        "discount_amount": sales and sales / 4,
        "revenue": sales,
        "profit": 10.0,
        **overrides,
    }


def stored_rows(dimension: Dimension, rows: list[tuple]) -> list[dict]:
    return [dict(zip(dimension.types, row)) for row in rows]


def write_shop_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the shop's dimension tables, plus any additional or overriding tables."""
    dimensions = {
        level.table: stored_rows(level, rows)
        for level, rows in DIMENSION_VERSIONS.items()
    }
    lookup = [dict(zip(_LOOKUP_COLUMNS, row)) for row in _LOOKUP]
    return write_source_tables(folder, **{"dim_lookup": lookup, **dimensions, **tables})
