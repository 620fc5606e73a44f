"""The warehouse schema: the export columns, the ten dimensions and the sales fact table."""

from __future__ import annotations

from dataclasses import dataclass

# The columns of a sales export, in file order.
EXPORT_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
)

MEASURE_TYPES = {
    "quantity": "bigint",
    "sales": "double",
    "discount": "double",
    "discount_amount": "double",
    "revenue": "double",
    "profit": "double",
}

# The sales fact columns, in table order. row_id is the declared primary key but is not enforced.
FACT_TYPES = {
    "row_id": "string",
    "order_id": "string",
    "order_date_key": "bigint",
    "ship_date_key": "bigint",
    "customer_key": "bigint",
    "product_key": "bigint",
    "city_key": "bigint",
    "ship_mode_key": "bigint",
    **MEASURE_TYPES,
}
FACT_COLUMNS = tuple(FACT_TYPES)
DERIVED_MEASURES = ("discount_amount", "revenue")

# The columns of a typed sales line, before its natural keys are replaced with surrogate keys.
LINE_TYPES = {
    **dict.fromkeys(("row_id", "order_id"), "string"),
    **dict.fromkeys(("order_date", "ship_date"), "date"),
    **dict.fromkeys(
        ("customer_id", "product_id", "country", "region", "state"), "string"
    ),
    **dict.fromkeys(("city", "postal_code", "ship_mode"), "string"),
    **MEASURE_TYPES,
}

# A dimension row is valid from its start date (inclusive) to its end date (exclusive).
VALIDITY_TYPES = {
    "eff_start_date": "date",
    "eff_end_date": "date",
    "is_current": "boolean",
}
VALIDITY_COLUMNS = tuple(VALIDITY_TYPES)
OPEN_END = "DATE '9999-12-31'"

# The load dates on which this library inserted and expired a row; null in pre-existing history.
# Unlike the validity dates, they reliably identify the rows visible to a given nightly load.
AUDIT_COLUMNS = ("added_on", "closed_on")

LANDING = "landing_sales"
BACKLOG = "nightly_batches"
CSV_ARCHIVE = "csv_records"
FACTS = "fact_sales"
STAGED_LINES = "stg_sales_lines"
MALFORMED_LINES = "malformed_lines"
STAGED_FACTS = "stg_fact_sales"
REJECTED_LINES = "rejected_lines"
REJECTED_FACTS = "rejected_facts"
QUARANTINE = "quarantine"
SET_ASIDE_LINES = "set_aside_lines"
FACT_WRITE_DATES = "fact_write_dates"
CALENDAR_TABLE = "dim_date"
SHARED_LOOKUP = "dim_lookup"

# Tables maintained by the streaming jobs.
LANDED_FILES = "landing_files"
ARRIVED_FILES = "arrived_files"
NEW_MEMBERS = "new_members"
DISTINCT_LINES = "distinct_lines"
COUNTING_LINES = "counting_lines"
DAILY_REVENUE = "daily_revenue"


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension's table definition and its mapping to export columns.

    ``attributes`` maps stored columns, in table order, to export columns. ``label`` is the
    attribute holding the member name, and ``identifier`` is the business key if that is not the
    name. A dimension with a parent keeps history (SCD Type 2); one without is insert-only.
    """

    name: str
    attributes: dict[str, str]
    label: str
    identifier: str | None = None
    parent: Dimension | None = None

    def __repr__(self) -> str:
        return f"Dimension({self.name!r})"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def business_key(self) -> str:
        return self.identifier or self.label

    @property
    def levels(self) -> tuple[Dimension, ...]:
        """The hierarchy levels from the root down to this dimension."""
        return (*self.parent.levels, self) if self.parent else (self,)

    @property
    def types(self) -> dict[str, str]:
        """The published columns and their types, in table order."""
        parent_key_types = {self.parent.key: "bigint"} if self.parent else {}
        attribute_types = dict.fromkeys(self.attributes, "string")
        return {
            self.key: "bigint",
            **attribute_types,
            **parent_key_types,
            **VALIDITY_TYPES,
        }


COUNTRY = Dimension("country", {"country_name": "country"}, "country_name")
REGION = Dimension("region", {"region_name": "region"}, "region_name", parent=COUNTRY)
STATE = Dimension("state", {"state_name": "state"}, "state_name", parent=REGION)
CITY = Dimension(
    "city",
    {"city_name": "city", "postal_code": "postal_code"},
    "city_name",
    identifier="postal_code",
    parent=STATE,
)
CATEGORY = Dimension("category", {"category_name": "category"}, "category_name")
SUBCATEGORY = Dimension(
    "subcategory",
    {"subcategory_name": "sub_category"},
    "subcategory_name",
    parent=CATEGORY,
)
PRODUCT = Dimension(
    "product",
    {"product_id": "product_id", "product_name": "product_name"},
    "product_name",
    identifier="product_id",
    parent=SUBCATEGORY,
)
SEGMENT = Dimension("segment", {"segment_name": "segment"}, "segment_name")
CUSTOMER = Dimension(
    "customer",
    {"customer_id": "customer_id", "customer_name": "customer_name"},
    "customer_name",
    identifier="customer_id",
    parent=SEGMENT,
)
SHIP_MODE = Dimension("ship_mode", {"ship_mode": "ship_mode"}, "ship_mode")

# The dimensions that the fact table references, with the natural keys used to join sales lines.
FACT_LOOKUPS = {
    CUSTOMER: ("customer_id",),
    PRODUCT: ("product_id",),
    CITY: ("postal_code", "city_name"),
    SHIP_MODE: ("ship_mode",),
}

# The join order for adding dimension attributes to facts. Each join may shuffle the columns added
# by earlier ones, so the long product names come after the other large dimensions.
ATTRIBUTE_JOIN_ORDER = (CUSTOMER, CITY, PRODUCT, SHIP_MODE)

# Every dimension comes after its parent.
DIMENSIONS = (*CITY.levels, *PRODUCT.levels, *CUSTOMER.levels, SHIP_MODE)
VERSIONED_DIMENSIONS = tuple(dimension for dimension in DIMENSIONS if dimension.parent)
DIMENSIONS_WITH_IDENTIFIER = tuple(
    dimension for dimension in DIMENSIONS if dimension.identifier
)

# A member is a business key with one set of attribute values from an export.
MEMBER_COLUMNS = ("business_key", "member_name", "parent_name")

_EXPORT_TYPES = dict.fromkeys(EXPORT_COLUMNS, "string")
_LANDED_LINE_TYPE = (
    f"struct<{', '.join(f'{column}: string' for column in EXPORT_COLUMNS)}>"
)
_AUDIT_TYPES = dict.fromkeys(AUDIT_COLUMNS, "date")
_MEMBER_TYPES = {"load_date": "date", **dict.fromkeys(MEMBER_COLUMNS, "string")}

# Explicit schemas for the core tables, so that reads do not trigger a schema inference job.
TABLE_TYPES = {
    LANDING: _EXPORT_TYPES,
    BACKLOG: {"batch_date": "date", **_EXPORT_TYPES},
    CSV_ARCHIVE: {
        "file_name": "string",
        "record_no": "bigint",
        "drop_date": "date",
        "record_text": "string",
    },
    FACTS: FACT_TYPES,
    f"archive_{FACTS}": FACT_TYPES,
    STAGED_LINES: {"load_date": "date", **LINE_TYPES},
    MALFORMED_LINES: {"load_date": "date", "landed": _LANDED_LINE_TYPE},
    STAGED_FACTS: {
        "load_date": "date",
        **FACT_TYPES,
        "reason": "string",
        "sought": "array<string>",
    },
    REJECTED_LINES: {"load_date": "date", "reason": "string", **_EXPORT_TYPES},
    REJECTED_FACTS: {"load_date": "date", "reason": "string", **FACT_TYPES},
    QUARANTINE: {"reason": "string", **_EXPORT_TYPES},
    SET_ASIDE_LINES: {"batch_date": "date", "reason": "string", **_EXPORT_TYPES},
    FACT_WRITE_DATES: {"row_id": "string", "load_date": "date"},
    SHARED_LOOKUP: {
        "member_key": "bigint",
        "dimension": "string",
        "member_name": "string",
        **VALIDITY_TYPES,
        **_AUDIT_TYPES,
    },
    LANDED_FILES: {"drop_date": "date", "file_name": "string", **_EXPORT_TYPES},
    ARRIVED_FILES: {
        "drop_date": "date",
        "file_name": "string",
        "is_landed": "boolean",
        "data_records": "bigint",
        "malformed_records": "bigint",
        "source_file": "string",
    },
    NEW_MEMBERS: {
        "dimension": "string",
        "business_key": "string",
        "first_batch": "date",
        "last_batch": "date",
        "line_count": "bigint",
    },
    DISTINCT_LINES: {"first_batch": "date", **_EXPORT_TYPES, "digest": "binary"},
    COUNTING_LINES: {
        "row_id": "string",
        "line": "struct<batch_date: date, order_date: date, sales: double>",
    },
    DAILY_REVENUE: {"order_day": "date", "line_count": "bigint", "revenue": "double"},
    **{dimension.table: dimension.types | _AUDIT_TYPES for dimension in DIMENSIONS},
    **{dimension.staging_table: _MEMBER_TYPES for dimension in DIMENSIONS},
}


def table_schema(table: str) -> str:
    """Return the schema of a core table as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_TYPES[table].items()
    )
