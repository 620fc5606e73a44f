"""DuckDB SQL that computes each streaming job's expected output from the source tables."""

from martwright.model import DIMENSIONS_WITH_IDENTIFIER, PRODUCT
from martwright.plans.equivalent_sql import dimension_table_sql
from martwright.sql_fragments import (
    EXPORT_COLUMNS_SQL,
    MAX_NIGHTS,
    TRIMMED_COLUMNS_SQL,
    backlog_night_ctes,
    csv_records_cte,
    dimension_load_ctes,
    fact_load_ctes,
    build_query,
    stored,
    typed_lines_cte,
)

_NIGHTS = range(1, MAX_NIGHTS + 1)

LANDED_FILES = build_query(
    csv_records_cte(),
    f"""SELECT drop_date, file_name, {EXPORT_COLUMNS_SQL} FROM records
    QUALIFY bool_and(is_sound) OVER (PARTITION BY drop_date, file_name)""",
)

PRODUCTS_AFTER_BACKLOG = build_query(
    stored(),
    *map(backlog_night_ctes, _NIGHTS),
    *(dimension_load_ctes([PRODUCT], night) for night in _NIGHTS),
    dimension_table_sql(PRODUCT, MAX_NIGHTS),
)

FACTS_MERGED_FROM_BACKLOG = build_query(
    stored(),
    *map(backlog_night_ctes, _NIGHTS),
    *(fact_load_ctes(night, 0) for night in _NIGHTS),
    f"SELECT * FROM facts_{MAX_NIGHTS}",
)

NEW_MEMBERS = " UNION ALL ".join(
    f"""SELECT '{dimension.name}' AS dimension, trim({dimension.identifier}, ' ') AS business_key,
        min(batch_date) AS first_batch, max(batch_date) AS last_batch, count(*) AS line_count
    FROM nightly_batches AS line
    WHERE {dimension.identifier} IS NOT NULL AND NOT EXISTS (
        FROM {dimension.table} AS held
        WHERE held.{dimension.identifier} = trim(line.{dimension.identifier}, ' '))
    GROUP BY 2"""
    for dimension in DIMENSIONS_WITH_IDENTIFIER
)

DISTINCT_LINES = f"""
    SELECT min(batch_date) AS first_batch, {TRIMMED_COLUMNS_SQL} FROM nightly_batches GROUP BY ALL"""

DAILY_REVENUE = build_query(
    typed_lines_cte("lines", "nightly_batches"),
    """counting AS (
        SELECT * FROM lines WHERE well_formed AND row_id IS NOT NULL AND order_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY row_id
            ORDER BY batch_date DESC, order_date DESC, sales DESC NULLS LAST) = 1)""",
    """SELECT order_date AS order_day, count(*) AS line_count, coalesce(sum(sales), 0) AS revenue
    FROM counting GROUP BY order_date""",
)
