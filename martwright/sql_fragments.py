"""Building blocks for the DuckDB reference queries in the ``equivalent_sql`` modules.

Those queries define each job's expected output as simply as possible, using sequential nightly
loads, EXISTS and unbounded windows without regard to scale. Only the tests run them.
Most functions here return common table expressions (CTEs) for ``build_query`` to assemble.
"""

from collections.abc import Iterable

from martwright import defaults
from martwright.functions.dates import date_literal
from martwright.model import (
    DIMENSIONS,
    EXPORT_COLUMNS,
    FACT_COLUMNS,
    FACT_LOOKUPS,
    FACT_TYPES,
    OPEN_END,
    Dimension,
)

LOAD_DATE = date_literal(defaults.LOAD_DATE)
FIRST_DAY = date_literal(defaults.CALENDAR_START)
LAST_DAY = date_literal(defaults.CALENDAR_END)
IN_CALENDAR = f"BETWEEN {FIRST_DAY} AND {LAST_DAY}"
EXPORT_COLUMNS_SQL = ", ".join(EXPORT_COLUMNS)
FACT_COLUMNS_SQL = ", ".join(FACT_COLUMNS)
TRIMMED_COLUMNS_SQL = ", ".join(
    f"trim({column}, ' ') AS {column}" for column in EXPORT_COLUMNS
)

# Backlog queries unroll this many nightly loads.
MAX_NIGHTS = 10

CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
IS_VALID_RECORD = f"regexp_full_match(record_text, '(?:{CSV_FIELD_PATTERN})(?:,(?:{CSV_FIELD_PATTERN})){{20}}')"

CALENDAR = f"""calendar AS (
    SELECT CAST(strftime(day, '%Y%m%d') AS BIGINT) AS date_key, CAST(day AS DATE) AS day
    FROM generate_series({FIRST_DAY}, {LAST_DAY}, INTERVAL 1 DAY) AS days(day))"""

# Calendar dimension columns derived from full_date.
DAY_ATTRIBUTES = """strftime(full_date, '%Y%m%d')::INT AS date_key, full_date,
    year(full_date)::INT AS year, quarter(full_date)::INT AS quarter,
    month(full_date)::INT AS month, strftime(full_date, '%b') AS month_name,
    weekofyear(full_date)::INT AS week, day(full_date)::INT AS day,
    dayofweek(full_date)::INT AS day_of_week, strftime(full_date, '%a') AS day_name,
    isodow(full_date) > 5 AS is_weekend"""


def build_query(*parts: str) -> str:
    """Build a WITH statement from CTEs followed by the final query."""
    *ctes, query = parts
    return "WITH " + ",\n".join(ctes) + "\n" + query


def typed_value_expr(column: str) -> str:
    """Build SQL that parses a date or numeric column, yielding null for null or malformed input."""
    trimmed = f"trim({column}, ' ')"
    if column.endswith("_date"):
        return f"""CASE WHEN regexp_full_match({trimmed}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            AND right({trimmed}, 4) <> '0000'
            THEN CAST(try_strptime({trimmed}, '%m/%d/%Y') AS DATE) END"""
    as_double = f"try_cast({trimmed} AS DOUBLE)"
    as_bigint = f"try_cast(try_cast({trimmed} AS DECIMAL(38, 0)) AS BIGINT)"
    return f"""CASE WHEN isfinite({as_double})
        AND regexp_full_match({trimmed}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        THEN {as_bigint if column == "quantity" else as_double} END"""


def typed_lines_cte(name: str, source: str) -> str:
    """Build a CTE that trims and casts ``source``, with ``well_formed`` and raw ``landed`` text."""
    typed_columns = (
        "order_date",
        "ship_date",
        "sales",
        "quantity",
        "discount",
        "profit",
    )
    cast_exprs = ", ".join(
        f"{typed_value_expr(column)} AS {column}" for column in typed_columns
    )
    is_well_formed = " AND ".join(
        f"(landed.{column} IS NULL) = ({column} IS NULL)" for column in typed_columns
    )
    return f"""{name} AS MATERIALIZED (
        SELECT *, sales * discount AS discount_amount, sales AS revenue, {is_well_formed} AS well_formed,
            CAST(strftime(order_date, '%Y%m%d') AS BIGINT) AS order_date_key,
            CAST(strftime(ship_date, '%Y%m%d') AS BIGINT) AS ship_date_key
        FROM (
            SELECT row_number() OVER () AS line_no, * REPLACE ({cast_exprs})
            FROM (SELECT struct_pack({EXPORT_COLUMNS_SQL}) AS landed, * REPLACE ({TRIMMED_COLUMNS_SQL}) FROM {source})))"""


def csv_records_cte() -> str:
    """Build the ``records`` CTE, parsing archived CSV rows and flagging valid ones ``is_sound``."""
    field_exprs = ", ".join(
        f"""nullif(CASE WHEN starts_with(fields[{index}], '"')
            THEN replace(fields[{index}][2:-2], '""', '"') ELSE fields[{index}] END, '') {column}"""
        for index, column in enumerate(EXPORT_COLUMNS, 1)
    )
    return f"""records AS MATERIALIZED (
        SELECT drop_date, file_name, {IS_VALID_RECORD} AS is_sound, {field_exprs}
        FROM (
            SELECT *, regexp_extract_all(record_text || ',', '({CSV_FIELD_PATTERN}),', 1) AS fields
            FROM csv_records WHERE record_no <> 1))"""


def members(dimension: Dimension, source: str = "landing_sales") -> str:
    """Build a query that extracts the dimension member from each line of ``source``."""
    parent = dimension.parent
    parent_name = (
        f"trim({parent.attributes[parent.label]}, ' ')" if parent else "NULL::VARCHAR"
    )
    return f"""SELECT '{dimension.name}' AS dimension,
        trim({dimension.attributes[dimension.business_key]}, ' ') AS business_key,
        trim({dimension.attributes[dimension.label]}, ' ') AS member_name,
        {parent_name} AS parent_name FROM {source}"""


def all_members_cte(dimensions: Iterable[Dimension]) -> str:
    """Build the ``mentions`` CTE, with one member per landed line and dimension."""
    return f"mentions AS ({' UNION ALL '.join(map(members, dimensions))})"


def stored(empty: bool = False) -> str:
    """Build the initial-state CTEs: ``facts_0`` and each ``<dimension>_0`` in version layout."""
    if empty:
        empty_versions_sql = """SELECT NULL::BIGINT AS surrogate_key, NULL::VARCHAR AS business_key,
            NULL::VARCHAR AS member_name, NULL::BIGINT AS parent_key, NULL::DATE AS eff_start_date,
            NULL::DATE AS eff_end_date, NULL::BOOLEAN AS is_current WHERE false"""
        null_fact_exprs = ", ".join(
            f"NULL::{dtype} AS {column}" for column, dtype in FACT_TYPES.items()
        )
        queries = [empty_versions_sql] * len(DIMENSIONS) + [
            f"SELECT {null_fact_exprs} WHERE false"
        ]
    else:
        queries = [
            *map(_stored_versions_sql, DIMENSIONS),
            f"SELECT {FACT_COLUMNS_SQL} FROM fact_sales",
        ]
    names = [*(dimension.name for dimension in DIMENSIONS), "facts"]
    return ",\n".join(f"{name}_0 AS ({query})" for name, query in zip(names, queries))


def union_versions_cte(
    name: str, dimensions: Iterable[Dimension], night: int = 0
) -> str:
    """Build a CTE that unions versions after ``night``, with ``dimension`` and ``parent_level``."""
    queries = (f"""SELECT '{dimension.name}' AS dimension,
            '{dimension.parent.name if dimension.parent else ""}' AS parent_level, *
            FROM {dimension.name}_{night}""" for dimension in dimensions)
    return f"{name} AS MATERIALIZED ({' UNION ALL '.join(queries)})"


def landed_night_ctes(night: int = 1, load_date: str = LOAD_DATE) -> str:
    """Build the ``date_<night>`` and ``export_<night>`` CTEs for the landed export."""
    return f"""date_{night} AS (SELECT {load_date} AS load_date),
        export_{night} AS (SELECT * FROM landing_sales)"""


def backlog_night_ctes(
    night: int, source: str = "nightly_batches", column: str = "batch_date"
) -> str:
    """Build the ``date_<night>`` and ``export_<night>`` CTEs for the n-th oldest batch.

    Both are empty if there is no such batch.
    """
    return f"""date_{night} AS MATERIALIZED (
            SELECT DISTINCT {column} AS load_date FROM {source}
            ORDER BY 1 LIMIT 1 OFFSET {night - 1}),
        export_{night} AS MATERIALIZED (
            SELECT {EXPORT_COLUMNS_SQL} FROM {source} JOIN date_{night} ON {column} = load_date)"""


def dimension_load_ctes(
    dimensions: Iterable[Dimension], night: int, null_safe: bool = False
) -> str:
    """Build a ``<dimension>_<night>`` CTE per dimension. Unlisted parents stay as stored."""
    dimensions = list(dimensions)
    return ",\n".join(
        _dimension_load_cte(level, dimensions, night, null_safe) for level in dimensions
    )


def pairings(name: str, lines_table: str, night: int = 0) -> str:
    """Build a CTE of facts with ``line_no`` by joining typed lines to dimensions after a night."""
    return f"""{name} AS MATERIALIZED (
        SELECT line_no, {FACT_COLUMNS_SQL} FROM (
            SELECT line.*, c.surrogate_key AS customer_key, p.surrogate_key AS product_key,
                t.surrogate_key AS city_key, s.surrogate_key AS ship_mode_key
            FROM {lines_table} AS line
            JOIN customer_{night} c ON c.is_current AND c.business_key = customer_id
            JOIN product_{night} p ON p.is_current AND p.business_key = product_id
            JOIN city_{night} t
                ON t.is_current AND t.business_key = postal_code AND t.member_name = city
            JOIN ship_mode_{night} s ON s.is_current AND s.business_key = ship_mode
            WHERE well_formed AND order_date {IN_CALENDAR} AND ship_date {IN_CALENDAR}))"""


def fact_load_ctes(night: int, dimension_night: int) -> str:
    """Build ``facts_<night>`` by upserting that night's export into the previous night's facts."""
    previous = f"facts_{night - 1}"
    incoming = f"incoming_{night}"
    update_exprs = ", ".join(
        f"CASE WHEN sole.row_id IS NULL THEN held.{column} ELSE sole.{column} END AS {column}"
        for column in FACT_COLUMNS
    )
    return f"""{typed_lines_cte(f"lines_{night}", f"export_{night}")},
        {pairings(incoming, f"lines_{night}", dimension_night)},
        facts_{night} AS MATERIALIZED (
            SELECT {update_exprs} FROM {previous} AS held
            LEFT JOIN (
                SELECT * FROM {incoming} QUALIFY count(*) OVER (PARTITION BY row_id) = 1) AS sole
                ON sole.row_id = held.row_id
            UNION ALL
            SELECT {FACT_COLUMNS_SQL} FROM {incoming} AS sent
            WHERE NOT EXISTS (SELECT 1 FROM {previous} AS held WHERE held.row_id = sent.row_id))"""


def _stored_versions_sql(dimension: Dimension) -> str:
    validity_columns = "eff_start_date, eff_end_date, is_current"
    if not dimension.parent:
        return f"""SELECT member_key AS surrogate_key, member_name AS business_key, member_name,
            NULL::BIGINT AS parent_key, {validity_columns}
            FROM dim_lookup WHERE dimension = '{dimension.name}'"""
    return f"""SELECT {dimension.key} AS surrogate_key, {dimension.business_key} AS business_key,
        {dimension.label} AS member_name, {dimension.parent.key} AS parent_key, {validity_columns}
        FROM {dimension.table}"""


def _dimension_load_cte(
    dimension: Dimension, loaded_dims: list, night: int, null_safe: bool
) -> str:
    parent_night = night if dimension.parent in loaded_dims else 0
    name = f"{dimension.name}_{night}"
    previous = f"{dimension.name}_{night - 1}"
    eq_op, ne_op = (
        ("IS NOT DISTINCT FROM", "IS DISTINCT FROM") if null_safe else ("=", "<>")
    )
    incoming = (
        f"(SELECT DISTINCT * FROM ({members(dimension, f'export_{night}')})) AS sent"
    )
    if dimension.parent:
        with_parent_key = f"""SELECT sent.*, parent.surrogate_key AS parent_key FROM {incoming}
            JOIN {dimension.parent.name}_{parent_night} AS parent
                ON parent.is_current AND parent.member_name = sent.parent_name"""
    else:
        with_parent_key = f"SELECT *, NULL::BIGINT AS parent_key FROM {incoming}"
    used_keys = [f"SELECT surrogate_key FROM {previous}"]
    used_keys += [
        f"SELECT parent_key FROM {c.name}_0"
        for c in loaded_dims
        if c.parent is dimension
    ]
    if dimension in FACT_LOOKUPS and len(loaded_dims) == len(DIMENSIONS):
        used_keys.append(f"SELECT {dimension.key} FROM facts_0")
    load_date = f"(SELECT load_date FROM date_{night})"
    return f"""{name} AS MATERIALIZED (
        WITH paired AS ({with_parent_key}),
        ended AS (
            SELECT DISTINCT surrogate_key, {load_date} AS ends FROM {previous} AS held
            JOIN paired AS sent ON sent.business_key {eq_op} held.business_key
            WHERE is_current AND (sent.member_name {ne_op} held.member_name
                OR sent.parent_key <> held.parent_key)),
        kept AS (
            SELECT * EXCLUDE (ends) REPLACE (
                coalesce(ends, eff_end_date) AS eff_end_date,
                is_current AND ends IS NULL AS is_current)
            FROM {previous} LEFT JOIN ended USING (surrogate_key))
        SELECT * FROM kept
        UNION ALL
        SELECT (SELECT coalesce(max(surrogate_key), 0) FROM ({" UNION ALL ".join(used_keys)}))
                + row_number() OVER (
                    ORDER BY business_key NULLS FIRST, member_name NULLS FIRST, parent_key),
            business_key, member_name, parent_key, {load_date}, {OPEN_END}, true
        FROM paired AS sent
        ANTI JOIN (SELECT * FROM kept WHERE is_current) AS held
            ON held.business_key {eq_op} sent.business_key
            AND held.member_name {eq_op} sent.member_name
            AND held.parent_key IS NOT DISTINCT FROM sent.parent_key)"""
