"""DuckDB SQL equivalents of the exact data quality checks, run against the source tables."""

from martwright.functions.parsing import DATE_COLUMNS, PARSE_EXPRESSIONS
from martwright.model import (
    DIMENSIONS,
    EXPORT_COLUMNS,
    FACT_COLUMNS,
    FACT_LOOKUPS,
    OPEN_END,
    VERSIONED_DIMENSIONS,
)
from martwright.sql_fragments import (
    CALENDAR,
    DAY_ATTRIBUTES,
    IN_CALENDAR,
    IS_VALID_RECORD,
    all_members_cte,
    pairings,
    union_versions_cte,
    build_query,
    stored,
    typed_lines_cte,
    typed_value_expr,
)

_VERSIONS = (stored(), union_versions_cte("versions", DIMENSIONS))
_KEYED = (
    stored(),
    typed_lines_cte("lines", "landing_sales"),
    pairings("keyed", "lines"),
)
_PARENT_LEVELS = "parent_levels(dimension, parent_level) AS (VALUES {})".format(
    ", ".join(
        f"('{child.name}', '{child.parent.name}')" for child in VERSIONED_DIMENSIONS
    )
)


def _value_counts_sql(column: str) -> str:
    outside_calendar = f"value NOT {IN_CALENDAR}" if column in DATE_COLUMNS else "false"
    return f"""SELECT batch_date, '{column}' AS column_name,
            count(*) FILTER ({column} IS NULL) AS null_values,
            count({column}) - count(value) AS malformed_values, count(value) AS good_values,
            count(*) FILTER ({outside_calendar}) AS outside_calendar,
            min(trim({column}, ' ')) FILTER (value IS NULL) AS example
        FROM (SELECT *, {typed_value_expr(column)} AS value FROM nightly_batches) GROUP BY batch_date"""


def _column_profile_sql(column: str) -> str:
    trimmed_expr = f"trim({column}, ' ')"
    return f"""SELECT '{column}' AS column_name, count(*) FILTER ({column} IS NULL) AS null_values,
        count(*) FILTER ({trimmed_expr} = '') AS blank_values,
        count(*) FILTER ({trimmed_expr} <> {column}) AS padded_values,
        count(DISTINCT {trimmed_expr}) AS distinct_values, max(length({trimmed_expr}))::INT AS max_length
        FROM landing_sales"""


def _primary_key_check_sql(table: str, key: str) -> str:
    def count_duplicate_keys_sql(relation: str) -> str:
        return f"""(SELECT count(*) FROM (
            SELECT 1 FROM {relation} GROUP BY {key} HAVING count({key}) > 1))"""

    return f"""SELECT '{table}' AS table_name, count(*) AS total_rows,
        count(*) - count({key}) AS null_keys, {count_duplicate_keys_sql(table)} AS repeated_keys,
        count({key}) - count(DISTINCT {key}) AS surplus_rows,
        {count_duplicate_keys_sql(f"(SELECT DISTINCT * FROM {table})")} AS conflicting_keys,
        count(*) = count(DISTINCT {key}) AS passes FROM {table}"""


def _orphaned_keys_sql(table: str, column: str, valid_keys_sql: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        {column} AS missing_key, count(*) AS row_count
        FROM {table} WHERE {column} NOT IN ({valid_keys_sql}) GROUP BY {column}"""


CSV_FILE_VALIDATION = f"""
    SELECT drop_date, file_name, count(*) FILTER (record_no <> 1) AS data_records,
        count(*) FILTER (is_malformed) AS malformed_records,
        min(record_no) FILTER (is_malformed) AS first_malformed,
        NOT bool_or(bool_or(is_malformed)) OVER (PARTITION BY drop_date) AS drop_loads
    FROM (SELECT *, record_no <> 1 AND NOT {IS_VALID_RECORD} AS is_malformed FROM csv_records)
    GROUP BY drop_date, file_name"""

BATCH_VALUE_VALIDATION = f"""
    SELECT *, max(malformed_values) OVER (PARTITION BY batch_date) = 0 AS batch_passes
    FROM ({" UNION ALL ".join(map(_value_counts_sql, PARSE_EXPRESSIONS))})"""

COLUMN_PROFILE = " UNION ALL ".join(map(_column_profile_sql, EXPORT_COLUMNS))

MISSING_CALENDAR_DAYS = build_query(
    typed_lines_cte("lines", "nightly_batches"),
    """named AS (
        SELECT line_no, order_date AS full_date FROM lines
        UNION SELECT line_no, ship_date FROM lines)""",
    f"""SELECT {DAY_ATTRIBUTES}, count(*) AS line_count
    FROM named WHERE full_date NOT {IN_CALENDAR} GROUP BY full_date""",
)

CONFLICTING_MEMBERS = build_query(
    all_members_cte(VERSIONED_DIMENSIONS),
    """SELECT dimension, business_key, count(DISTINCT (member_name, parent_name)) AS variants,
        count(DISTINCT member_name) AS names, count(DISTINCT parent_name) AS parents,
        count(*) AS line_count
    FROM mentions WHERE business_key IS NOT NULL AND parent_name IS NOT NULL
    GROUP BY dimension, business_key HAVING variants > 1""",
)

UNRESOLVED_MEMBERS = build_query(
    *_VERSIONS,
    _PARENT_LEVELS,
    all_members_cte(VERSIONED_DIMENSIONS),
    """sent AS (
        SELECT dimension, parent_level, business_key, member_name, parent_name,
            count(*) AS line_count
        FROM mentions JOIN parent_levels USING (dimension) GROUP BY ALL)""",
    """SELECT dimension, business_key, member_name, parent_name,
        CASE
            WHEN parent_name IS NULL THEN 'null_parent'
            WHEN EXISTS (FROM versions p
                WHERE p.dimension = sent.parent_level AND p.member_name = sent.parent_name)
                THEN 'closed_parent'
            ELSE 'unknown_parent'
        END AS reason, line_count
    FROM sent WHERE NOT EXISTS (FROM versions p
        WHERE p.is_current AND p.dimension = sent.parent_level
            AND p.member_name = sent.parent_name)""",
)

SPELLING_VARIANTS = build_query(
    all_members_cte(DIMENSIONS),
    r"""spellings AS (
        SELECT dimension, member_name, count(*) AS lines,
            CASE WHEN dimension IN ('city', 'product', 'customer') THEN business_key END AS owner,
            trim(regexp_replace(
                lower(nfc_normalize(member_name)), '[ \t\n\r\x{a0}]+', ' ', 'g'
            ), ' ') AS folded_name
        FROM mentions WHERE business_key IS NOT NULL AND member_name IS NOT NULL GROUP BY ALL)""",
    """SELECT dimension, owner AS business_key, folded_name, count(*) AS spellings,
        sum(lines)::BIGINT AS line_count,
        first(member_name ORDER BY lines DESC, member_name) AS preferred_name
    FROM spellings GROUP BY dimension, owner, folded_name HAVING count(*) > 1""",
)

PREVIEWED_CLOSINGS = build_query(
    *_VERSIONS,
    all_members_cte(VERSIONED_DIMENSIONS),
    """SELECT held.dimension, held.surrogate_key, held.business_key,
        coalesce(bool_or(sent.member_name <> held.member_name), false) AS name_differs,
        bool_or(parent.surrogate_key <> held.parent_key) AS parent_differs
    FROM versions AS held
    JOIN (SELECT DISTINCT * FROM mentions) AS sent
        ON sent.dimension = held.dimension AND sent.business_key = held.business_key
    JOIN versions AS parent
        ON parent.dimension = held.parent_level AND parent.member_name = sent.parent_name
    WHERE held.is_current AND parent.is_current
    GROUP BY ALL HAVING name_differs OR parent_differs""",
)

MERGE_CONFLICTS = build_query(
    *_KEYED,
    """conflicts AS (
        SELECT row_id, count(*) AS pairings, count(DISTINCT line_no) AS paired_lines,
            (SELECT count(*) FROM facts_0 WHERE facts_0.row_id = keyed.row_id) AS stored_rows
        FROM keyed WHERE row_id IS NOT NULL GROUP BY row_id HAVING count(*) > 1)""",
    """SELECT *,
        CASE WHEN paired_lines = 1 THEN 'ambiguous_lookup'
            WHEN paired_lines = pairings THEN 'repeated_line' ELSE 'both' END AS cause,
        CASE WHEN stored_rows > 0 THEN 'blocks_update' ELSE 'inserts_duplicates' END AS effect
    FROM conflicts""",
)

_DIFFERENCES = ", ".join(
    f"CASE WHEN held.{column} IS DISTINCT FROM sole.{column} THEN '{column}' END"
    for column in FACT_COLUMNS
    if column not in ("discount_amount", "revenue")
)

FACT_CHANGES = build_query(
    *_KEYED,
    "sole AS (SELECT * FROM keyed QUALIFY count(*) OVER (PARTITION BY row_id) = 1)",
    f"""SELECT row_id, 'update' AS change_type, concat_ws(',', {_DIFFERENCES}) AS changed_columns,
        held.revenue AS old_revenue, sole.revenue AS new_revenue
    FROM facts_0 AS held JOIN sole USING (row_id) WHERE changed_columns <> ''
    UNION ALL
    SELECT row_id, 'insert', NULL, NULL, revenue FROM keyed ANTI JOIN facts_0 USING (row_id)""",
)

_COMPARED_COLUMNS = "(order_date_key, ship_date_key, quantity, sales, discount, profit)"

RECONCILIATION = build_query(
    typed_lines_cte("lines", "landing_sales"),
    f"""landed AS (
        SELECT row_id, count(*) AS n, sum(sales) AS total, first({_COMPARED_COLUMNS}) AS content
        FROM lines WHERE well_formed AND row_id IS NOT NULL GROUP BY row_id)""",
    f"""held AS (
        SELECT row_id, count(*) AS n, sum(sales) AS total, first({_COMPARED_COLUMNS}) AS content
        FROM fact_sales WHERE row_id IS NOT NULL GROUP BY row_id)""",
    """SELECT CASE
            WHEN held.n IS NULL THEN 'landing_only'
            WHEN landed.n IS NULL THEN 'fact_only'
            WHEN landed.n > 1 OR held.n > 1 THEN 'repeated'
            WHEN landed.content IS DISTINCT FROM held.content THEN 'different'
            ELSE 'equal'
        END AS status, count(*) AS row_ids,
        coalesce(sum(landed.n), 0)::BIGINT AS landing_rows,
        coalesce(sum(held.n), 0)::BIGINT AS fact_rows,
        coalesce(sum(landed.total), 0) AS landing_total, coalesce(sum(held.total), 0) AS fact_total
    FROM landed FULL JOIN held USING (row_id) GROUP BY status""",
)

PRIMARY_KEY_VALIDATION = " UNION ALL ".join(
    [
        _primary_key_check_sql("dim_lookup", "member_key"),
        *(
            _primary_key_check_sql(dimension.table, dimension.key)
            for dimension in VERSIONED_DIMENSIONS
        ),
        _primary_key_check_sql("fact_sales", "row_id"),
    ]
)

ORPHANED_KEYS = build_query(
    stored(),
    CALENDAR,
    " UNION ALL ".join(
        [
            *(
                _orphaned_keys_sql(
                    table, target.key, f"SELECT surrogate_key FROM {target.name}_0"
                )
                for table, target in [
                    *((child.table, child.parent) for child in VERSIONED_DIMENSIONS),
                    *(("fact_sales", dimension) for dimension in FACT_LOOKUPS),
                ]
            ),
            _orphaned_keys_sql(
                "fact_sales", "order_date_key", "SELECT date_key FROM calendar"
            ),
            _orphaned_keys_sql(
                "fact_sales", "ship_date_key", "SELECT date_key FROM calendar"
            ),
        ]
    ),
)

CURRENT_VERSION_VIOLATIONS = build_query(
    *_VERSIONS,
    """SELECT dimension, business_key,
        CASE WHEN business_key IS NULL THEN 'null_key'
            WHEN bool_or(is_current) THEN 'many_current' ELSE 'no_current' END AS problem,
        count(*) AS total_rows, count(*) FILTER (is_current) AS current_rows,
        max(surrogate_key) AS latest_key
    FROM versions GROUP BY dimension, business_key
    HAVING business_key IS NULL OR current_rows <> 1""",
)

INTERVAL_VIOLATIONS = build_query(
    stored(),
    union_versions_cte("versions", VERSIONED_DIMENSIONS),
    """covered AS (
        SELECT *, max(eff_end_date) OVER (
            PARTITION BY dimension, business_key ORDER BY eff_start_date, surrogate_key
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
        FROM versions WHERE business_key IS NOT NULL)""",
    f"""SELECT dimension, surrogate_key, 'reversed' AS problem, business_key,
        (eff_start_date - eff_end_date)::INT AS days
    FROM versions WHERE eff_end_date < eff_start_date
    UNION ALL
    SELECT dimension, surrogate_key, 'flag', business_key, NULL
    FROM versions WHERE is_current <> (eff_end_date = {OPEN_END})
    UNION ALL
    SELECT dimension, surrogate_key,
        CASE WHEN eff_start_date < covered_to THEN 'overlap' ELSE 'gap' END, business_key,
        abs(eff_start_date - covered_to)::INT
    FROM covered WHERE eff_start_date <> covered_to""",
)

STALE_PARENTS = build_query(
    *_VERSIONS,
    """SELECT child.dimension, child.surrogate_key, child.business_key, child.parent_key,
        parent.member_name AS parent_name, parent.eff_end_date AS parent_closed_on,
        count(heir.surrogate_key) AS candidates,
        CASE WHEN count(heir.surrogate_key) = 1 THEN max(heir.surrogate_key) END AS successor_key
    FROM versions AS child
    JOIN versions AS parent
        ON parent.dimension = child.parent_level AND parent.surrogate_key = child.parent_key
    LEFT JOIN versions AS heir ON heir.is_current
        AND heir.dimension = parent.dimension AND heir.member_name = parent.member_name
    WHERE child.is_current AND NOT parent.is_current GROUP BY ALL""",
)
