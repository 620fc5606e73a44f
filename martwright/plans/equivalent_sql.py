"""DuckDB SQL queries that reproduce the load jobs' results from the source tables."""

from martwright import defaults, model
from martwright.model import CITY, CUSTOMER, DIMENSIONS, PRODUCT, Dimension
from martwright.sql_fragments import (
    DAY_ATTRIBUTES,
    EXPORT_COLUMNS_SQL,
    FACT_COLUMNS_SQL,
    IN_CALENDAR,
    LOAD_DATE,
    MAX_NIGHTS,
    all_members_cte,
    backlog_night_ctes,
    csv_records_cte,
    dimension_load_ctes,
    fact_load_ctes,
    landed_night_ctes,
    members,
    pairings,
    union_versions_cte,
    build_query,
    stored,
    typed_lines_cte,
)

_NIGHTS = range(1, MAX_NIGHTS + 1)
_LINES = typed_lines_cte("lines", "landing_sales")
_LOADED_DIMENSIONS = (stored(), landed_night_ctes(), dimension_load_ctes(DIMENSIONS, 1))
_VALID_DROPS = f"""good_drops AS MATERIALIZED (
    SELECT drop_date, {EXPORT_COLUMNS_SQL} FROM records
    WHERE drop_date NOT IN (SELECT drop_date FROM records WHERE NOT is_sound))"""


def dimension_table_sql(dimension: Dimension, night: int) -> str:
    """Build a query for a dimension after the given night's load, with its table's column names."""
    attributes = ", ".join(
        f"{'member_name' if column == dimension.label else 'business_key'} AS {column}"
        for column in dimension.attributes
    )
    parent_key_sql = (
        f"parent_key AS {dimension.parent.key}," if dimension.parent else ""
    )
    return f"""SELECT surrogate_key AS {dimension.key}, {attributes}, {parent_key_sql}
        eff_start_date, eff_end_date, is_current FROM {dimension.name}_{night}"""


def _loaded_dimension_sql(dimension: Dimension, null_safe: bool = False) -> str:
    load_ctes = dimension_load_ctes([dimension], 1, null_safe)
    return build_query(
        stored(), landed_night_ctes(), load_ctes, dimension_table_sql(dimension, 1)
    )


def _hierarchy_sql(leaf: Dimension, night: int) -> tuple[str, str]:
    query = """SELECT child.dimension, child.surrogate_key, child.business_key, child.member_name,
            child.parent_key, parent.member_name AS parent_name,
            parent.eff_start_date AS parent_since,
            child.eff_start_date, child.eff_end_date, child.is_current
        FROM levels AS child LEFT JOIN levels AS parent
            ON parent.dimension = child.parent_level AND parent.surrogate_key = child.parent_key"""
    return union_versions_cte("levels", leaf.levels, night), query


def _facts_with_versions_sql(
    night: int, measures: str = "quantity, sales, discount, profit"
) -> str:
    return f"""SELECT row_id, order_id, order_date_key, ship_date_key,
            c.business_key AS customer_id, c.member_name AS customer_name,
            c.eff_start_date AS customer_since,
            p.business_key AS product_id, p.member_name AS product_name,
            p.eff_start_date AS product_since,
            t.business_key AS postal_code, t.member_name AS city_name,
            t.eff_start_date AS city_since, s.member_name AS ship_mode, {measures}
        FROM facts_{night}
        LEFT JOIN customer_{night} c ON c.surrogate_key = customer_key
        LEFT JOIN product_{night} p ON p.surrogate_key = product_key
        LEFT JOIN city_{night} t ON t.surrogate_key = city_key
        LEFT JOIN ship_mode_{night} s ON s.surrogate_key = ship_mode_key"""


def _nightly_load_ctes(night: int, *source: str) -> str:
    load_ctes = dimension_load_ctes(DIMENSIONS, night), fact_load_ctes(night, night)
    return ",\n".join([backlog_night_ctes(night, *source), *load_ctes])


def _changed_rows_sql(dimension: Dimension, night: int) -> str:
    """Build a query for the rows closed or added by the given night's load."""
    return f"""SELECT '{dimension.name}' AS dimension, later.business_key,
            earlier.surrogate_key IS NOT NULL AS is_closing
        FROM {dimension.name}_{night} AS later
        LEFT JOIN {dimension.name}_{night - 1} AS earlier
            ON earlier.surrogate_key = later.surrogate_key
        WHERE earlier.is_current IS DISTINCT FROM later.is_current"""


def _dimension_audit_sql(dimension: Dimension) -> str:
    is_ignored = "false"
    if dimension.parent:
        is_ignored = f"""NOT EXISTS (FROM {dimension.parent.name}_1 AS parent
            WHERE parent.is_current AND parent.member_name = sent.parent_name)"""
    staged_sql = f"(SELECT DISTINCT * FROM ({members(dimension)})) AS sent"
    return f"""SELECT '{dimension.name}' AS dimension,
        (SELECT count(*) FROM {staged_sql}) AS staged_members,
        (SELECT count(*) FROM {staged_sql} WHERE {is_ignored}) AS ignored_members,
        count(*) FILTER (is_closing) AS closed_rows, count(*) FILTER (NOT is_closing) AS added_rows,
        (SELECT count(*) FROM {dimension.name}_1) AS total_rows
        FROM ({_changed_rows_sql(dimension, 1)})"""


def _row_counts_sql(dimension: Dimension) -> str:
    return f"""SELECT '{dimension.name}' AS table_name, count(*) AS total_rows,
        count(*) FILTER (is_current) AS current_rows,
        count(*) - (SELECT count(*) FROM {dimension.name}_0) AS added_rows
        FROM {dimension.name}_1"""


EXTRACTED_DROPS = build_query(
    csv_records_cte(), _VALID_DROPS, "SELECT * FROM good_drops"
)

EXTENDED_CALENDAR = build_query(
    typed_lines_cte("lines", "nightly_batches"),
    """named AS (
        SELECT full_date, count(*) AS lines
        FROM (SELECT unnest(list_distinct([order_date, ship_date])) AS full_date FROM lines)
        GROUP BY full_date)""",
    f"""days AS (
        SELECT true AS covered, unnest(generate_series(DATE '{defaults.EXTENDED_START}',
            DATE '{defaults.EXTENDED_END}', INTERVAL 1 DAY))::DATE AS full_date)""",
    f"""SELECT {DAY_ATTRIBUTES}, coalesce(lines, 0) AS line_count, covered IS true AS is_covered
    FROM days FULL JOIN named USING (full_date)""",
)

STAGED_MEMBERS = build_query(
    all_members_cte(DIMENSIONS), "SELECT DISTINCT * FROM mentions"
)

STAGED_LINES = build_query(
    _LINES,
    """SELECT row_id, order_id, order_date, ship_date, customer_id, product_id, country, region,
        state, city, postal_code, ship_mode, quantity, sales, discount, discount_amount, revenue,
        profit
    FROM lines WHERE well_formed""",
)

KEYED_FACTS = build_query(
    stored(),
    _LINES,
    pairings("keyed", "lines"),
    f"SELECT {FACT_COLUMNS_SQL} FROM keyed",
)

KEYED_CUSTOMERS = f"""
    SELECT (SELECT coalesce(max(customer_key), 0) FROM dim_customer) + row_number() OVER (
            ORDER BY business_key NULLS FIRST, member_name NULLS FIRST, parent_name NULLS FIRST
        ) AS customer_key,
        business_key AS customer_id, member_name AS customer_name, parent_name AS segment
    FROM (SELECT DISTINCT * FROM ({members(CUSTOMER)}))"""

LOADED_COUNTRIES = _loaded_dimension_sql(model.COUNTRY)
LOADED_REGIONS = _loaded_dimension_sql(model.REGION)
LOADED_STATES = _loaded_dimension_sql(model.STATE)
LOADED_CITIES = _loaded_dimension_sql(CITY)
LOADED_CATEGORIES = _loaded_dimension_sql(model.CATEGORY)
LOADED_SUBCATEGORIES = _loaded_dimension_sql(model.SUBCATEGORY)
LOADED_PRODUCTS = _loaded_dimension_sql(PRODUCT)
LOADED_PRODUCTS_NULL_SAFE = _loaded_dimension_sql(PRODUCT, null_safe=True)
LOADED_SEGMENTS = _loaded_dimension_sql(model.SEGMENT)
LOADED_CUSTOMERS = _loaded_dimension_sql(CUSTOMER)
LOADED_SHIP_MODES = _loaded_dimension_sql(model.SHIP_MODE)

LOADED_GEOGRAPHY = build_query(
    stored(),
    landed_night_ctes(),
    dimension_load_ctes(CITY.levels, 1),
    *_hierarchy_sql(CITY, 1),
)

LOADED_PRODUCT_HIERARCHY = build_query(
    stored(),
    landed_night_ctes(),
    dimension_load_ctes(PRODUCT.levels, 1),
    *_hierarchy_sql(PRODUCT, 1),
)

MERGED_FACTS = build_query(
    stored(), landed_night_ctes(), fact_load_ctes(1, 0), "SELECT * FROM facts_1"
)

GUARDED_FACTS = build_query(
    stored(),
    _LINES,
    pairings("keyed", "lines"),
    f"""accepted AS (
        SELECT * FROM (SELECT DISTINCT {FACT_COLUMNS_SQL} FROM keyed WHERE row_id IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY row_id) = 1)""",
    "SELECT * FROM facts_0 ANTI JOIN accepted USING (row_id) UNION ALL SELECT * FROM accepted",
)

FACTS_AFTER_ONE_NIGHT = build_query(
    *_LOADED_DIMENSIONS,
    fact_load_ctes(1, 1),
    _facts_with_versions_sql(
        1, "quantity, sales, discount, discount_amount, revenue, profit"
    ),
)

ROW_COUNTS_AFTER_ONE_NIGHT = build_query(
    *_LOADED_DIMENSIONS,
    fact_load_ctes(1, 1),
    f"""{" UNION ALL ".join(map(_row_counts_sql, DIMENSIONS))}
    UNION ALL SELECT 'fact', count(*), NULL, count(*) - (SELECT count(*) FROM facts_0)
    FROM facts_1""",
)

FACTS_AFTER_FIRST_LOAD = build_query(
    stored(empty=True),
    landed_night_ctes(),
    dimension_load_ctes(DIMENSIONS, 1),
    fact_load_ctes(1, 1),
    """SELECT row_id, order_id, order_date_key, ship_date_key,
        customer_1.business_key AS customer_id, customer_1.member_name AS customer_name,
        segment_1.member_name AS segment_name,
        product_1.business_key AS product_id, product_1.member_name AS product_name,
        subcategory_1.member_name AS subcategory_name, category_1.member_name AS category_name,
        city_1.business_key AS postal_code, city_1.member_name AS city_name,
        state_1.member_name AS state_name, region_1.member_name AS region_name,
        country_1.member_name AS country_name, ship_mode_1.member_name AS ship_mode,
        quantity, sales, discount, discount_amount, revenue, profit
    FROM facts_1
    JOIN customer_1 ON customer_1.surrogate_key = customer_key
    JOIN segment_1 ON segment_1.surrogate_key = customer_1.parent_key
    JOIN product_1 ON product_1.surrogate_key = product_key
    JOIN subcategory_1 ON subcategory_1.surrogate_key = product_1.parent_key
    JOIN category_1 ON category_1.surrogate_key = subcategory_1.parent_key
    JOIN city_1 ON city_1.surrogate_key = city_key
    JOIN state_1 ON state_1.surrogate_key = city_1.parent_key
    JOIN region_1 ON region_1.surrogate_key = state_1.parent_key
    JOIN country_1 ON country_1.surrogate_key = region_1.parent_key
    JOIN ship_mode_1 ON ship_mode_1.surrogate_key = ship_mode_key""",
)

FACTS_AFTER_ALL_DROPS = build_query(
    stored(empty=True),
    csv_records_cte(),
    _VALID_DROPS,
    *(_nightly_load_ctes(night, "good_drops", "drop_date") for night in _NIGHTS),
    _facts_with_versions_sql(MAX_NIGHTS),
)

FACTS_AFTER_BACKLOG = build_query(
    stored(), *map(_nightly_load_ctes, _NIGHTS), _facts_with_versions_sql(MAX_NIGHTS)
)

CUSTOMERS_AFTER_BACKLOG = build_query(
    stored(),
    *map(backlog_night_ctes, _NIGHTS),
    *(dimension_load_ctes(CUSTOMER.levels, night) for night in _NIGHTS),
    f"""SELECT c.surrogate_key AS customer_key, c.business_key AS customer_id,
        c.member_name AS customer_name, s.member_name AS segment_name,
        c.eff_start_date, c.eff_end_date, c.is_current
    FROM customer_{MAX_NIGHTS} c LEFT JOIN segment_{MAX_NIGHTS} s ON s.surrogate_key = c.parent_key""",
)

GEOGRAPHY_AFTER_BACKLOG = build_query(
    stored(),
    *map(backlog_night_ctes, _NIGHTS),
    *(dimension_load_ctes(CITY.levels, night) for night in _NIGHTS),
    *_hierarchy_sql(CITY, MAX_NIGHTS),
)

DIMENSION_AUDIT = build_query(
    *_LOADED_DIMENSIONS, " UNION ALL ".join(map(_dimension_audit_sql, DIMENSIONS))
)

FACT_AUDIT = build_query(
    stored(),
    _LINES,
    pairings("keyed", "lines"),
    f"""classes AS (
        SELECT CASE
            WHEN NOT well_formed THEN 'malformed'
            WHEN (order_date {IN_CALENDAR} AND ship_date {IN_CALENDAR}) IS NOT true THEN 'undated'
            WHEN line_no NOT IN (SELECT line_no FROM keyed) THEN 'unmatched'
            ELSE 'paired' END AS class
        FROM lines)""",
    """fates AS (
        SELECT CASE
            WHEN NOT EXISTS (SELECT 1 FROM facts_0 WHERE facts_0.row_id = keyed.row_id)
                THEN 'inserted'
            WHEN count(*) OVER (PARTITION BY row_id) = 1 THEN 'updating'
            ELSE 'blocked' END AS fate
        FROM keyed)""",
    """SELECT count(*) AS landed_lines,
        count(*) FILTER (class = 'malformed') AS malformed_lines,
        count(*) FILTER (class = 'undated') AS undated_lines,
        count(*) FILTER (class = 'unmatched') AS unmatched_lines,
        count(*) FILTER (class = 'paired') AS paired_lines,
        (SELECT count(*) FROM fates) AS pairings,
        (SELECT count(*) FROM fates WHERE fate = 'inserted') AS inserted,
        (SELECT count(*) FROM fates WHERE fate = 'updating') AS updating,
        (SELECT count(*) FROM fates WHERE fate = 'blocked') AS blocked,
        (SELECT count(*) FROM facts_0) + (SELECT count(*) FROM fates WHERE fate = 'inserted')
            AS facts_after
    FROM classes""",
)

_SECOND_NIGHT_CHANGES = " UNION ALL ".join(
    _changed_rows_sql(dimension, 2) for dimension in DIMENSIONS
)

RERUN_CHURN = build_query(
    *_LOADED_DIMENSIONS,
    landed_night_ctes(2, f"{LOAD_DATE} + 1"),
    dimension_load_ctes(DIMENSIONS, 2),
    f"""SELECT dimension, business_key, count(*) FILTER (is_closing) AS closed_rows,
        count(*) FILTER (NOT is_closing) AS added_rows
    FROM ({_SECOND_NIGHT_CHANGES}) GROUP BY ALL""",
)

QUARANTINED_LINES = build_query(
    stored(),
    _LINES,
    f"""judged AS (
        SELECT CASE
            WHEN NOT well_formed THEN 'malformed'
            WHEN (order_date {IN_CALENDAR}) IS NOT true THEN 'order_date'
            WHEN (ship_date {IN_CALENDAR}) IS NOT true THEN 'ship_date'
            WHEN NOT EXISTS (FROM customer_0 WHERE is_current AND business_key = customer_id)
                THEN 'customer'
            WHEN NOT EXISTS (FROM product_0 WHERE is_current AND business_key = product_id)
                THEN 'product'
            WHEN NOT EXISTS (
                FROM city_0 WHERE is_current AND business_key = postal_code AND member_name = city)
                THEN 'city'
            WHEN NOT EXISTS (FROM ship_mode_0 WHERE is_current AND business_key = ship_mode)
                THEN 'ship_mode'
            END AS reason, landed
        FROM lines)""",
    "SELECT reason, landed.* FROM judged WHERE reason IS NOT NULL",
)

RETRIED_LINES = build_query(
    *_LOADED_DIMENSIONS,
    _LINES,
    pairings("first_try", "lines"),
    pairings("second_try", "lines", 1),
    "tally AS (SELECT line_no, count(*) AS found FROM second_try GROUP BY line_no)",
    f"""SELECT row_id, customer_id, product_id, postal_code, city, ship_mode,
        coalesce(found, 0) AS matches, found IS NOT NULL AS recovered
    FROM lines LEFT JOIN tally USING (line_no)
    WHERE well_formed AND order_date {IN_CALENDAR} AND ship_date {IN_CALENDAR}
        AND line_no NOT IN (SELECT line_no FROM first_try)""",
)
