"""DuckDB SQL queries that reproduce the maintenance jobs' results from the source tables."""

from martwright import defaults
from martwright.functions.dates import date_literal
from martwright.model import DIMENSIONS, FACT_LOOKUPS, OPEN_END
from martwright.sql_fragments import CALENDAR, union_versions_cte, build_query, stored

_CUTOFF = date_literal(defaults.ROLLBACK_CUTOFF)


def _successors_cte(name: str) -> str:
    return f"""{name}_moves AS (
        SELECT closed.surrogate_key AS {name}_key, max(open.surrogate_key) AS new_{name}
        FROM {name}_0 AS closed JOIN {name}_0 AS open USING (business_key)
        WHERE open.is_current AND NOT closed.is_current GROUP BY 1 HAVING count(*) = 1)"""


def _key_then(name: str) -> str:
    return f"""(SELECT max(valid.surrogate_key)
        FROM {name}_0 AS held JOIN {name}_0 AS valid USING (business_key)
        WHERE held.surrogate_key = {name}_key
            AND valid.eff_start_date <= day AND day < valid.eff_end_date) AS {name}_key_then"""


REPAIRED_CUSTOMERS = build_query(
    """chained AS (
        SELECT *, lead(eff_start_date) OVER (
            PARTITION BY customer_id ORDER BY eff_start_date, customer_key) AS next_start
        FROM dim_customer WHERE customer_id IS NOT NULL)""",
    f"""SELECT customer_key, customer_id, customer_name, segment_key, eff_start_date,
        coalesce(next_start, {OPEN_END}) AS eff_end_date, next_start IS NULL AS is_current,
        chained.eff_end_date <> coalesce(next_start, {OPEN_END})
            OR chained.is_current <> (next_start IS NULL) AS repaired
    FROM chained
    UNION ALL BY NAME SELECT *, false AS repaired FROM dim_customer WHERE customer_id IS NULL""",
)

SURVIVING_PRODUCT_KEYS = build_query(
    """grouped AS (
        SELECT *, dense_rank() OVER (ORDER BY product_id, product_name, subcategory_key,
            CASE WHEN product_id IS NULL THEN product_key END) AS alike
        FROM dim_product)""",
    """marked AS (
        SELECT *, coalesce(eff_start_date > max(eff_end_date) OVER (
            PARTITION BY alike ORDER BY eff_start_date, product_key
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens_run
        FROM grouped)""",
    """numbered AS (
        SELECT *, count(*) FILTER (opens_run) OVER (
            PARTITION BY alike ORDER BY eff_start_date, product_key) AS run_no
        FROM marked)""",
    """SELECT product_key, min(product_key) OVER run AS surviving_key,
        min(eff_start_date) OVER run AS run_start, max(eff_end_date) OVER run AS run_end,
        bool_or(is_current) OVER run AS run_is_current,
        (SELECT count(*) FROM fact_sales f WHERE f.product_key = numbered.product_key) AS fact_rows
    FROM numbered WINDOW run AS (PARTITION BY alike, run_no)""",
)

_FACT_REFERENCES = " UNION ALL ".join(
    f"SELECT '{dimension.name}' AS dimension, {dimension.key} AS surrogate_key FROM fact_sales"
    for dimension in FACT_LOOKUPS
)

ROLLED_BACK_ROWS = build_query(
    stored(),
    union_versions_cte("versions", DIMENSIONS),
    f"""SELECT dimension, surrogate_key, business_key,
        CASE WHEN eff_start_date > {_CUTOFF} THEN 'removed' ELSE 'reopened' END AS action,
        (SELECT count(*) FROM ({_FACT_REFERENCES}) AS link
            WHERE link.dimension = versions.dimension
                AND link.surrogate_key = versions.surrogate_key) AS fact_rows
    FROM versions
    WHERE eff_start_date > {_CUTOFF} OR (NOT is_current AND eff_end_date > {_CUTOFF})""",
)

REPOINTED_FACTS = build_query(
    stored(),
    *map(_successors_cte, ("customer", "product", "city")),
    """SELECT row_id, order_id, order_date_key, ship_date_key,
        coalesce(new_customer, customer_key) AS customer_key,
        coalesce(new_product, product_key) AS product_key,
        coalesce(new_city, city_key) AS city_key,
        ship_mode_key, quantity, sales, discount, discount_amount, revenue, profit,
        list_count([new_customer, new_product, new_city])::INT AS keys_changed
    FROM fact_sales
    LEFT JOIN customer_moves USING (customer_key)
    LEFT JOIN product_moves USING (product_key)
    LEFT JOIN city_moves USING (city_key)""",
)

KEYS_AT_ORDER_DATE = build_query(
    stored(),
    CALENDAR,
    f"""SELECT row_id, order_date_key,
        customer_key, {_key_then("customer")}, product_key, {_key_then("product")}
    FROM fact_sales LEFT JOIN calendar ON date_key = order_date_key""",
)
