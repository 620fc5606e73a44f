"""DuckDB SQL equivalents of the reports, run against the source tables."""

from martwright import defaults
from martwright.functions.dates import valid_on
from martwright.model import DIMENSIONS
from martwright.sql_fragments import (
    CALENDAR,
    FIRST_DAY,
    union_versions_cte,
    build_query,
    stored,
)

_VALID_ON_SNAPSHOT_DAY = valid_on(defaults.SNAPSHOT_DAY)

# Facts denormalized with their order date, ship date and attributes from every dimension level.
FLAT_FACTS = (
    stored(),
    CALENDAR,
    """flat AS (
        SELECT f.*, ordered.day AS order_day, shipped.day AS ship_day,
            customer_0.business_key AS customer_id, customer_0.member_name AS customer_name,
            segment_0.member_name AS segment_name,
            product_0.business_key AS product_id, product_0.member_name AS product_name,
            subcategory_0.member_name AS subcategory_name, category_0.member_name AS category_name,
            city_0.business_key AS postal_code, city_0.member_name AS city_name,
            state_0.member_name AS state_name, region_0.member_name AS region_name,
            country_0.member_name AS country_name, ship_mode_0.member_name AS ship_mode
        FROM fact_sales AS f
        LEFT JOIN calendar AS ordered ON ordered.date_key = order_date_key
        LEFT JOIN calendar AS shipped ON shipped.date_key = ship_date_key
        LEFT JOIN customer_0 ON customer_0.surrogate_key = customer_key
        LEFT JOIN segment_0 ON segment_0.surrogate_key = customer_0.parent_key
        LEFT JOIN product_0 ON product_0.surrogate_key = product_key
        LEFT JOIN subcategory_0 ON subcategory_0.surrogate_key = product_0.parent_key
        LEFT JOIN category_0 ON category_0.surrogate_key = subcategory_0.parent_key
        LEFT JOIN city_0 ON city_0.surrogate_key = city_key
        LEFT JOIN state_0 ON state_0.surrogate_key = city_0.parent_key
        LEFT JOIN region_0 ON region_0.surrogate_key = state_0.parent_key
        LEFT JOIN country_0 ON country_0.surrogate_key = region_0.parent_key
        LEFT JOIN ship_mode_0 ON ship_mode_0.surrogate_key = ship_mode_key)""",
)

FLAT_SALES = build_query(
    *FLAT_FACTS,
    """SELECT row_id, order_id, strftime(order_day, '%m/%d/%Y') AS order_date,
        strftime(ship_day, '%m/%d/%Y') AS ship_date, ship_mode, customer_id, customer_name,
        segment_name AS segment, country_name AS country, city_name AS city, state_name AS state,
        postal_code, region_name AS region, product_id, category_name AS category,
        subcategory_name AS sub_category, product_name, sales, quantity, discount, profit
    FROM flat""",
)

CURRENT_GEOGRAPHY = """
    SELECT city_key, postal_code, city_name, state_name, region_name, member_name AS country_name,
        (s.is_current AND r.is_current AND n.is_current) IS true AS path_is_current
    FROM dim_city AS c
    LEFT JOIN dim_state AS s USING (state_key)
    LEFT JOIN dim_region AS r USING (region_key)
    LEFT JOIN dim_lookup AS n ON n.dimension = 'country' AND n.member_key = r.country_key
    WHERE c.is_current"""

MONTHLY_CATEGORY_SALES = build_query(
    *FLAT_FACTS,
    """months AS MATERIALIZED (
        SELECT category_name, year(order_day)::INT AS year, month(order_day)::INT AS month,
            count(*) AS line_count, sum(quantity)::BIGINT AS quantity, sum(revenue) AS revenue,
            sum(discount_amount) AS discount_amount, sum(profit) AS profit
        FROM flat WHERE order_day IS NOT NULL GROUP BY ALL)""",
    """SELECT *,
        (SELECT sum(o.revenue) FROM months o WHERE o.year = m.year AND o.month <= m.month
            AND o.category_name IS NOT DISTINCT FROM m.category_name) AS revenue_ytd,
        (SELECT sum(o.revenue) FROM months o WHERE o.year = m.year - 1 AND o.month = m.month
            AND o.category_name IS NOT DISTINCT FROM m.category_name) AS revenue_year_before
    FROM months m""",
)

_GEOGRAPHY_COLUMNS = ("country_name", "region_name", "state_name", "city_name")


def _geography_level_sql(level: int) -> str:
    select_exprs = [
        *_GEOGRAPHY_COLUMNS[:level],
        *(f"NULL::VARCHAR AS {column}" for column in _GEOGRAPHY_COLUMNS[level:]),
    ]
    return f"""SELECT {level} AS level, {", ".join(select_exprs)}, count(*) AS line_count,
        count(DISTINCT order_id) AS order_count, sum(revenue) AS revenue, sum(profit) AS profit
        FROM flat GROUP BY ({", ".join(_GEOGRAPHY_COLUMNS[:level])}) HAVING count(*) > 0"""


SALES_BY_GEOGRAPHY = build_query(
    *FLAT_FACTS, " UNION ALL ".join(map(_geography_level_sql, range(5)))
)

SEGMENT_REVENUE = build_query(
    *FLAT_FACTS,
    """today AS (
        SELECT c.business_key AS customer_id, s.member_name AS segment_now
        FROM customer_0 c LEFT JOIN segment_0 s ON s.surrogate_key = c.parent_key
        WHERE c.is_current
        QUALIFY row_number() OVER (
            PARTITION BY c.business_key ORDER BY c.surrogate_key DESC) = 1)""",
    """SELECT year(order_day)::INT AS year, segment_name AS segment_then, segment_now,
        count(*) AS line_count, count(DISTINCT customer_id) AS customers, sum(revenue) AS revenue
    FROM flat LEFT JOIN today USING (customer_id) WHERE order_day IS NOT NULL GROUP BY ALL""",
)

TOP_PRODUCTS = build_query(
    *FLAT_FACTS,
    """sold AS (
        SELECT year(order_day)::INT AS year, subcategory_name, product_id,
            coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(revenue), 0) AS revenue
        FROM flat WHERE order_day IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)""",
    """SELECT year, subcategory_name,
        (row_number() OVER (
            PARTITION BY year, subcategory_name ORDER BY units DESC, product_id))::INT AS position,
        product_id, units, revenue
    FROM sold QUALIFY position <= 10""",
)

LEAD_TIMES = build_query(
    *FLAT_FACTS,
    """SELECT ship_mode, year(order_day)::INT AS year, quarter(order_day)::INT AS quarter,
        count(*) AS line_count, avg(days) AS mean_days,
        list_sort(list(days))[(count(*) + 1) // 2] AS median_days,
        list_sort(list(days))[(95 * count(*) + 99) // 100] AS p95_days,
        count(*) FILTER (days < 0) AS shipped_early,
        count(*) FILTER (isodow(ship_day) > 5) AS shipped_on_weekend
    FROM (SELECT *, (ship_day - order_day)::INT AS days FROM flat)
    WHERE days IS NOT NULL GROUP BY 1, 2, 3""",
)

WEEKLY_SALES = build_query(
    CALENDAR,
    """SELECT date_trunc('week', day)::DATE AS week_start, isodow(day) > 5 AS is_weekend,
        weekofyear(day)::INT AS week, count(DISTINCT day)::INT AS days,
        count(order_date_key) AS line_count, count(DISTINCT order_id) AS order_count,
        coalesce(sum(revenue), 0) AS revenue, coalesce(sum(discount_amount), 0) AS discount_amount
    FROM calendar LEFT JOIN fact_sales ON date_key = order_date_key GROUP BY 1, 2, 3""",
)

CUSTOMER_LIFETIMES = """
    SELECT customer_id,
        first(customer_name ORDER BY is_current DESC, customer_key DESC) AS customer_name,
        count(DISTINCT customer_key) AS versions, count(order_date_key) AS line_count,
        count(DISTINCT order_id) AS order_count, min(order_date_key) AS first_order_key,
        max(order_date_key) AS last_order_key, sum(revenue) AS revenue, sum(profit) AS profit
    FROM dim_customer LEFT JOIN fact_sales USING (customer_key)
    WHERE customer_id IS NOT NULL GROUP BY customer_id"""

VERSION_CHANGES = build_query(
    stored(),
    union_versions_cte("versions", DIMENSIONS),
    """steps AS (
        SELECT v.dimension, v.surrogate_key AS new_key,
            lag(v.surrogate_key) OVER history AS old_key,
            v.business_key, v.eff_start_date AS changed_on,
            lag(v.member_name) OVER history AS old_name, v.member_name AS new_name,
            lag(p.member_name) OVER history AS old_parent, p.member_name AS new_parent,
            lag(v.parent_key) OVER history <> v.parent_key AS rekeyed
        FROM versions v
        LEFT JOIN versions p ON p.dimension = v.parent_level AND p.surrogate_key = v.parent_key
        WHERE v.dimension IN ('city', 'product', 'customer') AND v.business_key IS NOT NULL
        WINDOW history AS (
            PARTITION BY v.dimension, v.business_key
            ORDER BY v.eff_start_date, v.surrogate_key))""",
    """SELECT * EXCLUDE (rekeyed), CASE
            WHEN old_name IS DISTINCT FROM new_name AND old_parent IS DISTINCT FROM new_parent
                THEN 'both'
            WHEN old_name IS DISTINCT FROM new_name THEN 'renamed'
            WHEN old_parent IS DISTINCT FROM new_parent THEN 'moved'
            WHEN rekeyed THEN 'cascade'
            ELSE 'repeat'
        END AS kind
    FROM steps WHERE old_key IS NOT NULL""",
)

PRODUCT_SNAPSHOT = build_query(
    f"""products AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS valid_rows
        FROM dim_product WHERE product_id IS NOT NULL AND {_VALID_ON_SNAPSHOT_DAY}
        QUALIFY product_key = max(product_key) OVER (PARTITION BY product_id))""",
    f"valid AS (SELECT * FROM dim_subcategory WHERE {_VALID_ON_SNAPSHOT_DAY})",
    """SELECT product_id, product_key, product_name, own.subcategory_name,
        member_name AS category_name, valid_rows
    FROM products
    LEFT JOIN dim_subcategory AS own USING (subcategory_key)
    LEFT JOIN valid ON valid.subcategory_key = own.subcategory_key
        OR valid.subcategory_name = own.subcategory_name
    LEFT JOIN dim_lookup ON dimension = 'category' AND member_key = valid.category_key
    QUALIFY row_number() OVER (PARTITION BY product_id
        ORDER BY valid.subcategory_key = own.subcategory_key DESC,
            valid.subcategory_key DESC) = 1""",
)

CUSTOMERS_AT_MONTH_ENDS = build_query(
    CALENDAR,
    f"""month_ends AS (
        SELECT day AS month_end FROM calendar WHERE day = last_day(day)
        UNION ALL SELECT {FIRST_DAY} - 1)""",
    """counted AS MATERIALIZED (
        SELECT month_end, customer_id, member_name AS segment_name
        FROM dim_customer AS c
        JOIN month_ends ON c.eff_start_date <= month_end AND month_end < c.eff_end_date
        LEFT JOIN dim_lookup ON dimension = 'segment' AND member_key = segment_key
        WHERE customer_id IS NOT NULL
        QUALIFY customer_key = max(customer_key) OVER (PARTITION BY month_end, customer_id))""",
    f"""SELECT later.month_end, later.segment_name, count(*) AS customers,
        count(*) FILTER (earlier.customer_id IS NULL) AS arrivals
    FROM counted AS later LEFT JOIN counted AS earlier
        ON earlier.customer_id = later.customer_id
        AND last_day(earlier.month_end + 1) = later.month_end
        AND earlier.segment_name IS NOT DISTINCT FROM later.segment_name
    WHERE later.month_end >= {FIRST_DAY} GROUP BY 1, 2""",
)
