"""Equivalent DuckDB queries over the source tables for inference jobs with exact results."""

PRODUCT_FAMILIES = """
    WITH RECURSIVE listings AS MATERIALIZED (
        SELECT DISTINCT trim(product_id, ' ') AS id, trim(product_name, ' ') AS name
        FROM (
            SELECT product_id, product_name FROM dim_product
            UNION ALL SELECT product_id, product_name FROM landing_sales)
        WHERE trim(product_id, ' ') <> ''),
    links AS MATERIALIZED (
        SELECT DISTINCT a.id, b.id AS neighbour
        FROM listings a JOIN listings b USING (name) WHERE name <> ''),
    reach(product_id, relative) AS (
        SELECT DISTINCT id, id FROM listings
        UNION SELECT product_id, neighbour FROM reach JOIN links ON links.id = reach.relative)
    SELECT product_id, min(relative) AS family_id, count(*) AS family_size
    FROM reach GROUP BY product_id"""

PROFIT_WEIGHTS = """
    WITH training AS MATERIALIZED (
        SELECT subcategory_name, sales AS x, discount_amount AS d, profit AS y
        FROM fact_sales
        LEFT JOIN dim_product USING (product_key)
        LEFT JOIN dim_subcategory USING (subcategory_key)
        WHERE isfinite(sales) AND isfinite(discount_amount) AND isfinite(profit)),
    equations AS (
        SELECT subcategory_name, sum(x * x) + 1 AS xx, sum(x * d) AS xd, sum(d * d) + 1 AS dd,
            sum(x * y) AS xy, sum(d * y) AS dy
        FROM training GROUP BY subcategory_name),
    weights AS MATERIALIZED (
        SELECT subcategory_name, (dy - xd * xy / xx) / (dd - xd * xd / xx) AS discount_weight,
            (xy - xd * discount_weight) / xx AS sales_weight
        FROM equations)
    SELECT w.subcategory_name, count(*) AS training_rows, sales_weight, discount_weight,
        sqrt(avg(pow(y - sales_weight * x - discount_weight * d, 2))) AS rmse
    FROM training t JOIN weights w ON w.subcategory_name IS NOT DISTINCT FROM t.subcategory_name
    GROUP BY ALL"""
