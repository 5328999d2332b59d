"""Plain SQL (DuckDB dialect) for the warehouse tables, over the raw source tables.

Each constant states what the matching builder in ``souk.plans.warehouse``
returns on a first load, written independently as plain SQL so tests can
compare the two.  Surrogate keys of a first load are dense in natural-key
order.  Empty strings count as null, as ``read_sources`` reads them.
"""

# Latest version of each order with cleaned totals.
FACT_ORDER_CTE = """
fact_order AS (
  SELECT ord_id, order_date,
         CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS order_date_key,
         usr_id, pay_stat_id,
         CAST(round(CASE WHEN coalesce(total_amount, 0) < 0 THEN 0 ELSE coalesce(total_amount, 0) END, 2) AS DECIMAL(12,2)) AS total_amount,
         CAST(round(CASE WHEN coalesce(total_discount, 0) < 0 THEN 0 ELSE coalesce(total_discount, 0) END, 2) AS DECIMAL(12,2)) AS total_discount
  FROM (SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY ord_id ORDER BY updated_at DESC) = 1)
)"""

DIM_SHOP_CTE = """
dim_shop AS (
  SELECT CAST(row_number() OVER (ORDER BY shop_id) AS BIGINT) AS shop_key, shop_id,
         nullif(upper(trim(shop_name)), '') AS shop_name,
         CAST(round(coalesce(rating_avg, 0), 2) AS DECIMAL(5,2)) AS rating_avg, usr_id,
         date_trunc('second', created_at) AS created_at, date_trunc('second', updated_at) AS updated_at
  FROM shop
)"""

DIM_PRODUCT_CTE = """
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY prd_id) AS BIGINT) AS prd_key, prd_id,
         nullif(upper(trim(name)), '') AS prd_name,
         nullif(trim(description), '') AS description,
         CAST(round(CASE WHEN coalesce(price, 0) < 0 THEN 0 ELSE coalesce(price, 0) END, 2) AS DECIMAL(12,2)) AS price,
         CAST(CASE WHEN coalesce(stock, 0) < 0 THEN 0 ELSE coalesce(stock, 0) END AS BIGINT) AS stock,
         CAST(round(CASE WHEN coalesce(discount, 0) < 0 THEN 0 ELSE coalesce(discount, 0) END, 2) AS DECIMAL(12,2)) AS discount,
         cat_id, prd_type_id, shop_id,
         date_trunc('second', created_at) AS created_at, date_trunc('second', updated_at) AS updated_at
  FROM product
)"""

DIM_CAMPAIGN_CTE = """
dim_campaign AS (
  SELECT CAST(row_number() OVER (ORDER BY cmp_id) AS BIGINT) AS cmp_key, cmp_id,
         nullif(upper(trim(name)), '') AS cmp_name,
         CAST(round(CASE WHEN coalesce(discount, 0) < 0 THEN 0 ELSE coalesce(discount, 0) END, 2) AS DECIMAL(12,2)) AS discount,
         start_date, end_date, period_id,
         date_trunc('second', created_at) AS created_at, date_trunc('second', updated_at) AS updated_at
  FROM campaign
)"""

FACT_ORDER_LINE_CTE = """
clean_lines AS (
  SELECT * FROM (SELECT DISTINCT * FROM ord_dtl)
  QUALIFY count(*) OVER (PARTITION BY ord_id, seq) = 1
),
fact_order_line AS (
  SELECT l.ord_id, l.seq, o.order_date, o.order_date_key, o.usr_id, ds.shop_key, dp.prd_key, l.shp_stat_id,
         CAST(CASE WHEN coalesce(l.qty, 0) < 0 THEN 0 ELSE coalesce(l.qty, 0) END AS DECIMAL(18,4)) AS qty,
         CAST(round(CASE WHEN coalesce(l.unit_price, 0) < 0 THEN 0 ELSE coalesce(l.unit_price, 0) END, 2) AS DECIMAL(12,2)) AS unit_price,
         CAST(round(CASE WHEN coalesce(l.discount, 0) < 0 THEN 0 ELSE coalesce(l.discount, 0) END, 2) AS DECIMAL(12,2)) AS discount,
         CAST(round(
             CAST(CASE WHEN coalesce(l.qty, 0) < 0 THEN 0 ELSE coalesce(l.qty, 0) END AS DECIMAL(18,4))
           * CAST(CASE WHEN coalesce(l.unit_price, 0) < 0 THEN 0 ELSE coalesce(l.unit_price, 0) END AS DECIMAL(12,2))
           - CAST(CASE WHEN coalesce(l.discount, 0) < 0 THEN 0 ELSE coalesce(l.discount, 0) END AS DECIMAL(12,2)), 2) AS DECIMAL(12,2)) AS line_amount,
         CAST(l.rating AS DECIMAL(3,1)) AS rating,
         nullif(trim(l.comment_text), '') AS comment_text
  FROM clean_lines l
  JOIN fact_order o ON o.ord_id = l.ord_id
  JOIN product p ON p.prd_id = l.prd_id
  JOIN shop s ON s.shop_id = p.shop_id
  JOIN dim_product dp ON dp.prd_id = p.prd_id
  JOIN dim_shop ds ON ds.shop_id = p.shop_id
)"""

DIM_DATE_CTE = """
date_bounds AS (
  SELECT CASE WHEN o.n > 0 THEN least(coalesce(o.lo, c.lo), coalesce(c.lo, o.lo)) END AS first_day,
         CASE WHEN o.n > 0 THEN greatest(coalesce(o.hi, c.hi), coalesce(c.hi, o.hi)) END AS last_day
  FROM (SELECT count(*) AS n, min(CAST(order_date AS DATE)) AS lo, max(CAST(order_date AS DATE)) AS hi FROM order_header) o,
       (SELECT min(CAST(start_date AS DATE)) AS lo, max(CAST(end_date AS DATE)) AS hi FROM campaign) c
),
calendar_days AS (
  SELECT CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM date_bounds WHERE first_day <= last_day
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date_value,
         CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week_num,
         upper(strftime(d, '%A')) AS day_name, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
         CAST(month(d) AS INTEGER) AS month_num, upper(strftime(d, '%B')) AS month_name,
         CAST(quarter(d) AS INTEGER) AS quarter_num, CAST(year(d) AS INTEGER) AS year_num,
         CASE WHEN dayofweek(d) IN (0, 6) THEN 'Y' ELSE 'N' END AS is_weekend
  FROM calendar_days
)"""

WAREHOUSE_CTES = ",".join(
    [FACT_ORDER_CTE, DIM_SHOP_CTE, DIM_PRODUCT_CTE, DIM_CAMPAIGN_CTE, FACT_ORDER_LINE_CTE, DIM_DATE_CTE]
)


def over_warehouse(select: str) -> str:
    """A query over the first-load warehouse tables, as SQL text."""
    return f"WITH {WAREHOUSE_CTES}\n{select}"


FACT_ORDER_SQL = over_warehouse("SELECT * FROM fact_order")
FACT_ORDER_LINE_SQL = over_warehouse("SELECT * FROM fact_order_line")
DIM_SHOP_SQL = over_warehouse("SELECT * FROM dim_shop")
DIM_PRODUCT_SQL = over_warehouse("SELECT * FROM dim_product")
DIM_CAMPAIGN_SQL = over_warehouse("SELECT * FROM dim_campaign")
DIM_DATE_SQL = over_warehouse("SELECT * FROM dim_date")
CAMPAIGN_BRIDGE_SQL = "SELECT cmp_id, prd_id FROM cmp_prd"

LOOKUP_DIMENSIONS_SQL = """
SELECT 'category' AS lookup, cat_id AS id, CAST(NULL AS BIGINT) AS parent_id, nullif(name, '') AS name, created_at, updated_at, created_by, updated_by FROM category
UNION ALL SELECT 'prd_type', prd_type_id, cat_id, nullif(name, ''), created_at, updated_at, created_by, updated_by FROM prd_type
UNION ALL SELECT 'pay_stat', pay_stat_id, NULL, nullif(name, ''), created_at, updated_at, created_by, updated_by FROM pay_stat
UNION ALL SELECT 'shp_stat', shp_stat_id, NULL, nullif(name, ''), created_at, updated_at, created_by, updated_by FROM shp_stat
"""
