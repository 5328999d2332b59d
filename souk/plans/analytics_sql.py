"""Plain SQL (DuckDB dialect) for the exact analyses in ``souk.plans.analytics``."""

from souk.plans.warehouse_sql import over_warehouse

SALES_BY_SHOP_MONTH_SQL = over_warehouse(
    """
SELECT s.shop_id, CAST(date_trunc('month', f.order_date) AS DATE) AS month_start,
       count(DISTINCT f.ord_id) AS orders, count(*) AS lines, sum(f.qty) AS units, sum(f.line_amount) AS net_amount
FROM fact_order_line f JOIN dim_shop s ON s.shop_key = f.shop_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2"""
)

SALES_BY_CATEGORY_MONTH_SQL = over_warehouse(
    """
SELECT p.cat_id, CAST(date_trunc('month', f.order_date) AS DATE) AS month_start, any_value(nullif(c.name, '')) AS cat_name,
       count(DISTINCT f.ord_id) AS orders, sum(f.qty) AS units, sum(f.line_amount) AS net_amount
FROM fact_order_line f JOIN dim_product p ON p.prd_key = f.prd_key LEFT JOIN category c ON c.cat_id = p.cat_id
WHERE f.order_date IS NOT NULL GROUP BY 1, 2"""
)

TOP_PRODUCTS_BY_CATEGORY_SQL = over_warehouse(
    """
SELECT cat_id, rank, prd_id, prd_name, net_amount, units FROM (
  SELECT p.cat_id, p.prd_id, p.prd_name, sum(f.line_amount) AS net_amount, sum(f.qty) AS units,
         CAST(row_number() OVER (PARTITION BY p.cat_id ORDER BY sum(f.line_amount) DESC, p.prd_id) AS INTEGER) AS rank
  FROM fact_order_line f JOIN dim_product p ON p.prd_key = f.prd_key
  GROUP BY p.cat_id, p.prd_id, p.prd_name
) WHERE rank <= 10"""
)

CUSTOMER_ORDER_SUMMARY_SQL = over_warehouse(
    """
SELECT usr_id, count(*) AS order_count, count(*) FILTER (WHERE pay_stat_id = 3) AS cancelled_count,
       min(order_date) AS first_order, max(order_date) AS last_order,
       sum(total_amount - total_discount) AS net_spend,
       CAST(DATE '2026-07-01' - CAST(max(order_date) AS DATE) AS INTEGER) AS days_since_last
FROM fact_order GROUP BY usr_id"""
)

CUSTOMER_COHORT_RETENTION_SQL = over_warehouse(
    """
, active AS (SELECT DISTINCT usr_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM fact_order WHERE order_date IS NOT NULL),
cohort AS (SELECT usr_id, min(m) AS cohort_month FROM active GROUP BY usr_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS month_offset,
       any_value(s.cohort_size) AS cohort_size, count(*) AS active_customers,
       count(*) / any_value(s.cohort_size) AS retention
FROM active a JOIN cohort c USING (usr_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2"""
)

PRODUCT_PAIRS_SQL = over_warehouse(
    """
, baskets AS (SELECT DISTINCT f.ord_id, p.prd_id FROM fact_order_line f JOIN dim_product p ON p.prd_key = f.prd_key),
items AS (SELECT prd_id, count(*) AS n FROM baskets GROUP BY 1)
SELECT a.prd_id AS prd_a, b.prd_id AS prd_b, count(*) AS pair_orders, any_value(ia.n) AS orders_a,
       any_value(ib.n) AS orders_b, (SELECT count(DISTINCT ord_id) FROM baskets) AS total_orders
FROM baskets a JOIN baskets b ON a.ord_id = b.ord_id AND a.prd_id < b.prd_id
JOIN items ia ON ia.prd_id = a.prd_id JOIN items ib ON ib.prd_id = b.prd_id
GROUP BY 1, 2 HAVING count(*) >= 5"""
)

SHOP_RATING_FROM_LINES_SQL = over_warehouse(
    """
SELECT s.shop_id, count(f.rating) AS rating_count, avg(CAST(f.rating AS DOUBLE)) AS computed_rating,
       s.rating_avg AS stored_rating, avg(CAST(f.rating AS DOUBLE)) - CAST(s.rating_avg AS DOUBLE) AS gap
FROM dim_shop s LEFT JOIN fact_order_line f ON f.shop_key = s.shop_key
GROUP BY s.shop_id, s.rating_avg"""
)

STOCK_COVER_SQL = over_warehouse(
    """
SELECT p.prd_id, p.stock, coalesce(u.units, 0) AS units_30d,
       CASE WHEN coalesce(u.units, 0) <> 0 THEN CAST(p.stock AS DOUBLE) / (CAST(u.units AS DOUBLE) / 30) END AS days_of_cover
FROM dim_product p LEFT JOIN (
  SELECT prd_key, sum(qty) AS units FROM fact_order_line
  WHERE order_date >= TIMESTAMP '2026-07-01' - INTERVAL 30 DAY AND order_date < TIMESTAMP '2026-07-01'
  GROUP BY 1) u ON u.prd_key = p.prd_key"""
)

CAMPAIGN_WINDOW_SALES_SQL = over_warehouse(
    """
, pairs AS (SELECT DISTINCT b.cmp_id, b.prd_id, c.start_date, c.end_date, p.prd_key
            FROM cmp_prd b JOIN dim_campaign c ON c.cmp_id = b.cmp_id JOIN dim_product p ON p.prd_id = b.prd_id)
SELECT x.cmp_id, x.prd_id, count(f.ord_id) AS line_count, coalesce(sum(f.qty), 0) AS units,
       coalesce(sum(f.line_amount), 0) AS net_amount
FROM pairs x LEFT JOIN fact_order_line f
  ON f.prd_key = x.prd_key AND f.order_date BETWEEN x.start_date AND x.end_date
GROUP BY 1, 2"""
)

SHIPPING_BACKLOG_SQL = over_warehouse(
    """
SELECT s.shop_id, count(*) AS backlog_lines, count(DISTINCT f.ord_id) AS backlog_orders,
       min(f.order_date) AS oldest_order_date
FROM fact_order_line f JOIN fact_order o ON o.ord_id = f.ord_id JOIN dim_shop s ON s.shop_key = f.shop_key
WHERE o.pay_stat_id = 2 AND f.shp_stat_id IN (1, 2) AND f.order_date < TIMESTAMP '2026-07-01' - INTERVAL 3 DAY
GROUP BY 1"""
)

LATE_ENTRY_AUDIT_SQL = """
WITH latest AS (
  SELECT ord_id, order_date FROM order_header
  QUALIFY row_number() OVER (PARTITION BY ord_id ORDER BY updated_at DESC) = 1
), all_rows AS (
  SELECT 'order_header' AS table_name, order_date, created_at FROM order_header
  UNION ALL
  SELECT 'ord_dtl', l.order_date, d.created_at FROM ord_dtl d JOIN latest l ON l.ord_id = d.ord_id
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, table_name, count(*) AS rows,
       count(*) FILTER (WHERE created_at > order_date + INTERVAL 24 HOUR) AS late_rows,
       CAST(max(floor((epoch_us(created_at) - epoch_us(order_date)) / 86400000000.0)) AS INTEGER) AS max_delay_days
FROM all_rows WHERE order_date IS NOT NULL GROUP BY 1, 2"""

HEADER_LINE_RECONCILIATION_SQL = over_warehouse(
    """
, sums AS (SELECT ord_id, count(*) AS n, sum(qty * unit_price) AS gross, sum(discount) AS disc, sum(line_amount) AS net
           FROM fact_order_line GROUP BY 1)
SELECT o.ord_id, coalesce(s.n, 0) AS line_count, round(coalesce(s.gross, 0), 2) AS lines_gross,
       coalesce(s.disc, 0) AS lines_discount, coalesce(s.net, 0) AS lines_net, o.total_amount, o.total_discount,
       o.total_amount - round(coalesce(s.gross, 0), 2) AS amount_gap
FROM fact_order o LEFT JOIN sums s ON s.ord_id = o.ord_id"""
)

PAYMENT_STATUS_DAILY_SQL = over_warehouse(
    """
, g AS (SELECT CAST(order_date AS DATE) AS order_day, pay_stat_id, count(*) AS order_count, sum(total_amount) AS gross_amount
        FROM fact_order WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT g.order_day, g.pay_stat_id, nullif(p.name, '') AS pay_stat_name, g.order_count, g.gross_amount,
       g.order_count / sum(g.order_count) OVER (PARTITION BY g.order_day) AS share
FROM g LEFT JOIN pay_stat p ON p.pay_stat_id = g.pay_stat_id"""
)

CAMPAIGN_UPLIFT_SQL = over_warehouse(
    """
, pairs AS (SELECT DISTINCT b.cmp_id, b.prd_id, c.start_date, c.end_date, p.prd_key
            FROM cmp_prd b JOIN dim_campaign c ON c.cmp_id = b.cmp_id JOIN dim_product p ON p.prd_id = b.prd_id),
during AS (SELECT x.cmp_id, x.prd_id, sum(f.qty) AS u, sum(f.line_amount) AS n FROM pairs x JOIN fact_order_line f
           ON f.prd_key = x.prd_key AND f.order_date BETWEEN x.start_date AND x.end_date GROUP BY 1, 2),
prior AS (SELECT x.cmp_id, x.prd_id, sum(f.qty) AS u, sum(f.line_amount) AS n FROM pairs x JOIN fact_order_line f
          ON f.prd_key = x.prd_key AND x.start_date <= x.end_date
          AND f.order_date BETWEEN x.start_date - (x.end_date - x.start_date) AND x.start_date - INTERVAL 1 MICROSECOND
          GROUP BY 1, 2)
SELECT x.cmp_id, x.prd_id, coalesce(d.u, 0) AS units_during, coalesce(d.n, 0) AS net_during,
       coalesce(p.u, 0) AS units_before, coalesce(p.n, 0) AS net_before,
       CASE WHEN coalesce(p.u, 0) <> 0 THEN CAST(coalesce(d.u, 0) AS DOUBLE) / CAST(p.u AS DOUBLE) - 1 END AS unit_uplift
FROM (SELECT DISTINCT cmp_id, prd_id FROM pairs) x
LEFT JOIN during d ON d.cmp_id = x.cmp_id AND d.prd_id = x.prd_id
LEFT JOIN prior p ON p.cmp_id = x.cmp_id AND p.prd_id = x.prd_id"""
)

REPEAT_PURCHASE_INTERVAL_SQL = over_warehouse(
    """
, days AS (SELECT DISTINCT f.usr_id, p.prd_id, CAST(f.order_date AS DATE) AS day
           FROM fact_order_line f JOIN dim_product p ON p.prd_key = f.prd_key WHERE f.order_date IS NOT NULL),
gaps AS (SELECT usr_id, prd_id, day, day - lag(day) OVER (PARTITION BY usr_id, prd_id ORDER BY day) AS gap FROM days)
SELECT usr_id, prd_id, count(*) AS purchase_days, CAST(median(gap) AS DOUBLE) AS median_gap_days,
       avg(gap) AS mean_gap_days, max(day) AS last_purchase,
       max(day) + CAST(floor(median(gap)) AS INTEGER) AS next_expected
FROM gaps GROUP BY usr_id, prd_id HAVING count(*) >= 2"""
)
