"""Plain SQL (DuckDB dialect) for ``souk.plans.shops`` and the status of order lines."""

from souk.plans.warehouse_sql import over_warehouse

# Net totals of paid orders split over shops by line value; amounts in cents.
SHOP_SETTLEMENT_SQL = over_warehouse(
    """
, paid AS (SELECT ord_id, order_date, CAST((total_amount - total_discount) * 100 AS HUGEINT) AS net FROM fact_order WHERE pay_stat_id = 2),
weights AS (SELECT f.ord_id, s.shop_id, CAST(sum(f.line_amount) * 100 AS HUGEINT) AS weight
            FROM fact_order_line f JOIN dim_shop s ON s.shop_key = f.shop_key GROUP BY 1, 2 HAVING sum(f.line_amount) > 0),
cut AS (SELECT p.ord_id, p.order_date, w.shop_id, p.net,
               sign(p.net) * ((abs(p.net) * w.weight) // CAST(sum(w.weight) OVER (PARTITION BY p.ord_id) AS HUGEINT)) AS share,
               row_number() OVER (PARTITION BY p.ord_id ORDER BY w.shop_id) AS place
        FROM paid p JOIN weights w ON w.ord_id = p.ord_id),
parts AS (SELECT order_date, shop_id, share + CASE WHEN place <= abs(net - sum(share) OVER (PARTITION BY ord_id)) THEN sign(net) ELSE 0 END AS cents FROM cut
          UNION ALL SELECT order_date, NULL, net FROM paid WHERE ord_id NOT IN (SELECT ord_id FROM weights))
SELECT shop_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(*) AS orders,
       CAST(sum(cents) AS DECIMAL(25,0)) * 0.01 AS amount_due
FROM parts GROUP BY 1, 2"""
)

# Hours from order to the first delivery at or after it, for each shop's paid lines.
SHOP_FULFILMENT_TIME_SQL = over_warehouse(
    """
, times AS (
  SELECT s.shop_id, f.ord_id, f.seq, min(epoch_us(c.changed_at) - epoch_us(f.order_date)) AS t
  FROM fact_order_line f JOIN fact_order o ON o.ord_id = f.ord_id AND o.pay_stat_id = 2 JOIN dim_shop s ON s.shop_key = f.shop_key
  LEFT JOIN shp_stat_change c ON c.ord_id = f.ord_id AND c.seq = f.seq AND c.shp_stat_id = 3 AND c.changed_at >= f.order_date
  GROUP BY 1, 2, 3)
SELECT shop_id, count(*) AS paid_lines, count(t) AS delivered_lines, avg(t) / 3.6e9 AS mean_hours,
       median(t) / 3.6e9 AS median_hours, quantile_disc(t, 0.9) / 3.6e9 AS p90_hours
FROM times GROUP BY 1"""
)

# Distinct lines that the line fact leaves out.
REFRESH_LINE_REJECTS_SQL = """
WITH lines AS (SELECT *, count(*) AS copies FROM (SELECT * REPLACE (nullif(comment_text, '') AS comment_text) FROM ord_dtl) GROUP BY ALL),
judged AS (
  SELECT l.*, CASE WHEN count(*) OVER (PARTITION BY ord_id, seq) > 1 THEN 'clash'
                   WHEN ord_id NOT IN (SELECT ord_id FROM order_header) THEN 'order'
                   WHEN prd_id NOT IN (SELECT prd_id FROM product) THEN 'product'
                   WHEN prd_id NOT IN (SELECT prd_id FROM product JOIN shop USING (shop_id)) THEN 'shop' END AS reason
  FROM lines l)
SELECT ord_id, seq, prd_id, copies, reason,
       round(greatest(coalesce(qty, 0), 0) * greatest(coalesce(unit_price, 0), 0) - greatest(coalesce(discount, 0), 0), 2) AS line_amount
FROM judged WHERE reason IS NOT NULL"""

# The latest known status of each order line.
LINE_STATUS_SQL = """
WITH counting AS (
  SELECT DISTINCT ord_id, seq, shp_stat_id, changed_at FROM shp_stat_change c
  WHERE changed_at IS NOT NULL AND shp_stat_id IN (SELECT shp_stat_id FROM shp_stat)
    AND EXISTS (SELECT 1 FROM ord_dtl d WHERE d.ord_id = c.ord_id AND d.seq = c.seq))
SELECT ord_id, seq, shp_stat_id, changed_at AS status_since, count(*) OVER (PARTITION BY ord_id, seq) AS changes
FROM counting QUALIFY row_number() OVER (PARTITION BY ord_id, seq ORDER BY changed_at DESC, shp_stat_id DESC) = 1"""

# Open lines served from stock, oldest order first.
STOCK_RESERVATION_SQL = over_warehouse(
    """
, open_lines AS (
  SELECT f.ord_id, f.seq, s.shop_id, p.prd_id, f.qty, p.stock,
         coalesce(sum(f.qty) OVER (PARTITION BY f.prd_key ORDER BY f.order_date NULLS LAST, f.ord_id, f.seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM fact_order_line f JOIN fact_order o ON o.ord_id = f.ord_id AND o.pay_stat_id IN (1, 2)
  JOIN dim_product p ON p.prd_key = f.prd_key JOIN dim_shop s ON s.shop_key = f.shop_key
  WHERE f.shp_stat_id = 1),
served AS (SELECT *, greatest(0, least(qty, stock - before)) AS reserved FROM open_lines)
SELECT ord_id, seq, shop_id, prd_id, qty, reserved, bool_and(reserved = qty) OVER (PARTITION BY ord_id) AS order_ready FROM served"""
)

# Each month's sales as known at every later closing up to July 2026.
SALES_RESTATEMENT_SQL = """
WITH closings AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS TIMESTAMP) AS closing),
known AS (SELECT ord_id, closing FROM (SELECT ord_id, min(created_at) AS entered FROM order_header GROUP BY 1) JOIN closings ON entered < closing),
counted AS (
  SELECT k.closing, o.* FROM known k JOIN order_header o USING (ord_id)
  QUALIFY row_number() OVER (PARTITION BY k.ord_id, k.closing
    ORDER BY o.updated_at < k.closing DESC, CASE WHEN o.updated_at < k.closing THEN -epoch_us(o.updated_at) ELSE epoch_us(o.updated_at) END) = 1),
months AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, CAST(closing AS DATE) AS closing, count(*) AS order_count,
         sum(greatest(coalesce(total_amount, 0), 0) - greatest(coalesce(total_discount, 0), 0)) AS net_amount
  FROM counted WHERE date_trunc('month', order_date) < closing GROUP BY 1, 2)
SELECT *, net_amount - lag(net_amount) OVER (PARTITION BY month_start ORDER BY closing) AS change FROM months"""

# The best running campaign of each product, moment by moment.
CAMPAIGN_PRICE_CALENDAR_SQL = over_warehouse(
    """
, runs AS (SELECT DISTINCT b.prd_id, c.cmp_id, c.discount, c.start_date AS s, c.end_date + INTERVAL 1 MICROSECOND AS e
           FROM cmp_prd b JOIN dim_campaign c ON c.cmp_id = b.cmp_id WHERE c.start_date <= c.end_date),
segments AS (SELECT prd_id, since, lead(since) OVER (PARTITION BY prd_id ORDER BY since) AS next FROM (SELECT prd_id, s AS since FROM runs UNION SELECT prd_id, e FROM runs)),
best AS (SELECT g.*, r.cmp_id, r.discount FROM segments g JOIN runs r ON r.prd_id = g.prd_id AND r.s <= g.since AND g.next <= r.e
         QUALIFY row_number() OVER (PARTITION BY g.prd_id, g.since ORDER BY r.discount DESC, r.cmp_id) = 1),
marked AS (SELECT *, CASE WHEN lag(next) OVER w = since AND lag(cmp_id) OVER w = cmp_id THEN 0 ELSE 1 END AS fresh FROM best WINDOW w AS (PARTITION BY prd_id ORDER BY since)),
grouped AS (SELECT *, sum(fresh) OVER (PARTITION BY prd_id ORDER BY since) AS stretch FROM marked)
SELECT g.prd_id, min(since) AS valid_from, max(next) - INTERVAL 1 MICROSECOND AS valid_to, any_value(cmp_id) AS cmp_id, any_value(g.discount) AS discount,
       greatest(0, round(CAST(any_value(p.price) * (100 - any_value(g.discount)) AS DECIMAL(30,4)) * 0.01, 2)) AS campaign_price
FROM grouped g JOIN dim_product p ON p.prd_id = g.prd_id GROUP BY g.prd_id, stretch"""
)
