"""Plain SQL (DuckDB dialect) for the reports in ``souk.plans.reports``."""

from souk.plans.warehouse_sql import over_warehouse

_ENRICHED_JOINS = """
  JOIN fact_order o ON o.ord_id = f.ord_id
  LEFT JOIN dim_product p ON p.prd_key = f.prd_key
  LEFT JOIN dim_shop s ON s.shop_key = f.shop_key
  LEFT JOIN category c ON c.cat_id = p.cat_id
  LEFT JOIN prd_type t ON t.prd_type_id = p.prd_type_id
  LEFT JOIN pay_stat ps ON ps.pay_stat_id = o.pay_stat_id
  LEFT JOIN shp_stat ss ON ss.shp_stat_id = f.shp_stat_id
"""

# Every order line with calendar, product, shop, lookup and order attributes.
ORDER_LINE_FLAT_SQL = over_warehouse(
    """
SELECT f.order_date_key, d.date_value, d.month_num, d.month_name, d.quarter_num, d.year_num, d.is_weekend,
       p.cat_id, nullif(c.name, '') AS cat_name, f.comment_text, p.description, f.line_amount,
       f.discount AS line_discount, f.qty * f.unit_price AS list_price, f.ord_id, f.order_date, o.pay_stat_id,
       nullif(ps.name, '') AS pay_stat_name, p.discount AS prd_discount, p.prd_id, f.prd_key, p.prd_name,
       p.prd_type_id, nullif(t.name, '') AS prd_type_name, f.qty, f.rating, s.rating_avg, f.seq, s.shop_id,
       f.shop_key, s.shop_name, f.shp_stat_id, nullif(ss.name, '') AS shp_stat_name, o.total_amount,
       o.total_discount, f.unit_price, f.usr_id
FROM fact_order_line f"""
    + _ENRICHED_JOINS
    + "  LEFT JOIN dim_date d ON d.date_key = f.order_date_key"
)

# Campaigns with each of their products.
CAMPAIGN_PRODUCTS_SQL = over_warehouse(
    """
SELECT b.cmp_id, c.cmp_name, c.discount AS cmp_discount, c.start_date, c.end_date, c.period_id,
       p.prd_key, p.prd_id, p.prd_name, p.cat_id, p.prd_type_id
FROM cmp_prd b JOIN dim_campaign c ON c.cmp_id = b.cmp_id JOIN dim_product p ON p.prd_id = b.prd_id"""
)

# Newest 50,000 lines since 2026-07-01 minus 90 days.
RECENT_ORDER_LINES_SQL = over_warehouse(
    """
SELECT f.ord_id, f.seq, f.order_date, CAST(f.order_date AS DATE) AS order_day, f.usr_id, f.shp_stat_id,
       nullif(ss.name, '') AS shp_stat_name, f.qty, f.unit_price, f.qty * f.unit_price AS gross_line_amount,
       f.discount AS line_discount, f.qty * f.unit_price - f.discount AS net_line_amount, f.line_amount,
       f.rating, f.comment_text, f.shop_key, s.shop_id, s.shop_name, s.rating_avg, f.prd_key, p.prd_id,
       p.prd_name, p.description, p.cat_id, nullif(c.name, '') AS cat_name, p.prd_type_id,
       nullif(t.name, '') AS prd_type_name, p.price AS list_price, p.discount AS prd_discount, o.pay_stat_id,
       nullif(ps.name, '') AS pay_stat_name, o.total_amount, o.total_discount
FROM fact_order_line f"""
    + _ENRICHED_JOINS
    + """
WHERE f.order_date >= TIMESTAMP '2026-07-01' - INTERVAL 90 DAY
ORDER BY f.order_date DESC, f.ord_id DESC, f.seq ASC
LIMIT 50000"""
)

# Daily header sales since 2026-07-01 minus 180 days.
SALES_DAILY_SQL = over_warehouse(
    """
SELECT CAST(order_date AS DATE) AS order_day, sum(total_amount) AS gross_amount,
       sum(total_discount) AS total_discount, sum(total_amount - total_discount) AS net_amount,
       count(*) AS order_count
FROM fact_order WHERE order_date >= TIMESTAMP '2026-07-01' - INTERVAL 180 DAY
GROUP BY 1 ORDER BY 1"""
)

# Receipt rows from the operational tables as stored.
RECEIPT_LINES_SQL = """
SELECT h.ord_id AS receipt_no, h.order_date, nullif(u.name, '') AS customer, nullif(s.shop_name, '') AS shop,
       nullif(p.name, '') AS product, d.qty, d.unit_price, d.qty * d.unit_price AS total
FROM order_header h JOIN app_user u ON u.usr_id = h.usr_id JOIN ord_dtl d ON d.ord_id = h.ord_id
JOIN product p ON p.prd_id = d.prd_id JOIN shop s ON s.shop_id = p.shop_id
ORDER BY receipt_no"""

# Campaigns with the name of their promotion period.
CAMPAIGN_PERIODS_SQL = """
SELECT c.cmp_id, nullif(c.name, '') AS campaign_name, c.discount, c.start_date, c.end_date, p.name AS period_name
FROM campaign c JOIN (VALUES (1, 'Summer Harvest Season'), (2, 'Rainy Season Promotion')) p(period_id, name)
  ON p.period_id = c.period_id
ORDER BY c.cmp_id"""
