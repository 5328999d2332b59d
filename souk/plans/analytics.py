"""Analyses over the warehouse: monthly sales, rankings, customers, baskets, stock.

Lines are aggregated before they meet a dimension wherever the dimension only
relabels the group, so joins see one row per group rather than one per line,
and hot groups (one product holds about a tenth of all lines, one customer
about a twentieth of all orders) collapse in map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.cleaning import month_start
from souk.plans.reports import between
from souk.plans.warehouse import Warehouse
from souk.session import new_job_dir


def top_k_per_group(
    df: DataFrame, group: str, order: list, k: int, rank_name: str = "rank", spread: int = 64, tie: str | None = None
) -> DataFrame:
    """Exact top-k rows per group without sorting a whole group in one task.

    Rows are first ranked within (group, hash bucket of the tie column) and
    only each bucket's best k survive; the final ranking then sees at most
    k x spread rows per group.
    """
    tie_col = tie or group
    bucket = F.pmod(F.xxhash64(tie_col), F.lit(spread))
    w1 = Window.partitionBy(group, "__bucket").orderBy(*order)
    pre = df.withColumn("__bucket", bucket).withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k)
    w2 = Window.partitionBy(group).orderBy(*order)
    return pre.withColumn(rank_name, F.row_number().over(w2).cast("int")).where(F.col(rank_name) <= k).drop(
        "__bucket", "__r"
    )


def sales_by_shop_month(w: Warehouse) -> DataFrame:
    """Per shop and month: orders, lines, units and net line amount."""
    lines = w.fact_order_line.where(F.col("order_date").isNotNull())
    per_order = lines.groupBy("shop_key", month_start("order_date").alias("month_start"), "ord_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("units"), F.sum("line_amount").alias("net")
    )
    per_shop = per_order.groupBy("shop_key", "month_start").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("net").alias("net_amount"),
    )
    shops = w.dim_shop.select("shop_key", "shop_id")
    return per_shop.join(shops, "shop_key").select(
        "shop_id",
        "month_start",
        F.col("orders").cast("bigint"),
        F.col("lines").cast("bigint"),
        F.col("units").cast("decimal(28,4)"),
        F.col("net_amount").cast("decimal(22,2)"),
    )


def sales_by_category_month(w: Warehouse) -> DataFrame:
    """Per product category (the product's own) and month: orders, units, net amount."""
    lines = w.fact_order_line.where(F.col("order_date").isNotNull())
    cats = w.dim_product.select("prd_key", "cat_id")
    per_order = (
        lines.join(cats, "prd_key")
        .groupBy("cat_id", month_start("order_date").alias("month_start"), "ord_id")
        .agg(F.sum("qty").alias("units"), F.sum("line_amount").alias("net"))
    )
    per_cat = per_order.groupBy("cat_id", "month_start").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("net").alias("net_amount")
    )
    names = F.broadcast(w.category.select("cat_id", F.col("name").alias("cat_name")))
    return per_cat.join(names, "cat_id", "left").select(
        "cat_id",
        "month_start",
        "cat_name",
        F.col("orders").cast("bigint"),
        F.col("units").cast("decimal(28,4)"),
        F.col("net_amount").cast("decimal(22,2)"),
    )


def top_products_by_category(w: Warehouse, k: int = 10) -> DataFrame:
    """The k best-selling products of each category by net line amount, all time."""
    per_product = w.fact_order_line.groupBy("prd_key").agg(
        F.sum("line_amount").alias("net_amount"), F.sum("qty").alias("units")
    )
    prods = w.dim_product.select("prd_key", "prd_id", "prd_name", "cat_id")
    ranked = top_k_per_group(
        per_product.join(prods, "prd_key"),
        "cat_id",
        [F.col("net_amount").desc(), F.col("prd_id").asc()],
        k,
        tie="prd_id",
    )
    return ranked.select(
        "cat_id",
        "rank",
        "prd_id",
        "prd_name",
        F.col("net_amount").cast("decimal(22,2)"),
        F.col("units").cast("decimal(28,4)"),
    )


def customer_order_summary(fact_orders: DataFrame, as_of: str) -> DataFrame:
    """Per customer: order and cancellation counts, first and last order, net spend, recency."""
    g = fact_orders.groupBy("usr_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("pay_stat_id") == 3).alias("cancelled_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.sum(F.col("total_amount") - F.col("total_discount")).alias("net_spend"),
    )
    return g.select(
        "usr_id",
        F.col("order_count").cast("bigint"),
        F.col("cancelled_count").cast("bigint"),
        "first_order",
        "last_order",
        F.col("net_spend").cast("decimal(23,2)"),
        F.datediff(F.to_date(F.lit(as_of)), F.to_date("last_order")).cast("int").alias("days_since_last"),
    )


def customer_cohort_retention(fact_orders: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many order again k months later.

    Orders are first reduced to distinct (customer, month) pairs, so even the
    busiest customer adds only one row per active month to the join.
    """
    active = (
        fact_orders.where(F.col("order_date").isNotNull())
        .select("usr_id", month_start("order_date").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("usr_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohorts, "usr_id").withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int")
    )
    counts = joined.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def product_pairs(w: Warehouse, min_orders: int = 5) -> DataFrame:
    """Pairs of products found together in at least min_orders baskets.

    A pair can only reach min_orders when both of its products do, so baskets
    are first cut down to frequent products; pairs are then formed within each
    (small) basket by an equi-join on the order, never by a cross join.  Baskets
    are read several times, so they are written once to the working folder.
    """
    ids = w.dim_product.select("prd_key", "prd_id")
    baskets = w.fact_order_line.select("ord_id", "prd_key").distinct().join(ids, "prd_key").select("ord_id", "prd_id")
    spark, path = baskets.sparkSession, new_job_dir(baskets.sparkSession, "baskets")
    baskets.write.parquet(path)
    baskets = spark.read.parquet(path)
    item_orders = baskets.groupBy("prd_id").agg(F.count(F.lit(1)).alias("orders"))
    total_orders = baskets.select("ord_id").distinct().count()
    frequent = item_orders.where(F.col("orders") >= min_orders)
    kept = baskets.join(frequent.select("prd_id"), "prd_id", "left_semi")
    a = kept.select("ord_id", F.col("prd_id").alias("prd_a"))
    b = kept.select("ord_id", F.col("prd_id").alias("prd_b"))
    pairs = (
        a.join(b, "ord_id")
        .where(F.col("prd_a") < F.col("prd_b"))
        .groupBy("prd_a", "prd_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .where(F.col("pair_orders") >= min_orders)
    )
    oa = frequent.select(F.col("prd_id").alias("prd_a"), F.col("orders").alias("orders_a"))
    ob = frequent.select(F.col("prd_id").alias("prd_b"), F.col("orders").alias("orders_b"))
    return (
        pairs.join(oa, "prd_a")
        .join(ob, "prd_b")
        .select(
            "prd_a",
            "prd_b",
            F.col("pair_orders").cast("bigint"),
            F.col("orders_a").cast("bigint"),
            F.col("orders_b").cast("bigint"),
            F.lit(total_orders).cast("bigint").alias("total_orders"),
        )
    )


def shop_rating_from_lines(w: Warehouse) -> DataFrame:
    """Each shop's stored rating against the average rating of its order lines."""
    rated = (
        w.fact_order_line.where(F.col("rating").isNotNull())
        .groupBy("shop_key")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.avg(F.col("rating").cast("double")).alias("computed"))
    )
    return w.dim_shop.join(rated, "shop_key", "left").select(
        "shop_id",
        F.coalesce(F.col("rating_count"), F.lit(0)).cast("bigint").alias("rating_count"),
        F.col("computed").cast("double").alias("computed_rating"),
        F.col("rating_avg").alias("stored_rating"),
        (F.col("computed").cast("double") - F.col("rating_avg").cast("double")).alias("gap"),
    )


def stock_cover(w: Warehouse, as_of: str, days: int = 30) -> DataFrame:
    """Days of stock left per product at the selling rate of the last ``days`` days."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(days))
    units = (
        between(w.fact_order_line, start, end)
        .groupBy("prd_key")
        .agg(F.sum("qty").alias("units"))
    )
    u = F.coalesce(F.col("units"), F.lit(0)).cast("decimal(28,4)")
    return w.dim_product.join(units, "prd_key", "left").select(
        "prd_id",
        "stock",
        u.alias("units_30d"),
        F.when(u != 0, F.col("stock").cast("double") / (u.cast("double") / F.lit(float(days)))).alias(
            "days_of_cover"
        ),
    )


def window_sales(windows: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales of a product inside a time window, for many (id, product, window) rows.

    ``windows`` holds (cmp_id, prd_id, prd_key, start_date, end_date); a line
    counts when its product matches and its order time lies in the window,
    ends included.  A window's sales are the product's running total at its end less
    that just before its start, so a long window costs no more than a short one.  A
    running total is that of all earlier days plus that of the day so far: days are
    few for each product, and a day's lines are sorted by themselves, so a best-selling
    product does not end up in one task.  Returns (cmp_id, prd_id, n, units, net) for
    windows whose start is not after their end.
    """
    sums = ["n", "units", "net"]
    points = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy("prd_key", F.col("order_date").alias("at"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("units"), F.sum("line_amount").alias("net"))
        .withColumns({"day": F.to_date("at"), "turn": F.lit(1)})
    )
    # At equal times a start comes before the sales (turn 0) and an end after them (turn 2).
    ends = F.array(
        F.struct(F.col("start_date").alias("at"), F.lit(0).alias("turn"), F.lit(-1).alias("sign")),
        F.struct(F.col("end_date").alias("at"), F.lit(2).alias("turn"), F.lit(1).alias("sign")),
    )
    bounds = (
        windows.where(F.col("start_date") <= F.col("end_date"))
        .select("cmp_id", "prd_id", "prd_key", F.explode(ends).alias("end"))
        .select("cmp_id", "prd_id", "prd_key", "end.*", F.to_date("end.at").alias("day"))
    )
    so_far = points.unionByName(bounds, allowMissingColumns=True)
    within_day = Window.partitionBy("prd_key", "day").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    days = points.groupBy("prd_key", "day").agg(*[F.sum(c).alias(c) for c in sums]).withColumn("turn", F.lit(1))
    before = days.unionByName(bounds.drop("at").withColumn("turn", F.lit(0)), allowMissingColumns=True)
    earlier_days = Window.partitionBy("prd_key").orderBy("day", "turn").rowsBetween(Window.unboundedPreceding, 0)
    totals = [
        rows.select("cmp_id", "prd_id", "sign", *[F.sum(c).over(window).alias(c) for c in sums]).where("sign IS NOT NULL")
        for rows, window in ((so_far, within_day), (before, earlier_days))
    ]
    return totals[0].unionByName(totals[1]).groupBy("cmp_id", "prd_id").agg(
        *[F.sum(F.col(c) * F.col("sign")).alias(c) for c in sums]
    )


def _campaign_windows(w: Warehouse) -> DataFrame:
    return (
        w.campaign_bridge.select("cmp_id", "prd_id")
        .distinct()
        .join(w.dim_campaign.select("cmp_id", "start_date", "end_date"), "cmp_id")
        .join(w.dim_product.select("prd_id", "prd_key"), "prd_id")
    )


def _zero(c: str, t: str):
    return F.coalesce(F.col(c), F.lit(0)).cast(t)


def campaign_window_sales(w: Warehouse) -> DataFrame:
    """Sales of each campaign's products between the campaign's start and end, both included."""
    pairs = _campaign_windows(w)
    sums = window_sales(pairs, w.fact_order_line)
    return pairs.select("cmp_id", "prd_id").join(sums, ["cmp_id", "prd_id"], "left").select(
        "cmp_id",
        "prd_id",
        _zero("n", "bigint").alias("line_count"),
        _zero("units", "decimal(28,4)").alias("units"),
        _zero("net", "decimal(22,2)").alias("net_amount"),
    )


def campaign_uplift(w: Warehouse) -> DataFrame:
    """Each campaign product's sales during the campaign against an equally long stretch just before it.

    The stretch before ends one microsecond before the start and is as long
    as the campaign.  Campaigns without valid dates sell nothing in either.
    unit_uplift = units during / units before - 1, null when nothing sold before.
    """
    pairs = _campaign_windows(w)
    length = F.col("end_date").cast("timestamp").cast("double") - F.col("start_date").cast("timestamp").cast("double")
    before = pairs.where(F.col("start_date") <= F.col("end_date")).select(
        "cmp_id", "prd_id", "prd_key",
        (F.col("start_date") - F.make_dt_interval(secs=length)).alias("start_date"),
        (F.col("start_date") - F.expr("INTERVAL 0.000001 SECOND")).alias("end_date"),
    )
    during = window_sales(pairs, w.fact_order_line)
    prior = window_sales(before, w.fact_order_line).select(
        "cmp_id", "prd_id", F.col("units").alias("b_units"), F.col("net").alias("b_net")
    )
    j = pairs.select("cmp_id", "prd_id").join(during, ["cmp_id", "prd_id"], "left").join(
        prior, ["cmp_id", "prd_id"], "left"
    )
    units = _zero("units", "decimal(28,4)")
    b_units = _zero("b_units", "decimal(28,4)")
    return j.select(
        "cmp_id",
        "prd_id",
        units.alias("units_during"),
        _zero("net", "decimal(22,2)").alias("net_during"),
        b_units.alias("units_before"),
        _zero("b_net", "decimal(22,2)").alias("net_before"),
        F.when(b_units != 0, units.cast("double") / b_units.cast("double") - 1).alias("unit_uplift"),
    )


def shipping_backlog(w: Warehouse, as_of: str, days: int = 3) -> DataFrame:
    """Per shop: paid lines not delivered and older than ``days`` days."""
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    paid = w.fact_order.where(F.col("pay_stat_id") == 2).select("ord_id")
    lines = between(w.fact_order_line, end=cutoff).where(F.col("shp_stat_id").isin(1, 2)).join(
        paid, "ord_id", "left_semi"
    )
    per_order = lines.groupBy("shop_key", "ord_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("order_date").alias("oldest")
    )
    per_shop = per_order.groupBy("shop_key").agg(
        F.sum("n").alias("backlog_lines"), F.count(F.lit(1)).alias("backlog_orders"), F.min("oldest").alias("oldest")
    )
    shops = w.dim_shop.select("shop_key", "shop_id")
    return per_shop.join(shops, "shop_key").select(
        "shop_id",
        F.col("backlog_lines").cast("bigint"),
        F.col("backlog_orders").cast("bigint"),
        F.col("oldest").alias("oldest_order_date"),
    )


def _delay_micros(created: str, ordered: str):
    return F.unix_micros(F.col(created).cast("timestamp")) - F.unix_micros(F.col(ordered).cast("timestamp"))


def late_entry_audit(order_header: DataFrame, ord_dtl: DataFrame, hours: int = 24) -> DataFrame:
    """Per order month and table: rows, rows entered more than ``hours`` after the order, largest delay."""
    latest = order_header.groupBy("ord_id").agg(F.max_by("order_date", "updated_at").alias("order_date"))
    heads = order_header.select(F.lit("order_header").alias("table_name"), "order_date", "created_at")
    lines = ord_dtl.select("ord_id", "created_at").join(latest, "ord_id").select(
        F.lit("ord_dtl").alias("table_name"), "order_date", "created_at"
    )
    rows = heads.unionByName(lines).where(F.col("order_date").isNotNull())
    delay = _delay_micros("created_at", "order_date")
    limit = F.lit(hours * 3600 * 1_000_000)
    return (
        rows.groupBy(month_start("order_date").alias("month_start"), "table_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(delay > limit).alias("late_rows"),
            F.max(F.floor(delay / F.lit(86400 * 1_000_000))).alias("max_delay_days"),
        )
        .select(
            "month_start",
            "table_name",
            F.col("rows").cast("bigint"),
            F.col("late_rows").cast("bigint"),
            F.col("max_delay_days").cast("int"),
        )
    )


def header_line_reconciliation(w: Warehouse) -> DataFrame:
    """Each order's header totals against the sums of its lines."""
    sums = w.fact_order_line.groupBy("ord_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("qty") * F.col("unit_price")).alias("gross"),
        F.sum("discount").alias("disc"),
        F.sum("line_amount").alias("net"),
    )
    j = w.fact_order.select("ord_id", "total_amount", "total_discount").join(sums, "ord_id", "left")
    gross = F.round(F.coalesce(F.col("gross"), F.lit(0)), 2).cast("decimal(38,2)")
    return j.select(
        "ord_id",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        gross.alias("lines_gross"),
        F.coalesce(F.col("disc"), F.lit(0)).cast("decimal(22,2)").alias("lines_discount"),
        F.coalesce(F.col("net"), F.lit(0)).cast("decimal(22,2)").alias("lines_net"),
        "total_amount",
        "total_discount",
        (F.col("total_amount") - gross).cast("decimal(38,2)").alias("amount_gap"),
    )


def payment_status_daily(fact_orders: DataFrame, pay_stat: DataFrame) -> DataFrame:
    """Orders and gross amount per day and payment status, with the day's share."""
    g = (
        fact_orders.where(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("order_day"), "pay_stat_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("gross_amount"))
    )
    day_total = g.groupBy("order_day").agg(F.sum("order_count").alias("day_orders"))
    names = F.broadcast(pay_stat.select("pay_stat_id", F.col("name").alias("pay_stat_name")))
    return (
        g.join(day_total, "order_day")
        .join(names, "pay_stat_id", "left")
        .select(
            "order_day",
            "pay_stat_id",
            "pay_stat_name",
            F.col("order_count").cast("bigint"),
            F.col("gross_amount").cast("decimal(22,2)"),
            (F.col("order_count") / F.col("day_orders")).cast("double").alias("share"),
        )
    )


def approx_daily_buyers(fact_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact order count and a HyperLogLog++ estimate of distinct buyers."""
    return (
        fact_orders.where(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("order_day"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("order_count"),
            F.approx_count_distinct("usr_id", rsd).cast("bigint").alias("buyers"),
        )
    )


def approx_order_value_quantiles(fact_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: order count and approximate 50th, 90th and 99th percentiles of order value."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    g = (
        fact_orders.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("q"))
    )
    return g.select(
        "month_start",
        "orders",
        F.col("q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("q")[2].cast("decimal(12,2)").alias("p99"),
    )


def repeat_purchase_interval(w: Warehouse) -> DataFrame:
    """Per customer and product bought on at least two days: the typical days between purchases.

    Lines are first reduced to distinct (customer, product, day), so even the
    busiest customer's favourite product adds at most one row per day; gaps
    between consecutive purchase days then come from a window within each
    pair.  median_gap_days is the exact median gap, next_expected the last
    purchase day plus that median (rounded down).
    """
    ids = w.dim_product.select("prd_key", "prd_id")
    days = (
        w.fact_order_line.where(F.col("order_date").isNotNull())
        .select("usr_id", "prd_key", F.to_date("order_date").alias("day"))
        .distinct()
        .join(ids, "prd_key")
        .select("usr_id", "prd_id", "day")
    )
    pair = Window.partitionBy("usr_id", "prd_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(pair)))
    g = gaps.groupBy("usr_id", "prd_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.median("gap").alias("median_gap_days"),
        F.avg("gap").alias("mean_gap_days"),
        F.max("day").alias("last_purchase"),
    )
    return g.where(F.col("purchase_days") >= 2).select(
        "usr_id",
        "prd_id",
        F.col("purchase_days").cast("bigint"),
        F.col("median_gap_days").cast("double"),
        F.col("mean_gap_days").cast("double"),
        "last_purchase",
        F.date_add("last_purchase", F.floor("median_gap_days").cast("int")).alias("next_expected"),
    )
