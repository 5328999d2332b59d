"""Synthetic marketplace tables of any size from a seed.

Every value is drawn by ``souk.functions.draws`` from the seed, a field name
and the row's ids, so a table does not depend on how it is partitioned.
Picking uniformly among rows of another table (a customer, a shop, a type)
numbers that table densely with ``assign_surrogate_keys`` and equi-joins on a
drawn index; no generator uses a cross join or collects a table.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.draws import pick, uniform, whole
from souk.operators.keys import assign_surrogate_keys

PLACEHOLDER_PASSWORD = "$placeholder$"

# Campaign names the generator draws from.
CAMPAIGN_NAMES = [
    "Fresh Basket Days", "Morning Market", "Fresh Friday", "Green Basket", "Orchard Days",
    "Rainy Day Deals", "Weekend Picks", "Farm to Door", "Seasonal Favourites", "Local Growers",
    "Big Box Savings", "Root Cellar Sale",
]

# Comments the generator puts on delivered lines.
LINE_COMMENTS = [
    "fresh and well packed", "arrived on time", "good value", "tasty, will buy again",
    "seller answered quickly", "slightly bruised but fine",
]


def _ts(as_of: str):
    return F.lit(as_of).cast("timestamp_ntz")


def _days(n) -> F.Column:
    return F.make_dt_interval(n.cast("int") if isinstance(n, F.Column) else F.lit(n))


def generate_users(
    spark: SparkSession, customers: int, sellers: int, seed: int, as_of: str, roles: str = "blocks"
) -> DataFrame:
    """One admin (id 1), then ``customers`` customers, then ``sellers`` sellers.

    Name, username, e-mail and phone are functions of the id alone.  With
    ``roles="mod3"`` the user type is instead ``id % 3 + 1`` for every id.
    """
    ids = spark.range(1, 2 + customers + sellers).select(F.col("id").alias("usr_id"))
    if roles == "mod3":
        kind = (F.pmod(F.col("usr_id"), F.lit(3)) + 1).cast("bigint")
    else:
        kind = (
            F.when(F.col("usr_id") == 1, F.lit(1))
            .when(F.col("usr_id") <= 1 + customers, F.lit(2))
            .otherwise(F.lit(3))
            .cast("bigint")
        )
    label = F.when(kind == 1, "Admin").when(kind == 2, "Customer").otherwise("Seller")
    return ids.select(
        "usr_id",
        F.format_string("user%09d", "usr_id").alias("username"),
        F.lit(PLACEHOLDER_PASSWORD).alias("password"),
        F.concat_ws(" ", label, F.col("usr_id").cast("string")).alias("name"),
        F.format_string("user%d@example.com", "usr_id").alias("email"),
        F.format_string("08%08d", F.pmod(F.col("usr_id") * 7919, F.lit(100000000))).alias("tel1"),
        kind.alias("usr_type_id"),
        _ts(as_of).alias("created_at"),
        _ts(as_of).alias("updated_at"),
    )


def generate_shops(users: DataFrame, shops: DataFrame, n: int, seed: int, as_of: str) -> DataFrame:
    """One shop each for the first ``n`` sellers (by usr_id) who have none; ids continue."""
    last = shops.agg(F.max("shop_id")).first()[0] or 0
    sellers = (
        users.where(F.col("usr_type_id") == 3)
        .select("usr_id")
        .distinct()
        .join(shops.select("usr_id"), "usr_id", "left_anti")
    )
    # Rank free sellers by usr_id with the distributed dense numbering; the first n get shops.
    free = assign_surrogate_keys(sellers, "usr_id", "__rank").where(F.col("__rank") <= int(n))
    low_band = uniform(seed, "shop_band", "usr_id") < 0.3
    r = uniform(seed, "shop_rating", "usr_id")
    rating = F.when(low_band, F.round(F.lit(3.80) + r * 0.50, 2)).otherwise(F.round(F.lit(4.30) + r * 0.60, 2))
    return free.select(
        (F.lit(last) + F.col("__rank")).cast("bigint").alias("shop_id"),
        "usr_id",
        F.concat(F.lit("Shop "), F.col("usr_id").cast("string")).alias("shop_name"),
        rating.cast("decimal(3,2)").alias("rating_avg"),
        _ts(as_of).alias("created_at"),
        _ts(as_of).alias("updated_at"),
    )


def generate_products(
    prd_type: DataFrame, shops: DataFrame, n: int, seed: int, as_of: str, whole_prices: bool = False
) -> DataFrame:
    """``n`` products: a category that has types, a type within it, a shop, price, stock, discount.

    Prices are k + 0.99 for a whole k from 20 to 199, or k itself with ``whole_prices``.
    """
    per_cat = prd_type.groupBy("cat_id").agg(F.count(F.lit(1)).alias("n_types"))
    cats = assign_surrogate_keys(per_cat, "cat_id", "cat_index")
    n_cats = cats.count()
    types = prd_type.select(
        "cat_id", "prd_type_id", "name",
        F.row_number().over(Window.partitionBy("cat_id").orderBy("prd_type_id")).alias("type_index"),
    )
    shop_ids = assign_surrogate_keys(shops.select("shop_id").distinct(), "shop_id", "shop_index")
    n_shops = shop_ids.count()
    base = spark_range(prd_type, n).withColumn("cat_index", pick(seed, "p_cat", n_cats, "prd_id"))
    with_cat = base.join(F.broadcast(cats), "cat_index").withColumn(
        "type_index", pick(seed, "p_type", F.col("n_types"), "prd_id")
    )
    typed = with_cat.join(F.broadcast(types), ["cat_id", "type_index"])
    shopped = typed.withColumn("shop_index", pick(seed, "p_shop", n_shops, "prd_id")).join(
        shop_ids, "shop_index"
    )
    return shopped.select(
        "prd_id",
        "name",
        (whole(seed, "p_price", 20, 199, "prd_id") + F.lit(0.0 if whole_prices else 0.99)).cast("decimal(10,2)").alias(
            "price"
        ),
        whole(seed, "p_stock", 10, 499, "prd_id").alias("stock"),
        whole(seed, "p_discount", 0, 19, "prd_id").cast("decimal(5,2)").alias("discount"),
        "cat_id",
        "prd_type_id",
        "shop_id",
        _ts(as_of).alias("created_at"),
        _ts(as_of).alias("updated_at"),
    )


def spark_range(like: DataFrame, n: int, name: str = "prd_id") -> DataFrame:
    return like.sparkSession.range(1, int(n) + 1).select(F.col("id").alias(name))


def generate_orders(users: DataFrame, n: int, as_of: str, seed: int) -> DataFrame:
    """``n`` orders by random customers, up to 59 days old, with totals and a 70/27/3 status mix."""
    customers = assign_surrogate_keys(
        users.where(F.col("usr_type_id") == 2).select("usr_id").distinct(), "usr_id", "cust_index"
    )
    n_customers = customers.count()
    base = spark_range(users, n, "ord_id").withColumn("cust_index", pick(seed, "o_user", n_customers, "ord_id"))
    total = whole(seed, "o_total", 200, 4999, "ord_id")
    paid = uniform(seed, "o_paid", "ord_id") < 0.7
    pending = uniform(seed, "o_pending", "ord_id") < 0.9
    status = F.when(paid, F.lit(2)).when(pending, F.lit(1)).otherwise(F.lit(3)).cast("bigint")
    return base.join(customers, "cust_index").select(
        "ord_id",
        (_ts(as_of) - _days(whole(seed, "o_age", 0, 59, "ord_id"))).alias("order_date"),
        total.cast("decimal(10,2)").alias("total_amount"),
        F.floor(total * uniform(seed, "o_discount", "ord_id") * 0.2).cast("decimal(10,2)").alias("total_discount"),
        "usr_id",
        status.alias("pay_stat_id"),
        _ts(as_of).alias("created_at"),
        _ts(as_of).alias("updated_at"),
    )


def generate_order_lines(
    orders: DataFrame, products: DataFrame, seed: int, as_of: str, max_qty: int = 5
) -> DataFrame:
    """1 to 5 lines per order at the product's price; shipping, comment and rating follow payment.

    Quantities are whole numbers from 1 to ``max_qty``.
    """
    n_products = products.count()
    lines = orders.select(
        "ord_id", "pay_stat_id", F.explode(F.sequence(F.lit(1), whole(seed, "l_count", 1, 5, "ord_id"))).alias("seq")
    ).withColumn("seq", F.col("seq").cast("bigint"))
    lines = lines.withColumn("prd_id", pick(seed, "l_product", n_products, "ord_id", "seq"))
    priced = lines.join(products.select("prd_id", F.col("price").alias("unit_price")), "prd_id")
    shipped = F.when(
        F.col("pay_stat_id") == 2,
        F.when(uniform(seed, "l_ship", "ord_id", "seq") < 0.5, F.lit(2)).otherwise(F.lit(3)),
    ).otherwise(F.lit(1)).cast("bigint")
    comments = F.array(*[F.lit(c) for c in LINE_COMMENTS])
    out = priced.withColumn("shp_stat_id", shipped)
    delivered = F.col("shp_stat_id") == 3
    return out.select(
        "ord_id",
        "seq",
        whole(seed, "l_qty", 1, max_qty, "ord_id", "seq").cast("decimal(18,4)").alias("qty"),
        F.col("unit_price").cast("decimal(10,2)").alias("unit_price"),
        F.floor(F.col("unit_price") * uniform(seed, "l_discount", "ord_id", "seq") * 0.1)
        .cast("decimal(5,2)")
        .alias("discount"),
        F.when(delivered, F.element_at(comments, pick(seed, "l_comment", len(LINE_COMMENTS), "ord_id", "seq").cast("int"))).alias(
            "comment_text"
        ),
        F.when(delivered, whole(seed, "l_rating", 3, 5, "ord_id", "seq")).cast("decimal(2,1)").alias("rating"),
        "prd_id",
        "shp_stat_id",
        _ts(as_of).alias("created_at"),
        _ts(as_of).alias("updated_at"),
    )


def generate_campaigns(spark: SparkSession, n: int, as_of: str, seed: int, periods: tuple[int, ...] = (1, 2)) -> DataFrame:
    """``n`` campaigns running across as_of: started up to 29 days before, ending 7 to 29 days after."""
    names = F.array(*[F.lit(x) for x in CAMPAIGN_NAMES])
    period_ids = F.array(*[F.lit(p) for p in periods])
    return spark.range(1, int(n) + 1).select(F.col("id").alias("cmp_id")).select(
        "cmp_id",
        F.element_at(names, pick(seed, "c_name", len(CAMPAIGN_NAMES), "cmp_id").cast("int")).alias("name"),
        whole(seed, "c_discount", 5, 29, "cmp_id").cast("decimal(5,2)").alias("discount"),
        (_ts(as_of) - _days(whole(seed, "c_start", 0, 29, "cmp_id"))).alias("start_date"),
        (_ts(as_of) + _days(whole(seed, "c_end", 7, 29, "cmp_id"))).alias("end_date"),
        F.element_at(period_ids, pick(seed, "c_period", len(periods), "cmp_id").cast("int")).cast("bigint").alias("period_id"),
        _ts(as_of).alias("created_at"),
        _ts(as_of).alias("updated_at"),
    )


def generate_campaign_products(
    campaigns: DataFrame, products: DataFrame, seed: int, as_of: str
) -> DataFrame:
    """5 to 15 distinct products per campaign (all when fewer exist), numbered 1..k.

    Products are drawn uniformly with replacement in rounds; the first k
    distinct ones in draw order form a uniformly random k-subset.  Campaigns
    still short after a round draw again, so every campaign gets exactly k.
    Products must be numbered 1..P, as ``generate_products`` makes them.
    """
    n_products = products.count()
    want = campaigns.select(
        "cmp_id", F.least(whole(seed, "cp_count", 5, 15, "cmp_id"), F.lit(n_products)).alias("k")
    )
    per_round = 32
    picked = None
    short = want
    for r in itertools.count():
        draws = short.select(
            "cmp_id", F.explode(F.sequence(F.lit(r * per_round), F.lit(r * per_round + per_round - 1))).alias("draw")
        ).withColumn("prd_id", pick(seed, "cp_draw", n_products, "cmp_id", "draw"))
        found = draws.groupBy("cmp_id", "prd_id").agg(F.min("draw").alias("draw"))
        picked = found if picked is None else picked.unionByName(found).groupBy("cmp_id", "prd_id").agg(
            F.min("draw").alias("draw")
        )
        if r > 0:
            # Cut the growing lineage of repeated rounds (reliable checkpoint folder of the session).
            picked = picked.checkpoint(eager=True)
        counts = picked.groupBy("cmp_id").agg(F.count(F.lit(1)).alias("have"))
        short = want.join(counts, "cmp_id", "left").where(F.coalesce(F.col("have"), F.lit(0)) < F.col("k")).select(
            "cmp_id", "k"
        )
        if short.limit(1).count() == 0:
            break
    w = Window.partitionBy("cmp_id").orderBy("draw")
    return (
        picked.join(want, "cmp_id")
        .withColumn("seq", F.row_number().over(w).cast("bigint"))
        .where(F.col("seq") <= F.col("k"))
        .select("cmp_id", "seq", "prd_id", _ts(as_of).alias("created_at"), _ts(as_of).alias("updated_at"))
    )
