from pyspark.sql import functions as F

from souk.operators import generate
from souk.operators.quality import all_violations
from souk.plans import jobs
from souk.sources.specs import SPECS
from souk.sources.store import conform
from souk.sources.tables import read_sources

AS_OF = "2026-07-01 00:00:00"


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_users(spark):
    u = generate.generate_users(spark, 50, 20, 1, AS_OF)
    rows = u.collect()
    assert [r.usr_id for r in sorted(rows, key=lambda r: r.usr_id)] == list(range(1, 72))
    kinds = {r.usr_id: r.usr_type_id for r in rows}
    assert kinds[1] == 1 and kinds[2] == 2 and kinds[51] == 2 and kinds[52] == 3 and kinds[71] == 3
    assert len({r.username for r in rows}) == 71 and len({r.email for r in rows}) == 71
    assert all(len(r.tel1) <= 20 for r in rows)
    assert same_rows(u, generate.generate_users(spark, 50, 20, 2, AS_OF))


def test_shops_products_orders_lines_campaigns(spark, tiny):
    s = read_sources(spark, tiny)
    users = generate.generate_users(spark, 200, 40, 3, AS_OF)
    no_shops = spark.createDataFrame([], SPECS["shop"].schema)
    shops = generate.generate_shops(users, no_shops, 25, 3, AS_OF)
    sh = shops.collect()
    assert [r.shop_id for r in sorted(sh, key=lambda r: r.usr_id)] == list(range(1, 26))
    assert [r.usr_id for r in sorted(sh, key=lambda r: r.usr_id)] == list(range(202, 227))
    assert all(3.80 <= float(r.rating_avg) <= 4.90 for r in sh)

    products = generate.generate_products(s["prd_type"], shops, 500, 3, AS_OF)
    types = {r.prd_type_id: r.cat_id for r in s["prd_type"].collect()}
    pr = products.collect()
    assert len(pr) == 500
    assert all(types[r.prd_type_id] == r.cat_id for r in pr)
    assert all(20.99 <= float(r.price) <= 199.99 and str(r.price).endswith(".99") for r in pr)
    assert all(10 <= r.stock <= 499 and 0 <= r.discount <= 19 for r in pr)

    orders = generate.generate_orders(users, 400, AS_OF, 3)
    od = orders.collect()
    assert all(200 <= r.total_amount <= 4999 and float(r.total_discount) < float(r.total_amount) * 0.2 for r in od)
    assert {r.pay_stat_id for r in od} <= {1, 2, 3}

    lines = generate.generate_order_lines(orders, products, 3, AS_OF).collect()
    per_order = {}
    for r in lines:
        per_order.setdefault(r.ord_id, []).append(r.seq)
        assert (r.comment_text is not None) == (r.shp_stat_id == 3) == (r.rating is not None)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and 1 <= len(v) <= 5 for v in per_order.values())

    campaigns = generate.generate_campaigns(spark, 30, AS_OF, 3)
    links = generate.generate_campaign_products(campaigns, products, 3, AS_OF).collect()
    per_campaign = {}
    for r in links:
        per_campaign.setdefault(r.cmp_id, []).append((r.seq, r.prd_id))
    assert len(per_campaign) == 30
    for v in per_campaign.values():
        assert 5 <= len(v) <= 15
        assert sorted(s for s, _ in v) == list(range(1, len(v) + 1))
        assert len({p for _, p in v}) == len(v)
        assert all(1 <= p <= 500 for _, p in v)

    tables = {
        "app_user": conform(users, SPECS["app_user"]),
        "shop": conform(shops, SPECS["shop"]),
        "product": conform(products, SPECS["product"]),
        "category": s["category"],
        "prd_type": s["prd_type"],
    }
    assert all_violations(tables).count() == 0


def test_same_seed_same_rows_whatever_partitioning(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    users_a = generate.generate_users(spark, 300, 30, 9, AS_OF)
    a = generate.generate_orders(users_a, 1000, AS_OF, 9).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    users_b = generate.generate_users(spark, 300, 30, 9, AS_OF).repartition(5)
    b = generate.generate_orders(users_b, 1000, AS_OF, 9).collect()
    assert sorted(a) == sorted(b)


def test_synthetic_load_has_no_violations(spark, tiny):
    out = {r.table_name: (r.rows, r.violations) for r in jobs.synthetic_warehouse_load_job(spark, tiny).collect()}
    assert set(out) == set(jobs.GENERATED)
    assert all(v == 0 for _, v in out.values())
    assert all(n > 0 for n, _ in out.values())


def test_variants(spark, tiny):
    u = generate.generate_users(spark, 10, 5, 1, AS_OF, roles="mod3").collect()
    assert all(r.usr_type_id == r.usr_id % 3 + 1 for r in u)
    s = read_sources(spark, tiny)
    shops = generate.generate_shops(generate.generate_users(spark, 20, 10, 1, AS_OF), spark.createDataFrame([], SPECS["shop"].schema), 10, 1, AS_OF)
    prods = generate.generate_products(s["prd_type"], shops, 50, 1, AS_OF, whole_prices=True)
    assert all(float(r.price) == int(float(r.price)) for r in prods.collect())
    orders = generate.generate_orders(generate.generate_users(spark, 20, 10, 1, AS_OF), 100, AS_OF, 1)
    lines = generate.generate_order_lines(orders, prods, 1, AS_OF, max_qty=4).collect()
    assert {int(r.qty) for r in lines} <= {1, 2, 3, 4}
