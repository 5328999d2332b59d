"""Job functions: each takes a session and the folder holding the source tables.

These are the runnable entry points of the library.  Each reads the
operational tables through ``read_sources`` (or the raw requests), runs one
job and returns its result as a DataFrame.  Reports and analyses read the
newest published run of the warehouse folder that the session setting
``spark.souk.warehouse`` names; without it they build the warehouse lazily from
the sources (a first load).  ``souk.session`` lists the settings for lasting state and
the report date.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import generate, ingest, intake, quality
from souk.operators.cleansing import clean_tables
from souk.plans import analytics, campaign_prices, delivery, learning, refresh, reports, restatement, shops
from souk.plans.product_history import product_history, record_versions, version_store
from souk.plans.warehouse import Warehouse, build_warehouse, lookup_dimensions
from souk.session import STORE_CONF, WAREHOUSE_CONF, lasting_dir, new_job_dir, report_time, use_utc, utc_now
from souk.streaming import intake_stream, line_status, sales_incremental
from souk.sources.export import export_json, json_ready, read_json
from souk.sources.specs import INTAKE_SPECS, LOOKUPS, OPERATIONAL, SHIPPING_CHANGE, SPECS
from souk.sources.store import TableStore, conform, delete_rows, stored
from souk.sources.tables import profile_sources, read_requests, read_sources, read_table, read_unchanged

def sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return read_sources(spark, source_dir)


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return build_warehouse(sources(spark, source_dir))


def reporting_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The newest published run if the session names a warehouse folder, else a first load of the sources."""
    folder = spark.conf.get(WAREHOUSE_CONF, None)
    if not folder:
        return warehouse(spark, source_dir)
    use_utc(spark)
    published = refresh.WarehouseStore(spark, folder).read_published()
    if published is None:
        raise ValueError(f"{folder} holds no published run; refresh the warehouse first")
    return published


def _stored_fact(frame: DataFrame, job: str) -> DataFrame:
    """Write a fact by order month and return it as read back."""
    path = new_job_dir(frame.sparkSession, job)
    refresh.write_fact(frame, path)
    return frame.sparkSession.read.parquet(path).select(*frame.columns)


def read_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_sources(sources(spark, source_dir))


def sales_daily_job(spark: SparkSession, source_dir: str, days: int = 180) -> DataFrame:
    return reports.sales_daily(reporting_warehouse(spark, source_dir).fact_order, report_time(spark), days)


def fact_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_fact(warehouse(spark, source_dir).fact_order, "fact_order")


def fact_order_line_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_fact(warehouse(spark, source_dir).fact_order_line, "fact_order_line")


def dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(warehouse(spark, source_dir).dim_date, "dim_date")


def _refreshed_dimension(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The dimension merged into the published warehouse for the next run, or written as a first load without one."""
    folder = spark.conf.get(WAREHOUSE_CONF, None)
    if folder:
        return refresh.refresh_dimension(spark, sources(spark, source_dir), folder, name)
    return stored(getattr(warehouse(spark, source_dir), name), name)


def dim_shop_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _refreshed_dimension(spark, source_dir, "dim_shop")


def dim_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _refreshed_dimension(spark, source_dir, "dim_product")


def dim_campaign_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _refreshed_dimension(spark, source_dir, "dim_campaign")


def campaign_bridge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(warehouse(spark, source_dir).campaign_bridge, "campaign_bridge")


def order_line_flat_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_line_flat(reporting_warehouse(spark, source_dir))


def campaign_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.campaign_products(reporting_warehouse(spark, source_dir))


def recent_order_lines_job(spark: SparkSession, source_dir: str, days: int = 90, limit: int = 50000) -> DataFrame:
    return reports.recent_order_lines(reporting_warehouse(spark, source_dir), report_time(spark), days, limit)


def receipt_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.receipt_lines(sources(spark, source_dir))


def campaign_periods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return reports.campaign_periods(s["campaign"], reports.periods(spark))


def sales_by_shop_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_shop_month(reporting_warehouse(spark, source_dir))


def sales_by_category_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_category_month(reporting_warehouse(spark, source_dir))


def top_products_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_products_by_category(reporting_warehouse(spark, source_dir), 10)


def customer_order_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_order_summary(reporting_warehouse(spark, source_dir).fact_order, report_time(spark))


def customer_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_cohort_retention(reporting_warehouse(spark, source_dir).fact_order)


def product_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_pairs(reporting_warehouse(spark, source_dir), 5)


def shop_rating_from_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.shop_rating_from_lines(reporting_warehouse(spark, source_dir))


def stock_cover_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.stock_cover(reporting_warehouse(spark, source_dir), report_time(spark), 30)


def campaign_window_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.campaign_window_sales(reporting_warehouse(spark, source_dir))


def shipping_backlog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.shipping_backlog(reporting_warehouse(spark, source_dir), report_time(spark), 3)


def late_entry_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return analytics.late_entry_audit(s["order_header"], s["ord_dtl"], 24)


def header_line_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.header_line_reconciliation(reporting_warehouse(spark, source_dir))


def payment_status_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = reporting_warehouse(spark, source_dir)
    return analytics.payment_status_daily(w.fact_order, w.pay_stat)


def approx_daily_buyers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_daily_buyers(reporting_warehouse(spark, source_dir).fact_order)


def approx_order_value_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_order_value_quantiles(reporting_warehouse(spark, source_dir).fact_order)


def check_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(quality.check_unique(sources(spark, source_dir)), "check_unique")


def check_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(quality.check_references(sources(spark, source_dir)), "check_references")


def check_required_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(quality.check_required(sources(spark, source_dir)), "check_required")


def check_domains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored(quality.check_domains(sources(spark, source_dir)), "check_domains")


def data_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes every violation row and the per-rule summary; returns the summary."""
    out = new_job_dir(spark, "data_quality_report")
    quality.all_violations(sources(spark, source_dir)).write.mode("overwrite").parquet(f"{out}/violations")
    violations = spark.read.parquet(f"{out}/violations")
    quality.summarize(violations).write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def stage_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return refresh.stage_snapshot(read_unchanged(spark, source_dir), new_job_dir(spark, "stage_snapshot"))


def lookup_dimensions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the four lookup copies and returns them read back as one frame."""
    s = sources(spark, source_dir)
    out = new_job_dir(spark, "lookup_dimensions")
    for name in LOOKUPS:
        s[name].write.mode("overwrite").parquet(f"{out}/{name}")
    return lookup_dimensions({name: spark.read.parquet(f"{out}/{name}") for name in LOOKUPS})


def warehouse_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    root = lasting_dir(spark, WAREHOUSE_CONF, "warehouse")
    return refresh.refresh_warehouse(spark, read_unchanged(spark, source_dir), root)


def delete_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deletes cancelled orders with their lines (children first) in a store over the sources."""
    use_utc(spark)
    st = TableStore(spark, new_job_dir(spark, "store"), source_dir)
    targets = st.table("order_header").where(F.col("pay_stat_id") == 3).select("ord_id").distinct()
    lines = delete_rows(st, "ord_dtl", "cancelled-lines", matching=("ord_id", targets))
    heads = delete_rows(st, "order_header", "cancelled-orders", matching=("ord_id", targets))
    return spark.createDataFrame(
        [("ord_dtl", lines[0], lines[1]), ("order_header", heads[0], heads[1])],
        "table_name string, deleted bigint, remaining bigint",
    )


EXPORT_SCHEMA = (
    "ORDER_DAY string, GROSS_AMOUNT decimal(22,2), TOTAL_DISCOUNT decimal(22,2), "
    "NET_AMOUNT decimal(22,2), ORDER_COUNT bigint"
)


def export_report_json_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes daily sales as JSON and reads the file back."""
    path = new_job_dir(spark, "export") + "/sales_daily.json"
    export_json(sales_daily_job(spark, source_dir), path, order_by=["order_day"])
    return read_json(spark, path, EXPORT_SCHEMA)


def export_order_lines_json_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes the warehouse, writes the published run's recent order lines as JSON and reads the file back."""
    use_utc(spark)
    root = new_job_dir(spark, "export")
    refresh.refresh_warehouse(spark, read_unchanged(spark, source_dir), f"{root}/warehouse")
    published = refresh.WarehouseStore(spark, f"{root}/warehouse").read_published()
    report = reports.recent_order_lines(published, report_time(spark), 90, 50000)
    export_json(report, f"{root}/order_lines.json")
    return read_json(spark, f"{root}/order_lines.json", json_ready(report).schema)


def _intake(spark: SparkSession, source_dir: str) -> intake.Intake:
    """Every request judged against the source tables, its JSON decoded once."""
    s = sources(spark, source_dir)
    return intake.assess(read_requests(spark, source_dir), {n: s[n] for n in ingest.STORED}, new_job_dir(spark, "requests"))


def validate_order_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judges every request's shape; invalid ones are put aside in a table with their payload and first faulty line."""
    use_utc(spark)
    requests = read_requests(spark, source_dir)
    out = new_job_dir(spark, "validate_order_requests")
    intake.shape(intake.decode(requests)).select("request_id", "valid", "error_line", "shape_rule").write.parquet(f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")
    refused = judged.where("NOT valid").select("request_id", "error_line", F.col("shape_rule").alias("rule"))
    requests.join(refused, "request_id").write.parquet(f"{out}/quarantine")
    return judged.select("request_id", "valid", "error_line")


def parse_order_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _intake(spark, source_dir).parsed


def order_request_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _intake(spark, source_dir).totals


def assign_line_sequence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _intake(spark, source_dir).numbered.select("request_id", "line_index", "ord_id", "seq")


def request_constraint_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _intake(spark, source_dir).checks.select("request_id", "ok", "rule")


def duplicate_order_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _intake(spark, source_dir).duplicates


def _store(spark: SparkSession, source_dir: str) -> TableStore:
    """The lasting store over the source tables, or a fresh one."""
    use_utc(spark)
    return TableStore(spark, lasting_dir(spark, STORE_CONF, "intake"), source_dir, INTAKE_SPECS)


def _intake_store(spark: SparkSession, source_dir: str) -> TableStore:
    """The store after taking in every request that has no outcome yet."""
    st = _store(spark, source_dir)
    ingest.ingest(spark, st, read_requests(spark, source_dir), f"batch-{uuid.uuid4().hex}", utc_now())
    return st


def order_intake_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Takes in every request as one batch; returns one outcome per request."""
    return ingest.stored_outcomes(_intake_store(spark, source_dir))


def rejected_order_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Takes in every request and returns the stored refusals with payload, rule and faulty line."""
    return ingest.rejected_requests(_intake_store(spark, source_dir))


def intake_order_headers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _intake_store(spark, source_dir).appended("order_header")


def intake_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _intake_store(spark, source_dir).appended("ord_dtl")


def order_intake_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Takes in the requests as a stream (every file available now); returns the stored outcomes."""
    st = _store(spark, source_dir)
    intake_stream.run_intake_stream(spark, source_dir, st, f"{st.root}/checkpoints/intake")
    return ingest.stored_outcomes(st)


def intake_monitor_hourly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request counts per arrival hour and outcome, kept by the intake stream."""
    st = _store(spark, source_dir)
    intake_stream.run_intake_stream(spark, source_dir, st, f"{st.root}/checkpoints/intake")
    return ingest.hourly_monitor(st)


def sales_daily_incremental_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales folded from order headers read as a stream."""
    use_utc(spark)
    root = lasting_dir(spark, STORE_CONF, "sales_stream") + "/sales"
    st = sales_incremental.state_store(spark, root)
    sales_incremental.run_sales_stream(spark, source_dir, st, f"{root}/checkpoint")
    return sales_incremental.daily_sales(st)


def line_status_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Takes in the shipping-status changes as a stream; returns each line's current status."""
    use_utc(spark)
    root = lasting_dir(spark, STORE_CONF, "line_status") + "/line_status"
    st = line_status.status_store(spark, root)
    s = read_sources(spark, source_dir, ["shp_stat", "ord_dtl"])
    line_status.run_status_stream(spark, source_dir, s["shp_stat"], st, f"{root}/checkpoint")
    return line_status.current_status(st, s["ord_dtl"])


def clean_operational_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the rows that keep every declared rule, and the others with their reason; returns the latter."""
    use_utc(spark)
    return clean_tables(read_unchanged(spark, source_dir), new_job_dir(spark, "clean_tables"))


def shop_settlement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shops.shop_settlement(reporting_warehouse(spark, source_dir))


def shop_fulfilment_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    changes = read_table(spark, source_dir, SHIPPING_CHANGE)
    return shops.shop_fulfilment_time(reporting_warehouse(spark, source_dir), changes)


def delivery_estimates_job(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Estimates for the paid lines of the last days from what was known before, so that they can be judged by what came since."""
    use_utc(spark)
    as_of = str(datetime.fromisoformat(report_time(spark)) - timedelta(days))
    w = reporting_warehouse(spark, source_dir)
    deliveries = delivery.past_deliveries(w, read_table(spark, source_dir, SHIPPING_CHANGE), as_of)
    return delivery.delivery_estimates(w, stored(deliveries, "past_deliveries"), as_of)


def stock_reservation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shops.stock_reservation(reporting_warehouse(spark, source_dir))


def campaign_price_calendar_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaign_prices.campaign_price_calendar(reporting_warehouse(spark, source_dir))


def sales_restatement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return restatement.sales_restatement(sources(spark, source_dir)["order_header"], report_time(spark))


def product_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records today's products in the lasting history and returns every version with its sales."""
    root = lasting_dir(spark, WAREHOUSE_CONF, "warehouse")
    store = version_store(spark, f"{root}/product_versions")
    record_versions(store, sources(spark, source_dir)["product"], report_time(spark))
    return product_history(store, reporting_warehouse(spark, source_dir))


def refresh_line_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return shops.refresh_line_rejects(s["ord_dtl"], s["order_header"], s["product"], s["shop"])


def marketplace_daily_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Takes in new requests, refreshes the warehouse and the product versions, and writes the reports of that run.

    Every step leaves what it has finished, so a run that stopped is simply started again:
    requests with an outcome are not taken in twice, and fact months that stay the same
    are not written again.
    """
    st = _intake_store(spark, source_dir)
    root = lasting_dir(spark, WAREHOUSE_CONF, "warehouse")
    refresh.refresh_warehouse(spark, {name: st.rows(name) for name in OPERATIONAL}, root, incremental=True)
    published = refresh.WarehouseStore(spark, root).read_published()
    now = report_time(spark)
    record_versions(version_store(spark, f"{root}/product_versions"), st.rows("product"), now)
    served = {
        "order_line_flat": (reports.order_line_flat(published), "line_amount"),
        "campaign_products": (reports.campaign_products(published), None),
        "recent_order_lines": (reports.recent_order_lines(published, now, 90, 50000), "line_amount"),
        "sales_daily": (reports.sales_daily(published.fact_order, now, 180), "net_amount"),
    }
    out = new_job_dir(spark, "daily_reports")
    totals = []
    for name, (report, amount) in served.items():
        report.write.parquet(f"{out}/{name}")
        total = F.coalesce(F.sum(amount), F.lit(0)) if amount else F.lit(None)
        written = spark.read.parquet(f"{out}/{name}")
        totals.append(written.agg(F.lit(name).alias("report"), F.count("*").alias("row_count"), total.cast("decimal(38,2)").alias("net_amount")))
    return stored(reduce(DataFrame.unionByName, totals), "daily_run")


SEED = 20260701


def _sizes(s: dict[str, DataFrame]) -> dict[str, int]:
    """Generator sizes taken from the tables."""
    users = s["app_user"].groupBy("usr_type_id").count().collect()
    by_type = {r["usr_type_id"]: r["count"] for r in users}
    return {
        "customers": int(by_type.get(2, 0)),
        "sellers": int(by_type.get(3, 0)),
        "shops": s["shop"].count(),
        "products": s["product"].count(),
        "orders": s["order_header"].select("ord_id").distinct().count(),
        "campaigns": s["campaign"].count(),
    }


def generate_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    n = _sizes(sources(spark, source_dir))
    return generate.generate_users(spark, n["customers"], n["sellers"], SEED, report_time(spark)).select(
        "usr_id", "username", "password", "name", "email", "tel1", "usr_type_id"
    )


def generate_shops_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return generate.generate_shops(s["app_user"], s["shop"], 100, SEED, report_time(spark)).select(
        "shop_id", "usr_id", "shop_name", "rating_avg"
    )


def generate_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return generate.generate_products(s["prd_type"], s["shop"], s["product"].count(), SEED, report_time(spark)).select(
        "prd_id", "name", "price", "stock", "discount", "cat_id", "prd_type_id", "shop_id"
    )


def generate_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    n = s["order_header"].select("ord_id").distinct().count()
    return generate.generate_orders(s["app_user"], n, report_time(spark), SEED).select(
        "ord_id", "order_date", "total_amount", "total_discount", "usr_id", "pay_stat_id"
    )


def generate_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    orders = generate.generate_orders(s["app_user"], s["order_header"].select("ord_id").distinct().count(), report_time(spark), SEED)
    products = generate.generate_products(s["prd_type"], s["shop"], s["product"].count(), SEED, report_time(spark))
    return generate.generate_order_lines(orders, products, SEED, report_time(spark)).select(
        "ord_id", "seq", "qty", "unit_price", "discount", "comment_text", "rating", "prd_id", "shp_stat_id"
    )


def generate_campaigns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return generate.generate_campaigns(spark, s["campaign"].count(), report_time(spark), SEED).select(
        "cmp_id", "name", "discount", "start_date", "end_date", "period_id"
    )


def generate_campaign_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    campaigns = generate.generate_campaigns(spark, s["campaign"].count(), report_time(spark), SEED)
    products = generate.generate_products(s["prd_type"], s["shop"], s["product"].count(), SEED, report_time(spark))
    return generate.generate_campaign_products(campaigns, products, SEED, report_time(spark)).select("cmp_id", "seq", "prd_id")


GENERATED = ["app_user", "shop", "product", "order_header", "ord_dtl", "campaign", "cmp_prd"]


def synthetic_warehouse_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generates a marketplace the size of the tables, checks it and loads it through a refresh."""
    s = sources(spark, source_dir)
    n = _sizes(s)
    out = new_job_dir(spark, "synthetic")
    data = f"{out}/tables"

    def save(name: str, df: DataFrame) -> DataFrame:
        conform(df, SPECS[name]).write.mode("overwrite").parquet(f"{data}/{name}.parquet")
        return read_table(spark, data, SPECS[name])

    users = save("app_user", generate.generate_users(spark, n["customers"], n["sellers"], SEED, report_time(spark)))
    no_shops = spark.createDataFrame([], SPECS["shop"].schema)
    shops = save("shop", generate.generate_shops(users, no_shops, n["shops"], SEED, report_time(spark)))
    products = save("product", generate.generate_products(s["prd_type"], shops, n["products"], SEED, report_time(spark)))
    orders = save("order_header", generate.generate_orders(users, n["orders"], report_time(spark), SEED))
    save("ord_dtl", generate.generate_order_lines(orders, products, SEED, report_time(spark)))
    campaigns = save("campaign", generate.generate_campaigns(spark, n["campaigns"], report_time(spark), SEED))
    save("cmp_prd", generate.generate_campaign_products(campaigns, products, SEED, report_time(spark)))
    for name in LOOKUPS:
        save(name, s[name])

    generated = read_sources(spark, data)
    quality.all_violations(generated).write.mode("overwrite").parquet(f"{out}/violations")
    refresh.refresh_warehouse(spark, generated, f"{out}/warehouse")
    violations = spark.read.parquet(f"{out}/violations").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("violations")
    )
    rows = spark.createDataFrame(
        [(name, generated[name].count()) for name in GENERATED], "table_name string, rows bigint"
    )
    return rows.join(violations, "table_name", "left").select(
        "table_name", "rows", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


def customer_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.customer_segments(reporting_warehouse(spark, source_dir).fact_order, report_time(spark))


def product_recommendations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.product_recommendations(reporting_warehouse(spark, source_dir), 5)


def demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.demand_forecast(reporting_warehouse(spark, source_dir), report_time(spark), 28)


def campaign_uplift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.campaign_uplift(reporting_warehouse(spark, source_dir))


def repeat_purchase_interval_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repeat_purchase_interval(reporting_warehouse(spark, source_dir))
