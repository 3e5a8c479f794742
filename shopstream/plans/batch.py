"""Batch jobs and reports over a data root holding the raw tables.

Every function here takes ``(spark, data_dir)`` and returns a DataFrame; the
raw tables are read from ``data_dir`` (see :mod:`shopstream.sources.tables`).
Jobs that maintain a stored table (``*_build``, ``*_backfill``, ``log_ingest``,
``cdc_split``) write it under ``warehouse`` -- by default a new folder under
the session's shared checkpoint root -- and return the stored rows read back,
so the result shows what a reader of the table sees.  Running a job again leaves
its table unchanged; with another part of the feed, the table becomes what both
parts together give (see :mod:`shopstream.plans.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.operators import (
    activity,
    alerts,
    applogs,
    cdc,
    graphs,
    journeys,
    models,
    orders,
    quality,
    reports,
    sales,
    search,
    sketches,
)
from shopstream.plans import serving, tables
from shopstream.session import new_run_dir
from shopstream.sources import (
    archive_json_lines,
    publish_topics,
    read_table,
    spread_small_scan,
    write_keyed_table,
)
from shopstream.sources.snapshots import replace_partitions

DEFAULT_DATE = reports.DEFAULT_DATE
DEFAULT_AS_OF = sales.DEFAULT_AS_OF
DEFAULT_KEYWORD = "耳机"
DAY_MS = 86_400_000


def _warehouse(spark: SparkSession, warehouse: str | None, label: str) -> str:
    return warehouse.rstrip("/") if warehouse else new_run_dir(spark, label)


def _read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


# -- shared inputs ------------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_small_scan(read_table(spark, data_dir, "app_log_lines"))


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdc_entries")


def _routed(spark: SparkSession, data_dir: str) -> DataFrame:
    # The row-data filter goes below the spreading step so it reaches the scan as a pushed filter.
    return cdc.cdc_split(spread_small_scan(cdc.routable_changes(_entries(spark, data_dir))))


def _startups(spark: SparkSession, data_dir: str) -> DataFrame:
    return applogs.startup_logs(_lines(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return applogs.event_logs(_lines(spark, data_dir))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_rows(_routed(spark, data_dir))


def _lines_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_line_rows(_routed(spark, data_dir))


def _order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_table(_orders(spark, data_dir))


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.user_dimension(_routed(spark, data_dir))


def _sales(spark: SparkSession, data_dir: str, tolerance_s: int | None = sales.DEFAULT_TOLERANCE_S,
           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    routed = _routed(spark, data_dir)
    return sales.sale_details(
        orders.order_rows(routed), orders.order_line_rows(routed), sales.user_dimension(routed), tolerance_s, as_of
    )


def _stored_by(rows: DataFrame, path: str, split: str) -> DataFrame:
    """Write rows in one pass, in a folder for each value of ``split``, and return them as stored."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(split).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# -- app logs -----------------------------------------------------------------


def _typed_logs(spark: SparkSession, data_dir: str, warehouse: str | None, kind: str, columns: list[str]) -> DataFrame:
    logs = applogs.distinct_logs(_lines(spark, data_dir)).where(F.col("kind").isin(kind, "reject"))
    kept = logs.select("kind", *dict.fromkeys([*columns, *applogs.REJECT_COLUMNS]))
    path = f"{_warehouse(spark, warehouse, f'{kind}-logs')}/{kind}_logs"
    return _stored_by(kept, path, "kind").where(F.col("kind") == kind).select(*columns)


def startup_logs(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Typed start-up rows stamped with the receive time; unreadable lines are stored beside them as ``kind=reject``."""
    return _typed_logs(spark, data_dir, warehouse, "startup", applogs.STARTUP_COLUMNS)


def event_logs(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Typed event rows stamped with the receive time; unreadable lines are stored beside them as ``kind=reject``."""
    return _typed_logs(spark, data_dir, warehouse, "event", applogs.EVENT_COLUMNS)


def log_rejects(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Quarantined log lines with the reason, kept as a table for inspection."""
    root = _warehouse(spark, warehouse, "log-rejects")
    path = f"{root}/log_rejects"
    rejects = applogs.log_rejects(_lines(spark, data_dir))
    write_keyed_table(rejects, path)
    return _read_back(spark, path, rejects.schema)


def log_ingest(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stamp and route every collected log; archive stamped lines by day and publish to topics.

    Returns the routed rows as published.
    """
    root = _warehouse(spark, warehouse, "log-ingest")
    rows = applogs.ingest_rows(_lines(spark, data_dir)).persist()
    try:
        routed = rows.where("is_object")
        archive_json_lines(routed, f"{root}/archive", "log_date", "stamped")
        publish_topics(
            routed.select("topic", "line_id", "ts", "log_date", F.col("stamped").alias("value")),
            f"{root}/topics",
        )
        quarantine = rows.where(~F.col("is_object")).select(
            "line_id", F.lit("not_json").alias("reason"), F.col("ts").alias("received_ms"), "body"
        )
        write_keyed_table(quarantine, f"{root}/quarantine")
    finally:
        rows.unpersist()
    stored = spark.read.schema("line_id long, ts long, log_date date, value string, topic string").parquet(f"{root}/topics")
    return stored.select(
        "line_id", "topic", "ts", F.col("log_date").cast("date").alias("log_date"), F.col("value").alias("stamped")
    )


def late_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per receive day and how many arrive more than 10 s / 1 h behind newer lines."""
    return quality.late_log_report(_lines(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered rows in the log and change feeds."""
    return quality.duplicate_delivery_report(_lines(spark, data_dir), _entries(spark, data_dir))


# -- daily active devices -----------------------------------------------------


def dau_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Maintain the daily-active-device table (partitioned by log_date, keyed by (log_date, mid))."""
    logs = applogs.distinct_logs(_lines(spark, data_dir)).persist()
    try:
        return tables.store_devices(spark, logs, _warehouse(spark, warehouse, "dau")).read(spark)
    finally:
        logs.unpersist()


def first_start_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest start-up of every hour of every day, whatever the device."""
    return activity.first_start_per_hour(_startups(spark, data_dir))


def dau_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, new and returning devices per day."""
    return activity.dau_daily_series(_startups(spark, data_dir))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices returning on each of the six days after first being seen."""
    return activity.device_retention(_startups(spark, data_dir))


def device_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device activity profile over the whole log."""
    return activity.device_activity_profile(applogs.all_logs(_lines(spark, data_dir)))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device sessions split by more than 30 minutes of silence."""
    return activity.device_sessions(applogs.all_logs(_lines(spark, data_dir)))


def shared_device_accounts(spark: SparkSession, data_dir: str, min_accounts: int = 5) -> DataFrame:
    """Devices used by many accounts in one day."""
    return activity.shared_device_accounts(applogs.all_logs(_lines(spark, data_dir)), min_accounts)


def action_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, devices and accounts per day and user action."""
    return activity.action_daily_counts(_events(spark, data_dir))


def item_click_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten most clicked products."""
    return activity.item_click_top(_events(spark, data_dir))


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-to-next-page moves over all events."""
    return activity.page_transition_counts(_events(spark, data_dir))


def coupon_claims_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon claims per product per day with distinct accounts and devices."""
    return activity.coupon_claims_by_item(_events(spark, data_dir))


def approx_dau_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active devices per day (fixed-memory sketch)."""
    return sketches.approx_dau_daily(_startups(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavily clicked products per day with their clicks."""
    return sketches.approx_top_items(_events(spark, data_dir))


# -- coupon abuse -------------------------------------------------------------


def coupon_alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerting device windows (30 s sliding by 5 s)."""
    return alerts.coupon_alert_windows(_events(spark, data_dir))


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.coupon_alerts(_events(spark, data_dir))


def coupon_alert_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Maintain the alert table: one alert per device and minute, partitioned by dt; alerts that no longer hold are removed."""
    logs = applogs.distinct_logs(_lines(spark, data_dir))
    return tables.store_alerts(spark, logs, _warehouse(spark, warehouse, "alerts")).read(spark)


def alert_window_history(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                         min_accounts: int = alerts.MIN_ACCOUNTS) -> DataFrame:
    """Write every evaluated window of the coupon rule, alerting or not, partitioned by day and keyed by (mid, window_start)."""
    path = f"{_warehouse(spark, warehouse, 'alert-history')}/alert_windows"
    rows = alerts.alert_window_history(_events(spark, data_dir), min_accounts)
    return _stored_by(rows.withColumn("day", F.to_date("window_start")), path, "day").select(*rows.columns)


def alert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: stored alerts, devices, accounts and products involved."""
    return alerts.alert_daily_summary(_alerts(spark, data_dir))


def alert_repeat_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices alerting on two or more days."""
    return alerts.alert_repeat_devices(_alerts(spark, data_dir))


def abuse_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the alert rule against reviewed device verdicts."""
    return alerts.abuse_rule_evaluation(_alerts(spark, data_dir), read_table(spark, data_dir, "device_reviews"))


def coupon_abuse_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of coupon claims by three or more accounts without a click."""
    return alerts.coupon_abuse_sessions(_events(spark, data_dir))


# -- change feed, orders and users --------------------------------------------


def cdc_split(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Route the change feed into order, order-line and user topics; returns the routed rows."""
    root = _warehouse(spark, warehouse, "cdc-split")
    routed = _routed(spark, data_dir)
    records = cdc.topic_records(routed)
    publish_topics(records, f"{root}/topics")
    stored = spark.read.schema(records.schema).parquet(f"{root}/topics")
    return stored.select(
        "seq", "row_pos", "topic", "arrival_time",
        F.from_json("value", "map<string,string>").alias("after"),
    )


def cdc_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and changed rows per database, table, entry type and change type."""
    return cdc.cdc_entry_audit(_entries(spark, data_dir))


def order_rows(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Typed orders, one per id, with creation date and hour; rows without id or readable time are stored as ``rejected=true``."""
    rows = orders.order_rows_with_rejects(_routed(spark, data_dir)).withColumn("rejected", F.col("reject_reason").isNotNull())
    stored = _stored_by(rows, f"{_warehouse(spark, warehouse, 'order-rows')}/order_rows", "rejected")
    return stored.where(~F.col("rejected")).select(*orders.ORDER_ROW_COLUMNS)


def order_lifecycle(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write every order's first and current status, status changes and current amount as a table keyed by id."""
    path = f"{_warehouse(spark, warehouse, 'order-lifecycle')}/order_lifecycle"
    entries = spread_small_scan(cdc.routable_changes(_entries(spark, data_dir), routes=cdc.ORDER_VERSIONS))
    rows = orders.order_lifecycle(cdc.cdc_split(entries, routes=cdc.ORDER_VERSIONS))
    write_keyed_table(rows, path)
    return _read_back(spark, path, rows.schema)


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, with their lift over chance."""
    return orders.items_bought_together(_lines_rows(spark, data_dir))


def sale_attribution(spark: SparkSession, data_dir: str, lookback_days: int = 7) -> DataFrame:
    """Each sold order line with the buyer's last action on that product before ordering."""
    routed = _routed(spark, data_dir)
    return journeys.sale_attribution(
        orders.order_line_rows(routed), orders.order_rows(routed), _events(spark, data_dir), lookback_days)


def purchase_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: active accounts, and how many of them click, fill a cart and order."""
    return journeys.purchase_funnel_daily(applogs.all_logs(_lines(spark, data_dir)), _order_table(spark, data_dir))


def order_line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines, one per id."""
    return _lines_rows(spark, data_dir)


def order_table_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Maintain the masked order table, partitioned by create_date and keyed by id.

    A stored order gives way only to a later row of the change feed.  One whose
    latest row has no readable time is stored without a date, which readers leave out.
    """
    routed = _routed(spark, data_dir).persist()
    try:
        stored = tables.store_orders(spark, routed, _warehouse(spark, warehouse, "orders")).read(spark)
    finally:
        routed.unpersist()
    return stored.where(F.col("create_date").isNotNull()).select(*orders.ORDER_TABLE_COLUMNS)


def gmv_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and exact order amount per creation day."""
    return orders.gmv_daily_series(_order_table(spark, data_dir))


def gmv_by_province_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, amount and buyers per creation day and province."""
    return orders.gmv_by_province_daily(_order_table(spark, data_dir))


def order_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amount per creation day, status and payment way."""
    return orders.order_status_daily(_order_table(spark, data_dir))


def repeat_buyer_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per day and how many ordered on an earlier day."""
    return orders.repeat_buyer_daily(_order_table(spark, data_dir))


def user_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: orders, amount, first and last order, active days, known user."""
    routed = _routed(spark, data_dir)
    return orders.user_purchase_summary(orders.order_table(orders.order_rows(routed)), sales.user_dimension(routed))


def order_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated order totals against the sum of their lines."""
    routed = _routed(spark, data_dir)
    return orders.order_amount_check(orders.order_rows(routed), orders.order_line_rows(routed))


def order_line_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids labelled matched, order-only or line-only."""
    routed = _routed(spark, data_dir)
    return orders.order_line_pairing(orders.order_rows(routed), orders.order_line_rows(routed))


def line_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far lines arrive from their orders, bucketed around the 100 s join bound."""
    routed = _routed(spark, data_dir)
    return orders.line_arrival_delay(orders.order_rows(routed), orders.order_line_rows(routed))


def sku_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units, revenue and orders per product per order day."""
    routed = _routed(spark, data_dir)
    return orders.sku_sales_daily(orders.order_rows(routed), orders.order_line_rows(routed))


def top_skus_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order day's ten products with the highest revenue."""
    return orders.top_skus_by_revenue(sku_sales_daily(spark, data_dir))


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 of order amount per creation day."""
    return sketches.approx_order_amount_quantiles(_order_table(spark, data_dir))


def approx_distinct_buyers_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    routed = _routed(spark, data_dir)
    joined = orders.lines_with_orders(orders.order_line_rows(routed), orders.order_rows(routed))
    return sketches.approx_distinct_buyers_per_sku(joined)


def user_dimension_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Maintain the user dimension: the latest change per user, keyed by id."""
    stored = tables.store_users(spark, _routed(spark, data_dir), _warehouse(spark, warehouse, "users"))
    return stored.read(spark).select(*sales.USER_COLUMNS)


def user_dimension_history(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write every user version with the seq that opened and closed it."""
    root = _warehouse(spark, warehouse, "user-history")
    history = sales.user_dimension_history(_routed(spark, data_dir))
    write_keyed_table(history, f"{root}/user_history")
    return _read_back(spark, f"{root}/user_history", history.schema)


def sale_detail_build(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Maintain the wide sale table (lines within 100 s of their orders), from the latest rows of lines, orders and buyers."""
    routed = _routed(spark, data_dir).persist()
    try:
        return tables.store_sales(spark, routed, _warehouse(spark, warehouse, "sales"), as_of).read(spark)
    finally:
        routed.unpersist()


def sale_detail_backfill(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild sale details with no arrival bound, replacing the days it has sales for."""
    path = f"{_warehouse(spark, warehouse, 'sales-backfill')}/sale_detail"
    return replace_partitions(spark, path, _sales(spark, data_dir, None, as_of), "dt").read(spark)


def sales_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines and amount per day, age band and gender."""
    return sales.sales_by_age_gender(_sales(spark, data_dir))


def sales_by_user_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines, buyers and amount per day and user level."""
    return sales.sales_by_user_level(_sales(spark, data_dir))


# -- reports ------------------------------------------------------------------


def daily_totals(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Active devices, new devices and order amount of one day."""
    startups = _startups(spark, data_dir)
    return reports.daily_totals(
        activity.first_per_device_day(startups), activity.first_seen_devices(startups), _order_table(spark, data_dir), date
    )


def hourly_dau_comparison(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Active devices by hour: a day against the day before."""
    # Both days are cut out by receive time, which the scan can filter, before any body is parsed.
    midnight = F.datediff(F.to_date(F.lit(date)), F.lit("1970-01-01").cast("date")).cast("long") * DAY_MS
    received = F.col("received_ms")
    lines = read_table(spark, data_dir, "app_log_lines").where((received >= midnight - DAY_MS) & (received < midnight + DAY_MS))
    return reports.hourly_dau_comparison(activity.first_per_device_day(applogs.startup_logs(spread_small_scan(lines))), date)


def hourly_gmv_comparison(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Order amount by hour: a day against the day before."""
    return reports.hourly_gmv_comparison(_order_table(spark, data_dir), date)


def hourly_new_device_comparison(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """New devices by hour: a day against the day before."""
    return reports.hourly_new_device_comparison(activity.first_seen_devices(_startups(spark, data_dir)), date)


def hourly_series_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse hour-to-value maps per metric and day."""
    startups = _startups(spark, data_dir)
    return reports.hourly_series_map(
        activity.first_per_device_day(startups), activity.first_seen_devices(startups), _order_table(spark, data_dir)
    )


def dashboard_responses(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish the dashboard's answers for every day as JSON documents that a web service can hand out."""
    # The answers ask for devices and orders several times; the feeds are parsed once.
    dau = activity.first_per_device_day(_startups(spark, data_dir)).select("mid", "ts", "log_date", "log_hour").persist()
    orders_by_hour = _order_table(spark, data_dir).select("create_date", "create_hour", "total_amount").persist()
    try:
        answers = reports.dashboard_responses(dau, activity.first_seen_devices(dau), orders_by_hour)
        return serving.publish_responses(answers, f"{_warehouse(spark, warehouse, 'dashboard')}/responses")
    finally:
        dau.unpersist()
        orders_by_hour.unpersist()


# -- search -------------------------------------------------------------------


def search_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged product search with hit count, shares and page size."""
    return search.search_request_batch(read_table(spark, data_dir, "search_requests"), _sales(spark, data_dir))


def search_best_matches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most relevant sale lines of every logged product search; rare words count more."""
    return search.best_matches(read_table(spark, data_dir, "search_requests"), _sales(spark, data_dir), k)


def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What shoppers search for, and which words find no sales."""
    return search.search_term_report(read_table(spark, data_dir, "search_requests"), _sales(spark, data_dir))


def sale_search(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                     keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """Sale lines of one day matching a keyword, in search order."""
    return search.ranked_hits(search.sale_search(_sales(spark, data_dir), date, keyword))


def hit_age_counts(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                   keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """A search's hits per buyer age (100 most frequent ages)."""
    return search.hit_age_counts(search.sale_search(_sales(spark, data_dir), date, keyword))


def hit_gender_counts(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                      keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """A search's hits per buyer gender (three most frequent)."""
    return search.hit_gender_counts(search.sale_search(_sales(spark, data_dir), date, keyword))


# -- graphs -------------------------------------------------------------------


def account_device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped into clusters linked through shared devices."""
    return graphs.account_device_clusters(applogs.all_logs(_lines(spark, data_dir)))


def page_rank_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary visit share of every app page implied by page-to-page moves."""
    ranks = graphs.page_rank(activity.page_transition_counts(_events(spark, data_dir)))
    return ranks.select("page", "rank")


# -- learned reports ----------------------------------------------------------


def abuse_device_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abuse likelihood of every device from a model trained on reviewed devices."""
    lines = _lines(spark, data_dir)
    logs = applogs.all_logs(lines)
    windows = alerts.coupon_alert_windows(applogs.event_logs(lines))
    features = models.device_abuse_features(logs, windows)
    return models.abuse_device_scores(features, read_table(spark, data_dir, "device_reviews"))


def device_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each recently active device returns the next day."""
    return models.device_return_forecast(applogs.all_logs(_lines(spark, data_dir)))


def hourly_gmv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next day's order amount per hour from the past days' hourly series."""
    return models.hourly_gmv_forecast(_order_table(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Buyer segments by recency, frequency and order amount."""
    return models.user_segments(_order_table(spark, data_dir), as_of)


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten product recommendations per device from its clicks, carts, favourites and coupon claims."""
    return models.item_recommendations(_events(spark, data_dir))


def search_response(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE,
                    keyword: str | None = DEFAULT_KEYWORD, page: int = 1, size: int = 10) -> DataFrame:
    """One product search as a single response: total hits, age and gender shares, one page of lines."""
    return search.search_response(_sales(spark, data_dir), date, keyword, page, size)


def startup_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-ups, devices and accounts per day, channel and app version."""
    return activity.startup_channel_daily(_startups(spark, data_dir))


def new_devices_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """New devices per day by the channel and version of their first start-up."""
    return activity.new_devices_by_channel(_startups(spark, data_dir))
