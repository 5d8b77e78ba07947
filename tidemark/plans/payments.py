"""Payment-stream jobs: revenue windows, audits, decoding, joins and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.labels import PROVINCES, code_to_label, platform_label
from tidemark.functions.timefmt import utc_text
from tidemark.operators.ordered import keyed_scan
from tidemark.operators.windows import tumble, with_lateness
from tidemark.session import job_dir, read_table
from tidemark.sinks.search_index import bulk_requests, write_bulk_files
from tidemark.sinks.tables import append_by_position, write_quarantine
from tidemark.sources import payments as pay

ARRIVAL = ("broker_ts", "partition", "offset")
WINDOW = "5 seconds"
DOC_TIME = "yyyy-MM-dd HH:mm:ss.SSS"
PAYMENT_TABLE = """partition int, offset long, create_time string, order_id long, pay_amount double, pay_platform int,
                   province_id int"""


def payment_log(spark: SparkSession, base: str) -> DataFrame:
    """The archived payment topic."""
    return read_table(spark, base, "payment_msgs")


def order_log(spark: SparkSession, base: str) -> DataFrame:
    """The order messages."""
    return read_table(spark, base, "order_msgs")


def province_revenue(valid: DataFrame, size: str = WINDOW) -> DataFrame:
    """Revenue per province per tumbling event-time window, labelled.

    Works on batch and on streaming input (add the watermark before calling).
    """
    g = tumble(valid, ["province_id"], "event_time", size, [F.sum("pay_amount").alias("pay_amount")], start="rowtime")
    return g.select(code_to_label("province_id").alias("province"), "pay_amount", "rowtime")


def province_revenue_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Batch backfill of the flagship: every window, the last one included, nothing dropped as late."""
    valid = pay.valid_payments(payment_log(spark, base))
    return province_revenue(valid)


def index_documents(rows: DataFrame) -> DataFrame:
    """Search-index documents of revenue rows.

    ``doc_id`` joins province and rowtime with '$' (nulls as 'n/a'); ``doc`` is
    the JSON object (province, pay_amount, rowtime) with rowtime as UTC text.
    """
    rowtime = utc_text("rowtime", DOC_TIME)
    doc_id = F.concat_ws("$", F.coalesce(F.col("province"), F.lit("n/a")), F.coalesce(rowtime, F.lit("n/a")))
    doc = F.to_json(F.struct(F.col("province"), F.col("pay_amount"), rowtime.alias("rowtime")),
                    {"ignoreNullFields": "false"})
    return rows.select(doc_id.alias("doc_id"), doc.alias("doc"))


def payment_index_documents(spark: SparkSession, base: str) -> DataFrame:
    """One keyed document per province window of the backfill."""
    return index_documents(province_revenue_backfill(spark, base))


def judged_payments(spark: SparkSession, base: str, delay_ms: int, size_ms: int, range_s: int = 60) -> DataFrame:
    """Valid payments with whether a watermark of ``delay_ms`` drops them from windows of ``size_ms``.

    Arrivals are scanned in ranges of ``range_s`` seconds, each in a task of its own.
    """
    valid = pay.valid_payments(payment_log(spark, base), keep=("broker_ts",))
    us = valid.withColumn("_event_us", F.unix_micros("event_time"))
    return with_lateness(us, ARRIVAL, "_event_us", size_ms * 1000, delay_ms * 1000, tick=1000,
                         bucket=F.floor(F.unix_seconds("broker_ts") / range_s))


def revenue_corrections(judged: DataFrame) -> DataFrame:
    """Windows whose published revenue misses late payments, with the amount that replaces it.

    One aggregation gives both amounts, so nothing is read twice or joined.
    """
    amounts = judged.groupBy("province_id", F.timestamp_micros("_window_start").alias("rowtime")).agg(
        F.sum(F.when(~F.col("_late"), F.col("pay_amount"))).alias("published_amount"), F.sum("pay_amount").alias("pay_amount"),
        F.sum(F.col("_late").cast("long")).alias("late_payments"))
    return amounts.filter(F.col("late_payments") > 0).select(
        code_to_label("province_id").alias("province"), "rowtime", "published_amount", "pay_amount", "late_payments")


def overwrite_documents(rows: DataFrame, index_path: str, run: int) -> None:
    """Send revenue rows to the search index below ``index_path``; they replace the documents of the same windows.

    ``run`` numbers the runs, such as the live job's first and each night's after it; repeating one changes nothing.
    """
    write_bulk_files(bulk_requests(index_documents(rows), "province_revenue"), index_path, run)


def province_revenue_correction(spark: SparkSession, base: str, delay_ms: int = 2000, size_ms: int = 5000) -> DataFrame:
    """Nightly correction of the live revenue: windows that late payments changed, their old and new amounts.

    The corrected windows overwrite their documents in the search index, all others stay.
    """
    work = job_dir(spark, "province_revenue_correction")
    revenue_corrections(judged_payments(spark, base, delay_ms, size_ms)).write.parquet(f"{work}/corrections")
    rows = spark.read.parquet(f"{work}/corrections")
    overwrite_documents(rows, f"{work}/index", 1)
    return rows


def payment_late_audit(spark: SparkSession, base: str, delay_ms: int = 2000, size_ms: int = 5000) -> DataFrame:
    """Valid records a watermark of ``delay_ms`` would drop from windows of ``size_ms``.

    Arrival order is (broker_ts, partition, offset) over the whole log.
    """
    late = judged_payments(spark, base, delay_ms, size_ms).filter("_late")
    return late.select("partition", "offset", "order_id", "province_id", "pay_amount",
                       F.col("event_time"),
                       F.timestamp_micros("_window_start").alias("window_start"),
                       F.timestamp_micros("_watermark").alias("watermark"))


def payment_log_to_table(spark: SparkSession, base: str) -> DataFrame:
    """Append every decodable message to a table bound by column position, and return what the table holds.

    createTime stays text and values are not range-checked; undecodable messages go to ``quarantine`` beside the table.
    """
    work = job_dir(spark, "payment_log_to_table")
    rows, rejected = pay.decode_to_rows(payment_log(spark, base))
    append_by_position(rows, f"{work}/payments", PAYMENT_TABLE)
    write_quarantine(rejected, f"{work}/quarantine")
    return spark.read.parquet(f"{work}/payments")


def decoded_payments(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of every decodable message."""
    return pay.decode_to_rows(payment_log(spark, base))[0]


def payment_strict_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every record that fails strict decoding, with reason and field."""
    return pay.strict_failures(payment_log(spark, base))


def payment_offset_replay(spark: SparkSession, base: str, starts: dict[int, int] | None = None,
                          mode: str = "offsets") -> DataFrame:
    """Records from per-partition start offsets (missing partitions start at the earliest)."""
    return pay.replay_from(payment_log(spark, base), starts, mode)


def republish(valid: DataFrame, partitioner: str = "every_21st", partitions: int = 2,
              fixed: int = 0) -> DataFrame:
    """Keyed JSON messages of valid payments with an output partition.

    Records are numbered r = 1, 2, ... in (partition, offset) order.
    ``partitioner``: 'every_21st' (r multiple of 21 -> 0, else 1),
    'round_robin' (r mod partitions) or 'fixed' (always ``fixed``).
    """
    ranges = F.struct("partition", F.floor(F.col("offset") / 1_000_000))
    numbered = keyed_scan(valid, [], ("partition", "offset"), ranges, position="r")
    value = F.to_json(F.struct(F.col("create_time").alias("createTime"), F.col("order_id").alias("orderId"),
                               F.col("pay_amount").alias("payAmount"), F.col("pay_platform").alias("payPlatform"),
                               F.col("province_id").alias("provinceId")),
                      {"ignoreNullFields": "false"})
    if partitioner == "every_21st":
        part = F.when(F.col("r") % 21 == 0, 0).otherwise(1)
    elif partitioner == "round_robin":
        part = F.pmod(F.col("r"), F.lit(partitions))
    elif partitioner == "fixed":
        part = F.lit(fixed)
    else:
        raise ValueError(f"unknown partitioner: {partitioner}")
    return numbered.select("r", F.col("order_id").cast("string").alias("key"), value.alias("value"),
                           part.cast("int").alias("out_partition"))


def payment_republish(spark: SparkSession, base: str) -> DataFrame:
    """Valid payments as keyed messages routed by the every-21st partitioner."""
    return republish(pay.valid_payments(payment_log(spark, base)))


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Order messages repeated verbatim count once (equal order ids are copies)."""
    return orders.dropDuplicates(["order_id"])


def enrich_payments(valid: DataFrame, orders: DataFrame, price_bound: float = 1000.0) -> DataFrame:
    """Inner join of valid payments with orders priced below ``price_bound``.

    Order copies are identical, so the price filter runs before their
    de-duplication and reaches the order scan; Spark picks the join strategy
    (broadcast when the filtered orders are small, sort-merge otherwise).
    """
    cheap = distinct_orders(orders.filter(F.col("total_price") < price_bound)
                            .select("order_id", "buyer_id", "shop", "total_price"))
    j = valid.join(cheap, "order_id")
    return j.select("partition", "offset", "order_id", "buyer_id", "shop", "total_price", "pay_amount",
                    (F.lit(1) + F.lit(2) + F.col("pay_amount")).alias("amount_plus_3"))


def payment_order_join(spark: SparkSession, base: str) -> DataFrame:
    """Valid payments joined to their orders priced below 1000."""
    valid = pay.valid_payments(payment_log(spark, base), cluster_by="order_id")
    return enrich_payments(valid, order_log(spark, base))


def reconcile(valid: DataFrame, orders: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders against payments: paid, unpaid, over/underpaid, no price, or orphan payments.

    Payments are pre-aggregated per order (partial aggregation before the
    shuffle), so the full outer join sees one row per order on each side.
    """
    paid = valid.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"),
                                         F.sum("pay_amount").alias("paid_amount"))
    o = orders.select("order_id", "total_price", F.lit(True).alias("_known"))
    j = o.join(paid, "order_id", "full_outer")
    payments = F.coalesce("payments", F.lit(0)).cast("long")
    amount = F.coalesce("paid_amount", F.lit(0.0))
    diff = amount - F.col("total_price")
    status = (F.when(F.col("_known").isNull(), "orphan")
              .when(F.col("total_price").isNull(), "no_price")
              .when(payments == 0, "unpaid")
              .when(F.abs(diff) <= tolerance, "paid")
              .when(diff > 0, "overpaid")
              .otherwise("underpaid"))
    return j.select("order_id", "total_price", payments.alias("payments"), amount.alias("paid_amount"),
                    status.alias("status"))


def order_payment_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Every order and orphan payment with its payment status."""
    valid = pay.valid_payments(payment_log(spark, base), cluster_by="order_id")
    return reconcile(valid, distinct_orders(order_log(spark, base)))


def shop_conversion_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per shop and UTC day: orders placed and paid, their amounts, and the mean wait for the first payment."""
    paid = (pay.valid_payments(payment_log(spark, base), cluster_by="order_id").groupBy("order_id")
            .agg(F.sum("pay_amount").alias("paid"), F.min("event_time").alias("first")))
    placed = order_log(spark, base).dropDuplicates(["order_id"]).select("order_id", "shop", "total_price", "create_time_ms")
    wait = F.unix_micros("first") / 1_000_000 - F.col("create_time_ms") / 1000
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("create_time_ms") / 86_400_000).cast("int"))
    return placed.join(paid, "order_id", "left").groupBy("shop", day.alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("order_value"),
        F.count("paid").alias("paid_orders"), F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid_amount"),
        F.avg(wait).alias("avg_wait_s"))


def platform_revenue_minutely(spark: SparkSession, base: str) -> DataFrame:
    """Payments and revenue per platform per one-minute event-time window."""
    valid = pay.valid_payments(payment_log(spark, base), require_platform=True)
    g = valid.groupBy(platform_label("pay_platform").alias("platform"),
                      F.window("event_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("pay_amount").alias("pay_amount"))
    return g.select("platform", F.col("w.start").alias("window_start"), "payments", "pay_amount")


def parse_timestamp_text(spark: SparkSession, base: str) -> DataFrame:
    """createTime text and its instant for every object message with a text createTime."""
    typed = pay.typed_messages(payment_log(spark, base))
    has_text = F.col("is_object") & F.col("raw_createTime").isNotNull() & F.col("value").rlike(r'"createTime"\s*:\s*"')
    rows = typed.filter(has_text).select("partition", "offset", F.col("raw_createTime").alias("create_time"),
                                         "event_time")
    return pay.dedup_positions(rows)


def province_label(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Province names of decoded rows (lenient: unknown ids give null; strict: the job fails)."""
    rows = decoded_payments(spark, base)
    return rows.select("partition", "offset", "province_id",
                       code_to_label("province_id", strict=strict).alias("province"))


def inline_rows(spark: SparkSession, base: str) -> DataFrame:
    """A literal dimension written in the job, joined to the decoded payment rows.

    The province dimension is a literal table of seven rows; the join to it is
    a broadcast of a literal of known size.
    """
    dim = spark.createDataFrame(list(enumerate(PROVINCES)), "province_id int, province string")
    rows = decoded_payments(spark, base)
    counts = rows.groupBy("province_id").agg(F.count(F.lit(1)).alias("records"))
    return dim.join(counts, "province_id", "left").select(
        "province_id", "province", F.coalesce("records", F.lit(0)).alias("records"))


def payment_arrival_lag(spark: SparkSession, base: str, delay_ms: int = 2000) -> DataFrame:
    """How far valid payments arrive behind their event time, per province and event hour.

    lag = broker_ts - createTime in milliseconds.  The percentiles and the
    count of records later than ``delay_ms`` show what a watermark delay
    would cost before it is chosen.
    """
    valid = pay.valid_payments(payment_log(spark, base), keep=("broker_ts",))
    lag = (F.unix_micros("broker_ts") - F.unix_micros("event_time")) / F.lit(1000)
    g = valid.withColumn("_lag", lag).groupBy("province_id", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("_lag", [0.5, 0.99], 10000).alias("_p"),
        F.max("_lag").alias("lag_max_ms"),
        F.count(F.when(F.col("_lag") > delay_ms, 1)).alias("later_than_delay"))
    return g.select(code_to_label("province_id").alias("province"), F.col("w.start").alias("hour_start"), "records",
                    F.col("_p")[0].alias("lag_p50_ms"), F.col("_p")[1].alias("lag_p99_ms"), "lag_max_ms",
                    "later_than_delay")


def payment_redeliveries(spark: SparkSession, base: str) -> DataFrame:
    """Valid messages delivered more than once at different log positions.

    A redelivery repeats the same message (order, createTime text, amount,
    province and platform); an order paid twice has different messages and is
    not reported here.  One row per repeated message with its number of
    deliveries and its first and last position.
    """
    valid = pay.valid_payments(payment_log(spark, base))
    msg = ["order_id", "create_time", "pay_amount", "province_id", "pay_platform"]
    g = valid.groupBy(*msg).agg(F.count(F.lit(1)).alias("deliveries"),
                                F.min(F.struct("partition", "offset")).alias("_first"),
                                F.max(F.struct("partition", "offset")).alias("_last"))
    return g.filter(F.col("deliveries") > 1).select(
        "order_id", "create_time", "pay_amount", "deliveries",
        F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"),
        F.col("_last.partition").alias("last_partition"), F.col("_last.offset").alias("last_offset"))


def product_key(col: str = "product_id"):
    """Product id as one spelling: trimmed and lower case (producers differ in both)."""
    return F.lower(F.trim(F.col(col)))


def product_revenue_daily(spark: SparkSession, base: str) -> DataFrame:
    """Paid revenue per product and UTC day of payment.

    Valid payments are joined to their order (repeated order messages count
    once) and summed per normalised product id.  Products are skewed; the sum
    is combined per task before the shuffle, so a best-selling product does
    not land whole in one task.
    """
    valid = pay.valid_payments(payment_log(spark, base), cluster_by="order_id")
    orders = distinct_orders(order_log(spark, base)).select("order_id", product_key().alias("product_id"))
    j = valid.join(orders, "order_id")
    g = j.groupBy("product_id", F.window("event_time", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("payments"), F.countDistinct("order_id").alias("orders"),
        F.sum("pay_amount").alias("revenue"))
    return g.select("product_id", F.col("w.start").alias("day_start"), "payments", "orders", "revenue")
