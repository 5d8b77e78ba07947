"""Decoding of the archived payment topic.

A topic record is ``(topic, partition, offset, msg_key, value, broker_ts)``;
``value`` is a JSON payment message with ``createTime``, ``orderId``,
``payAmount``, ``payPlatform`` and ``provinceId``.  Producers differ: numbers
may be quoted, fields may be missing or null, messages may be truncated.

Every field is first read as text with a declared schema (``from_json`` runs
in the JVM), then converted with ``try_cast`` so that a bad value is detected
instead of failing the job.  Records stored twice share ``(partition,
offset)``; decoding happens *before* de-duplication, so the shuffle carries
the narrow typed row and not the message text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tidemark.functions.timefmt import parse_wall_clock

FIELDS = ("createTime", "orderId", "payAmount", "payPlatform", "provinceId")
# Target type of each message field.
FIELD_TYPES = {"createTime": "string", "orderId": "bigint", "payAmount": "double",
               "payPlatform": "int", "provinceId": "int"}
_CORRUPT = "_corrupt_record"
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FIELDS]
                          + [T.StructField(_CORRUPT, T.StringType())])
POSITION = ("partition", "offset")
PROVINCE_COUNT = 7


def is_one_object(text: Column) -> Column:
    """Whether a text that starts with an object ends with it, too."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.ltrim(text).startswith("{") & F.coalesce(alone, F.lit(False))


def _convert(text: Column, target: str) -> Column:
    """Text to ``target``; numeric texts with surrounding spaces convert, NaN and infinities do not."""
    if target == "string":
        return text
    value = F.trim(text).try_cast(target)
    if target == "double":
        value = F.when(F.trim(text).rlike(_NUMBER), value)  # a cast alone accepts Java suffixes such as 12d
        value = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    return value


def parse_messages(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``value`` into raw text fields plus ``is_object``.

    Output: ``partition, offset, *keep, is_object, raw_<field>...``.  A value
    is an object when all of it parses as one JSON object (truncated text, text
    after the object, single quotes, arrays, scalars and ``null`` do not).
    Exploding a one-element array keeps later filters from repeating the parse.
    """
    options = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    parsed = log.select(*POSITION, *keep, "value", F.explode(F.array(F.from_json("value", RAW_SCHEMA, options))).alias("j"))
    is_object = F.col("j").isNotNull() & F.col(f"j.{_CORRUPT}").isNull() & is_one_object(F.col("value"))
    return parsed.select(*POSITION, *keep, "value", is_object.alias("is_object"),
                         *[F.col(f"j.{f}").alias(f"raw_{f}") for f in FIELDS])


def typed_messages(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed messages with each field converted to its type.

    Output adds ``create_time, order_id, pay_amount, pay_platform,
    province_id`` (null when absent, JSON null or not convertible),
    ``event_time`` (createTime read as UTC wall clock) and ``convertible``
    (every present field converted).
    """
    p = parse_messages(log, keep)
    names = {"createTime": "create_time", "orderId": "order_id", "payAmount": "pay_amount",
             "payPlatform": "pay_platform", "provinceId": "province_id"}
    converted = [_convert(F.col(f"raw_{f}"), FIELD_TYPES[f]).alias(names[f]) for f in FIELDS]
    ok = F.lit(True)
    for f in FIELDS:
        if FIELD_TYPES[f] != "string":
            ok = ok & (F.col(f"raw_{f}").isNull() | _convert(F.col(f"raw_{f}"), FIELD_TYPES[f]).isNotNull())
    return p.select(*POSITION, *keep, "value", "is_object", *[F.col(f"raw_{f}") for f in FIELDS],
                    *converted,
                    parse_wall_clock(F.col("raw_createTime")).alias("event_time"),
                    (F.col("is_object") & ok).alias("convertible"))


def is_valid_payment(require_platform: bool = False) -> Column:
    """Validity rule for revenue jobs.

    Valid: a JSON object whose createTime reads as 'yyyy-MM-dd HH:mm:ss[.f]',
    orderId is an integer, payAmount a number (or numeric text) and
    provinceId an integer 0-6.  Optionally payPlatform must be an integer too.
    """
    cond = (F.col("is_object") & F.col("event_time").isNotNull() & F.col("order_id").isNotNull()
            & F.col("pay_amount").isNotNull() & F.col("province_id").between(0, PROVINCE_COUNT - 1))
    if require_platform:
        cond = cond & F.col("pay_platform").isNotNull()
    return cond


def dedup_positions(df: DataFrame, cluster_by: str | None = None) -> DataFrame:
    """One row per (partition, offset); copies stored twice are identical.

    ``cluster_by`` names a column that is equal across copies (for example
    the order id).  The rows are then hash-partitioned by it once and the
    de-duplication reuses that partitioning, so a following join or
    aggregation on the same column needs no second shuffle.
    """
    if cluster_by is not None:
        return df.repartition(cluster_by).dropDuplicates([cluster_by, *POSITION])
    return df.dropDuplicates(list(POSITION))


def valid_payments(log: DataFrame, require_platform: bool = False, cluster_by: str | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid, de-duplicated payments with typed columns.

    Output: ``partition, offset, *keep, create_time, order_id, pay_amount,
    pay_platform, province_id, event_time``.
    """
    cols = [*POSITION, *keep, "create_time", "order_id", "pay_amount", "pay_platform", "province_id", "event_time"]
    typed = typed_messages(log, keep).filter(is_valid_payment(require_platform)).select(*cols)
    return dedup_positions(typed, cluster_by)


def decode_to_rows(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pass-through decode: ``(rows, quarantine)``.

    Rows: one per distinct (partition, offset) whose value is a JSON object
    whose present fields all convert; values are not range-checked and
    createTime is kept as text.  Quarantine: the other records with partition,
    offset, value and a reason.
    """
    typed = typed_messages(log)
    rows = (typed.filter("convertible")
            .select(*POSITION, "create_time", "order_id", "pay_amount", "pay_platform", "province_id"))
    bad = (typed.filter(~F.col("convertible"))
           .select(*POSITION, "value",
                   F.when(F.col("is_object"), "bad_type").otherwise("malformed").alias("reason")))
    return dedup_positions(rows), dedup_positions(bad)


def strict_failures(log: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Every record that fails strict decoding, with the reason and first failing field.

    'malformed' when value is not a JSON object; else 'missing_field' when a
    required field is absent or JSON null; else 'bad_type' when a value does
    not convert (createTime must be JSON text).  With ``fail_fast`` the query
    raises on the first failing record instead.
    """
    typed = typed_messages(log)
    missing = F.coalesce(*[F.when(F.col(f"raw_{f}").isNull(), F.lit(f)) for f in FIELDS])
    text_time = F.col("value").rlike(r'"createTime"\s*:\s*"')

    def bad(f: str) -> Column:
        if FIELD_TYPES[f] == "string":
            return ~text_time
        return _convert(F.col(f"raw_{f}"), FIELD_TYPES[f]).isNull()

    bad_field = F.coalesce(*[F.when(bad(f), F.lit(f)) for f in FIELDS])
    reason = (F.when(~F.col("is_object"), "malformed")
              .when(missing.isNotNull(), "missing_field")
              .when(bad_field.isNotNull(), "bad_type"))
    field = F.when(F.col("is_object"), F.coalesce(missing, bad_field))
    out = typed.select(*POSITION, reason.alias("reason"), field.alias("field")).filter(F.col("reason").isNotNull())
    if fail_fast:
        out = out.withColumn("reason", F.raise_error(F.concat(
            F.lit("bad payment record at partition "), F.col("partition").cast("string"),
            F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "), F.col("reason"))).cast("string"))
    return dedup_positions(out)


def replay_from(log: DataFrame, starts: dict[int, int] | None = None, mode: str = "offsets") -> DataFrame:
    """Records of an archived topic from chosen start positions.

    ``mode`` is 'earliest' (everything), 'latest' (nothing on an archive) or
    'offsets': per-partition start offsets from ``starts``; partitions missing
    from the map start at their earliest record.  The map is a literal map
    column, so no join is needed however large the log.
    """
    base = dedup_positions(log.select(*POSITION, "value"))
    if mode == "earliest" or (mode == "offsets" and not starts):
        return base
    if mode == "latest":
        return base.filter(F.lit(False))
    if mode != "offsets":
        raise ValueError(f"unknown start mode: {mode}")
    m = F.create_map(*[x for p, o in sorted(starts.items()) for x in (F.lit(int(p)), F.lit(int(o)))])
    start = F.coalesce(F.try_element_at(m, F.col("partition")), F.lit(None).cast("long"))
    return base.filter(start.isNull() | (F.col("offset") >= start))


def from_broker(records: DataFrame) -> DataFrame:
    """Records of a message-broker source (binary key and value, ``timestamp``) in the
    archived-log shape used here: topic, partition, offset, msg_key, value, broker_ts."""
    return records.select("topic", "partition", "offset", F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("value"), F.col("timestamp").alias("broker_ts"))


def to_broker(messages: DataFrame, topic: str) -> DataFrame:
    """Keyed messages (key, value, out_partition) in the shape a broker sink writes."""
    return messages.select(F.lit(topic).alias("topic"), F.col("key").cast("binary").alias("key"),
                           F.col("value").cast("binary").alias("value"), F.col("out_partition").alias("partition"))
