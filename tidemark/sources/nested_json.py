"""JSON lines with nested fields, read with a declared schema.

``tag`` arrives as a JSON boolean or as the text "true"/"false", so it is
read as text and converted; the other fields use their declared types
directly and any value that does not convert marks the whole line as
unreadable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from tidemark.sources.payments import is_one_object

_CORRUPT = "_corrupt_record"
ROW_TYPE = T.StructType([T.StructField("booleanField", T.BooleanType()),
                         T.StructField("intField", T.IntegerType())])
# Schema as read from the text; b_date and tag are converted afterwards.
READ_SCHEMA = T.StructType([
    T.StructField("ts", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("b_date", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("strings", T.ArrayType(T.StringType())),
    T.StructField("obj_map", T.MapType(T.StringType(), T.StringType())),
    T.StructField("obj_set", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("obj_row", ROW_TYPE),
    T.StructField(_CORRUPT, T.StringType()),
])
DATE_LAYOUT = r"^\d{4}-\d{2}-\d{2}$"


def decode_lines(lines: DataFrame, key: str = "line_no", text: str = "line",
                 fail_fast: bool = False) -> tuple[DataFrame, DataFrame]:
    """Decode JSON lines: ``(rows, quarantine)``.

    Rows: ``key, ts, name, b_date, tag, strings, obj_map, obj_set, obj_row``.
    Quarantine: ``key, line, reason`` for lines that are not a JSON object or
    hold a value that does not convert.  With ``fail_fast`` the first such line
    fails the query.
    """
    j = F.from_json(text, READ_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE",
                                           "allowSingleQuotes": "false"})
    p = lines.select(key, text, F.explode(F.array(j)).alias("j"))
    tag_text = F.col("j.tag")
    tag = F.when(tag_text == "true", True).when(tag_text == "false", False)
    b_text = F.col("j.b_date")
    b_date = F.when(b_text.rlike(DATE_LAYOUT), b_text.try_cast("date"))
    is_object = F.col("j").isNotNull() & F.col(f"j.{_CORRUPT}").isNull() & is_one_object(F.col(text))
    converts = (tag_text.isNull() | tag.isNotNull()) & (b_text.isNull() | b_date.isNotNull())
    ok = is_object & converts
    checked = p.select(key, text, ok.alias("_ok"), F.col("j.ts").alias("ts"), F.col("j.name").alias("name"),
                       b_date.alias("b_date"), tag.alias("tag"), F.col("j.strings").alias("strings"),
                       F.col("j.obj_map").alias("obj_map"), F.col("j.obj_set").alias("obj_set"),
                       F.col("j.obj_row").alias("obj_row"))
    if fail_fast:
        checked = checked.withColumn("_ok", F.when(F.col("_ok"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unreadable line "), F.col(key).cast("string")))).cast("boolean"))
    rows = checked.filter("_ok").drop("_ok", text)
    bad = checked.filter(~F.col("_ok")).select(key, text, F.lit("unreadable").alias("reason"))
    return rows, bad
