"""Scalar functions registered by name for SQL, and their DataFrame twins.

SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``) are inlined by the
optimizer, so calling them from SQL costs the same as the built-in
expression.  ``pass_by_udf`` is the Arrow-batched Python form of the prefix
function for callers that need Python logic.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tidemark.functions.labels import PROVINCES
from tidemark.workers import ship_by_value

ship_by_value(__name__)

PREFIX = "pass_by_"


def pass_by(text: Column | str) -> Column:
    """'pass_by_' followed by the text; null stays null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.concat(F.lit(PREFIX), t)


@pandas_udf(StringType())
def pass_by_udf(text: pd.Series) -> pd.Series:
    """Python form of ``pass_by``, Arrow-batched; null stays null."""
    return text.map(lambda s: None if s is None else PREFIX + s)


def _sql_array(values) -> str:
    return "array(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


FUNCTIONS = {
    "pass_by": f"(s STRING) RETURNS STRING RETURN concat('{PREFIX}', s)",
    "province_name": ("(id INT) RETURNS STRING RETURN CASE WHEN id BETWEEN 0 AND "
                      f"{len(PROVINCES) - 1} THEN get({_sql_array(PROVINCES)}, id) END"),
    "person_row": ("(name STRING, age INT) RETURNS STRUCT<name: STRING, age: INT> "
                   "RETURN named_struct('name', name, 'age', age)"),
    "to_multiset": ("(a ARRAY<STRING>) RETURNS MAP<STRING, INT> RETURN map_from_entries(transform("
                    "array_distinct(filter(a, x -> x IS NOT NULL)), "
                    "x -> struct(x AS key, size(filter(a, y -> y = x)) AS value)))"),
    "epoch_ms_to_second": "(ms BIGINT) RETURNS TIMESTAMP RETURN timestamp_seconds(floor(ms / 1000))",
    "utc_now": "() RETURNS TIMESTAMP RETURN current_timestamp()",
}


def register_functions(spark: SparkSession) -> list[str]:
    """Register the project's scalar functions as temporary SQL functions; returns their names."""
    for name, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    spark.udf.register("pass_by_py", pass_by_udf)
    return [*FUNCTIONS, "pass_by_py"]


def list_functions(spark: SparkSession) -> DataFrame:
    """Names of the registered user functions (``SHOW USER FUNCTIONS``)."""
    return spark.sql("SHOW USER FUNCTIONS")


class SeriesPlusRows:
    """Row-wise table function on two aligned series: ``(long)(a + b + addend)``.

    Rows where either input is null or NaN give no output; the sum is in
    double, truncated toward zero and clamped to the 64-bit range; ``addend``
    is taken as a 32-bit float.  The DataFrame form
    ``operators.timeseries.series_plus`` computes the same in generated code.
    """

    def eval(self, a, b, addend=0.0):
        import math

        import numpy as np

        if a is None or b is None or math.isnan(a) or math.isnan(b):
            return
        x = a + b + float(np.float32(addend))
        if math.isnan(x):
            return
        limit = 9223372036854775807
        yield (limit if x >= 9.223372036854775807e18 else -limit - 1 if x <= -9.223372036854775808e18 else int(x),)


def register_series_plus(spark: SparkSession, name: str = "series_plus") -> None:
    """Register ``SeriesPlusRows`` for SQL, e.g. ``SELECT * FROM t, LATERAL series_plus(t.a, t.b)``."""
    from pyspark.sql.functions import udtf

    spark.udtf.register(name, udtf(SeriesPlusRows, returnType="plus: bigint"))
