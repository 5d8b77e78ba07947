"""Stored tables whose partitions are replaced one by one.

A load usually touches few partitions of a large table.  ``replace`` writes the new content
of those as a new version and then records which partitions it holds; readers take each
partition from the newest version that lists it.  So a reader never sees half a load, a
load that broke off changes nothing, earlier versions stay readable, and no file is ever
overwritten or deleted.  One writer at a time may change a table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

VERSION = "version"


class PartitionedTable:
    """A table below ``path`` with the fields of ``schema`` (DDL), partitioned by the ``layout`` fields."""

    def __init__(self, path: str, schema: str, layout: Sequence[str]):
        self.path = path.rstrip("/")
        self.schema = T.StructType.fromDDL(schema)
        self.layout = list(layout)

    def _listed(self, spark: SparkSession) -> list:
        """Each partition with its newest versions; one small row for each partition of each load."""
        fields = [T.StructField(VERSION, T.LongType()), *(self.schema[c] for c in self.layout)]
        try:
            return spark.read.schema(T.StructType(fields)).parquet(f"{self.path}/_versions").collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def version(self, spark: SparkSession) -> int:
        """Number of the last complete load; 0 for an empty table."""
        return max((r[VERSION] for r in self._listed(spark)), default=0)

    def _is(self, partitions: Sequence[tuple]) -> Column:
        """Whether a row lies in one of the partitions; only partition columns, so others aren't even opened."""
        name = lambda values: "/".join("\x00" if v is None else str(v) for v in values)
        column = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in self.layout])
        return column.isin([name(p) for p in partitions])

    def read(self, spark: SparkSession, upto: int | None = None, only: Sequence[tuple] | None = None) -> DataFrame:
        """Current rows, or those of version ``upto``; with ``only``, just those partitions (tuples of layout values)."""
        newest: dict[tuple, int] = {}
        for row in self._listed(spark):
            where = tuple(row[c] for c in self.layout)
            if (upto is None or row[VERSION] <= upto) and (only is None or where in only):
                newest[where] = max(row[VERSION], newest.get(where, 0))
        parts = []
        for version in sorted(set(newest.values())):
            rows = spark.read.schema(self.schema).parquet(f"{self.path}/{VERSION}={version}")
            parts.append(rows.where(self._is([p for p, v in newest.items() if v == version])))
        return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], self.schema)

    def partitions_of(self, rows: DataFrame) -> list[tuple]:
        """The partitions that ``rows`` fall into."""
        return [tuple(r) for r in rows.select(*self.layout).distinct().collect()]

    def replace(self, rows: DataFrame, partitions: Sequence[tuple] | None = None) -> int:
        """Make ``rows`` the whole content of ``partitions`` (by default, of those they fall into); returns the version.

        A listed partition without rows is empty from then on, without leaving a folder.
        """
        spark = rows.sparkSession
        version = self.version(spark) + 1
        while self._started(spark, version):  # a load that broke off, or one without rows
            version += 1
        if partitions is None or partitions:
            path = f"{self.path}/{VERSION}={version}"
            fields = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
            # Spark splits large partitions over several files and gathers small ones.
            rows.select(*fields).hint("rebalance", *self.layout).write.mode("error").partitionBy(*self.layout).parquet(path)
            if partitions is None:  # the folders tell, so the rows are computed once
                partitions = self.partitions_of(spark.read.schema(self.schema).parquet(path))
        if partitions:
            done = spark.createDataFrame([(version, *p) for p in partitions], T.StructType(
                [T.StructField(VERSION, T.LongType()), *(self.schema[c] for c in self.layout)]))
            done.coalesce(1).write.mode("append").parquet(f"{self.path}/_versions")
        return version

    def _started(self, spark: SparkSession, version: int) -> bool:
        try:
            spark.read.schema(self.schema).parquet(f"{self.path}/{VERSION}={version}")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True
