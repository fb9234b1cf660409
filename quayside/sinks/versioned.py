"""A table folder that changes by publishing complete new versions.

Each version is written to its own sub-folder by an ordinary Spark write;
only after that write has committed is the version recorded in the folder's
commit log (one small appended file per version). Readers resolve the latest
recorded version, so a failed or running write is never visible, and a
version can be rewritten from its own input (the table is read before the
new version is published).
"""

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F


class VersionedTable:
    """``bucket_by=(n, column)`` stores every version bucketed on ``column``
    (a catalog table over the version folder), so joins and merges on that
    column read the stored side without a shuffle."""

    def __init__(self, spark: SparkSession, path: str, bucket_by=None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.bucket_by = bucket_by

    def _table_name(self, version: str) -> str:
        digest = uuid.uuid5(uuid.NAMESPACE_URL, self.path).hex[:12]
        return f"quayside_{digest}_{version}"

    @property
    def _log(self) -> str:
        return self.path + "/_versions"

    def current(self):
        """Name of the latest published version, or None."""
        try:
            log = self.spark.read.json(self._log)
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        row = log.agg(F.max_by("version", "published")).first()
        return row[0] if row else None

    def read(self) -> DataFrame:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no published version under {self.path}")
        if not self.bucket_by:
            return self.spark.read.parquet(f"{self.path}/{version}")
        name = self._table_name(version)
        if not self.spark.catalog.tableExists(name):
            n, column = self.bucket_by
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet "
                           f"CLUSTERED BY (`{column}`) INTO {n} BUCKETS "
                           f"LOCATION '{self.path}/{version}'")
        return self.spark.table(name)

    def exists(self) -> bool:
        return self.current() is not None

    def publish(self, df: DataFrame, partition_by=None) -> str:
        """Write ``df`` as a new version and record it once fully written."""
        version = f"v{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if self.bucket_by:
            n, column = self.bucket_by
            writer.bucketBy(n, column).format("parquet") \
                .option("path", f"{self.path}/{version}").saveAsTable(self._table_name(version))
        else:
            writer.parquet(f"{self.path}/{version}")
        entry = self.spark.createDataFrame(
            [(version, time.time_ns())], "version string, published long")
        entry.coalesce(1).write.mode("append").json(self._log)
        return version
