"""Where jobs keep their own intermediate tables, checkpoints and versions.

The root is the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), so every executor sees the same files and a lost
executor never takes state with it.
"""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (HDFS, object store or shared mount)")
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/quayside/{label}/{uuid.uuid4().hex}"


def store(df: DataFrame, path: str, batch_bytes: int = None) -> DataFrame:
    """Write an intermediate table once and read it back.

    That cuts lineage, so lost executors cost one step at most, and it lets
    Spark delete the step's shuffle files as soon as the table is written,
    which keeps a job of many steps within the disk that its largest step needs.
    ``batch_bytes`` bounds the batches of rows that Python functions get, so that
    long rows don't add up in memory.
    """
    spark = df.sparkSession
    settings = {SHUFFLE_CLEANUP: "true"} | ({BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is nothing at that path.

    Any other failure is raised: a table that cannot be read is not a new one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def clear(spark: SparkSession, path: str) -> None:
    """Empty an intermediate table that this run has written and no longer
    needs, to free its disk. Frames that still read it must not be used again."""
    spark.range(0).write.mode("overwrite").parquet(path)
