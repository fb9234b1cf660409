"""Reading catalog tables with per-query read options."""

from pyspark.sql import DataFrame, SparkSession


def read_with_options(spark: SparkSession, table: str, options: dict) -> DataFrame:
    """``SELECT * FROM table WITH (options)``: the given read options override
    the table's behaviour for this query only; the definition is unchanged.

    Spark refuses a per-query option whose key the table sets explicitly, so
    tables meant to be read this way leave such options (e.g. ``sep``) at
    their format defaults.
    """
    opts = ", ".join(f"'{k}' = '{v}'" for k, v in options.items())
    return spark.sql(f"SELECT * FROM {table} WITH ({opts})")


def create_delimited_table(spark: SparkSession, table: str, location: str, columns,
                           options: dict) -> None:
    """Declare a headerless delimited-text table over ``location``."""
    cols = ", ".join(f"`{c}` STRING" for c in columns)
    opts = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING csv "
              f"OPTIONS ({opts}) LOCATION '{location}'")
