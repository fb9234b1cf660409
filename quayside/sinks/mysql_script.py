"""SQL scripts that load report rows into MySQL, for databases the cluster cannot reach.

The folder ``create`` holds the script that makes the table, ``rows`` those that fill
it. They can run in any order after it, each through the ``mysql`` client.
"""

from pyspark.sql import Column, DataFrame, functions as F

from quayside.schema import FIELD_WIDTHS, STATIC_FIELDS
from quayside.workspace import store

# A character takes 4 bytes at most, escaped or not. So many of the widest rows stay
# below 4 MB, the smallest limit for one statement that MySQL versions come with.
STATEMENT_ROWS = 1_000

ESCAPES = {"\\": "\\\\", "'": "\\'", "\0": "\\0", "\n": "\\n", "\r": "\\r"}


def sql_text(value: Column) -> Column:
    """The value as MySQL reads it by default: NULL, or quoted text."""
    for character, escaped in ESCAPES.items():
        value = F.replace(value, F.lit(character), F.lit(escaped))
    return F.coalesce(F.concat(F.lit("'"), value, F.lit("'")), F.lit("NULL"))


def create_statement(table: str) -> str:
    fields = ", ".join(f"`{f}` VARCHAR({FIELD_WIDTHS[f]})" for f in STATIC_FIELDS)
    return (f"CREATE TABLE IF NOT EXISTS `{table}` (`id` BIGINT NOT NULL AUTO_INCREMENT PRIMARY KEY, {fields}) "
            "DEFAULT CHARSET = utf8mb4;")


def write_mysql_scripts(rows: DataFrame, table: str, path: str) -> DataFrame:
    """Write the scripts for ``rows`` under ``path``; return ``rows`` with ``row_sql``,
    the text that inserts each, in place of the 27 fields.

    An id of 0 makes the database assign the next one.
    """
    spark, others = rows.sparkSession, [c for c in rows.columns if c not in STATIC_FIELDS]
    values = F.concat_ws(",", F.lit("(0"), *[sql_text(F.col(f)) for f in STATIC_FIELDS])
    stored = store(rows.select(*others, F.concat(values, F.lit(")")).alias("row_sql"))
                   .withColumn("row", F.monotonically_increasing_id()), path + "/rendered")
    spark.createDataFrame([(create_statement(table),)], "value string").coalesce(1).write.text(path + "/create")
    statements = stored.groupBy(F.expr(f"row div {STATEMENT_ROWS}")).agg(F.array_join(F.collect_list("row_sql"), ",\n").alias("rows"))
    statements.select(F.concat(F.lit(f"SET NAMES utf8mb4;\nINSERT INTO `{table}` VALUES\n"), "rows", F.lit(";"))
                      .alias("value")).write.text(path + "/rows")
    return stored.drop("row")
