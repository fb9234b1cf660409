"""File-level comparison of landed report files."""

from pyspark.sql import DataFrame, functions as F


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files whose content equals a file that landed earlier.

    A file's content is its set of distinct (line_no, value) pairs. Each
    file gets an order-independent 128-bit fingerprint (two XOR-folded
    64-bit hashes over its distinct pairs, plus the pair count); files with
    equal fingerprints are then checked pair by pair against the group's
    original, so a hash collision can never report two different files as
    identical. Work is linear in the lines; no pairs of files are formed
    beyond each file and its one candidate original.
    """
    pairs = lines.select("file_name", "line_no", "value").distinct()
    h1 = F.xxhash64("line_no", "value")
    h2 = F.xxhash64(F.lit("quayside"), "value", "line_no")
    prints = pairs.groupBy("file_name").agg(
        F.bit_xor(h1).alias("h1"), F.bit_xor(h2).alias("h2"),
        F.count(F.lit(1)).alias("n_pairs"))
    landed = lines.groupBy("file_name").agg(F.max("file_time").alias("landed"))
    files = prints.join(landed, "file_name")
    fp = ["h1", "h2", "n_pairs"]
    originals = files.groupBy(*fp).agg(
        F.min(F.struct("landed", "file_name")).getField("file_name").alias("original"),
        F.count(F.lit(1)).alias("_copies"))
    candidates = (files.join(originals.where(F.col("_copies") > 1), fp)
                  .where(F.col("file_name") != F.col("original"))
                  .select("file_name", "original", "n_pairs"))
    # Verify: every pair of the candidate must occur in its original.
    orig_pairs = pairs.select(F.col("file_name").alias("original"), "line_no", "value")
    matched = (pairs.join(candidates, "file_name")
               .join(orig_pairs, ["original", "line_no", "value"])
               .groupBy("file_name", "original", "n_pairs")
               .agg(F.count(F.lit(1)).alias("_m")))
    return matched.where(F.col("_m") == F.col("n_pairs")).select("file_name", "original")
