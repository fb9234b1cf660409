"""Keyed merge: a later row replaces the stored row with the same key."""

from pyspark.sql import Column, DataFrame, functions as F

from quayside.operators.dedup import keep_last_by_key


def upsert(target: DataFrame, load: DataFrame, keys, seq: str = None) -> DataFrame:
    """Merge ``load`` into ``target`` by ``keys``; load rows win whole.

    When ``seq`` is given the load is first reduced to its highest-``seq`` row
    per key (and ``seq`` dropped). The merge is an anti join plus a union: the
    two sides shuffle on the key once, and a replay of the same load gives
    the same result.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if seq is not None:
        load = keep_last_by_key(load, keys, seq).drop(seq)
    load = load.select(*target.columns)
    kept = target.join(load.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(load)


def preview_upsert(target: DataFrame, load: DataFrame, key: str, seq: str) -> DataFrame:
    """What :func:`upsert` would do to each key of the load, without doing it.

    ``action`` is insert, update or unchanged. For updates ``changed_fields``
    names the fields that differ and ``lost_fields`` those of them whose stored
    value would become NULL.
    """
    fields = [c for c in target.columns if c != key]
    new = keep_last_by_key(load.select(key, seq, *fields), key, seq)
    both = new.join(target.select(key, F.struct(*fields).alias("_old")), key, "left")
    none = F.array().cast("array<string>")

    def named(condition) -> Column:
        return F.concat(*[F.when(F.col("_old").isNotNull() & condition(F.col("_old")[f], F.col(f)), F.array(F.lit(f)))
                          .otherwise(none) for f in fields])

    compared = both.select(key, F.col("_old").isNull().alias("_fresh"),
                           named(lambda old, new: ~old.eqNullSafe(new)).alias("changed_fields"),
                           named(lambda old, new: old.isNotNull() & new.isNull()).alias("lost_fields"))
    action = F.when(F.col("_fresh"), "insert").when(F.size("changed_fields") == 0, "unchanged").otherwise("update")
    return compared.select(key, action.alias("action"), "changed_fields", "lost_fields")
