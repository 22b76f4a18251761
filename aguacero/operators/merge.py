"""Keyed merges of a cleaned batch into a stored table, and the checks that gate them.

Parquet tables have no MERGE statement, so merges are expressed as joins on the
key: ``left_anti`` keeps stored rows the batch does not replace and new keys of
the batch. The stored side is first restricted to the partitions the batch can
touch, so a merge reads and shuffles only those, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(stored: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Whole-row replacement by key: stored rows absent from the batch, plus the batch.

    A null in the batch overwrites a stored value. ``batch`` must hold one row
    per key.
    """
    kept = stored.join(batch.select(*key), key, "left_anti")
    return kept.unionByName(batch.select(*stored.columns))


def one_per_key(batch: DataFrame, key: list[str]) -> DataFrame:
    """One row per key; for differing rows of one key the greatest row is kept."""
    others = [c for c in batch.columns if c not in key]
    return (batch.groupBy(*key).agg(F.max(F.struct(*others)).alias("__r"))
            .select(*key, *[F.col(f"__r.{c}").alias(c) for c in others]))


def new_keys(stored: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Batch rows (one per key) whose key is not stored: the rows an insert-if-absent appends."""
    return one_per_key(batch, key).join(stored.select(*key), key, "left_anti")


def batch_changes(batch: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Each batch key labelled 'update' when stored holds it, 'insert' otherwise."""
    marks = stored.select(*key).distinct().withColumn("__stored", F.lit(True))
    return (batch.select(*key).join(marks, key, "left")
            .select(*key, F.when(F.col("__stored"), "update").otherwise("insert").alias("change")))


def constraint_violations(stations: DataFrame, quarantine: DataFrame, inventory: DataFrame,
                          daily: DataFrame, monthly: DataFrame, forecast: DataFrame) -> DataFrame:
    """(table_name, rule, key, rows) for every violated rule; keys compared exactly."""
    cols = ["table_name", "rule", "key", "rows"]
    unknown_prov = (quarantine.groupBy(F.col("id").alias("key"))
                    .agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit("stations").alias("table_name"),
                            F.lit("unknown_province").alias("rule"), "key", "rows"))
    dup = (inventory.distinct().groupBy(F.col("indicativo").alias("key"))
           .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
           .select(F.lit("stations").alias("table_name"), F.lit("duplicate_key").alias("rule"),
                   "key", "rows"))
    ids = stations.select(F.col("id").alias("base")).distinct()

    def unknown_station(df: DataFrame, name: str) -> DataFrame:
        return (df.select("base").join(ids, "base", "left_anti")
                .groupBy(F.col("base").alias("key")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table_name"), F.lit("unknown_station").alias("rule"),
                        "key", "rows"))

    bad_mun = (forecast.where(~F.coalesce(F.col("municipio").rlike(r"^[0-9]{5}$"), F.lit(False)))
               .groupBy(F.col("municipio").alias("key")).agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit("forecast").alias("table_name"), F.lit("bad_municipality").alias("rule"),
                       "key", "rows"))
    out = unknown_prov.unionByName(dup).unionByName(unknown_station(daily, "daily")) \
        .unionByName(unknown_station(monthly, "monthly")).unionByName(bad_mun)
    return out.select("table_name", "rule", "key", F.col("rows").cast("bigint")).select(*cols)
