"""Station inventory: province resolution, coordinates, quarantine and name reports.

Province names are matched through a lookup built from the ``provinces`` table
(its names and aliases, normalised alike); the lookup has a fixed, small size
and is broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aguacero.functions.geo import dms_to_decimal
from aguacero.functions.names import normalize_province_name
from aguacero.functions.numbers import is_present, to_double
from aguacero.operators.cleaning import any_of
from aguacero.session import join_small

STATION_FIELDS = ["provincia", "nombre", "indsinop", "latitud", "longitud", "altitud"]
STATION_COLUMNS = ["id", "provincia", "nombre", "indsinop", "latitud", "longitud", "altitud"]


def province_lookup(provinces: DataFrame) -> DataFrame:
    """(norm_name, code) for every province name and alias, normalised."""
    spellings = F.concat(F.array(F.col("name")), F.coalesce(F.col("aliases"), F.array()))
    return (provinces
            .select("code", F.explode(spellings).alias("spelling"))
            .select(normalize_province_name(F.col("spelling")).alias("norm_name"), "code")
            .dropDuplicates(["norm_name"]))


def resolve_provinces(inventory: DataFrame, provinces: DataFrame) -> DataFrame:
    """Inventory rows with ``code``: the matched province code, null when unresolved."""
    lookup = province_lookup(provinces).withColumnRenamed("code", "__code")
    rows = inventory.withColumn("__norm", normalize_province_name(F.col("provincia")))
    joined = join_small(rows, lookup, rows["__norm"] == lookup["norm_name"], "left")
    return joined.drop("norm_name", "__norm").withColumnRenamed("__code", "code")


def usable_inventory(inventory: DataFrame) -> DataFrame:
    """Drops rows whose six fields other than the id are all null or blank."""
    return inventory.where(
        F.col("indicativo").isNotNull() & any_of(is_present(F.col(c)) for c in STATION_FIELDS)
    )


def curate_station_rows(resolved: DataFrame) -> DataFrame:
    """Typed station rows (one per inventory row) from resolved inventory rows."""
    return resolved.select(
        F.col("indicativo").alias("id"),
        F.col("code").alias("provincia"),
        "nombre", "indsinop",
        dms_to_decimal(F.col("latitud")).alias("latitud"),
        dms_to_decimal(F.col("longitud")).alias("longitud"),
        to_double(F.col("altitud")).alias("altitud"),
    )


def clean_stations(inventory: DataFrame, provinces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stations, quarantine).

    stations: one row per distinct id whose province resolves; when one id
    carries differing rows, the greatest row is kept. quarantine: inventory
    rows whose province is null or unmatched, with the raw name.
    """
    resolved = resolve_provinces(usable_inventory(inventory), provinces)
    good = curate_station_rows(resolved.where(F.col("code").isNotNull()))
    stations = (good.groupBy("id")
                .agg(F.max(F.struct(*STATION_COLUMNS[1:])).alias("s"))
                .select("id", *[F.col(f"s.{c}").alias(c) for c in STATION_COLUMNS[1:]]))
    quarantine = (resolved.where(F.col("code").isNull())
                  .select(F.col("indicativo").alias("id"),
                          F.col("provincia").alias("raw_provincia"),
                          *[c for c in STATION_FIELDS if c != "provincia"]))
    return stations, quarantine


def canonical_province_names(inventory: DataFrame, provinces: DataFrame) -> DataFrame:
    """Each distinct raw name mapped to its group's first name; unknown names trimmed, unchanged.

    A group is a province's name followed by its aliases; the match is exact
    (case and accents as written) on the trimmed text.
    """
    members = provinces.select(
        F.col("name").alias("canonical_name"),
        F.explode(F.concat(F.array(F.col("name")), F.coalesce(F.col("aliases"), F.array())))
        .alias("member"),
    ).groupBy("member").agg(F.min("canonical_name").alias("canonical_name"))
    raw = (inventory.where(F.col("provincia").isNotNull())
           .select(F.col("provincia").alias("raw_name")).distinct()
           .withColumn("__t", F.trim(F.col("raw_name"))))
    joined = join_small(raw, members, raw["__t"] == members["member"], "left")
    return joined.select("raw_name", F.coalesce(F.col("canonical_name"), F.col("__t")).alias("canonical"))


def unknown_province_names(inventory: DataFrame, provinces: DataFrame) -> DataFrame:
    """Raw spellings that resolve to no province code, with the stations using each."""
    resolved = resolve_provinces(inventory, provinces)
    return (resolved.where(F.col("code").isNull())
            .groupBy(F.col("provincia").alias("raw_name"))
            .agg(F.countDistinct("indicativo").alias("stations")))
