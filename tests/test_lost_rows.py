"""Rows that a load, a stream or an extraction could lose."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from aguacero.operators import merge
from aguacero.plans import jobs
from compare import spark_rows


@pytest.fixture(scope="module")
def folder(spark, sf_dir, tmp_path_factory):
    """The sample tables, with a raw row dated in the year before its file's."""
    path = str(tmp_path_factory.mktemp("tables"))
    for name in os.listdir(sf_dir):
        if name != "daily_raw.parquet":
            shutil.copy(os.path.join(sf_dir, name), path)
    raw = spark.read.parquet(f"{sf_dir}/daily_raw.parquet")
    stray = raw.where("year = '2026' and tmax is not null and fecha is not null").limit(1).withColumns(
        {"fecha": F.lit("1999-12-31"), "tmax": F.lit("12,5")})
    raw.union(stray).repartition(3).write.parquet(f"{path}/daily_raw.parquet")
    return path


def test_load_restart_and_stream_keep_a_row_dated_outside_its_file(spark, folder):
    loaded = jobs.load_daily_observations(spark, folder)
    assert loaded.where((F.col("fecha") == dt.date(1999, 12, 31)) & (F.col("tmax") == 12.5)).count() >= 1
    want = spark_rows(loaded)
    assert spark_rows(jobs.restart_daily_load(spark, folder).select(*loaded.columns)) == want
    assert spark_rows(jobs.stream_daily_upsert(spark, f"file://{folder}").select(*loaded.columns)) == want


def payload(n: int, url: str, body: str):
    return (n, url, dt.datetime(2027, 1, 8, 0, n), 200, body)


def test_merged_stations_keep_those_that_left_and_take_nulls(spark):
    stored = spark.createDataFrame([("1", "a", 1.0), ("2", "b", 2.0)], "id string, nombre string, altitud double")
    batch = spark.createDataFrame([("2", None, 3.0), ("02", "c", 4.0)], stored.schema)
    assert {tuple(r) for r in merge.upsert(stored, batch, ["id"]).collect()} == {("1", "a", 1.0), ("2", None, 3.0), ("02", "c", 4.0)}
