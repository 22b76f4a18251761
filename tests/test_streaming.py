"""Streams end equal to the batch jobs, whatever the arrival order and batch sizes, and resume."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from aguacero.plans import jobs
from aguacero.streaming import monitoring

from compare import spark_rows


def split_table(spark, sf_dir, name, parts, out_dir, seed=7):
    """Write table ``name`` shuffled into ``parts`` files under out_dir/name.parquet/."""
    df = spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))
    df.orderBy(F.rand(seed)) \
        .repartition(parts).write.parquet(os.path.join(out_dir, f"{name}.parquet"))


def data_copy(sf_dir, names):
    d = tempfile.mkdtemp(prefix="stream-data-")
    for n in names:
        shutil.copy(os.path.join(sf_dir, f"{n}.parquet"), os.path.join(d, f"{n}.parquet"))
    return d


def test_daily_stream_equals_batch_load_and_resumes(spark, sf_dir):
    full = data_copy(sf_dir, ["daily_loaded"])
    split_table(spark, sf_dir, "daily_raw", 4, full)
    # first run sees only two of the four files, the second run the rest
    part = data_copy(sf_dir, ["daily_loaded"])
    src = os.path.join(full, "daily_raw.parquet")
    dst = os.path.join(part, "daily_raw.parquet")
    os.makedirs(dst)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    for f in files[:2]:
        shutil.copy(os.path.join(src, f), dst)
    work = tempfile.mkdtemp(prefix="stream-work-")
    jobs.stream_daily_upsert(spark, part, work=work)
    for f in files[2:]:
        shutil.copy(os.path.join(src, f), dst)
    got = jobs.stream_daily_upsert(spark, part, work=work)
    assert spark_rows(got) == spark_rows(jobs.load_daily_observations(spark, sf_dir))


def test_forecast_stream_equals_batch_latest(spark, sf_dir):
    d = data_copy(sf_dir, ["forecast_loaded"])
    split_table(spark, sf_dir, "forecast_raw", 3, d)
    got = jobs.stream_latest_forecast(spark, d, work=tempfile.mkdtemp(prefix="stream-work-"))
    assert spark_rows(got) == spark_rows(jobs.latest_forecast(spark, sf_dir))


def test_files_that_wait_are_merged_at_once(spark, sf_dir):
    d, work = data_copy(sf_dir, ["daily_loaded"]), tempfile.mkdtemp(prefix="stream-work-")
    split_table(spark, sf_dir, "daily_raw", 3, d)
    jobs.stream_daily_upsert(spark, d, work=work)
    assert [f for f in os.listdir(os.path.join(work, "checkpoint", "commits")) if f.isdigit()] == ["0"]


def test_document_stream_equals_batch_landing(spark, sf_dir):
    d = data_copy(sf_dir, [])
    split_table(spark, sf_dir, "forecast_xml", 3, d)
    got = jobs.stream_forecast_documents(spark, d, work=tempfile.mkdtemp(prefix="stream-work-"))
    want = jobs.land_forecast_documents(spark, sf_dir, tempfile.mkdtemp(prefix="landing-"))
    assert spark_rows(got) == spark_rows(want)


def test_response_stream_counts_equal_batch(spark, sf_dir):
    d = data_copy(sf_dir, [])
    split_table(spark, sf_dir, "payloads", 3, d)
    got = jobs.stream_response_outcomes(spark, d, work=tempfile.mkdtemp(prefix="stream-work-"))
    assert spark_rows(got) == spark_rows(monitoring.outcome_counts(spark.read.parquet(f"{sf_dir}/payloads.parquet")))


@pytest.mark.parametrize("cut_off", ["daily", "forecast", "latest"])
def test_streams_restart_after_a_first_write_that_was_cut_off(spark, sf_dir, cut_off):
    work = tempfile.mkdtemp(prefix="stream-work-")
    # what such a write leaves: a folder with part of the files and no mark of success
    half = os.path.join(work, cut_off, "_temporary", "0")
    os.makedirs(half)
    stream, batch = ((jobs.stream_daily_upsert, jobs.load_daily_observations) if cut_off == "daily" else
                     (jobs.stream_latest_forecast, jobs.latest_forecast))
    assert spark_rows(stream(spark, sf_dir, work=work)) == spark_rows(batch(spark, sf_dir))
