"""The end-to-end run, the restartable load and the incremental weekly refresh."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from aguacero import schemas as sc
from aguacero.operators import forecast, refresh, rollups
from aguacero.plans import jobs, pipeline
from aguacero.sources.versioned import LoadInterrupted, VersionedTable

from compare import spark_rows


def test_run_update_is_repeatable(spark, sf_dir):
    wh = tempfile.mkdtemp(prefix="warehouse-")
    first = {r.dataset: (r.rows, r.status) for r in pipeline.run_update(spark, sf_dir, wh, "r1").collect()}
    assert first["daily"][0] == jobs.load_daily_observations(spark, sf_dir).count()
    assert first["latest_forecast"][0] == jobs.latest_forecast(spark, sf_dir).count()
    assert all(s == "written" for _, s in first.values())
    weekly = VersionedTable(spark, os.path.join(wh, "province_weekly")).read()
    assert spark_rows(weekly) == spark_rows(jobs.province_weekly(spark, sf_dir))
    second = {r.dataset: (r.rows, r.status) for r in pipeline.run_update(spark, sf_dir, wh, "r2").collect()}
    assert second == first
    assert spark_rows(VersionedTable(spark, os.path.join(wh, "province_weekly")).read()) == spark_rows(weekly)
    pipeline.serving_views(spark, wh)
    for day in (jobs.OUTLOOK_FROM, dt.date(2026, 10, 3)):
        served = spark.sql(f"SELECT * FROM province_outlook(DATE'{day}')")
        assert spark_rows(served) == spark_rows(jobs.province_outlook(spark, sf_dir, day)) and not served.isEmpty()


@pytest.fixture
def folder(sf_dir, tmp_path):
    """A copy of the sample tables, to change some of them."""
    path = str(tmp_path / "tables")
    os.mkdir(path)
    for name in os.listdir(sf_dir):
        shutil.copyfile(os.path.join(sf_dir, name), os.path.join(path, name))
    return path


def replace_table(df, path: str, name: str) -> None:
    """Put ``df`` in the place of a copied table."""
    df.toPandas().to_parquet(f"{path}/{name}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)


def test_second_run_merges_stations_and_skips_unchanged_observations(spark, folder, tmp_path):
    wh = str(tmp_path / "warehouse")
    first = {r.dataset: r.rows for r in pipeline.run_update(spark, folder, wh, "r1").collect()}
    with pytest.raises(ValueError):
        pipeline.run_update(spark, folder, wh, "r1")
    years = sorted(os.listdir(f"{wh}/daily/version=r1"))
    inventory = spark.read.parquet(f"{folder}/station_inventory.parquet")
    replace_table(inventory.limit(3), folder, "station_inventory")
    later = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    second = {r.dataset: (r.rows, r.status)
              for r in pipeline.run_update(spark, folder, wh, "r2", run_start=later).collect()}
    assert second["stations"] == (first["stations"], "written")
    assert second["daily"] == (first["daily"], "skipped") and second["province_weekly"][1] == "skipped"
    assert second["forecast"] == (first["forecast"], "written")
    # a further load leaves the years alone that its batch does not touch
    pipeline.run_update(spark, folder, wh, "r3")
    rewritten = [y for y in os.listdir(f"{wh}/daily/version=r3") if y.startswith("year=")]
    assert set(rewritten) < set(years)


def test_latest_forecast_takes_up_added_issues_only(spark, sf_dir, tmp_path):
    w = pipeline.Warehouse(spark, sf_dir, str(tmp_path / "warehouse"), "r0", jobs.AS_OF)
    stored = w.before["forecast"]
    late = F.pmod(F.xxhash64(*sc.FORECAST_KEY), F.lit(3))
    for n, rows in enumerate([stored.where(late == 2), stored.where(late == 0), stored.where(late == 1), stored.limit(0)]):
        w.run_id = f"r{n}"
        w.tables["forecast"].add(w.run_id, rows)
        if n == 1:
            continue  # a run that stopped here leaves its rows to the next one
        w.refresh_latest_forecast()
        latest = w.tables["latest_forecast"].read()
        assert spark_rows(latest) == spark_rows(forecast.latest_forecast(w.stored("forecast"))) and not latest.isEmpty()
        if n == 2:
            last = w.tables["newest_values"].last_finished()
            assert w.tables["forecast"].parts_written_since(last) == set()


def test_province_tables_follow_changed_years_and_moved_stations(spark, folder, tmp_path):
    def province_days(warehouse):
        pipeline.run_update(spark, folder, warehouse)
        tables = {n: VersionedTable(spark, f"{warehouse}/{n}").read() for n in ("daily", "monthly", "stations")}
        return (VersionedTable(spark, f"{warehouse}/province_daily").read(), rollups.province_daily(
            rollups.province_daily_stats(tables["daily"], tables["stations"]),
            rollups.province_monthly_stats(tables["monthly"], tables["stations"])))

    wh = str(tmp_path / "warehouse")
    first, _ = province_days(wh)
    raw = spark.read.parquet(f"{folder}/daily_raw.parquet")
    warmer = F.when(F.col("fecha") == "2026-11-20", "51,5").otherwise(F.col("tmax"))
    replace_table(raw.withColumn("tmax", warmer), folder, "daily_raw")
    second, want = province_days(wh)
    assert spark_rows(second) == spark_rows(want)
    assert {r.fecha for r in second.subtract(first).collect()} == {dt.date(2026, 11, 20)}
    inventory = spark.read.parquet(f"{folder}/station_inventory.parquet")
    [province] = spark.read.parquet(f"{folder}/provinces.parquet").where("code = '28'").collect()
    replace_table(inventory.withColumn("provincia", F.lit(province.name)), folder, "station_inventory")
    third, want = province_days(wh)
    assert spark_rows(third) == spark_rows(want) and third.where("provincia <> '28'").isEmpty()


def test_chosen_feeds_are_refused_as_a_whole(spark, folder, tmp_path):
    stations = jobs.load_stations(spark, folder)
    known = [r.id for r in stations.collect()]
    raw = spark.read.parquet(f"{folder}/daily_raw.parquet")
    run = {r.dataset: r for r in pipeline.run_chosen_feeds(spark, folder, str(tmp_path / "a")).collect()}
    unknown = jobs.daily_batch(spark, folder).where(~F.col("base").isin(known)).count()
    stored = spark.read.parquet(f"{folder}/daily_loaded.parquet").count()
    assert unknown > 0 and tuple(run["daily"])[1:] == ("refused", unknown, stored)
    assert (run["forecast"].status, run["monthly"].status, run["monthly"].rows) == ("not run", "not chosen", 0)
    replace_table(raw.where(F.col("base").isin(known)), folder, "daily_raw")
    run = {r.dataset: r for r in pipeline.run_chosen_feeds(spark, folder, str(tmp_path / "b")).collect()}
    assert (run["daily"].status, run["forecast"].status) == ("written", "written")
    assert run["daily"].rows == jobs.load_daily_observations(spark, folder).count()
    with pytest.raises(ValueError):
        pipeline.run_chosen_feeds(spark, folder, str(tmp_path / "c"), [])


def test_restart_finishes_an_interrupted_load(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="daily-")
    try:
        pipeline.restart_daily_load(spark, sf_dir, root, stop_after=2)
        raise AssertionError("the load should have stopped")
    except LoadInterrupted:
        pass
    table = VersionedTable(spark, root)
    assert table.read() is None
    assert len(table.committed_years("daily")) == 2
    got = pipeline.restart_daily_load(spark, sf_dir, root)
    want = spark_rows(jobs.load_daily_observations(spark, sf_dir))
    assert spark_rows(got) == want
    # restarting after completion changes nothing
    assert spark_rows(pipeline.restart_daily_load(spark, sf_dir, root)) == want


def test_several_years_are_written_at_once(spark, tmp_path):
    both = threading.Barrier(2, timeout=60)

    def rows_of_year(y):
        both.wait()  # goes on only when two years are under way
        return spark.range(y, y + 1)

    table = VersionedTable(spark, str(tmp_path / "table"))
    table.write_by_year("r", [2024, 2025], rows_of_year)
    assert sorted(r.id for r in table.read().collect()) == [2024, 2025]


def test_a_restart_goes_on_with_the_batch_that_is_written(spark, sf_dir, tmp_path, monkeypatch):
    with pytest.raises(LoadInterrupted):
        pipeline.restart_daily_load(spark, sf_dir, str(tmp_path), stop_after=1)
    monkeypatch.setattr(jobs, "daily_batch", lambda *a: pytest.fail("the batch was written before"))
    assert pipeline.restart_daily_load(spark, sf_dir, str(tmp_path)).count() == jobs.load_daily_observations(spark, sf_dir).count()


def test_an_observation_batch_is_not_dealt_by_year_before_it_is_merged(spark, sf_dir, tmp_path):
    batch = pipeline.Warehouse(spark, sf_dir, str(tmp_path), "r", jobs.AS_OF).observations("daily")
    assert batch.inputFiles() and not any("year=" in f for f in batch.inputFiles())
    assert spark_rows(batch.select(*sc.DAILY_COLUMNS)) == spark_rows(jobs.daily_batch(spark, sf_dir))


def test_a_refresh_compares_only_what_province_tables_hold(spark, sf_dir, monkeypatch):
    compared, touched = [], refresh.touched_province_days
    monkeypatch.setattr(refresh, "touched_province_days", lambda *a: compared.extend((a[1], a[3])) or touched(*a))
    jobs.refresh_touched_weeks(spark, sf_dir)
    assert [set(c.columns) - {"base", "fecha"} for c in compared] == [set(rollups.DAILY_MEASURES), set(rollups.MONTHLY_AVG)]


def test_refresh_equals_full_recomputation(spark, sf_dir):
    pdaily, weekly = jobs.refreshed_province_tables(spark, sf_dir)
    assert spark_rows(pdaily) == spark_rows(jobs.province_daily(spark, sf_dir))
    assert spark_rows(weekly) == spark_rows(jobs.province_weekly(spark, sf_dir))
