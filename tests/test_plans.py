"""Physical plans: filters reach the scan, small dimensions are broadcast, no Python in the core jobs."""

from __future__ import annotations

import gzip

from aguacero.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_load_scans_the_raw_feed_once_with_the_year_filter(spark, sf_dir):
    p = plan(jobs.load_daily_observations(spark, sf_dir))
    assert "PushedFilters: [In(year," in p
    raw_scans = [line for line in p.splitlines() if "FileScan parquet" in line and "landed_at" in line]
    assert len(raw_scans) == 1
    # the unused raw columns (station fields repeated in each row, source_url) are not read
    assert "nombre" not in raw_scans[0] and "source_url" not in raw_scans[0]
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_daily_rows_are_dealt_by_key_before_they_are_sorted_for_it(spark, sf_dir):
    dealt = plan(jobs.load_daily_observations(spark, sf_dir)).split("REPARTITION_BY_COL", 1)
    assert len(dealt) == 2 and "SortAggregate" not in dealt[1]


def test_versions_of_a_day_are_dealt_once(spark, sf_dir):
    p = plan(jobs.daily_versions(spark, sf_dir))
    assert p.count("Exchange hashpartitioning") == 1 and "ObjectHashAggregate" not in p


def test_stations_are_broadcast_into_the_rollup(spark, sf_dir):
    p = plan(jobs.province_daily_stats(spark, sf_dir))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_forecast_views_stay_in_the_jvm(spark, sf_dir):
    for job in (jobs.latest_forecast, jobs.province_outlook, jobs.heat_wave_runs, jobs.station_neighbours):
        p = plan(job(spark, sf_dir))
        assert "Python" not in p, job.__name__


def test_the_forecast_lookback_filters_the_raw_scan(spark, sf_dir):
    p = plan(jobs.load_forecasts(spark, sf_dir))
    assert "GreaterThan(elaborado," in p


def test_monthly_feed_is_scanned_once_for_province_days(spark, sf_dir):
    scans = [line for line in plan(jobs.province_daily(spark, sf_dir)).splitlines() if "FileScan parquet" in line]
    assert sum("nv_0100" in line for line in scans) == 1


def test_only_the_needed_measures_are_shuffled(spark, sf_dir):
    p = plan(jobs.heat_wave_runs(spark, sf_dir))
    chosen = [line for line in p.splitlines() if "partial_max(struct(__order" in line]
    assert chosen and all("tmax" in line and "tmin" not in line for line in chosen)
