"""Every job with a reference SQL statement returns the same rows as DuckDB does.

The SQL restates each rule independently of the Spark plan; the comparison is
a multiset comparison of rows rounded to six decimals.
"""

from __future__ import annotations

import pytest

from aguacero.plans import jobs
from aguacero.plans import reference_sql as ref

from compare import assert_same, duck

CASES = {
    "load_stations": (jobs.load_stations, ref.LOAD_STATIONS_SQL),
    "load_daily_observations": (jobs.load_daily_observations, ref.LOAD_DAILY_OBSERVATIONS_SQL),
    "load_monthly_observations": (jobs.load_monthly_observations, ref.LOAD_MONTHLY_OBSERVATIONS_SQL),
    "load_forecasts": (jobs.load_forecasts, ref.LOAD_FORECASTS_SQL),
    "province_daily_stats": (jobs.province_daily_stats, ref.PROVINCE_DAILY_STATS_SQL),
    "province_monthly_stats": (jobs.province_monthly_stats, ref.PROVINCE_MONTHLY_STATS_SQL),
    "province_daily": (jobs.province_daily, ref.PROVINCE_DAILY_SQL),
    "province_weekly": (jobs.province_weekly, ref.PROVINCE_WEEKLY_SQL),
    "latest_forecast": (jobs.latest_forecast, ref.LATEST_FORECAST_SQL),
    "province_forecast": (jobs.province_forecast, ref.PROVINCE_FORECAST_SQL),
    "province_outlook": (jobs.province_outlook, ref.PROVINCE_OUTLOOK_SQL),
    "station_coverage": (jobs.station_coverage, ref.STATION_COVERAGE_SQL),
    "monthly_daily_rain_check": (jobs.monthly_daily_rain_check, ref.MONTHLY_DAILY_RAIN_CHECK_SQL),
    "heat_wave_runs": (jobs.heat_wave_runs, ref.HEAT_WAVE_RUNS_SQL),
    "dry_spells": (jobs.dry_spells, ref.DRY_SPELLS_SQL),
    "daily_climatology": (jobs.daily_climatology, ref.DAILY_CLIMATOLOGY_SQL),
    "temperature_anomaly": (jobs.temperature_anomaly, ref.TEMPERATURE_ANOMALY_SQL),
    "province_records": (jobs.province_records, ref.PROVINCE_RECORDS_SQL),
    "latest_observation": (jobs.latest_observation, ref.LATEST_OBSERVATION_SQL),
    "rolling_7day_rain": (jobs.rolling_7day_rain, ref.ROLLING_7DAY_RAIN_SQL),
    "station_neighbours": (jobs.station_neighbours, ref.STATION_NEIGHBOURS_SQL),
    "daily_versions": (jobs.daily_versions, ref.DAILY_VERSIONS_SQL),
    "daily_quality_report": (jobs.daily_quality_report, ref.DAILY_QUALITY_REPORT_SQL),
    "stamp_provenance": (jobs.stamp_provenance, ref.STAMP_PROVENANCE_SQL),
    "forecast_issue_completeness": (jobs.forecast_issue_completeness, ref.FORECAST_ISSUE_COMPLETENESS_SQL),
    "forecast_verification": (jobs.forecast_verification, ref.FORECAST_VERIFICATION_SQL),
    "forecast_revisions": (jobs.forecast_revisions, ref.FORECAST_REVISIONS_SQL),
    "forecast_bias_correction": (jobs.forecast_bias_correction, ref.FORECAST_BIAS_CORRECTION_SQL),
    "provisional_months": (jobs.provisional_months, ref.PROVISIONAL_MONTHS_SQL),
    "drought_index": (jobs.drought_index, ref.DROUGHT_INDEX_SQL),
    "fill_station_gaps": (jobs.fill_station_gaps, ref.FILL_STATION_GAPS_SQL),
    "outlook_archive": (jobs.outlook_archive, ref.OUTLOOK_ARCHIVE_SQL),
    "audit_daily_table": (jobs.audit_daily_table, ref.AUDIT_DAILY_TABLE_SQL),
    "province_timeline": (jobs.province_timeline, ref.PROVINCE_TIMELINE_SQL),
    "rain_forecast_reliability": (jobs.rain_forecast_reliability, ref.RAIN_FORECAST_RELIABILITY_SQL),
    "suspect_temperatures": (jobs.suspect_temperatures, ref.SUSPECT_TEMPERATURES_SQL),
    "temperature_trend": (jobs.temperature_trend, ref.TEMPERATURE_TREND_SQL),
}


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_dir, con, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_dir), con, sql)
