"""Landing files, CSV export and load. Rows below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile

import pytest
from aguacero.plans import jobs

from compare import spark_rows


def test_export_csv_reads_back_equal(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="csv-")
    got = jobs.export_csv(spark, sf_dir, out_dir=os.path.join(out, "weekly"))
    assert spark_rows(got) == spark_rows(jobs.province_weekly(spark, sf_dir))
    first = [f for f in os.listdir(os.path.join(out, "weekly")) if f.endswith(".csv")][0]
    with open(os.path.join(out, "weekly", first)) as fh:
        assert fh.readline().strip().startswith("provincia,anio,semana,lunes")
