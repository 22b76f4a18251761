"""Coordinates: sexagesimal text to decimal degrees, and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
DMS_PATTERN = r"^([0-9]{2})([0-9]{2})([0-9]{2})([NSEW])$"


def dms_to_decimal(c: Column) -> Column:
    """``DDMMSS`` plus hemisphere as D + M/60 + S/3600, negative for S and W; other shapes null."""
    ok = c.rlike(DMS_PATTERN)
    d = F.regexp_extract(c, DMS_PATTERN, 1).cast("double")
    m = F.regexp_extract(c, DMS_PATTERN, 2).cast("double")
    s = F.regexp_extract(c, DMS_PATTERN, 3).cast("double")
    h = F.regexp_extract(c, DMS_PATTERN, 4)
    value = d + m / 60.0 + s / 3600.0
    return F.when(ok, F.when(h.isin("S", "W"), -value).otherwise(value))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, in km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius_km * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
