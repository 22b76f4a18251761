"""Column expressions shared by the jobs: all built from native Spark functions."""

from aguacero.functions.numbers import (
    NUMBER_PATTERN,
    is_blank,
    is_present,
    number_text,
    to_double,
    to_whole,
    plain_number_text,
)
from aguacero.functions.observations import encode_hour, decode_precipitation
from aguacero.functions.geo import dms_to_decimal, haversine_km
from aguacero.functions.names import normalize_province_name

__all__ = [
    "NUMBER_PATTERN",
    "is_blank",
    "is_present",
    "number_text",
    "to_double",
    "to_whole",
    "plain_number_text",
    "encode_hour",
    "decode_precipitation",
    "dms_to_decimal",
    "haversine_km",
    "normalize_province_name",
]
