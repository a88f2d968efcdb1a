"""Column-level helpers shared by every job."""

from airshed.functions.dates import parse_date, utc_date, day_type, delay_days
from airshed.functions.categories import (
    BANDS,
    DISEASES,
    METROS,
    SOUTH,
    STATUSES,
    band_of,
    season_of,
)

__all__ = [
    "parse_date",
    "utc_date",
    "day_type",
    "delay_days",
    "BANDS",
    "DISEASES",
    "METROS",
    "SOUTH",
    "STATUSES",
    "band_of",
    "season_of",
]
