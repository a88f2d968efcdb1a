"""Domain constants and category expressions.

The lists below are the defaults used by the analyses; every analysis takes
them as parameters so callers can substitute their own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Southern states compared for prominent pollutants.
SOUTH = ("Andhra Pradesh", "Telangana", "Karnataka", "Kerala", "Tamil Nadu")

# The eight metro areas used for the weekday/weekend comparison.
METROS = ("Delhi", "Mumbai", "Chennai", "Kolkata", "Bengaluru", "Hyderabad", "Ahmedabad", "Pune")

# Pollution-sensitive diseases whose outbreaks are related to the index.
DISEASES = ("Chickenpox", "Fever with Rash", "Measles", "Acute Diarrheal Disease")

# The six stored air-quality categories, mildest first.
STATUSES = ("Good", "Satisfactory", "Moderate", "Poor", "Very Poor", "Severe")

# Upper bound (inclusive) of each index band; values above 400 are Severe.
BANDS = ((50, "Good"), (100, "Satisfactory"), (200, "Moderate"), (300, "Poor"), (400, "Very Poor"))

# Indian seasons by calendar month.
SEASONS = {
    "winter": (12, 1, 2),
    "summer": (3, 4, 5),
    "monsoon": (6, 7, 8, 9),
    "post_monsoon": (10, 11),
}


def band_of(value: str | Column) -> Column:
    """Category implied by an index value; NULL for a NULL value."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for upper, name in BANDS:
        expr = F.when(v <= upper, F.lit(name)) if expr is None else expr.when(v <= upper, F.lit(name))
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("Severe")))


def season_of(month: str | Column) -> Column:
    """Season name of a calendar month 1-12."""
    m = F.col(month) if isinstance(month, str) else month
    expr = None
    for name, months in SEASONS.items():
        expr = F.when(m.isin(*months), F.lit(name)) if expr is None else expr.when(m.isin(*months), F.lit(name))
    return expr


def pollutants_in(label: str) -> Column:
    """The distinct pollutants that a label names: split at commas, trimmed, in upper case."""
    parts = F.transform(F.split(label, ","), lambda p: F.upper(F.trim(p)))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))
