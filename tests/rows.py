"""Builders for small hand-made tables with the raw schemas."""

from __future__ import annotations

import datetime as dt

from airshed.sources.tables import AQI_RAW, IDSP_RAW, POPULATION_RAW, VAHAN_RAW

T0 = dt.datetime(2025, 1, 1, 10, 0, 0)


def aqi(spark, rows):
    """Rows as dicts; missing columns are NULL and received_at defaults to T0."""
    full = []
    for r in rows:
        r = dict(r)
        r.setdefault("received_at", T0)
        full.append(tuple(r.get(f.name) for f in AQI_RAW.fields))
    return spark.createDataFrame(full, AQI_RAW)


def idsp(spark, rows):
    full = []
    for r in rows:
        r = dict(r)
        r.setdefault("outbreak_id", "X/Y/2025/1/1")
        r.setdefault("year", 2025)
        r.setdefault("week", 1)
        r.setdefault("reporting_date", "01-01-2025")
        full.append(tuple(r.get(f.name) for f in IDSP_RAW.fields))
    return spark.createDataFrame(full, IDSP_RAW)


def vahan(spark, rows):
    full = []
    for r in rows:
        r = dict(r)
        for k, v in (("rto", "R1"), ("vehicle_class", "MOTOR CAR"), ("fuel", "PETROL")):
            r.setdefault(k, v)
        full.append(tuple(r.get(f.name) for f in VAHAN_RAW.fields))
    return spark.createDataFrame(full, VAHAN_RAW)


def population(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in POPULATION_RAW.fields) for r in rows], POPULATION_RAW)
