"""The state demand score against a brute-force ranking of its inputs."""

import math
import os

import pytest
from pyspark.sql import functions as F

from airshed.plans import analyses as A
from airshed.sources.tables import load_tables


def _percent_rank(s):
    """Percent rank among non-NULL values: (min rank - 1) / (count - 1), 0 for one value."""
    valid = s.dropna()
    n = len(valid)
    r = valid.rank(method="min")
    out = (r - 1) / (n - 1) if n > 1 else r * 0.0
    return out.reindex(s.index)


def _expected(t):
    m = A.market_size(t["aqi"], t["vahan"], t["population_projection"], k=None).toPandas()
    h = A.health_correlation(t["aqi"], t["idsp"]).where(F.col("scope") != "Overall").toPandas()
    h = h.rename(columns={"scope": "state", "correlation": "health_correlation"})
    m["vehicles_per_hh"] = m["total_vehicles"].astype(float) / m["households"].where(m["households"] != 0)
    df = m[["state", "aqi_burden", "vehicles_per_hh"]].merge(h, on="state", how="left")
    ranks = {
        "burden_rank_pct": "aqi_burden",
        "vehicles_rank_pct": "vehicles_per_hh",
        "health_rank_pct": "health_correlation",
    }
    for name, col in ranks.items():
        df[name] = _percent_rank(df[col].astype(float))
    df["demand_score"] = df[list(ranks)].mean(axis=1, skipna=True)
    df = df.sort_values(["demand_score", "state"], ascending=[False, True], na_position="last")
    df["demand_rank"] = range(1, len(df) + 1)
    return df


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and a == pytest.approx(b, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_matches_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    t = load_tables(spark, path)
    got = A.state_demand_score(t["aqi"], t["idsp"], t["vahan"], t["population_projection"]).toPandas()
    want = _expected(t)
    assert len(got) == len(want) > 0
    assert list(got.sort_values("demand_rank")["state"]) == list(want["state"])
    got = got.set_index("state")
    for _, row in want.iterrows():
        g = got.loc[row["state"]]
        for c in ["aqi_burden", "vehicles_per_hh", "health_correlation", "burden_rank_pct",
                  "vehicles_rank_pct", "health_rank_pct", "demand_score"]:
            assert _close(g[c], row[c]), (row["state"], c, g[c], row[c])
        assert g["demand_rank"] == row["demand_rank"]


def test_missing_correlation_is_left_out_and_ties_share_a_rank(spark):
    from airshed.plans.analyses import _rank_pct

    df = spark.createDataFrame(
        [("A", 1.0), ("B", 1.0), ("C", 3.0), ("D", None)], "state string, v double"
    )
    got = {r["state"]: r["p"] for r in df.select("state", _rank_pct("v").alias("p")).collect()}
    assert got == {"A": 0.0, "B": 0.0, "C": 1.0, "D": None}
