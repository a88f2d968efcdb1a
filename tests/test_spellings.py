"""State names made uniform in all tables; the rows are made up."""

import pytest

from airshed.sources import spellings
from airshed.sources.tables import load_tables
from tests import rows as R


@pytest.mark.parametrize("sent", [100, 0])
def test_a_second_run_changes_nothing(spark, scratch, monkeypatch, sent):
    monkeypatch.setattr(spellings, "_SENT_SPELLINGS", sent)
    aqi = [{"state": s, "area": str(i)} for i, s in enumerate(["Goa", "GOA ", "GOA", " Kerala", None, " ", "delhi", "GOA", "Goa"])]
    tables = {
        "aqi": R.aqi(spark, aqi + aqi[:1]),
        "idsp": R.idsp(spark, [{"state": "goa"}, {"state": "Kerala"}]),
        "vahan": R.vahan(spark, [{"state": "Delhi", "value": 3}]),
        "population_projection": R.population(spark, [{"state": "Kerala ", "value": 1.0}]),
    }
    found = spellings.write_conformed(tables, f"{scratch}/first")
    assert sorted(map(tuple, found.collect())) == [
        ("aqi", " Kerala", "Kerala", 1), ("aqi", "GOA", "GOA", 2), ("aqi", "GOA ", "GOA", 1), ("aqi", "Goa", "GOA", 3),
        ("aqi", "delhi", "Delhi", 1), ("idsp", "Kerala", "Kerala", 1), ("idsp", "goa", "GOA", 1),
        ("population_projection", "Kerala ", "Kerala", 1), ("vahan", "Delhi", "Delhi", 1),
    ]
    written = load_tables(spark, f"{scratch}/first")
    official = {r["stored_state"]: r["official_state"] for r in found.collect()}
    for name, table in tables.items():
        expected = [tuple(official.get(v, v) if c == "state" else v for c, v in r.asDict().items()) for r in table.collect()]
        assert sorted(map(tuple, written[name].collect()), key=str) == sorted(expected, key=str)
    again = spellings.write_conformed(written, f"{scratch}/second").collect()
    assert all(r["stored_state"] == r["official_state"] for r in again)
    assert load_tables(spark, f"{scratch}/second")["aqi"].exceptAll(written["aqi"]).count() == 0
