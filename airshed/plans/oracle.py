"""DuckDB SQL stating what some jobs return, used to test the Spark plans.

Each statement reads the raw tables as views named ``aqi``, ``idsp``,
``vahan`` and ``population_projection`` and applies the same date rule.
"""

from __future__ import annotations

import os

_HERE = os.path.join(os.path.dirname(__file__), "sql")


def _load() -> dict[str, str]:
    out = {}
    if os.path.isdir(_HERE):
        for f in sorted(os.listdir(_HERE)):
            if f.endswith(".sql"):
                with open(os.path.join(_HERE, f)) as fh:
                    out[f[:-4]] = fh.read()
    return out


ORACLE_SQL: dict[str, str] = _load()
