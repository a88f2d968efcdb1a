"""The report run resumes: finished outputs are kept, unfinished ones redone."""

import pytest

from airshed.plans import jobs
from airshed.plans.report_run import ANALYSES, run_reports
from airshed.sources.store import latest_version, read_published


def test_resume_after_failure(spark, sf0001, scratch):
    calls = []

    def make(name, fail):
        def job(s, d):
            calls.append(name)
            if fail:
                raise RuntimeError("stopped")
            return getattr(jobs, name)(s, d)
        return job

    failing = {n: make(n, n == "severity_map") for n in ANALYSES}
    with pytest.raises(RuntimeError):
        run_reports(spark, sf0001, scratch, failing)
    done_before = {n: latest_version(spark, scratch, n) for n in ANALYSES}
    assert done_before["severity_map"] is None
    calls.clear()
    ok = {n: make(n, False) for n in ANALYSES}
    out = {r["analysis"]: r["rows"] for r in run_reports(spark, sf0001, scratch, ok).collect()}
    assert calls == [n for n in ANALYSES if done_before[n] is None]
    for n in ANALYSES:
        if done_before[n] is not None:
            assert latest_version(spark, scratch, n) == done_before[n]
        assert out[n] == getattr(jobs, n)(spark, sf0001).count()
        assert read_published(spark, scratch, n).count() == out[n]
