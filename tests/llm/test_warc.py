"""Archives are read back exactly, and damage is reported."""

import base64
import glob
import hashlib

from airshed.llm.warc import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, position long"


def test_round_trip(spark, scratch):
    pages = [(i, f"http://a.org/{i} \n", f"<p>page {i % 7} é</p>" * 20, 0) for i in range(40)]
    pages += [(40, None, None, 0), (41, "http://b.org/", "", 0), (42, "http://b.org/", "\r\n\r\nHTTP/1.1\r\n\r\n", 0)]
    assert write_archives(spark.createDataFrame(pages, SCHEMA), scratch) == len(glob.glob(f"{scratch}/*.warc.zst"))
    found = {r["page_id"]: r for r in read_archives(spark, scratch).collect()}
    newest = {}
    for page_id, _, html, _ in pages:
        newest[html or ""] = page_id
    assert len(found) == len(pages)
    for page_id, _, html, _ in pages:
        payload, row = (html or "").encode(), found[page_id]
        first = newest[html or ""] == page_id
        assert row["error"] is None and row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first else ("revisit", newest[html or ""]))
        assert not first or bytes(row["payload"]) == payload


def test_damage_is_reported(spark, scratch):
    write_archives(spark.createDataFrame([(i, "u", f"text {i}" * 50, 0) for i in range(9)], SCHEMA).coalesce(1), scratch)
    path = max(glob.glob(f"{scratch}/*.warc.zst"))
    with open(path, "r+b") as archive:
        archive.truncate(len(archive.read()) - 5)
    assert read_archives(spark, scratch).where("error is not null").count() == 1


def test_no_pages(spark, scratch):
    assert write_archives(spark.createDataFrame([], SCHEMA), scratch) == 0
