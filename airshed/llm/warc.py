"""Zstandard-compressed WARC archives: writing pages, and reading any such archive.

An archive begins with a skippable frame that holds a compression dictionary; each record follows
as a frame of its own, so records can be decoded one by one.  Pages are written as HTTP responses.
Of pages with equal payloads only the newest is stored in full, and the others are ``revisit``
records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.storage import stored

_SKIPPABLE, _FRAME = 0x184D2A5D, b"\x28\xb5\x2f\xfd"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ARCHIVE_BYTES, _DICTIONARY_BYTES, _SAMPLES = 8 << 20, 16 << 10, 200
_CHUNK = 1 << 16
_ID = "<urn:page:{}>"

RECORD = (
    "path string, position long, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, error string"
)


def _headers(lines: list[tuple[str, str]]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines).encode() + b"\r\n"


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    block = b"HTTP/1.1 200 OK\r\n" + _headers([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))])
    lines = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _ID.format(page_id)), ("WARC-Date", date)]
    if url is not None:
        lines.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    lines.append(("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()))
    if refers_to is None:
        block += payload
    else:
        lines += [("WARC-Refers-To", _ID.format(refers_to)), ("WARC-Profile", _PROFILE)]
    lines += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + _headers(lines) + block + b"\r\n\r\n"


def _archive(records: list[bytes]) -> bytes:
    """Records as frames, after a dictionary trained on an even choice of them."""
    chosen = records[:: max(1, len(records) // _SAMPLES)]
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, [r[:_DICTIONARY_BYTES] for r in chosen], k=64, d=8)
    except zstandard.ZstdError:  # too few or too uniform records to train on
        dictionary = zstandard.ZstdCompressionDict(chosen[0][:_DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packed = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return struct.pack("<II", _SKIPPABLE, len(packed)) + packed + b"".join(map(compressor.compress, records))


def write_archives(pages: DataFrame, folder: str, *, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> int:
    """Write ``pages`` (page_id, url, html) as ``*.warc.zst`` files in ``folder``; returns their number.

    ``folder`` is a URI that all executors can write to.  Of pages whose payloads (the html in
    UTF-8, null as empty) are equal and have at least ``min_revisit_bytes`` bytes, the one with the
    largest page_id is stored and the others refer to it.  A repeated row is written again as it is.
    A file appears under its final name only when complete, and a repeated task writes the
    same files again.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = rows.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", F.sha1("html").alias("digest")).distinct()
    newest = stored(digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = digests.join(newest, "digest").where("page_id < refers_to").select("page_id", "refers_to").dropDuplicates(["page_id"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        written, size, records = 0, 0, []

        def finish() -> None:
            name = f"{root}/pages-{task.partitionId():06d}-{written:05d}.warc.zst"
            part = f"{root}/.part-{task.taskAttemptId()}-{written}"
            with store.open_output_stream(part) as out:
                out.write(_archive(records))
            store.move(part, name)

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                records.append(_record(page_id, url, html, refers_to, date))
                size += len(records[-1])
                if size >= _ARCHIVE_BYTES:
                    finish()
                    written, size, records = written + 1, 0, []
        if records:
            finish()
            written += 1
        yield pa.record_batch([pa.array([written])], ["files"])

    # Keys and their order fix what each task writes.
    ordered = rows.join(revisits, "page_id", "left").repartition("page_id").sortWithinPartitions("page_id", "url", "html")
    packed = ordered.select("page_id", "url", F.encode("html", "UTF-8").alias("html"), "refers_to")
    return packed.mapInArrow(write, "files long").agg(F.sum("files")).first()[0] or 0


class _Block(NamedTuple):
    headers: dict[str, str]
    body: bytes


def _parse(data: bytes, first: str) -> _Block:
    head, mark, body = data.partition(b"\r\n\r\n")
    line, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not mark or not line.startswith(first):
        raise ValueError(f"no {first} header")
    return _Block({k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, body)


def _page(identifier: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", identifier or "")
    return int(found[1]) if found else None


def _read_record(data: bytes) -> dict:
    """The fields of a record; raises ValueError where headers, lengths or digests don't agree."""
    record = _parse(data, "WARC/1.")
    length = record.headers.get("content-length", "")
    if not length.isdigit() or len(record.body) != int(length) + 4 or record.body[-4:] != b"\r\n\r\n":
        raise ValueError("the record's length isn't its Content-Length")
    kind = record.headers.get("warc-type")
    if kind not in ("response", "revisit"):
        return {"record_type": kind, "url": record.headers.get("warc-target-uri")}
    http = _parse(record.body[:-4], "HTTP/")
    digest = record.headers.get("warc-payload-digest", "").removeprefix("sha1:")
    stated = http.headers.get("content-length", "")
    if kind == "response":
        if stated != str(len(http.body)):
            raise ValueError("the payload's length isn't its Content-Length")
        if digest != base64.b32encode(hashlib.sha1(http.body).digest()).decode():
            raise ValueError("the payload doesn't match its digest")
    return {
        "page_id": _page(record.headers.get("warc-record-id")),
        "url": record.headers.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": _page(record.headers.get("warc-refers-to")),
        "payload_bytes": int(stated) if stated.isdigit() else None,
        "payload_digest": digest,
        "payload": http.body if kind == "response" else None,
    }


def _frames(content: bytes) -> Iterator[tuple[int, bytes | Exception]]:
    """Position and content of each frame; an error ends the archive."""
    position, dictionary = 0, None
    if len(content) >= 8 and struct.unpack_from("<I", content)[0] == _SKIPPABLE:
        position = 8 + struct.unpack_from("<I", content, 4)[0]
        held = content[8:position]
        held = zstandard.ZstdDecompressor().decompress(held) if held.startswith(_FRAME) else held
        dictionary = zstandard.ZstdCompressionDict(held)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while position < len(content):
        start, frame, out = position, decompressor.decompressobj(), []
        try:
            while not frame.eof:
                if position >= len(content):
                    raise ValueError("the archive ends inside a record")
                chunk = content[position : position + _CHUNK]
                out.append(frame.decompress(chunk))
                position += len(chunk) - len(frame.unused_data)
        except (zstandard.ZstdError, ValueError) as error:
            yield start, error
            return
        yield start, b"".join(out)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the ``*.warc.zst`` files in ``folder``, with the columns of ``RECORD``.

    A record whose headers, lengths or digest don't agree comes with null fields and an ``error``;
    a frame that can't be decoded ends its archive with such a row.  A revisit has the length and
    digest of the full payload, but no payload.  Archives without a dictionary are read too.
    """
    fields = ("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload")
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())

    def emit(path: str, rows: list[tuple[int, dict, str | None]]) -> pa.RecordBatch:
        values = [pa.array([r[1].get(f) for r in rows], t) for f, t in zip(fields, types)]
        ends = [pa.array([path] * len(rows)), pa.array([r[0] for r in rows], pa.int64())]
        return pa.record_batch([*ends, *values, pa.array([r[2] for r in rows], pa.string())], ["path", "position", *fields, "error"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for position, data in _frames(content.as_py()):
                    try:
                        if isinstance(data, Exception):
                            raise ValueError(str(data))
                        rows.append((position, _read_record(data), None))
                        size += len(data)
                    except ValueError as error:
                        rows.append((position, {}, str(error)))
                    if size > _ARCHIVE_BYTES // 4:
                        yield emit(path, rows)
                        rows, size = [], 0
                if rows:
                    yield emit(path, rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("path", "content").mapInArrow(read, RECORD)
