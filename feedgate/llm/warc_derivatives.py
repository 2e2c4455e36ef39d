"""Derives metadata and plain-text conversion records from archived web responses.

Each response gives a ``conversion`` record with its readable text and a ``metadata`` record
that keeps the source's headers and digests.  Both refer to the response by its identifier,
and the metadata names the conversion.  Identifiers are derived from the response's own, so a
rerun builds the same records.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template)\b[^>]*>.*?(?:</\1\s*>|$)", re.I | re.S)
_BREAK = re.compile(r"<(?:/?(?:p|div|h[1-6]|li|ul|ol|tr|table|article|section|nav|header|footer|title)|br)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!][^>]*>")
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[\s]*")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.I | re.S)

RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, date string,"
                 " block string, block_digest string, source_digest string, record string")
_NAMES = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]


def readable_text(page: str) -> str:
    """The visible text of an HTML page, one line for each block."""
    visible = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page)))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(visible))).strip()


def digest(content: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def _one_line(value: str | None) -> str:
    return " ".join((value or "").split())


def _record(record_id: str, kind: str, block: str, content_type: str, response: dict[str, str | None],
            source_digest: str) -> tuple[str | None, ...]:
    data = block.encode("utf-8", "replace")
    block_digest = digest(data)
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", response["date"]),
              ("WARC-Target-URI", response["target_uri"]), ("WARC-Refers-To", response["record_id"]),
              ("WARC-Block-Digest", block_digest), ("Content-Type", content_type), ("Content-Length", str(len(data)))]
    head = "".join(f"{name}: {value}\r\n" for name, text in fields if (value := _one_line(text)))
    return (record_id, kind, response["record_id"], response["target_uri"], response["date"], data.decode("utf-8"),
            block_digest, source_digest, f"WARC/1.1\r\n{head}\r\n{data.decode('utf-8')}")


def derivatives(response: dict[str, str | None]) -> list[tuple[str | None, ...]]:
    """The conversion and the metadata record of one response."""
    payload = response["payload"] or ""
    source_digest = response["payload_digest"] or digest(payload.encode("utf-8", "replace"))
    origin = response["record_id"] or f"{response['target_uri']} {response['date']} {source_digest}"
    conversion_id, metadata_id = (f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {origin}')}>"
                                  for kind in ("conversion", "metadata"))
    title = _TITLE.search(payload)
    fields = [("conversion", conversion_id), ("source-payload-digest", source_digest),
              ("source-payload-length", str(len(payload.encode("utf-8", "replace")))),
              ("title", html.unescape(title[1]) if title else None)]
    fields += [("source-header", line) for line in (response["http_headers"] or "").splitlines()]
    notes = "".join(f"{name}: {value}\r\n" for name, text in fields if (value := _one_line(text)))
    return [_record(conversion_id, "conversion", readable_text(payload), "text/plain; charset=utf-8", response, source_digest),
            _record(metadata_id, "metadata", notes, "application/warc-fields", response, source_digest)]


def derive_records(responses: DataFrame, key: str | None = None) -> DataFrame:
    """Two records for each response; ``record`` is the record as it stands in a WARC file.

    Responses have the text columns ``record_id``, ``target_uri``, ``date``, ``http_headers``,
    ``payload`` and ``payload_digest``; any may be null.  A missing field is left out of the
    record, a missing payload counts as empty, and a missing digest is computed.  ``key``
    names one more column to keep.  Repeated responses give repeated records.
    """
    inputs = ["record_id", "target_uri", "date", "http_headers", "payload", "payload_digest"]
    slim = responses.select(*inputs, (F.col(key) if key else F.lit(None).cast("long")).alias("key"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = [record for response in part.to_pylist() for record in derivatives(response)]
                keys = [k for k in part.column("key").to_pylist() for _ in range(2)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, part.schema.field("key").type),
                     *(pa.array(column, pa.string()) for column in zip(*rows))], ["key", *_NAMES])

    records = slim.mapInArrow(convert, f"key {slim.schema['key'].dataType.simpleString()}, {RECORD_SCHEMA}")
    return records.withColumnRenamed("key", key) if key else records.drop("key")


def write_warc(records: DataFrame, path: str) -> None:
    """Write the records as compressed WARC files, one for each partition."""
    records.select("record").write.text(path, compression="gzip", lineSep="\r\n\r\n")
