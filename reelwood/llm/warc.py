"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, with payload deduplication."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelwood.files import short_lived_scratch, materialize
from reelwood.llm.corpus import utf8
from reelwood.llm.seekable_zstd import FrameReader, build_seek_table
from reelwood.llm.task_files import (
    FILE_BYTES,
    AtomicFileWriter,
    IndexedFolder,
    partition_index_entries,
    open_file,
)
from reelwood.operators.batches import group_consecutive
from reelwood.operators.joins import lookup_join

FRAME_BYTES = 512 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "file": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)


def _record_id(payload_hash: Column) -> Column:
    """Derive a deterministic UUIDv8 from the page, so the ID is stable across retries and reruns."""
    digest = F.sha2(
        F.to_json(F.struct("page_id", "url", payload_hash.alias("payload"))), 256
    )
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-8$4-$5"
    )


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's record_id with its payload or, for revisits, a reference to the ``original`` capture."""
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        utf8("html").alias("payload"),
    )
    pages = pages.withColumns(
        {"payload_hash": F.sha2("payload", 256), "payload_bytes": F.length("payload")}
    )
    pages = pages.withColumn("record_id", _record_id(F.col("payload_hash")))
    payloads = pages.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(
        "payload_hash"
    )
    payloads = payloads.agg(
        F.count("*").alias("pages"),
        F.max(F.struct("page_id", "record_id")).alias("original"),
    )
    captures = lookup_join(
        pages,
        materialize(payloads.where(F.col("pages") > 1).drop("pages")),
        ["payload_hash"],
        "left",
    )
    is_revisit = F.coalesce(
        F.col("original.record_id") != F.col("record_id"), F.lit(False)
    )
    return captures.select(
        *["record_id", "page_id", "url", "payload_bytes"],
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        F.when(is_revisit, F.col("original")).alias("original"),
    )


def _format_header(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = [
        first_line,
        *[f"{name}: {value}" for name, value in fields.items() if value is not None],
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _format_record(capture: dict[str, Any], date: str) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture["payload_bytes"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        capture["payload"] or b""
    )
    original = capture["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{capture['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(capture["url"] or UNKNOWN_URL, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['sha1']).decode()}",
        "Page-ID": capture["page_id"],
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{original['record_id']}>"
        fields["Refers-To-Page-ID"] = original["page_id"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _parse_record(record: bytes, record_id: str) -> dict[str, Any]:
    fields, body = _split_header(record)
    if fields.get("WARC-Record-ID") != f"<{record_id}>":
        raise ValueError(f"record {record_id} is not where the index has it")
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if (
        is_response
        and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest
    ):
        raise ValueError(f"the payload of record {record_id} does not match its digest")
    return {
        "record_id": record_id,
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "refers_to": (
            int(fields["Refers-To-Page-ID"]) if "Refers-To-Page-ID" in fields else None
        ),
        "refers_to_record": (
            None if is_response else fields["WARC-Refers-To"].strip("<>")
        ),
    }


def _build_frames(
    batches: Iterable[pa.RecordBatch], date: str, frame_bytes: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    """Pack complete records into frames, yielding each frame with the index entries for its records."""
    content, entries = bytearray(), []
    for capture in chain.from_iterable(batch.to_pylist() for batch in batches):
        record = _format_record(capture, date)
        location = {"offset": len(content), "length": len(record)}
        entries.append(
            {
                "record_id": capture["record_id"],
                "page_id": capture["page_id"],
                **location,
            }
        )
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundles(
    batches: Iterable[pa.RecordBatch],
    *,
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    frames = _build_frames(batches, date, frame_bytes)
    for bundle_number, first_frame in enumerate(frames):
        writer, sizes, index_batches = AtomicFileWriter(folder), [], []
        for content, entries in chain([first_frame], frames):
            compressed = compressor.compress(content)
            writer.write(compressed)
            index_batches.append(
                pa.RecordBatch.from_pylist(
                    [entry | {"frame": len(sizes)} for entry in entries], _INDEX_SCHEMA
                )
            )
            sizes.append((len(compressed), len(content)))
            if writer.size >= bundle_bytes:
                break
        writer.write(build_seek_table(sizes))
        filename = writer.publish(bundle_number, ".warc.zst")
        for index_batch in index_batches:
            yield index_batch.drop_columns("file").append_column(
                "file", pa.repeat(filename, len(index_batch))
            )


def _read_records(
    batches: Iterable[pa.RecordBatch], *, folder: str
) -> Iterator[pa.RecordBatch]:
    for filename, entries in chain.from_iterable(
        group_consecutive(batch, "file") for batch in batches
    ):
        with open_file(folder, filename) as file:
            reader = FrameReader(file)
            for frame, frame_entries in groupby(
                entries.to_pylist(), itemgetter("frame")
            ):
                content = reader.frame(frame)
                locations = map(
                    itemgetter("offset", "length", "record_id"), frame_entries
                )
                records = [
                    _parse_record(content[offset : offset + length], record_id)
                    for offset, length, record_id in locations
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


class WarcArchive(IndexedFolder):
    """Bundles of WARC records with random access: reading a record decompresses only one frame.

    The index maps record_id and page_id to a file, a frame, and the offset and length in that frame.
    """

    def write(
        self,
        pages: DataFrame,
        *,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = FILE_BYTES,
    ) -> None:
        """Write one record per (page_id, url, html) row, timestamped with ``captured_at`` (default: now).

        The payload is the UTF-8 encoded html, with null treated as empty. Among pages with identical payloads of at
        least ``min_revisit_bytes``, the largest page_id becomes the response record and the rest become revisits.
        Null page_ids sort lowest, and record_id breaks ties. Duplicate rows produce duplicate records.
        URL characters outside printable ASCII are percent-encoded, and a missing URL defaults to
        about:blank. Other columns are ignored, and empty input produces an empty archive.

        Duplicate payloads are detected by aggregating their SHA-256 digests. Pages are shuffled only if
        there are too many digests to broadcast, in which case hot payloads are salted across all tasks.
        """
        self._require_unwritten()
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        size_options = {"frame_bytes": frame_bytes, "bundle_bytes": bundle_bytes}
        write = partial(
            _write_bundles, folder=self.files_uri, date=date, **size_options
        )
        with short_lived_scratch():
            self._commit(
                _build_captures(pages, min_revisit_bytes).mapInArrow(
                    write, from_arrow_schema(_INDEX_SCHEMA)
                )
            )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all records, or only those matching ``keys_df`` on its record_id or page_id column.

        Response payloads are verified against their base32-encoded SHA-1 digest. Revisit records have the
        payload's size and digest but no payload, and reference the response's page_id and record_id in
        ``refers_to`` and ``refers_to_record``.
        """
        entries = (
            self.index()
            if keys_df is None
            else self.index().join(keys_df, keys_df.columns, "left_semi")
        )
        read = partial(_read_records, folder=self.files_uri)
        return partition_index_entries(entries, ["file", "frame", "offset"]).mapInArrow(
            read, from_arrow_schema(_RECORDS_SCHEMA)
        )
