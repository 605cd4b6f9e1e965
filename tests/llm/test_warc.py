"""Pages round-trip through WARC bundles that conform to the WARC and seekable Zstandard formats."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import SparkSession

from reelwood.files import SharedPath
from reelwood.llm.warc import WarcArchive
from tests.building import frame
from tests.llm.corpora import VERY_LONG_TEXT, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages; one mimics a record terminator, and one attempts header injection through its URL.
ROWS = [
    (page_id, f"http://example.org/{page_id}", generate_text(page_id))
    for page_id in range(100, 160)
] + [
    (1, "http://example.org/a", "<p>é</p>"),
    (9, "http://example.org/b", "<p>é</p>"),
    (None, "http://example.org/c", "<p>é</p>"),
    (2, None, None),
    (3, "http://example.org/ü\r\nPage-ID: 4", ""),
    (5, "http://example.org/d", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (6, "http://example.org/e", VERY_LONG_TEXT),
    (7, "http://example.org/f", "twice"),
    (7, "http://example.org/f", "twice"),
]


def write_test_archive(
    spark: SparkSession, folder: Path, rows: list[tuple], **options: int
) -> WarcArchive:
    archive = WarcArchive(SharedPath(spark, str(folder)))
    pages_df = with_conflicting_columns(frame(spark, rows, PAGES_SCHEMA))
    default_options = {"frame_bytes": 2000, "bundle_bytes": 3000}
    archive.write(
        pages_df.coalesce(2),
        captured_at=datetime(2020, 2, 3, tzinfo=UTC),
        **default_options | options,
    )
    return archive


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_pages_round_trip_and_duplicates_reference_max_page_id(
    request: pytest.FixtureRequest, session: str, tmp_path: Path
) -> None:
    records = (
        write_test_archive(request.getfixturevalue(session), tmp_path, ROWS)
        .read()
        .collect()
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in ROWS}
    records_by_page_id = {record.page_id: record for record in records}
    assert len(records) == len(ROWS) and records_by_page_id.keys() == payloads.keys()
    assert {r.page_id: r.refers_to for r in records if r.record_type == "revisit"} == {
        1: 9,
        None: 9,
        2: 3,
    }
    for record in records:
        payload = payloads[record.page_id]
        assert record.payload_bytes == len(payload)
        assert base64.b32decode(record.payload_digest) == hashlib.sha1(payload).digest()
        if record.record_type == "response":
            assert (record.payload, record.refers_to) == (payload, None)
        else:
            assert (record.payload, record.refers_to_record) == (
                None,
                records_by_page_id[record.refers_to].record_id,
            )
    assert (records_by_page_id[2].url, records_by_page_id[3].url) == (
        "about:blank",
        "http://example.org/%C3%BC%0D%0APage-ID:%204",
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark: SparkSession, tmp_path: Path
) -> None:
    revisits_df = (
        write_test_archive(spark, tmp_path, ROWS, min_revisit_bytes=1)
        .read()
        .where("record_type = 'revisit'")
    )
    assert {record.page_id for record in revisits_df.collect()} == {1, None}


def test_standard_zstd_decoder_finds_records_at_indexed_offsets(
    spark: SparkSession, tmp_path: Path
) -> None:
    index = write_test_archive(spark, tmp_path, ROWS).index().collect()
    bundles = sorted((tmp_path / "files").iterdir())
    assert (
        len(bundles) > 2
        and max(entry.frame for entry in index) > 0
        and max(entry.offset for entry in index) > 0
    )
    for bundle in bundles:
        data = bundle.read_bytes()
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        num_frames, _, magic = struct.unpack("<IBI", data[-9:])
        frame_sizes = [
            size
            for _, size in struct.iter_unpack("<II", data[-9 - 8 * num_frames : -9])
        ]
        entries = [entry for entry in index if entry.file == bundle.name]
        assert magic == 0x8F92EAB1 and sum(frame_sizes) == len(decompressed) == sum(
            entry.length for entry in entries
        )
        for entry in entries:
            header, _, body = decompressed[
                sum(frame_sizes[: entry.frame]) + entry.offset :
            ][: entry.length].partition(b"\r\n\r\n")
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and f"WARC-Record-ID: <{entry.record_id}>".encode() in header
            )
            assert b"WARC-Date: 2020-02-03T00:00:00Z" in header
            assert (
                body[int(re.search(rb"Content-Length: (\d+)", header)[1]) :]
                == b"\r\n\r\n"
            )


def test_record_lookup_reads_only_its_frame(
    spark: SparkSession, tmp_path: Path
) -> None:
    archive = write_test_archive(spark, tmp_path, ROWS[:60])
    entry = archive.index().where("frame = 1").first()
    # Simulate corruption of the first frame.
    bundle = tmp_path / "files" / entry.file
    bundle.write_bytes(bytes(50) + bundle.read_bytes()[50:])
    [record] = archive.read(
        frame(spark, [(entry.record_id,)], "record_id string")
    ).collect()
    assert record.payload == generate_text(entry.page_id).encode()
    with pytest.raises(PythonException):
        archive.read().collect()


def test_write_can_be_retried_only_before_commit(
    spark: SparkSession, tmp_path: Path, monkeypatch: pytest.MonkeyPatch
) -> None:
    with monkeypatch.context() as patch:
        patch.setattr(SharedPath, "create_text", lambda *_: None)
        assert not write_test_archive(spark, tmp_path, ROWS[:60]).exists()
    uncommitted_files = set((tmp_path / "files").iterdir())
    assert write_test_archive(spark, tmp_path, ROWS[:60]).read().count() == 60
    assert set((tmp_path / "files").iterdir()) == uncommitted_files
    with pytest.raises(FileExistsError):
        write_test_archive(spark, tmp_path, ROWS)


def test_empty_input_writes_empty_archive(spark: SparkSession, tmp_path: Path) -> None:
    assert write_test_archive(spark, tmp_path, []).read().collect() == []
