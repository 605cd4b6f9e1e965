"""Token sequences stored as length-delimited binary records, with an index for random access.

Records use TFRecord framing; all numbers are little-endian::

    uint64 length | uint32 masked CRC-32C of the length | payload | uint32 masked CRC-32C of the payload

Each payload holds one document::

    int64 doc_id | uint8 1 if doc_id is not null | uint8 bytes per token id, 2 or 4 | token ids
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwood.files import short_lived_scratch, materialize
from reelwood.llm.corpus import utf8
from reelwood.llm.crc32c import masked_crc32c
from reelwood.llm.ordering import add_partition_offsets, range_partition_and_sort
from reelwood.llm.sharding import FeistelPermutation
from reelwood.llm.task_files import (
    BYTES_PER_BATCH,
    FILE_BYTES,
    AtomicFileWriter,
    IndexedFolder,
    partition_index_entries,
    open_file,
)
from reelwood.llm.texts import Texts, bounded_slices, lengths_to_offsets, text_blocks
from reelwood.llm.tokens import ENCODING_BYTES, ID_TYPE, Encoder
from reelwood.operators.batches import group_consecutive

_DOCUMENT_HEADER = "<q?B"
_WRITE_RESULT_SCHEMA = "doc_id bigint, n_tokens bigint, record_no bigint, start bigint, offset bigint, length bigint"
_READ_RESULT_SCHEMA = "doc_id bigint, n_tokens bigint, ids binary, record_no bigint, start bigint, position bigint"


def frame_records(payloads: list[bytes]) -> list[bytes]:
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    checksums = [
        struct.pack("<I", checksum)
        for checksum in masked_crc32c(lengths + payloads).tolist()
    ]
    return [
        b"".join(parts)
        for parts in zip(lengths, checksums, payloads, checksums[len(payloads) :])
    ]


def unframe_records(records: list[bytes]) -> list[bytes]:
    """Extract the payloads, validating each record's length and both checksums."""
    payloads = [record[12:-4] for record in records]
    if frame_records(payloads) != records:
        raise ValueError("a record does not match its length or checksums")
    return payloads


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, block_bytes: int
) -> Iterator[tuple[pa.Array, np.ndarray, list[bytes]]]:
    """Tokenize documents in blocks, yielding each block's doc_ids, token counts and framed records."""
    bytes_per_id = 2 if encoder.largest_id < 1 << 16 else 4
    for block in text_blocks(batches, block_bytes):
        doc_ids, (ids, offsets) = block["doc_id"], encoder.encode(
            Texts.of(block["text"])
        )
        sequences = Texts(
            ids.astype(f"<u{bytes_per_id}").view(np.uint8), offsets * bytes_per_id
        )
        payloads = [
            struct.pack(_DOCUMENT_HEADER, doc_id or 0, doc_id is not None, bytes_per_id)
            + sequence
            for doc_id, sequence in zip(doc_ids.to_pylist(), sequences)
        ]
        yield doc_ids, np.diff(offsets), frame_records(payloads)


def _write_files(
    batches: Iterable[pa.RecordBatch], *, folder: str, encoder: Encoder, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents and yield their index entries, with partition-relative record_no and start."""
    blocks = _encode_blocks(batches, encoder, min(file_bytes, ENCODING_BYTES))
    record_no = 0
    start = 0
    for file_number, first_block in enumerate(blocks):
        writer, entries = AtomicFileWriter(folder), []
        for doc_ids, n_tokens, records in chain([first_block], blocks):
            lengths = np.array([len(record) for record in records])
            entries.append(
                {
                    "doc_id": doc_ids,
                    "n_tokens": n_tokens,
                    "record_no": record_no + np.arange(len(records)),
                    "start": start + lengths_to_offsets(n_tokens)[:-1],
                    "offset": writer.size + lengths_to_offsets(lengths)[:-1],
                    "length": lengths,
                    "task": np.full(len(records), TaskContext.get().partitionId()),
                }
            )
            record_no = record_no + len(records)
            start = start + n_tokens.sum()
            writer.write(b"".join(records))
            if writer.size >= file_bytes:
                break
        file_name = writer.publish(file_number, ".tfrecord")
        for index_batch in map(pa.record_batch, entries):
            yield index_batch.append_column(
                "file", pa.repeat(file_name, len(index_batch))
            )


def _fetch_records(entries: pa.RecordBatch, folder: str) -> list[bytes]:
    """Fetch records in the order of their index entries, coalescing adjacent byte ranges into one read."""
    by_location = entries.append_column("asked", pa.array(np.arange(len(entries))))
    by_location, records = (
        by_location.sort_by([("file", "ascending"), ("offset", "ascending")]),
        [],
    )
    for file_name, file_entries in group_consecutive(by_location, "file"):
        offsets = file_entries["offset"].to_numpy()
        lengths = file_entries["length"].to_numpy()
        gaps = np.flatnonzero(offsets[1:] != (offsets + lengths)[:-1]) + 1
        with open_file(folder, file_name) as file:
            for offset, record_lengths in zip(
                offsets[[0, *gaps]].tolist(), np.split(lengths, gaps)
            ):
                data = np.frombuffer(
                    file.read_at(int(record_lengths.sum()), offset), np.uint8
                )
                records.extend(Texts(data, lengths_to_offsets(record_lengths)))
    return [records[i] for i in np.argsort(by_location["asked"].to_numpy())]


def _decode(payload: bytes) -> tuple[int | None, int, bytes]:
    doc_id, has_id, bytes_per_id = struct.unpack_from(_DOCUMENT_HEADER, payload)
    ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_DOCUMENT_HEADER)
    )
    return doc_id if has_id else None, len(ids), ids.astype(ID_TYPE).tobytes()


def _read_records(
    batches: Iterable[pa.RecordBatch], *, folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(
            lengths_to_offsets(batch["length"].to_numpy()), BYTES_PER_BATCH
        ):
            doc_ids, n_tokens, ids = zip(
                *map(_decode, unframe_records(_fetch_records(batch[row_slice], folder)))
            )
            decoded = {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "n_tokens": pa.array(n_tokens),
                "ids": pa.array(ids),
            }
            yield pa.record_batch(
                decoded
                | {
                    name: batch[name][row_slice]
                    for name in ("record_no", "start", "position")
                }
            )


class TokenRecords(IndexedFolder):
    """A tokenized corpus with one record per document, in files whose names sort in doc_id order.

    The index stores each record's doc_id, n_tokens, zero-based ``record_no``, ``start`` (the total
    token count of all preceding records), file, offset and length.
    """

    def write(
        self, docs: DataFrame, encoder: Encoder, *, file_bytes: int = FILE_BYTES
    ) -> None:
        """Tokenize and write all documents, using one shuffle to sort them.

        Null or empty text is encoded as just the end token. Every row gets a record: duplicate doc_ids
        are ordered by text hash, and null doc_ids sort last. Other columns are ignored.
        """
        self._require_unwritten()
        texts = docs.select(
            F.col("doc_id").cast("bigint"),
            utf8().alias("text"),
            F.xxhash64(utf8()).alias("tie"),
        )
        texts = range_partition_and_sort(texts, [F.asc_nulls_last("doc_id"), "tie"])
        write_partition = partial(
            _write_files, folder=self.files_uri, encoder=encoder, file_bytes=file_bytes
        )
        with short_lived_scratch():
            entries = materialize(
                texts.mapInArrow(
                    write_partition, f"{_WRITE_RESULT_SCHEMA}, task bigint, file string"
                )
            )
            self._commit(
                add_partition_offsets(
                    entries, "task", {"record_no": F.lit(1), "start": F.col("n_tokens")}
                )
            )

    def read(
        self, keys: DataFrame | None = None, *, shuffle_seed: int | None = None
    ) -> DataFrame:
        """Read all records, or only those matching ``keys`` on doc_id or record_no, whichever column it has.

        Rows are ordered by ``position``: file order by default, or a deterministic shuffle if
        ``shuffle_seed`` is set. Only the index is sorted; tasks then seek to the records. Each row has
        doc_id, n_tokens, record_no, start, and ``ids`` as little-endian uint32. A corrupt record fails
        the read.
        """
        entries = self.index()
        position = F.col("record_no")
        if shuffle_seed is not None:
            position = FeistelPermutation(entries.count(), shuffle_seed).position_of(
                position
            )
        if keys is not None:
            entries = entries.join(keys, keys.columns, "left_semi")
        entries = partition_index_entries(
            entries.withColumn("position", position).drop("doc_id", "n_tokens"),
            ["position"],
        )
        return entries.mapInArrow(
            partial(_read_records, folder=self.files_uri), _READ_RESULT_SCHEMA
        )
