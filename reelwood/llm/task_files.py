"""Binary files that tasks write to a shared folder and read back through an index.

Spark's writers cannot produce these files, so tasks access the folder through pyarrow (a mounted
file system, HDFS, S3, GCS or Azure). The index is a Parquet table committed by Spark. It references
only files from successful task attempts, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwood.files import SharedPath

FILE_BYTES = 128 << 20
BYTES_PER_READ_TASK = 128 << 20
# Target size of each record batch returned to Spark.
BYTES_PER_BATCH = 4 << 20


def _resolve(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    file_system, folder = _resolve(folder_uri)
    return file_system.open_input_file(f"{folder}/{name}")


class AtomicFileWriter:
    """Writes to a hidden temporary file and renames it once complete.

    The final name includes the partition id and a content hash. Retries that write the same bytes
    are idempotent, and retries that write different bytes cannot overwrite an indexed file.
    """

    def __init__(self, folder_uri: str) -> None:
        self._file_system, self._folder = _resolve(folder_uri)
        self._file_system.create_dir(self._folder)
        self._path = f"{self._folder}/.{uuid.uuid4().hex}.draft"
        self._stream = self._file_system.open_output_stream(
            self._path, compression=None
        )
        self._digest = xxhash.xxh3_64()
        self.size = 0

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def publish(self, file_number: int, suffix: str) -> str:
        """Close and rename the file, and return its final name. Names sort by partition id and file number."""
        self._stream.close()
        name = f"{TaskContext.get().partitionId():08d}-{file_number:05d}-{self._digest.hexdigest()}{suffix}"
        self._file_system.move(self._path, f"{self._folder}/{name}")
        return name


class IndexedFolder:
    """A write-once folder with data in ``files/`` and each record's file and length in ``index/``."""

    def __init__(self, folder: SharedPath) -> None:
        self.folder = folder
        self.files_uri = (folder / "files").uri()

    def exists(self) -> bool:
        """Return whether a write has been committed. An interrupted write is safe to retry."""
        return (self.folder / "index" / "_committed").exists()

    def index(self) -> DataFrame:
        attempt = (self.folder / "index" / "_committed").read_text()
        return self.folder.spark.read.parquet(str(self.folder / "index" / attempt))

    def _require_unwritten(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self.folder} has been written already")

    def _commit(self, index: DataFrame) -> None:
        attempt = (self.folder / "index").new_child("entries")
        index.write.parquet(str(attempt))
        (self.folder / "index" / "_committed").create_text(attempt.name)


def partition_index_entries(
    entries: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort index entries, scaling the partition count with the total record size."""
    total_bytes = entries.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        entries.sparkSession.sparkContext.defaultParallelism,
        total_bytes // BYTES_PER_READ_TASK,
    )
    return entries.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )
