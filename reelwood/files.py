"""File utilities that use the session's Hadoop configuration to support any shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A path to a file or folder accessible to all executors."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._location}/{name}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for non-Spark readers."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def children(self) -> list[SharedPath]:
        file_system, path = self._resolve()
        return [
            self / status.getPath().getName() for status in file_system.listStatus(path)
        ]

    def new_child(self, prefix: str) -> SharedPath:
        """Return a unique child path without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically, never overwriting an existing file."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self} was created by another writer")


_scoped_scratch_folders: ContextVar[list[SharedPath]] = ContextVar("scratch folders")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelwood-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> SharedPath:
    """Make a new folder below ``spark.checkpoint.dir``.

    It lasts until the application ends, or else the enclosing :func:`short_lived_scratch`.
    """
    folder = SharedPath(spark, _get_checkpoint_dir(spark)).new_child("reelwood")
    file_system, path = folder._resolve()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created in this block on exit, so streaming jobs do not accumulate them."""
    created_folders = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for file_system, path in (folder._resolve() for folder in created_folders):
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def _write_and_reload(df: DataFrame, folder: SharedPath) -> DataFrame:
    df.write.mode("append").parquet(str(folder))
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back.

    This truncates lineage in a way that survives executor loss, and enables column pruning and
    predicate pushdown for downstream reads.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate scratch folders it created."""
    folder = create_scratch_folder(spark)
    with short_lived_scratch():
        return _write_and_reload(build_df(), folder)
