"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelwood.files import SharedPath
from reelwood.schemas import SCHEMAS
from reelwood.stores.tables import CommitLog

IMPORT_LOG = "_imports"
# Below this many bytes per core an input has too few row groups to keep every core busy.
SMALL_INPUT_BYTES_PER_CORE = 32 * 1024 * 1024
# Below this size, the overhead of launching another task exceeds the parsing time.
MIN_BYTES_PER_TASK = 128 * 1024


def repartition_if_small(df: DataFrame, source: SharedPath) -> DataFrame:
    """Repartition a small source across the available cores; a large one keeps its scan partitioning."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = source.size()
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * SMALL_INPUT_BYTES_PER_CORE
        else df
    )


class Tables:
    """Reader for a folder that stores each input table as ``<name>.parquet``, either a file or a folder.

    If tables were imported into the folder, the latest committed import is read. Keyword arguments
    override the paths of individual tables by name.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, **path_overrides: str | None
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._elsewhere = path_overrides

    @cached_property
    def last_import(self) -> dict[str, Any]:
        """The ``folder`` and ``layout_base`` of the latest committed import, or an empty dict if there is none."""
        return (
            CommitLog(SharedPath(self.spark, self._folder) / IMPORT_LOG).latest()
            if self._folder
            else {}
        )

    def path(self, name: str) -> SharedPath:
        if self._elsewhere.get(name):
            return SharedPath(self.spark, self._elsewhere[name])
        if self._folder is None:
            raise ValueError(
                f"this job reads the table {name}: give it the folder of input tables"
            )
        folder = SharedPath(self.spark, self._folder)
        return (
            folder / self.last_import["folder"] if self.last_import else folder
        ) / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(str(self.path(name)))

    def read_for_parsing(self, name: str) -> DataFrame:
        """Read a table of raw text and repartition it if small, since parsing costs far more than the shuffle."""
        return repartition_if_small(self.read(name), self.path(name))

    def stream(self, name: str, options: Mapping[str, int]) -> DataFrame:
        """Read a table's Parquet files as a stream, with the given file source options."""
        source = self.path(name)
        # The streaming file source requires a folder or a glob, so match a single file with a glob.
        location = (
            f"{str(source)[:-1]}[{source.name[-1]}]"
            if source.is_file()
            else str(source)
        )
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(location)
        )

    def stream_for_parsing(self, name: str, options: Mapping[str, int]) -> DataFrame:
        """Like :meth:`stream`, but repartition small text tables, since parsing costs far more than the shuffle."""
        return repartition_if_small(self.stream(name, options), self.path(name))
