"""Run multiple jobs on the same tables, for tests that check invariants rather than exact results."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from reelwood.stores.models import ModelStore
from reelwood.stores.output import Output
from tests.comparison import run_duckdb_query

Job = Callable[..., DataFrame]

MAX_CONCURRENT_JOBS = 6


class Runs:
    """Run jobs concurrently, each with its own output directory, and expose their results."""

    def __init__(
        self, spark: SparkSession, tables: str, jobs: Iterable[Job], folder: Path
    ) -> None:
        self.spark = spark
        self.tables = tables
        self._folder = folder
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
        self._results = {job: self._pool.submit(self._run, job) for job in jobs}

    def _run(self, job: Job) -> pd.DataFrame:
        has_output_param = "output" in inspect.signature(job).parameters
        output_kwargs = (
            {"output": str(self._folder / job.__name__)} if has_output_param else {}
        )
        return job(self.spark, self.tables, **output_kwargs).toArrow().to_pandas()

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def result(self, job: Job) -> pd.DataFrame:
        return self._results[job].result()

    def output(self, job: Job) -> Output:
        self.result(job)
        return Output(self.spark, str(self._folder / job.__name__))

    def store(self, job: Job) -> ModelStore:
        return ModelStore(self.output(job).folder / "models")

    def published(self, job: Job) -> pd.DataFrame:
        """Return the catalog of the model store written by the job, indexed by model_id."""
        return (
            self.store(job).models().catalog.toArrow().to_pandas().set_index("model_id")
        )

    def sql(self, sql: str) -> pd.DataFrame:
        return run_duckdb_query(self.tables, sql).to_pandas()
