"""Colocate models and input rows in Spark tasks for numerical work that is a poor fit for SQL."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwood.files import materialize
from reelwood.operators.batches import group_consecutive
from reelwood.operators.joins import lookup_join
from reelwood.operators.sizes import fits_in_broadcast, row_bytes
from reelwood.runtime import BROADCAST_BYTES, ROWS_PER_GROUP

# Maximum number of values a task holds in memory; batches are evaluated in chunks to stay within it.
MAX_CELLS = 4_000_000
# Average number of models per shuffle group, which bounds the group's output row count.
MODELS_PER_BUCKET = 32


class LoadedModel(Protocol):
    """A model loaded in a task. Evaluating one row requires memory for ``cells_per_row`` values."""

    cells_per_row: int


Columns = dict[str, Any]
# Maps the models and input batches for one join key to result batches.
ModelEvaluator = Callable[[list[Any], Iterator[pa.RecordBatch]], Iterator[Columns]]


class ModelSet:
    """Models prepared for distributed evaluation, each defined by the rows of ``parts`` with its model_id.

    Unless ``known_to_fit`` is set, the parts are materialized and their size is checked. If they fit
    the broadcast limit, they are broadcast and input rows are evaluated without a shuffle. Otherwise,
    rows and models are cogrouped into groups of bounded size. In both cases a task builds each model
    by calling ``load`` on its parts.
    """

    def __init__(
        self,
        parts: DataFrame,
        load: Callable[[pa.Table], LoadedModel],
        *,
        known_to_fit: bool = False,
    ) -> None:
        self._spark = parts.sparkSession
        self._schema = parts.schema
        self._load = load
        self._table = self._shared = self._staged = None
        parts = parts if known_to_fit else materialize(parts)
        if known_to_fit or fits_in_broadcast(parts):
            self._table = parts.toArrow().sort_by("model_id").combine_chunks()
            self._shared = self._spark.sparkContext.broadcast(self._table)
        else:
            self._staged = parts

    @property
    def parts(self) -> DataFrame:
        """The model parts as a DataFrame with truncated lineage."""
        if self._staged is not None:
            return self._staged
        return self._spark.createDataFrame(self._table, self._schema).coalesce(1)

    def any(self, flag_col: str) -> bool:
        """Return whether a boolean column is true for any part."""
        if self._staged is not None:
            return not self._staged.where(flag_col).isEmpty()
        return pc.any(self._table[flag_col], min_count=0).as_py()

    def updated(self, parts: DataFrame) -> ModelSet:
        """Return a new set from updated parts of the same size. This set must not be used afterwards."""
        updated_set = ModelSet(parts, self._load, known_to_fit=self.is_broadcast)
        self._release()
        return updated_set

    @property
    def is_broadcast(self) -> bool:
        return self._staged is None

    def _release(self) -> None:
        if self.is_broadcast:
            self._shared.destroy()

    def _broadcast_groups(self) -> list[list[str]]:
        """Pack model_ids into groups within the broadcast limit; an oversized model gets its own group."""
        groups, capacity = [], 0
        for model_id, size in sorted(
            self._staged.groupBy("model_id")
            .agg(F.sum(row_bytes(self._schema)))
            .collect()
        ):
            if size > capacity:
                groups = [*groups, []]
                capacity = BROADCAST_BYTES.of(self._spark)
            groups[-1].append(model_id)
            capacity -= size
        return groups

    def compare(
        self,
        df: DataFrame,
        evaluate: Callable[[list[Any], pa.RecordBatch], Columns],
        schema: StructType,
    ) -> DataFrame:
        """Call ``evaluate(models, batch)`` so that a task can compare predictions across all models.

        If the models exceed the broadcast limit, they are broadcast one group at a time, with one pass
        over the materialized input per group. Nothing is shuffled, and each row gets one result per group.
        """

        def evaluator(
            models: list[LoadedModel], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[Columns]:
            for batch in batches if models else ():
                step = max(
                    MAX_CELLS
                    // max(len(models), *(model.cells_per_row for model in models)),
                    1,
                )
                yield from (
                    evaluate(models, batch.slice(start, step))
                    for start in range(0, len(batch), step)
                )

        if self.is_broadcast:
            return self._run(df, evaluator, schema, None)
        df, results = materialize(df), []
        for model_ids in self._broadcast_groups():
            group = ModelSet(
                self._staged.where(F.col("model_id").isin(model_ids)),
                self._load,
                known_to_fit=True,
            )
            results.append(materialize(group._run(df, evaluator, schema, None)))
            group._release()
        return reduce(DataFrame.union, results)

    def apply(
        self,
        df: DataFrame,
        evaluate: Callable[[Any, pa.RecordBatch], Columns],
        schema: StructType | str,
        on: str | None,
        outer: bool = False,
    ) -> DataFrame:
        """Call ``evaluate(model, batch)``, which returns the columns of ``schema``.

        Each row is evaluated by every model that matches its join key ``on``, or by all models if
        ``on`` is None. With ``outer``, unmatched rows are evaluated with None as the model. The input
        should include a column that distinguishes its rows, to avoid skew.
        """

        def evaluator(
            models: list[LoadedModel], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[Columns]:
            for batch in batches:
                if outer and not models:
                    yield evaluate(None, batch)
                for model in models:
                    step = max(MAX_CELLS // model.cells_per_row, 1)
                    for start in range(0, len(batch), step):
                        yield evaluate(model, batch.slice(start, step))

        return self._run(df, evaluator, schema, on)

    def fold(
        self,
        df: DataFrame,
        accumulate: Callable[[Any, pa.RecordBatch], None],
        finalize: Callable[[Any], Iterator[Columns]],
        schema: StructType | str,
        on: str | None,
    ) -> DataFrame:
        """Like :meth:`apply`, but accumulate a task's batches in each model and return only the aggregates."""

        def evaluator(
            models: list[LoadedModel], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[Columns]:
            for batch in batches:
                for model in models:
                    accumulate(model, batch)
            for model in models:
                yield from finalize(model)

        return self._run(df, evaluator, schema, on)

    def _run(
        self,
        df: DataFrame,
        evaluator: ModelEvaluator,
        schema: StructType | str,
        on: str | None,
    ) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        load = self._load
        broadcast_parts = self._shared
        arrow_schema = to_arrow_schema(schema)

        def evaluate_batches(
            batches: Iterator[pa.RecordBatch], parts: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            parts_by_key = defaultdict(list)
            for _, model in group_consecutive(parts, "model_id"):
                parts_by_key[model[on][0].as_py() if on else None].append(model)
            keyed_batches = (
                run for batch in batches for run in group_consecutive(batch, on)
            )
            for key, key_group in groupby(keyed_batches, itemgetter(0)):
                for columns in evaluator(
                    [load(model) for model in parts_by_key[key]],
                    map(itemgetter(1), key_group),
                ):
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

        def evaluate_group(group: pa.Table, parts: pa.Table) -> pa.Table:
            results = evaluate_batches(group.to_batches(), parts.sort_by("model_id"))
            return pa.Table.from_batches(list(results), arrow_schema)

        if broadcast_parts is not None:
            # Sort by key so that a task loads each model once and evaluates it on contiguous rows.
            input_df = df.sortWithinPartitions(on) if on else df
            return input_df.mapInArrow(
                lambda batches: evaluate_batches(batches, broadcast_parts.value), schema
            )
        salted_rows, salted_parts = _assign_cogroup_keys(
            materialize(df), self._staged, on
        )
        keys = ["_key", "_slice", "_shelf"]
        return (
            salted_rows.groupBy(keys)
            .cogroup(salted_parts.groupBy(keys))
            .applyInArrow(evaluate_group, schema)
        )


def _assign_cogroup_keys(
    df: DataFrame, parts: DataFrame, on: str | None
) -> tuple[DataFrame, DataFrame]:
    """Salt each key's rows into slices (``_slice``) and its models into buckets (``_shelf``).

    Both sides are replicated so that every slice is paired with every bucket. A hot key gets as many
    slices as it needs, so no group exceeds the size limits.
    """
    spark = df.sparkSession
    key = (F.xxhash64(F.col(on).cast("string")) if on else F.lit(0)).alias("_key")
    n_models = F.count_distinct("model_id")
    buckets_by_size = F.sum(row_bytes(parts.schema)) / max(BROADCAST_BYTES.of(spark), 1)
    n_buckets = F.least(
        F.ceil(F.greatest(n_models / MODELS_PER_BUCKET, buckets_by_size)), n_models
    ).alias("_shelves")
    n_slices = F.ceil(F.count("*") / ROWS_PER_GROUP.of(spark)).alias("_slices")
    counts = (
        df.groupBy(key)
        .agg(n_slices)
        .join(parts.groupBy(key).agg(n_buckets), "_key", "left")
    )
    counts = materialize(counts.fillna(1, ["_shelves"]))

    salted_rows = lookup_join(df.select("*", key), counts, ["_key"]).select(
        *df.columns,
        "_key",
        F.pmod(F.xxhash64(*df.columns), "_slices").alias("_slice"),
        F.explode(F.sequence(F.lit(0), F.col("_shelves") - 1)).alias("_shelf"),
    )
    salted_parts = lookup_join(parts.select("*", key), counts, ["_key"]).select(
        *parts.columns,
        "_key",
        F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"),
        F.pmod(F.xxhash64("model_id"), "_shelves").alias("_shelf"),
    )
    return salted_rows, salted_parts
