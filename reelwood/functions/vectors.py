"""Arithmetic on feature vectors.

A sparse vector is a pair of arrays: 1-based feature ids and their values. A dense vector is an
array of doubles. Missing features are treated as 0.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelwood.functions.columns import let

# The columns that hold a row's sparse vector.
VECTOR_COLUMNS = ("feature_ids", "feature_values")
# Vote totals or squared distances within this tolerance are tied. Ties go to the lowest index.
TIE_TOLERANCE = 1e-9


def explode_entries() -> Column:
    """Explode ``VECTOR_COLUMNS`` into one (feature_id, value) row per entry."""
    return F.inline(F.arrays_zip(*VECTOR_COLUMNS)).alias("feature_id", "value")


def drop_zeros(ids: Column, values: Column) -> dict[str, Column]:
    """Return a sparse vector's feature_ids and feature_values columns with explicit zeros removed."""
    return {
        "feature_ids": F.filter(ids, lambda _, position: F.get(values, position) != 0),
        "feature_values": F.array_remove(values, 0.0),
    }


def remove_at_position(array: Column, position: Column) -> Column:
    """Remove the element at the 1-based ``position``. Position 0 leaves the array unchanged."""
    prefix = F.slice(array, 1, F.greatest(position - 1, F.lit(0)))
    return F.concat(prefix, F.slice(array, position + 1, F.size(array) - position))


def to_dense_array(
    ids: Column, values: Column, width: Column | int, absent: float | None = 0.0
) -> Column:
    """Convert a sparse vector to a dense array of length ``width``. Ids must be ascending and at most ``width``."""

    def fill_gap(prev_id: Column, next_id: Column) -> Column:
        return F.array_repeat(
            F.lit(absent), (next_id - F.coalesce(prev_id, F.lit(0)) - 1).cast("int")
        )

    segments = F.transform(
        ids,
        lambda id_, i: F.concat(fill_gap(F.get(ids, i - 1), id_), F.array(values[i])),
    )
    return F.concat(F.flatten(segments), fill_gap(F.array_max(ids), F.lit(width) + 1))


def to_ml_vector(ids: Column, values: Column, width: int) -> Column:
    """Convert a sparse vector with ascending ids to a Spark ML vector.

    Spark has no constructor expression for sparse vectors, but ``from_json`` can build them, which
    keeps the data in the JVM.
    """
    if width >= 2**31:
        raise ValueError(f"Spark ML vectors hold fewer than 2^31 features, not {width}")
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(max(width, 1)).alias("size"),
        F.transform(ids, lambda id_: id_ - 1).alias("indices"),
        values.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector_struct.alias("vector"))), schema)[
        "vector"
    ]


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def dense_dot(values: Column, weights: Column) -> Column:
    return array_sum(F.zip_with(values, weights, lambda value, weight: value * weight))


def sparse_dot(ids: Column, values: Column, weights: Column) -> Column:
    return array_sum(
        F.zip_with(
            ids,
            values,
            lambda id_, value: value * F.get(weights, (id_ - 1).cast("int")),
        )
    )


def nearest_center(point: Column, centers: Column) -> Column:
    """Return the 0-based index of the center nearest to the point."""

    def squared_distance(center: Column) -> Column:
        return array_sum(F.zip_with(point, center, lambda a, b: (a - b) * (a - b)))

    def argmin(distances: Column) -> Column:
        def flag_ties(threshold: Column) -> Column:
            return F.transform(distances, lambda distance: distance <= threshold)

        return (
            F.array_position(
                let(F.array_min(distances) + TIE_TOLERANCE, flag_ties), True
            )
            - 1
        )

    return let(F.transform(centers, squared_distance), argmin)
