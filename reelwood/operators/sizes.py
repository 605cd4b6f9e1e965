"""Measuring table sizes to decide whether a table can be broadcast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from reelwood.runtime import BROADCAST_BYTES


def _bytes_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(16L + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        return " + ".join(
            _bytes_sql(f"{expr}.`{field.name}`", field.dataType, depth)
            for field in data_type
        )
    if not isinstance(data_type, ArrayType):
        return "8L"
    if isinstance(
        data_type.elementType, (StringType, BinaryType, StructType, ArrayType)
    ):
        item_size = _bytes_sql(f"item{depth}", data_type.elementType, depth + 1)
        return f"coalesce(aggregate({expr}, 24L, (bytes{depth}, item{depth}) -> bytes{depth} + {item_size}), 8L)"
    return f"(24L + 8L * coalesce(array_size({expr}), 0))"


def row_bytes(schema: StructType) -> Column:
    """Return a row's in-memory size in bytes, including the full contents of strings and arrays."""
    return F.expr(
        " + ".join(_bytes_sql(f"`{field.name}`", field.dataType) for field in schema)
    )


def measure_size_bytes(*tables: DataFrame) -> int:
    """Return the total uncompressed size of the tables in bytes. Requires a full scan."""
    sizes = reduce(
        DataFrame.union,
        [table.select(row_bytes(table.schema).alias("bytes")) for table in tables],
    )
    return sizes.agg(F.sum("bytes")).collect()[0][0] or 0


def fits_in_broadcast(*tables: DataFrame) -> bool:
    """Return whether the combined size of the tables is within the broadcast threshold.

    Spark's own estimate is not used because it reflects compressed file size, which can be far smaller.
    """
    return measure_size_bytes(*tables) <= BROADCAST_BYTES.of(tables[0].sparkSession)
