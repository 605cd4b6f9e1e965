"""Parsers for feature text formats: number lists, sparse text, libsvm lines and labelled points.

Each format is validated in two steps. A regex checks the syntax and guards the casts, so malformed
input yields null instead of an error. The parsed value is then checked for constraints the regex
cannot enforce (finite numbers, distinct or ascending ids). All quantifiers are possessive, which
keeps matching linear and avoids stack overflows on long lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"[0-9]{1,18}+"
NUMBER = r"[+-]?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
NUMBER_LIST = rf"{NUMBER}(?:,{NUMBER})*+"
INTEGER_LIST = rf"{INTEGER}(?:,{INTEGER})*+"
ENTRY = rf"{INTEGER}:{NUMBER}"

SPARSE_TEXT = rf"(?:{ENTRY}(?:,{ENTRY})*+)?+"
# Without an exponent, a number of at most 300 digits cannot overflow.
_FINITE_ENTRY = rf"{INTEGER}:[+-]?+[0-9]{{1,300}}+(?:\.[0-9]++)?+"
_FINITE_SPARSE_TEXT = rf"{_FINITE_ENTRY}(?:,{_FINITE_ENTRY})*+"
LIBSVM_LINE = rf" *+{NUMBER}(?: ++{ENTRY})*+ *+"
DENSE_POINT = rf"\({NUMBER},\[{NUMBER_LIST}\]\)"
SPARSE_POINT = (
    rf"\({NUMBER},\({INTEGER},\[(?:{INTEGER_LIST})?+\],\[(?:{NUMBER_LIST})?+\]\)\)"
)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex. Returns false for null."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def is_blank_or_comment(line: Column) -> Column:
    return line.rlike(r"\A *+(?:#|\z)")


def all_finite(values: Column) -> Column:
    """Check that an array is non-null and contains no NaN or infinite values."""
    infinity = float("inf")
    is_finite = (F.array_max(values) < infinity) & (F.array_min(values) > -infinity)
    return values.isNotNull() & F.coalesce(is_finite, F.lit(True))


def parse_number_list(text: Column, separator: str = ",") -> Column:
    """Parse text such as ``1,2.5`` into an array of doubles. Validate the result with :func:`all_finite`."""
    is_well_formed = matches_pattern(text, f"{NUMBER}(?:{separator}{NUMBER})*+")
    return F.when(is_well_formed, F.split(text, separator).cast("array<double>"))


def _extract_all(text: Column, pattern: str, element_type: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 1).cast(f"array<{element_type}>")


def _extract_entries(text: Column, separator: str) -> list[Column]:
    """Extract id and value arrays from ``id:value`` entries. Each entry must be preceded by ``separator``."""
    return [
        _extract_all(text, f"{separator}([0-9]++):", "bigint").alias("feature_ids"),
        _extract_all(text, f":([^{separator}]++)", "double").alias("feature_values"),
    ]


def parse_sparse_entries(text: Column) -> Column:
    """Parse text such as ``3:4,1700:31`` into a struct of feature_ids and feature_values, preserving order."""
    return F.when(
        matches_pattern(text, SPARSE_TEXT),
        F.struct(*_extract_entries(F.concat(F.lit(","), text), ",")),
    )


def are_valid_entries(entries: Column) -> Column:
    """Check that parsed sparse entries have finite values and no duplicate ids."""
    ids = entries["feature_ids"]
    return all_finite(entries["feature_values"]) & (
        F.size(F.array_distinct(ids)) == F.size(ids)
    )


def is_sparse_text(text: Column) -> Column:
    """Check that sparse text is well-formed. Values are only parsed if they could overflow."""
    ids, values = _extract_entries(F.concat(F.lit(","), text), ",")
    has_unique_ids = F.size(F.array_distinct(ids)) == entry_count(text)
    return (
        F.when(matches_pattern(text, _FINITE_SPARSE_TEXT), has_unique_ids)
        .when(matches_pattern(text, SPARSE_TEXT), has_unique_ids & all_finite(values))
        .otherwise(False)
    )


def entry_count(text: Column) -> Column:
    """Count the entries in well-formed sparse text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(":")))


def libsvm_example(line: Column) -> Column:
    """Parse a line such as ``4 1:0.5 7:2`` into a struct of label, size, feature_ids and feature_values.

    The libsvm format does not include the vector size, so that field is null.
    """
    label = F.substring_index(F.ltrim(line), " ", 1).cast("double")
    example = F.struct(
        label.alias("label"),
        F.lit(None).cast("bigint").alias("size"),
        *_extract_entries(line, " "),
    )
    return F.when(matches_pattern(line, LIBSVM_LINE), example)


def labeled_point_example(line: Column) -> Column:
    """Parse ``(4,[0.5,0])`` or ``(4,(2,[0],[0.5]))`` into the same struct as :func:`libsvm_example`."""
    label = F.regexp_extract(line, r"\A\(([^,]++)", 1).cast("double")
    values = _extract_all(F.substring_index(line, "[", -1), r"([^,\])]++)", "double")
    dense_size = F.size(F.split(line, ",")).cast("bigint") - 1
    sparse_size = F.regexp_extract(line, r",\(([0-9]++)", 1).cast("bigint")
    indices = _extract_all(
        F.regexp_extract(line, r"\[([^\]]*+)", 1), "([0-9]++)", "bigint"
    )

    def build_example(size: Column, ids: Column) -> Column:
        return F.struct(
            label.alias("label"),
            size.alias("size"),
            ids.alias("feature_ids"),
            values.alias("feature_values"),
        )

    dense = build_example(dense_size, F.sequence(F.lit(1).cast("bigint"), dense_size))
    sparse = build_example(sparse_size, F.transform(indices, lambda index: index + 1))
    return F.when(matches_pattern(line, DENSE_POINT), dense).when(
        matches_pattern(line, SPARSE_POINT), sparse
    )


def example_width(example: Column) -> Column:
    """Return a parsed example's declared size, falling back to its maximum feature id, then 0."""
    return F.coalesce(example["size"], F.array_max(example["feature_ids"]), F.lit(0))


def is_valid_example(example: Column) -> Column:
    """Check that a parsed example has finite numbers, one value per id, and ascending, in-range 1-based ids."""
    ids = example["feature_ids"]
    values = example["feature_values"]
    in_range = (F.array_min(ids) >= 1) & (F.array_max(ids) <= example_width(example))
    return (
        all_finite(values)
        & (F.abs(example["label"]) < float("inf"))
        & (F.size(ids) == F.size(values))
        & (ids == F.sort_array(F.array_distinct(ids)))
        & F.coalesce(in_range, F.lit(True))
    )
