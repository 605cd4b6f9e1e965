"""Text serialization formats for exported models.

A *tree line* is a comma-separated tree number followed by the tree's nodes in pre-order. Each node
is identified by its path: '.' for the root, with 'l' or 'r' appended for a left or right child::

    0,.,numeric,4,2.5,.l,leaf,0.0,stats,3.0:1.0,.r,leaf,1.0,stats,0.0:2.0

A linear model is serialized as its intercept and coefficients; a k-means model as the number of
centers, their dimension and the flattened coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwood.functions.columns import let
from reelwood.functions.numbers import double_text, format_doubles
from reelwood.functions.text_forms import (
    INTEGER,
    NUMBER,
    all_finite,
    matches_pattern,
    parse_number_list,
)

_NUMBERS = rf"{NUMBER}(?::{NUMBER})*+"
_SPLIT = rf"(?:numeric,{INTEGER},{NUMBER}|categoric,{INTEGER},{_NUMBERS})"
_LEAF = rf"leaf,{NUMBER},stats,{_NUMBERS}"

# In pre-order each node determines the next path, so one regex can check that no node is missing.
# A split is followed by its left child, and a leaf by the right sibling of the last left child on
# its path. The rightmost leaf ends the line.
_SPLIT_THEN_LEFT_CHILD = rf",(?<split>\.[lr]*+),{_SPLIT}(?=,\k<split>l,)"
_LEAF_THEN_RIGHT_SIBLING = rf",(?<fork>\.[lr]*)lr*+,{_LEAF}(?=,\k<fork>r,)"
_LAST_LEAF = rf",\.r*+,{_LEAF}"
TREE_LINE = rf"{INTEGER}(?=,\.,)(?:{_SPLIT_THEN_LEFT_CHILD}|{_LEAF_THEN_RIGHT_SIBLING})*+{_LAST_LEAF}"


def _extract_number_lists(line: Column, pattern: str) -> Column:
    matches = F.regexp_extract_all(line, F.lit(pattern), 1)
    return F.transform(
        matches, lambda numbers: F.split(numbers, ":").cast("array<double>")
    )


def is_tree_line(line: Column) -> Column:
    """Check that the line encodes one well-formed tree with finite numbers and valid leaf counts."""
    # Only a number with an exponent or over 300 digits can overflow, so only those are parsed.
    overflow_candidates = F.flatten(
        _extract_number_lists(line, r"[,:]([-+0-9.]++[eE][-+0-9]++|[-+0-9.]{300,}+)")
    )
    has_valid_stats = F.forall(
        _extract_number_lists(line, r",stats,([^,]++)"),
        lambda stats: (F.array_min(stats) >= 0) & (F.array_max(stats) > 0),
    )
    return F.when(
        matches_pattern(line, TREE_LINE),
        all_finite(overflow_candidates) & has_valid_stats,
    ).otherwise(False)


def tree_number(line: Column) -> Column:
    return F.substring_index(line, ",", 1).try_cast("bigint")


def node_count(line: Column) -> Column:
    """Count the nodes in a well-formed tree line. Relies on paths being the only fields starting with a dot."""
    return F.regexp_count(line, F.lit(r",\."))


def node_texts(line: Column) -> Column:
    """Split a well-formed tree line into one string per node, preserving order."""
    return F.regexp_extract_all(
        line, F.lit(r",(\.[lr]*+,[a-z]++,[^,]++,(?:stats,)?+[^,]++)"), 1
    )


def node_text(node: Column) -> Column:
    """Serialize a node to tree line format from a struct of its path and node table fields."""
    is_leaf = node["kind"] == "leaf"
    leaf_prefix = F.concat(node["prediction"].cast("string"), F.lit(",stats"))
    prefix = F.when(is_leaf, leaf_prefix).otherwise(
        node["feature_index"].cast("string")
    )
    numbers = F.when(is_leaf, node["stats"]).otherwise(node["split_values"])
    return F.concat_ws(
        ",", node["path"], node["kind"], prefix, format_doubles(numbers, ":")
    )


def is_valid_linear_args(args: Column) -> Column:
    """Check that the string contains an intercept and at least one coefficient."""
    return let(
        parse_number_list(args),
        lambda numbers: all_finite(numbers) & (F.size(numbers) >= 2),
    )


def is_valid_kmeans_args(args: Column) -> Column:
    """Check that the string contains positive integers k and width, followed by k * width coordinates."""

    def has_valid_coordinates(numbers: Column) -> Column:
        num_coordinates = F.size(numbers) - 2
        return all_finite(numbers) & (
            F.get(numbers, 0) * F.get(numbers, 1) == num_coordinates
        )

    return let(parse_number_list(args), has_valid_coordinates) & args.rlike(
        rf"\A{INTEGER},{INTEGER},"
    )


def format_linear_args(intercept: Column, coefficients: Column) -> Column:
    return format_doubles(F.concat(F.array(intercept), coefficients), ",")


def format_kmeans_args(width: Column, centers: Column) -> Column:
    shape = F.array(F.size(centers), width).cast("array<string>")
    return F.array_join(
        F.concat(shape, F.transform(F.flatten(centers), double_text)), ","
    )
