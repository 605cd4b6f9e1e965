"""Number formatting and text validation match pure Python references. All malformed text is synthetic."""

from __future__ import annotations

import math
import random
import re
import struct
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelwood.functions.model_text import is_tree_line
from reelwood.functions.numbers import double_text, two_decimals
from reelwood.functions.text_forms import (
    are_valid_entries,
    is_sparse_text,
    parse_sparse_entries,
)
from tests.awkward_rows import MALFORMED_SPARSE, MALFORMED_TREES, UNBALANCED_TREE, STUMP
from tests.building import frame


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Sequence,
    dtype: str,
) -> list:
    df = frame(spark, list(enumerate(values)), f"no int, value {dtype}").select(
        "no", expression(F.col("value"))
    )
    return [result for _, result in sorted(df.collect())]


def generate_mutations(texts: Sequence[str], alphabet: str, count: int) -> list[str]:
    """Sample from the texts, replacing one substring of each sample with up to two random characters."""
    rng, mutations = random.Random(7), []
    for text in rng.choices(texts, k=count):
        start = rng.randrange(len(text))
        replacement = "".join(rng.choices(alphabet, k=rng.randrange(3)))
        mutations.append(
            text[:start] + replacement + text[start + rng.choice([0, 1, 1, 2, 20]) :]
        )
    return mutations


def is_integer(text: str) -> bool:
    return bool(re.fullmatch("[0-9]{1,18}", text))


def is_number(text: str) -> bool:
    return bool(
        re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text)
    ) and math.isfinite(float(text))


def format_shortest_float(value: float) -> str:
    if value == 0 or 0.001 <= abs(value) < 1e7:
        return repr(value)
    mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def test_two_decimals_rounds_the_exact_binary_value(spark: SparkSession) -> None:
    quotients = [
        total / count
        for count in (1, 3, 8, 40, 200, 1000)
        for total in range(-60, 1100)
    ] + [2.0**31 - 0.125]
    assert evaluate_expression(spark, two_decimals, quotients, "double") == [
        f"{value:.2f}" for value in quotients
    ]


def test_double_text_is_the_shortest_decimal(spark: SparkSession) -> None:
    rng = random.Random(3)
    values = [
        0.0,
        3.0,
        0.335,
        0.001,
        9.99e-4,
        2.5e-4,
        9999999.5,
        1e7,
        -2e23,
        2.82879384806159e17,
        1e300,
    ]
    values += [
        rng.randrange(1, 10**6) * 10.0 ** rng.randrange(-12, 9) for _ in range(2000)
    ]
    values += [rng.uniform(-100, 100) for _ in range(2000)]
    assert evaluate_expression(spark, double_text, values, "double") == [
        format_shortest_float(value) for value in values
    ]


def test_double_text_round_trips_finite_values(spark: SparkSession) -> None:
    rng = random.Random(5)
    values = [
        value
        for value in struct.unpack("3000d", rng.randbytes(24_000))
        if math.isfinite(value)
    ]
    assert [
        float(text)
        for text in evaluate_expression(spark, double_text, values, "double")
    ] == values


def is_well_formed_sparse(text: str) -> bool:
    entries = [entry.partition(":") for entry in text.split(",")] if text else []
    if not all(is_integer(id_) and is_number(value) for id_, _, value in entries):
        return False
    return len({int(id_) for id_, _, _ in entries}) == len(entries)


def test_sparse_text_validators_match_reference_parser(spark: SparkSession) -> None:
    texts = [
        "",
        f"1:{'9' * 308}",
        f"1:{'9' * 309}",
        ",".join(f"{id_}:1" for id_ in range(100_000)),
        *MALFORMED_SPARSE,
    ]
    texts += generate_mutations(
        ["1:2.5,2:-1e30,11:+0", "7:1,17:2E-3"], "0129:,.e-+ ", 3000
    )
    expected = [is_well_formed_sparse(text) for text in texts]
    assert 0.1 < sum(expected) / len(expected) < 0.9
    assert evaluate_expression(spark, is_sparse_text, texts, "string") == expected
    assert (
        evaluate_expression(
            spark,
            lambda text: are_valid_entries(parse_sparse_entries(text)),
            texts,
            "string",
        )
        == expected
    )


def is_well_formed_tree(line: str) -> bool:
    tree_no, *fields = line.split(",")
    expected_paths = ["."]
    while expected_paths:
        path = expected_paths.pop()
        is_leaf = fields[1:2] == ["leaf"]
        node, fields = fields[: 4 + is_leaf], fields[4 + is_leaf :]
        if (
            len(node) < 4 + is_leaf
            or node[0] != path
            or not all(map(is_number, node[-1].split(":")))
        ):
            return False
        numbers = [float(number) for number in node[-1].split(":")]
        if is_leaf:
            if not (
                is_number(node[2])
                and node[3] == "stats"
                and min(numbers) >= 0
                and max(numbers) > 0
            ):
                return False
        elif is_integer(node[2]) and (
            node[1] == "categoric" or node[1] == "numeric" and len(numbers) == 1
        ):
            expected_paths += [f"{path}r", f"{path}l"]
        else:
            return False
    return is_integer(tree_no) and not fields


def test_tree_line_validator_matches_reference_parser(spark: SparkSession) -> None:
    deep_branch = ",".join(
        f".{'r' * depth},numeric,0,1,.{'r' * depth}l,leaf,0,stats,1"
        for depth in range(1500)
    )
    lines = [
        f"0,{deep_branch},.{'r' * 1500},leaf,0,stats,1",
        f"0,{deep_branch}",
        *MALFORMED_TREES[1:],
    ]
    lines += generate_mutations(
        [f"0,{STUMP}", f"12,{UNBALANCED_TREE}"], "01lr.,:-e", 4000
    )
    expected = [is_well_formed_tree(line) for line in lines]
    assert 0.02 < sum(expected) / len(expected) < 0.9
    assert evaluate_expression(spark, is_tree_line, lines, "string") == expected
