"""Find connected members within groups of any size, without materializing all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwood.files import materialize
from reelwood.operators.joins import lookup_join

BLOCK_BYTES = 4 << 20
LINKS_PER_BATCH = 10_000

# Takes a member index and candidate indices, and returns a mask of the candidates linked to that member.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
# Builds a LinkPredicate from the members' payloads.
Matcher = Callable[[list[bytes]], LinkPredicate]


def _flood_fill(
    num_members: int, is_linked: LinkPredicate
) -> Iterator[tuple[int, int]]:
    """Yield (member, root) pairs, where root is the component's first member. Visited members are not retested."""
    unvisited = np.arange(num_members)
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            link_mask = is_linked(frontier.pop(), unvisited)
            neighbours, unvisited = unvisited[link_mask].tolist(), unvisited[~link_mask]
            frontier.extend(neighbours)
            yield from ((member, root) for member in neighbours)


def _link_blocks(
    members: DataFrame, partner_blocks: Column, matcher: Matcher
) -> DataFrame:
    """Compare each member's block with its ``partner_blocks``, one pair at a time, and return (group, node, root)."""

    def iter_links(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, int]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (group, _, _), block_pair_rows in groupby(rows, itemgetter(0, 1, 2)):
            *_, nodes, payloads = zip(*block_pair_rows)
            yield from (
                (group, nodes[member], nodes[root])
                for member, root in _flood_fill(len(nodes), matcher(list(payloads)))
            )

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = iter_links(batches)
        while link_batch := list(islice(links, LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(link_batch, np.int64).T), names=["group", "node", "root"]
            )

    replicated = members.withColumn("partner", F.explode(partner_blocks))
    replicated = replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    partition_keys = ["group", "low", "high"]
    replicated = replicated.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys, "block", "node"
    )
    return replicated.select(*partition_keys, "node", "payload").mapInArrow(
        link_partition, "group bigint, node bigint, root bigint"
    )


def _count_blocks(members: DataFrame, block_members: int, output_col: str) -> DataFrame:
    num_blocks = F.ceil(
        F.greatest(F.count("*") / block_members, F.sum("bytes") / BLOCK_BYTES)
    )
    return members.groupBy("group").agg(num_blocks.alias(output_col))


def _get_largest_component(links: DataFrame) -> DataFrame:
    """Return the nodes linked to the most frequent root in each group."""
    sizes = links.groupBy("group", "root").count()
    top_roots = materialize(
        sizes.groupBy("group").agg(
            F.max_by("root", F.struct("count", "root")).alias("root")
        )
    )
    return (
        lookup_join(links, top_roots, ["group", "root"], "left_semi")
        .select("group", "node")
        .distinct()
    )


def _link_remaining_members(
    members: DataFrame,
    largest_component: DataFrame,
    matcher: Matcher,
    block_members: int,
) -> DataFrame:
    """Move members outside ``largest_component`` to blocks with negative ids and compare those with all other blocks."""
    members = materialize(
        members.join(
            largest_component.withColumn("in_main", F.lit(True)),
            ["group", "node"],
            "left",
        )
    )
    is_remaining = F.isnull("in_main")
    members = lookup_join(
        members,
        materialize(
            _count_blocks(members.where(is_remaining), block_members, "stray_blocks")
        ),
        ["group"],
    )
    reassigned_block = -1 - F.pmod(F.xxhash64("node"), "stray_blocks")
    members = members.withColumn(
        "block", F.when(is_remaining, reassigned_block).otherwise(F.col("block"))
    )
    partner_blocks = F.sequence(
        -F.col("stray_blocks"), F.when(is_remaining, F.col("blocks") - 1).otherwise(-1)
    )
    return _link_blocks(
        members, F.array_except(partner_blocks, F.array(F.lit(0), "block")), matcher
    )


def link_groups(members: DataFrame, matcher: Matcher, block_members: int) -> DataFrame:
    """Return (node, root) links with the same connected components as an all-pairs comparison in each group.

    ``members`` holds distinct rows of group, node and a binary payload. Each group is hashed into blocks
    limited to roughly ``block_members`` members and ``BLOCK_BYTES``. A task holds two blocks at a time
    and emits at most one link per member of that pair.

    The first pass compares every block with the group's block 0. This fully resolves groups of one or
    two blocks. In larger groups it connects the largest component of similar members, at a cost linear
    in its size. Further comparisons within that component are redundant, so the second pass compares
    only the remaining members with all other blocks, and no link is lost.
    """
    members = materialize(members.withColumn("bytes", F.length("payload")))
    large_groups = materialize(
        _count_blocks(members, block_members, "blocks").where(F.col("blocks") > 1)
    )
    members = lookup_join(members, large_groups, ["group"], "left").fillna(
        1, ["blocks"]
    )
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    partner_blocks = F.expr(
        "if(block = 0 AND blocks > 1, sequence(1L, blocks - 1), array(0L))"
    )
    links = _link_blocks(members, partner_blocks, matcher)

    unresolved_groups = large_groups.where(F.col("blocks") > 2)
    if not unresolved_groups.isEmpty():
        links = materialize(links)
        largest_component = _get_largest_component(
            lookup_join(links, unresolved_groups, ["group"], "left_semi")
        )
        links = links.union(
            _link_remaining_members(
                members.where("blocks > 2 AND block > 0"),
                largest_component,
                matcher,
                block_members,
            )
        )
    return links.select("node", "root")
