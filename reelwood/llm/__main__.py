"""Command-line interface: ``python -m reelwood.llm <job> --tables <folder> ...``."""

from __future__ import annotations

import argparse

from reelwood import cli
from reelwood.llm import queries

JOBS = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.texts_without_repeats,
    queries.near_duplicate_groups,
    queries.document_fingerprints,
    queries.benchmark_contamination,
    queries.shard_documents,
    queries.packed_pieces,
    queries.export_token_records,
    queries.archive_pages,
)
OPTION_HELP = cli.OPTION_HELP | {
    "output": "a new shared folder for the files and their index",
    "shards": "number of shards",
    "threshold": "least Jaccard similarity of two documents' shingles that links them",
}


def build_parser() -> argparse.ArgumentParser:
    return cli.build_parser(
        "reelwood.llm", "From documents to training data, on Spark.", JOBS, OPTION_HELP
    )


if __name__ == "__main__":
    cli.main(parser=build_parser())
