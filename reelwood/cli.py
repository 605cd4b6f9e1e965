"""Command-line interface: ``python -m reelwood <job> --<parameter> <value> ...``.

Options are derived from each job's function signature. A config dataclass expands to one option per field.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelwood.jobs import JOBS
from reelwood.runtime import build_session

log = logging.getLogger("reelwood")

PREVIEW_ROWS = 20

# Help text is shared because an option has the same meaning in every job that accepts it.
OPTION_HELP = {
    "tables": "folder of the input tables, each as <name>.parquet",
    "output": "the job's own folder for tables, quarantine and reports",
    "models": "folder of a model store",
    "profiles": "folder of a profile store",
    "files": "text file or folder to read instead of a table of lines",
    "test_files": "text file or folder of test examples",
    "rating_files": "text file or folder of ratings",
    "viewer_files": "text file or folder of viewers",
    "movie_files": "text file or folder of movies",
    "occupation_files": "text file or folder of occupations",
    "requests": "Parquet file or folder of score requests",
    "writes": "Parquet file or folder of profile writes",
    "training_sets": "folder that holds a libsvm file or folder per movie",
    "folder": "one movie's libsvm file or folder, named after the movie",
    "saved": "folder of a model that Spark ML has saved",
    "arrivals": "folder of arriving Parquet files",
    "every": "keep running and look for files this often, such as '30 seconds'",
    "files_per_batch": "files to take at a time",
    "text_format": "libsvm or dense",
    "width": "number of features, if it is not to be found from the data",
    "strict": "fail on bad input instead of going on",
    "name": "name to publish the model under",
    "movie": "id of the movie",
    "min_examples": "fewest examples for which a movie gets a model",
    "shortlist": "number of most-rated movies to rank",
    "test_share": "share of the examples that is held out",
    "seed": "seed of all random choices",
    "trees": "trees per forest",
    "tree_counts": "numbers of trees to try",
    "feature_subset": "features that a node may choose from: all, sqrt, log2, onethird, auto, a count or a fraction",
    "strategies": "feature subsets to try",
    "max_depth": "most splits from a root to a leaf",
    "max_bins": "most bins of a continuous feature",
    "bins": "bins per feature",
    "max_categories": "most values of a categorical feature",
    "min_instances_per_node": "fewest examples on either side of a split",
    "min_info_gain": "least gain that is worth a split",
    "index_labels": "number the labels by frequency instead of taking them as classes",
    "sort_categories": "sort a feature's categories at each node instead of trying all their subsets",
    "cache_node_ids": "remember each example's node between levels, for deep trees",
    "checkpoint_interval": "levels between checkpoints of the cached nodes",
    "folds": "number of folds",
    "subsets": "feature subsets to validate",
    "dimension": "coordinates per point",
    "strength": "weight of the penalty",
    "l1_share": "share of the penalty that is L1",
    "k": "number of clusters",
    "iterations": "most iterations",
    "user_key": "key of the one profile to score",
    "rank_by": "answer of the forests to rank by",
    "count": "length of each ranking",
    "offset": "position of the page's first row",
    "size": "rows on the page",
}


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    annotation: Any,
    default: Any,
    help_text: str,
) -> None:
    flag = f"--{name.replace('_', '-')}"
    value_type = next(iter(typing.get_args(annotation)), annotation)
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, type=value_type, required=True, help=help_text)
        return
    full_help = help_text if default is None else f"{help_text} (default: {default})"
    if value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default, help=full_help
        )
    else:
        nargs = "+" if typing.get_origin(annotation) is Sequence else None
        parser.add_argument(
            flag, type=value_type, nargs=nargs, default=default, help=full_help
        )


def build_parser(
    program: str = "reelwood",
    program_description: str = "From film ratings to served models, on Spark.",
    jobs: Sequence[Callable[..., DataFrame]] = JOBS,
    option_help: Mapping[str, str] = OPTION_HELP,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``option_help`` maps option names to help text."""
    parser = argparse.ArgumentParser(prog=program, description=program_description)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for name, annotation in typing.get_type_hints(
                    parameter.annotation
                ).items():
                    _add_option(
                        subparser,
                        name,
                        annotation,
                        getattr(parameter.default, name),
                        option_help[name],
                    )
            else:
                name = parameter.name
                _add_option(
                    subparser,
                    name,
                    parameter.annotation,
                    parameter.default,
                    option_help[name],
                )
        subparser.add_argument(
            "--save-result", help="write the returned rows to this new Parquet folder"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then write its result to Parquet or show a preview."""

    def resolve_arg(parameter: inspect.Parameter) -> Any:
        if not dataclasses.is_dataclass(parameter.default):
            return getattr(args, parameter.name)
        fields = dataclasses.fields(parameter.default)
        return parameter.annotation(
            **{field.name: getattr(args, field.name) for field in fields}
        )

    result = args.job(
        spark,
        **{
            parameter.name: resolve_arg(parameter)
            for parameter in _get_job_parameters(args.job)
        },
    )
    if args.save_result:
        result.write.parquet(args.save_result)
    else:
        result.show(PREVIEW_ROWS, truncate=60)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    if "output" in args and args.output is None:
        log.warning(
            "without --output, the job's own tables and quarantine are gone when it ends"
        )
    with build_session(f"reelwood {args.job.__name__}") as spark:
        run(spark, args)
