"""Jobs treat text file directories and tables of lines as equivalent inputs, and write interoperable text."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from reelwood.plans import examples, ingest
from reelwood.plans.file_forests import train_forest_from_file
from reelwood.plans.text_import import import_text_files
from reelwood.sources.text_files import read_lines
from reelwood.stores.output import Output
from tests import awkward_rows, sessions
from tests.building import write_text_files
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.runs import Job


def test_line_ids_are_sequential_across_splits_and_files(
    spark: SparkSession, tmp_path: Path
) -> None:
    files = {
        "a b+c.txt": [f"first {index}" for index in range(3000)],
        "empty": [],
        "z": ["", "carriage\r", "é"],
    }
    small_split_session = sessions.with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": 2000}
    )
    expected = [(name, line) for name, lines in files.items() for line in lines]
    numbered_lines = to_sorted_rows(
        read_lines(small_split_session, write_text_files(tmp_path, **files))
    )
    assert numbered_lines == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize(
    ("job", "lines"),
    [
        (ingest.ingest_rating_files, awkward_rows.RATING_LINES),
        (ingest.ingest_viewer_files, awkward_rows.VIEWER_LINES),
        (ingest.ingest_movie_files, awkward_rows.MOVIE_LINES),
        (ingest.merge_rating_delivery, awkward_rows.RATING_LINES),
        (examples.load_labeled_points, awkward_rows.DENSE_LINES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_file_and_table_inputs_produce_same_rows(
    spark: SparkSession, awkward_tables: str, tmp_path: Path, job: Job, lines: list[str]
) -> None:
    from_files_df = job(
        spark,
        awkward_tables,
        files=write_text_files(tmp_path, one=lines[:4], two=lines[4:]),
    )
    assert_same_rows(
        from_files_df.drop("line_id", "dataset"),
        job(spark, awkward_tables).drop("line_id", "dataset"),
    )


def test_occupation_code_is_line_number_of_last_occurrence(
    spark: SparkSession, tmp_path: Path
) -> None:
    codes_df = ingest.ingest_occupation_files(
        spark, files=write_text_files(tmp_path, a=["x", "", "x"], b=["y", "x"])
    )
    assert to_sorted_rows(codes_df) == [
        ("a", "", 2),
        ("a", "x", 3),
        ("b", "x", 2),
        ("b", "y", 1),
    ]


def test_lines_exceeding_declared_width_are_quarantined(
    spark: SparkSession, tmp_path: Path, output: str
) -> None:
    source_dir = write_text_files(
        tmp_path / "sample", part=["1 2:0.5 3:0", "# note", "2 6:0", "oops"]
    )
    examples_df = examples.load_sparse_examples(
        spark, output=output, files=source_dir, width=5
    )
    assert to_sorted_rows(examples_df) == [(1, "sample", 1.0, 5, [1], [0.5])]
    quarantined_df = (
        Output(spark, output).quarantined("examples").select("line", "reason")
    )
    assert to_sorted_rows(quarantined_df) == [
        ("2 6:0", "too_wide"),
        ("oops", "malformed"),
    ]


def test_unknown_format_fails_fast(spark: SparkSession, output: str) -> None:
    with pytest.raises(ValueError, match="unknown format 'csv'"):
        train_forest_from_file(spark, "/no/such/folder", output, text_format="csv")
    assert not Path(output).exists()
