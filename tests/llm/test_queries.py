"""Integration tests for the jobs and the corpus pipeline on the sample tables."""

from __future__ import annotations

import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import corpus_pipeline
from reelwood import cli
from reelwood.files import materialize
from reelwood.llm import queries, queries_sql
from reelwood.llm.__main__ import build_parser
from tests.building import frame
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    token_bytes,
    with_conflicting_columns,
)

EXPECTED_SQL = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


def table(tables_dir: str, name: str) -> pd.DataFrame:
    pdf = pd.read_parquet(Path(tables_dir) / f"{name}.parquet")
    return pdf.set_index(pdf.columns[0]).sort_index()


def to_pandas_by_id(result: DataFrame) -> pd.DataFrame:
    return result.toArrow().to_pandas().set_index(result.columns[0]).sort_index()


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(
    spark: SparkSession, medium_tables: str, job
) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{medium_tables}/{name}.parquet')"
            )
        assert_same_rows(
            job(spark, medium_tables), pa.table(connection.sql(EXPECTED_SQL[job]))
        )


@pytest.mark.parametrize(
    "job, label, folds, fold, accuracy",
    [
        (queries.toxicity_scores, "toxic", 5, 0, 0.94),
        (queries.quality_scores, "quality", 4, 2, 0.97),
    ],
)
def test_held_out_accuracy(
    spark: SparkSession,
    medium_tables: str,
    job,
    label: str,
    folds: int,
    fold: int,
    accuracy: float,
) -> None:
    scores = to_pandas_by_id(job(spark, medium_tables))
    assert list(scores.index) == list(table(medium_tables, "documents").index)
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scores.index
    ]
    held_out = scores[scores.held_out].join(table(medium_tables, "labels"), how="inner")
    assert (held_out.predicted == held_out[label]).mean() >= accuracy


def test_job_outputs_reconcile_with_source_tables(
    spark: SparkSession, small_tables: str
) -> None:
    texts = table(small_tables, "documents").text
    pages = table(small_tables, "pages").html
    assert list(
        to_pandas_by_id(queries.archive_pages(spark, small_tables)).payload_bytes
    ) == [len(p.encode()) for p in pages]

    shards = to_pandas_by_id(queries.shard_documents(spark, small_tables))
    assert list(zip(shards["size"], shards.text_crc32)) == [
        (len(t.encode()) + 1, zlib.crc32(t.encode())) for t in texts
    ]
    assert sorted(shards.slot * 16 + shards.shard) == list(range(len(texts)))

    records = to_pandas_by_id(queries.export_token_records(spark, small_tables))
    assert list(records.ids_crc32) == [zlib.crc32(token_bytes(text)) for text in texts]
    assert list(records.start) == list(records.n_tokens.cumsum() - records.n_tokens)

    pieces = to_pandas_by_id(queries.packed_pieces(spark, small_tables))
    assert list(pieces.groupby("doc_id").length.sum()) == list(records.n_tokens)
    assert pieces.sequence_id.nunique() <= records.n_tokens.sum() / 2048 + 2

    cleaned = to_pandas_by_id(queries.texts_without_repeats(spark, small_tables))
    assert (
        list(cleaned.text != texts) == list(cleaned.removed_chunks > 0)
        and cleaned.removed_bytes.sum() > 0
    )


def test_cli_runs_job(spark: SparkSession, small_tables: str, output: str) -> None:
    parse_args = build_parser().parse_args
    texts = table(small_tables, "documents").text
    assert (
        parse_args(
            ["near_duplicate_groups", "--tables", small_tables, "--threshold", ".9"]
        ).threshold
        == 0.9
    )
    cli.run(
        spark,
        parse_args(
            ["document_fingerprints", "--tables", small_tables, "--save-result", output]
        ),
    )
    digests = to_pandas_by_id(spark.read.parquet(output)).fingerprint
    assert list(digests.index) == list(texts.index) and list(
        digests.duplicated()
    ) == list(texts.duplicated())


def test_each_filter_stage_removes_its_target_document(
    spark: SparkSession, medium_tables: str
) -> None:
    labelled = table(medium_tables, "documents").join(
        table(medium_tables, "labels"), how="inner"
    )
    labelled = labelled[
        ~to_pandas_by_id(
            queries.benchmark_contamination(spark, medium_tables)
        ).contaminated[labelled.index]
    ]
    labelled = labelled[(labelled.text.str.count("\n") > 6) & (labelled.n_chars > 2000)]
    clean_texts = list(labelled[labelled.quality == 1].drop_duplicates("lang").text)
    single_line = clean_texts[1].replace("\n", " ")
    benchmark_text = table(medium_tables, "benchmark").text.iloc[0]
    # Three clean texts, then the injected cases: low quality, exact duplicate, near duplicate and contaminated.
    texts = [
        clean_texts[0],
        single_line,
        clean_texts[2],
        labelled[labelled.quality == 0].text.iloc[0],
        clean_texts[0],
        f"{single_line} x",
        f"{clean_texts[3]} {benchmark_text}",
    ]
    docs = frame(
        spark,
        [(i, text, len(text)) for i, text in enumerate(texts)],
        "doc_id long, text string, n_chars long",
    )
    docs = with_conflicting_columns(docs).withColumn("removed_spans", F.lit("own"))
    input_dtypes = docs.dtypes
    for target_id, (_, run_stage) in enumerate(corpus_pipeline.STAGES[:-1], 3):
        docs = materialize(run_stage(spark, docs, medium_tables))
        assert (
            docs.dtypes == input_dtypes
            and docs.where(
                "n_chars != length(text) OR removed_spans != 'own'"
            ).isEmpty()
        )
        assert sorted(row.doc_id for row in docs.collect()) == [
            0,
            1,
            2,
            *range(target_id + 1, 7),
        ]
    pieces = (
        corpus_pipeline.pack_sequences(spark, docs, medium_tables)
        .orderBy("doc_id", "piece")
        .collect()
    )
    assert b"".join(row.ids for row in pieces) == b"".join(
        token_bytes(r.text) for r in docs.orderBy("doc_id").collect()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_each_stage_handles_edge_cases_and_empty_input(
    spark: SparkSession, small_tables: str, rows: list[tuple]
) -> None:
    docs = materialize(with_conflicting_columns(make_documents_df(spark, rows)))
    counts = {
        name: len(run_stage(spark, docs, small_tables).collect())
        for name, run_stage in corpus_pipeline.STAGES
    }
    assert (
        counts.pop("quality_classifier") <= len(rows) <= counts.pop("best_fit_packing")
    )
    assert list(counts.values()) == [len(rows), len(set(rows)), len(rows)]


def test_pipeline_retention_rates_by_quality_label(
    spark: SparkSession, small_tables: str
) -> None:
    packed_ids = set(to_pandas_by_id(corpus_pipeline.run(spark, small_tables)).index)
    labels = table(small_tables, "labels")
    retention_rates = (
        labels.assign(packed=labels.index.isin(packed_ids))
        .groupby("quality")
        .packed.mean()
    )
    assert retention_rates[0] < 0.15 and retention_rates[1] > 0.75
