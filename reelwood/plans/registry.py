"""Jobs that audit the model publish log, rebuild models from it, and replay requests against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.files import materialize
from reelwood.functions.vectors import VECTOR_COLUMNS
from reelwood.operators.joins import lookup_join, with_version_as_of
from reelwood.operators.models import publish_log
from reelwood.operators.models.parsing import parse_tree_lines
from reelwood.operators.scoring.forests import ForestScorer
from reelwood.operators.scoring.serving import RequestScorer, parse_sparse_requests
from reelwood.runtime import run_concurrently
from reelwood.sources.tables import Tables
from reelwood.stores.models import ModelStore
from reelwood.stores.output import Output


def _audit_commands(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the validated commands and audited publishes, materialized so each line is validated only once."""
    commands = materialize(
        publish_log.validate_commands(tables.read_for_parsing("model_commands"))
    )
    return commands, materialize(publish_log.audit_publishes(commands))


def audit_model_publishes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate every publish and quarantine the commands of rejected publishes.

    Returns each publish with its kind, version and status: 'accepted', or 'uncommitted', 'empty',
    'malformed' or 'repeated_tree'.
    """
    commands, publishes = _audit_commands(Tables(spark, tables))
    Output(spark, output).quarantine(
        "model_commands", publish_log.rejected_commands(commands, publishes)
    )
    return publishes.drop("nodes")


def replay_model_registry(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    models: str | None = None,
) -> DataFrame:
    """Rebuild the registry from the log and publish each model's latest accepted version to a model store.

    A later rejected publish does not supersede that version. Returns the registry, with counts of
    accepted and rejected publishes per model.
    """
    out = Output(spark, output)
    commands, publishes = _audit_commands(Tables(spark, tables))
    current = publish_log.build_registry(publishes).where(F.col("accepted") > 0)
    payloads = publish_log.get_publish_payloads(commands, current)
    store = ModelStore(out.location("models", models))
    # Publish the models first so the registry never references a version that cannot be read yet.
    store.publish_lines(
        publish_log.build_catalog(payloads), publish_log.extract_tree_lines(payloads)
    )
    entries = current.select(
        "model_id", "txn_id", "kind", "version", "trees", "accepted", "rejected"
    )
    return out.write("registry", entries)


def import_forest_nodes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse the tree lines of every accepted forest version back into a node table.

    Superseded versions are included, and malformed lines are quarantined. Returns the nodes, numbered by
    position within their tree line.
    """
    out = Output(spark, output)
    commands, publishes = _audit_commands(Tables(spark, tables))
    lines = publish_log.extract_tree_lines(
        publish_log.get_publish_payloads(
            commands, publish_log.filter_accepted(publishes)
        )
    )
    nodes = parse_tree_lines(lines.hint("rebalance", "version"))
    key_cols = ["version", "tree_no", "node_no"]
    nodes = nodes.select(
        *key_cols, *[name for name in nodes.columns if name not in key_cols]
    )
    stored_nodes, _ = run_concurrently(
        spark,
        lambda: out.write("forest_nodes", nodes, cluster_by=["model_id", *key_cols]),
        lambda: out.quarantine(
            "tree_lines", publish_log.malformed_commands(commands, "forest_add")
        ),
    )
    return stored_nodes


def import_flat_models(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse every accepted linear and k-means version back into coefficient and center tables.

    Malformed argument lists are quarantined. Returns one vector per linear version and one per center.
    """
    out = Output(spark, output)
    commands, publishes = _audit_commands(Tables(spark, tables))
    flat_models = publish_log.extract_flat_models(
        publish_log.get_publish_payloads(
            commands, publish_log.filter_accepted(publishes)
        )
    )
    vector = F.posexplode(F.coalesce("centers", F.array("coefficients"))).alias(
        "vector_no", "vector"
    )
    vectors = flat_models.select("*", vector).select(
        "version", "vector_no", "model_id", "kind", "intercept", "vector"
    )
    coefficients, centers, _ = run_concurrently(
        spark,
        lambda: out.write(
            "linear_coefficients", vectors.where(F.col("kind") == "linear")
        ),
        lambda: out.write("kmeans_centers", vectors.where(F.col("kind") == "kmeans")),
        lambda: out.quarantine(
            "flat_args",
            publish_log.malformed_commands(commands, *publish_log.FLAT_VERBS),
        ),
    )
    return coefficients.union(centers)


def serve_requests_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Score each request with the model version that was current at request time.

    This reproduces the response a server would have returned. Forests in the log have no labels, so they
    predict class indexes. Returns the version and reply for each successfully scored request.
    """
    inputs = Tables(spark, tables)
    commands, publishes = _audit_commands(inputs)
    versions = publish_log.filter_accepted(publishes)
    requests = inputs.read("score_requests").drop("user_key").dropna()
    versioned_requests = materialize(
        with_version_as_of(requests, versions, "model_id", "requested_at", "request_id")
    )
    used_versions = versions.join(
        versioned_requests.select("version").distinct(), "version", "left_semi"
    )
    scorer = RequestScorer(
        publish_log.models_by_version(
            materialize(publish_log.get_publish_payloads(commands, used_versions))
        )
    )
    # Each version has few requests, so partition by version to load its forest in only one task.
    rebalanced = versioned_requests.hint("rebalance", "version")
    routed = rebalanced.selectExpr(
        "request_id", "payload", "model_id AS name", "string(version) AS model_id"
    )
    scored = scorer.answer(routed, None, "name").where(F.col("status") == "ok")
    return scored.selectExpr(
        "request_id", "name AS model_id", "bigint(model_id) AS version", "reply"
    )
