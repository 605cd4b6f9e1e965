"""Build, validate and parse the log of commands that publishers send to a model server.

A *publish* is the set of commands sharing a txn_id and model_id: either ``begin``, one ``forest_add``
per tree and ``commit``, or a single ``linear_set`` or ``kmeans_set``. Its *version* is its highest
command_seq. Publishes are atomic: only a complete one takes effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwood.functions import model_text
from reelwood.functions.columns import first_rejection_reason
from reelwood.operators.joins import lookup_join
from reelwood.operators.models.export import format_flat_args, tree_lines
from reelwood.operators.models.parsing import parse_flat_args, parse_tree_lines
from reelwood.operators.models.tables import Models, to_catalog_schema

PUBLISH_KEY = ["txn_id", "model_id"]
FLAT_VERBS = ("linear_set", "kmeans_set")


def validate_commands(commands: DataFrame) -> DataFrame:
    """Deduplicate commands, flag whether their args are ``well_formed``, and add tree numbers and node counts."""
    verb, args = F.col("verb"), F.col("args")
    is_forest_add = verb == "forest_add"
    well_formed = (
        F.when(is_forest_add, model_text.is_tree_line(args))
        .when(verb == "linear_set", model_text.is_valid_linear_args(args))
        .when(verb == "kmeans_set", model_text.is_valid_kmeans_args(args))
        .otherwise(True)
    )
    validation_cols = {
        "well_formed": F.coalesce(well_formed, F.lit(False)),
        "tree_no": F.when(is_forest_add, model_text.tree_number(args)),
        "nodes": F.when(is_forest_add, model_text.node_count(args)),
    }
    return commands.withColumns(validation_cols).dropDuplicates(["command_seq"])


def audit_publishes(validated: DataFrame) -> DataFrame:
    """Return one row per publish with its kind, status, trees, nodes, version and effective_at.

    Commands are pre-aggregated by tree number, which detects duplicate trees and distributes very
    large publishes across tasks to avoid skew.
    """
    verb = F.col("verb")
    is_malformed = ~F.col("well_formed")
    counters = {
        "commands": F.count("*"),
        "commits": F.count_if(verb == "commit"),
        "trees": F.count_if(verb == "forest_add"),
        "linear_sets": F.count_if(verb == "linear_set"),
        "kmeans_sets": F.count_if(verb == "kmeans_set"),
        "damaged": F.count_if(is_malformed),
        "damaged_trees": F.count_if(is_malformed & (verb == "forest_add")),
        "nodes": F.coalesce(F.sum("nodes"), F.lit(0)),
    }
    per_tree = validated.groupBy(*PUBLISH_KEY, "tree_no").agg(
        *[counter.alias(name) for name, counter in counters.items()],
        F.max("command_seq").alias("version"),
        F.max_by("sent_at", "command_seq").alias("effective_at"),
    )
    publishes = per_tree.groupBy(PUBLISH_KEY).agg(
        *[F.sum(name).alias(name) for name in counters],
        F.max("trees").alias("most_with_one_number"),
        F.max("version").alias("version"),
        F.max_by("effective_at", "version").alias("effective_at"),
    )
    is_single = F.col("commands") == 1
    kind = first_rejection_reason(
        linear=is_single & (F.col("linear_sets") == 1),
        kmeans=is_single & (F.col("kmeans_sets") == 1),
    )
    forest_error = first_rejection_reason(
        uncommitted=F.col("commits") == 0,
        empty=F.col("trees") == 0,
        malformed=F.col("damaged_trees") > 0,
        repeated_tree=F.col("most_with_one_number") > 1,
    )
    error = F.when(kind.isNull(), forest_error).otherwise(
        first_rejection_reason(malformed=F.col("damaged") > 0)
    )
    return publishes.select(
        *PUBLISH_KEY,
        F.coalesce(kind, F.lit("forest")).alias("kind"),
        F.coalesce(error, F.lit("accepted")).alias("status"),
        F.col("trees").cast("int"),
        "nodes",
        "version",
        "effective_at",
    )


def build_publish_commands(models: Models) -> DataFrame:
    """Build each model's publish commands as model_id, ``command_no`` within the publish, verb and args."""
    trees = tree_lines(models.nodes).selectExpr(
        "model_id", "tree_no + 1L", "'forest_add'", "line"
    )
    last_trees = models.nodes.groupBy("model_id").agg(
        F.max("tree_no").alias("last_tree")
    )
    txn_markers = last_trees.selectExpr(
        "model_id", "stack(2, 0L, 'begin', last_tree + 2L, 'commit')", "NULL"
    )
    flat = models.catalog.where(F.col("kind") != "forest")
    flat = flat.select(
        "model_id", F.lit(0), F.concat("kind", F.lit("_set")), format_flat_args()
    )
    commands = (
        trees.union(txn_markers)
        .union(flat)
        .toDF("model_id", "command_no", "verb", "args")
    )
    return commands.withColumn("command_no", F.col("command_no").cast("int"))


def filter_accepted(publishes: DataFrame) -> DataFrame:
    return publishes.where(F.col("status") == "accepted")


def build_registry(publishes: DataFrame) -> DataFrame:
    """Return each model_id's latest accepted publish (null fields if it has none) and its publish counts."""
    is_accepted = F.col("status") == "accepted"
    latest = F.max(
        F.when(is_accepted, F.struct("version", "txn_id", "kind", "trees", "nodes"))
    )
    per_model = publishes.groupBy("model_id").agg(
        latest.alias("current"),
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(~is_accepted).alias("rejected"),
    )
    return per_model.select("model_id", "current.*", "accepted", "rejected")


def rejected_commands(validated: DataFrame, publishes: DataFrame) -> DataFrame:
    """Return the commands of rejected publishes, with the publish status as ``reason``."""
    rejected = publishes.where(F.col("status") != "accepted").select(
        *PUBLISH_KEY, F.col("status").alias("reason")
    )
    return lookup_join(validated.drop("tree_no", "nodes"), rejected, PUBLISH_KEY)


def malformed_commands(validated: DataFrame, *verbs: str) -> DataFrame:
    malformed = validated.where(F.col("verb").isin(*verbs) & ~F.col("well_formed"))
    return malformed.drop("well_formed", "tree_no", "nodes").withColumn(
        "reason", F.lit("malformed")
    )


def get_publish_payloads(validated: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the payloads of accepted publishes: version, model_id, kind, tree_no (null if flat) and args."""
    payloads = validated.where(F.col("verb").isin("forest_add", *FLAT_VERBS)).select(
        *PUBLISH_KEY, "verb", "tree_no", "args"
    )
    commands = lookup_join(
        payloads, versions.select(*PUBLISH_KEY, "version", "kind"), PUBLISH_KEY
    )
    verb_matches_kind = (F.col("kind") == "forest") == (F.col("verb") == "forest_add")
    return commands.where(verb_matches_kind).select(
        "version", "model_id", "kind", "tree_no", "args"
    )


def extract_tree_lines(payloads: DataFrame) -> DataFrame:
    """Select the tree lines from the output of :func:`get_publish_payloads`."""
    trees = payloads.where(F.col("kind") == "forest")
    return trees.select("version", "model_id", "tree_no", F.col("args").alias("line"))


def extract_flat_models(payloads: DataFrame) -> DataFrame:
    """Parse the linear and k-means models from the output of :func:`get_publish_payloads`."""
    return parse_flat_args(payloads.where(F.col("kind") != "forest").drop("tree_no"))


def build_catalog(payloads: DataFrame) -> DataFrame:
    """Build one catalog row per model_id from :func:`get_publish_payloads`. Requires one version per model."""
    forests = (
        payloads.where(F.col("kind") == "forest").select("model_id", "kind").distinct()
    )
    return to_catalog_schema(extract_flat_models(payloads)).union(
        to_catalog_schema(forests)
    )


def models_by_version(payloads: DataFrame) -> Models:
    """Build model tables for scoring from :func:`get_publish_payloads`, using the version as model_id."""
    rekeyed = payloads.withColumn("model_id", F.col("version").cast("string"))
    return Models(
        build_catalog(rekeyed),
        parse_tree_lines(extract_tree_lines(rekeyed).drop("version")),
    )
