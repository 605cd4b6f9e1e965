"""Streaming job that maintains the model registry from the publish log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwood.files import SharedPath
from reelwood.operators.models import publish_log
from reelwood.operators.models.publish_log import PUBLISH_KEY
from reelwood.sources.tables import Tables
from reelwood.stores.models import ModelStore
from reelwood.stores.output import Output
from reelwood.stores.tables import KeyedTable
from reelwood.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_current_state,
    run_stream,
)


def _sync_published_versions(
    store: ModelStore, entries_df: DataFrame, commands_table: KeyedTable
) -> None:
    """Publish the active version of each registry entry, and unpublish models that have none."""
    active_df = entries_df.where(F.isnotnull("version"))
    payloads_df = publish_log.get_publish_payloads(
        commands_table.read_matching(active_df.select(PUBLISH_KEY)), active_df
    )
    catalog_df = entries_df.select("model_id").join(
        publish_log.build_catalog(payloads_df), "model_id", "left"
    )
    store.publish_lines(catalog_df, publish_log.extract_tree_lines(payloads_df))


def stream_model_registry(
    spark: SparkSession,
    tables: str | None = None,
    output: str | None = None,
    *,
    arrivals: str | None = None,
    models: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Consume the publish log and activate each new model version once its publish is complete.

    Commands are persisted, so a publish may span batches and restarts. Each batch re-audits only the
    publishes it affects. If a late command invalidates an accepted publish, the model rolls back to its
    previous version, or is removed from the registry if it has none. If ``models`` is set, that model
    store is kept in sync with the registry so that other jobs can score from it.

    Returns the active version of each model.
    """
    inputs = Tables(spark, tables, model_commands=arrivals)
    out = Output(spark, output)
    commands_table = KeyedTable(out.folder / "commands", [*PUBLISH_KEY, "command_seq"])
    publishes_table = KeyedTable(out.folder / "publishes", PUBLISH_KEY)
    registry_table = KeyedTable(out.folder / "registry", ["model_id"])

    def update_registry(commands_df: DataFrame, batch_id: int) -> None:
        affected_commands_df = commands_table.upsert_into_groups(
            publish_log.validate_commands(commands_df), PUBLISH_KEY, batch_id
        )
        entries_df = publish_log.build_registry(
            publishes_table.upsert_into_groups(
                publish_log.audit_publishes(affected_commands_df),
                ["model_id"],
                batch_id,
            )
        )
        if models:
            _sync_published_versions(
                ModelStore(SharedPath(spark, models)), entries_df, commands_table
            )
        registry_table.upsert(entries_df, batch_id)

    stream_df = inputs.stream_for_parsing("model_commands", pace.source_options(spark))
    run_stream(stream_df, out, pace, update_registry, read_once=True)
    registry_df = read_current_state(
        registry_table,
        "model_id string, kind string, version bigint, trees int, nodes bigint",
    )
    return registry_df.where(F.isnotnull("version"))
