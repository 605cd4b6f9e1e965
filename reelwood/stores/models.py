"""Store for published models, keyed by model_id and serialized in their text export formats."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwood.files import SharedPath
from reelwood.operators.models.export import format_flat_args, tree_lines
from reelwood.operators.models.parsing import parse_flat_args, parse_tree_lines
from reelwood.operators.models.tables import Models, to_catalog_schema
from reelwood.stores.tables import SEGMENT, Table

_HEADER_COLUMNS = ("model_id", "kind", "movie_id", "width", "labels", "categories")


def _extract_headers(df: DataFrame) -> DataFrame:
    headers_df = df.where(F.isnull("tree_no") & F.isnotnull("kind"))
    return headers_df.select(
        *_HEADER_COLUMNS, "fingerprint", F.col("line").alias("args")
    )


def _parse_models(df: DataFrame) -> Models:
    return Models(
        to_catalog_schema(parse_flat_args(_extract_headers(df))),
        parse_tree_lines(_extract_tree_lines(df)).drop("path"),
    )


def _extract_tree_lines(df: DataFrame) -> DataFrame:
    return df.where(F.isnotnull("tree_no")).select("model_id", "tree_no", "line")


class ModelStore(Table):
    """Stores one header row per model and, for forests, one row per tree line.

    The header holds a forest's labels and category codes, or the argument list of a linear or
    k-means model. Each publish writes one segment in a single atomic commit. A model_id resolves
    to the latest segment that contains it, so trees from different versions are never mixed.
    """

    def __init__(self, folder: SharedPath) -> None:
        super().__init__(folder)
        self._publishing = Lock()

    def publish(self, models: Models, fingerprints: DataFrame | None = None) -> Models:
        """Upsert models by model_id and return the published copies.

        ``fingerprints`` optionally maps each model_id to a ``fingerprint`` of the model's inputs.
        """
        return self.publish_lines(
            models.catalog, tree_lines(models.nodes), fingerprints
        )

    def publish_lines(
        self,
        catalog: DataFrame,
        lines: DataFrame,
        fingerprints: DataFrame | None = None,
    ) -> Models:
        """Like :meth:`publish`, but for forests that are already serialized as tree lines.

        A catalog row with a null kind is a tombstone that deletes the model with that model_id.
        """
        headers_df = catalog.select(*_HEADER_COLUMNS, format_flat_args().alias("line"))
        if fingerprints is None:
            headers_df = headers_df.withColumn(
                "fingerprint", F.lit(None).cast("string")
            )
        else:
            headers_df = headers_df.join(
                fingerprints.select("model_id", "fingerprint"), "model_id", "left"
            )
        trees_df = lines.select("model_id", F.col("tree_no").cast("bigint"), "line")
        with self._publishing:
            return _parse_models(
                self.append(headers_df.unionByName(trees_df, allowMissingColumns=True))
            )

    def models(self) -> Models:
        """Return the current version of every model."""
        return _parse_models(self.read())

    def tree_lines(self) -> DataFrame:
        return _extract_tree_lines(self.read())

    def headers(self) -> DataFrame:
        """Return each model's header and fingerprint, plus ``args`` for linear and k-means models."""
        return _extract_headers(self.read())

    def _merge(self, df: DataFrame) -> DataFrame:
        latest_segments_df = (
            df.where(F.isnull("tree_no"))
            .groupBy("model_id")
            .agg(F.max(SEGMENT).alias(SEGMENT))
        )
        return df.join(latest_segments_df, ["model_id", SEGMENT], "left_semi")
