"""Represent fitted models as catalog and node tables, which hold everything needed for scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from reelwood.runtime import create_local_df
from reelwood.schemas import SCHEMAS

# Widths and feature indexes are stored as 32-bit integers.
MAX_WIDTH = 2**31 - 1


def to_catalog_schema(df: DataFrame) -> DataFrame:
    """Conform a DataFrame to the catalog schema; fields for other model kinds default to empty or 0."""

    def conform_column(field: StructField) -> Column:
        column = F.col(field.name) if field.name in df.columns else F.lit(None)
        if isinstance(field.dataType, ArrayType):
            column = F.coalesce(column, F.array())
        elif field.name == "intercept":
            column = F.coalesce(column, F.lit(0.0))
        return column.cast(field.dataType).alias(field.name)

    return df.select(
        [
            conform_column(field)
            for field in StructType.fromDDL(SCHEMAS["model_catalog"])
        ]
    )


@dataclass(frozen=True)
class Models:
    """Model tables: ``catalog`` has one row per model_id and ``nodes`` has one row per forest node.

    They follow the model_catalog and tree_nodes schemas. A forest without labels predicts class
    indexes; a categorical split on a feature without levels lists raw values.
    """

    catalog: DataFrame
    nodes: DataFrame

    @classmethod
    def flat(cls, catalog: DataFrame) -> Models:
        """Create tables for linear or k-means models, which have no nodes."""
        return cls(
            to_catalog_schema(catalog),
            create_local_df(catalog.sparkSession, [], SCHEMAS["tree_nodes"]),
        )

    @classmethod
    def none(cls, spark: SparkSession) -> Models:
        return cls.flat(create_local_df(spark, [], SCHEMAS["model_catalog"]))

    @classmethod
    def single(
        cls, spark: SparkSession, nodes: DataFrame | None = None, **fields: Any
    ) -> Models:
        """Create tables for a single model from its catalog fields."""
        model = cls.flat(create_local_df(spark, [fields], SCHEMAS["model_catalog"]))
        return model if nodes is None else cls(model.catalog, nodes)

    @classmethod
    def combined(cls, groups: Sequence[Models]) -> Models:
        """Union one or more groups of models, whose model_ids must be distinct."""
        catalogs, nodes = zip(*[(group.catalog, group.nodes) for group in groups])
        return cls(
            reduce(DataFrame.unionByName, catalogs),
            reduce(DataFrame.unionByName, nodes),
        )

    def where(self, condition: Column) -> Models:
        """Return the models whose catalog row satisfies the condition."""
        catalog = self.catalog.where(condition)
        return Models(
            catalog,
            self.nodes.join(catalog.select("model_id"), "model_id", "left_semi"),
        )

    def among(self, df: DataFrame) -> Models:
        """Return the models whose model_id appears in ``df``."""
        model_ids = df.select("model_id")
        return Models(
            *[
                table.join(model_ids, "model_id", "left_semi")
                for table in (self.catalog, self.nodes)
            ]
        )

    def first_trees(self, specs: DataFrame) -> Models:
        """For each row of ``specs``, truncate forest model_id to ``trees`` trees and rename it to ``name``.

        Random forest trees are trained independently, so the first n form a valid forest of size n.
        """

        def join_specs(table: DataFrame) -> DataFrame:
            joined = table.join(specs.select("model_id", "name", "trees"), "model_id")
            return joined.withColumn("model_id", F.col("name")).drop("name")

        nodes = join_specs(self.nodes).where(F.col("tree_no") < F.col("trees"))
        return Models(join_specs(self.catalog).drop("trees"), nodes.drop("trees"))

    def for_movie(self, movie_id: int | None) -> Models:
        """Tag a single model with the movie whose rating it predicts, or clear the tag with None."""
        return Models(
            self.catalog.withColumn("movie_id", F.lit(movie_id).cast("bigint")),
            self.nodes,
        )

    def of_kind(self, kind: str) -> Models:
        return self.where(F.col("kind") == kind)

    def movie_forests(self) -> Models:
        """Return the forests that predict the rating of a specific movie."""
        return self.where((F.col("kind") == "forest") & F.isnotnull("movie_id"))

    def general_forests(self) -> Models:
        return self.where((F.col("kind") == "forest") & F.isnull("movie_id"))

    def levels(self) -> DataFrame:
        """Return the levels for each model_id and categorical feature_index."""
        return self.catalog.select("model_id", F.inline("categories"))


def expand_by_model_width(examples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replicate each example for every model width at least as large as its own, setting ``width`` to it.

    This turns a range join on width into an equi-join. The set of widths is small, since n distinct
    widths require at least n^2/2 features across all models.
    """
    widths = catalog.agg(F.collect_set("width")).scalar()
    expanded = examples.withColumn("_widths", widths).withColumn(
        "_width", F.explode("_widths")
    )
    expanded = expanded.where(F.col("_width") >= F.col("width"))
    return expanded.withColumn("width", F.col("_width")).select(examples.columns)
