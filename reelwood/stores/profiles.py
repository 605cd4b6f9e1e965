"""The profile store: one profile per user key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwood.files import SharedPath
from reelwood.operators.features.profiles import get_latest_profiles
from reelwood.stores.tables import KeyedTable


class ProfileStore(KeyedTable):
    """Stores user_key, write_seq, profile and origin.

    The row with the highest write_seq is kept per key, so batches can be replayed or arrive out of order.
    """

    def __init__(self, folder: SharedPath) -> None:
        super().__init__(folder, ["user_key"], order=["write_seq", "origin"])

    def apply_writes(self, validated_df: DataFrame) -> None:
        """Upsert the app's profile writes that passed validation."""
        self.upsert(
            get_latest_profiles(validated_df).withColumn("origin", F.lit("app"))
        )

    def apply_computed(self, profiles_df: DataFrame) -> None:
        """Upsert profiles computed from ratings.

        They are assigned the store's highest write_seq, with origin as the tiebreaker. They therefore
        supersede existing app writes, even if those are replayed, but are overwritten by later app writes.
        """
        max_write_seq = (
            self.read().agg(F.max("write_seq")).scalar()
            if self.exists()
            else F.lit(None).cast("bigint")
        )
        self.upsert(
            profiles_df.select(
                "user_key",
                max_write_seq.alias("write_seq"),
                "profile",
                F.lit("ratings").alias("origin"),
            )
        )
