"""Skew-tolerant joins for filtering rows to a set of stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from stayline.partitioning import hash_join
from stayline.schema import STAY_ID
from stayline.sources.scratch import materialize

# This many ids produce a hash table of roughly 100 MB.
MAX_BROADCAST_STAYS = 2_000_000
_SALTS = 32


def filter_by_stays(df: DataFrame, stays: DataFrame) -> DataFrame:
    """Filter already aggregated rows to the ids in `stays`, which must be distinct.

    The hash join avoids sorting a large input, and Spark splits any oversized partition. An inner
    join is used because Catalyst would push a semi join into one branch of a `Timeline` operation,
    preventing its two branches from sharing their input.
    """
    return hash_join(df, stays.select(STAY_ID), [STAY_ID])


class EventFilter:
    """Equivalent of `filter_by_stays` for raw events, where shuffle cost and skew are highest.

    Supports batch and streaming input. The stay ids are materialized and counted once. A small set
    is broadcast to avoid shuffling events. Otherwise the join is salted, which spreads a skewed stay
    across partitions even without adaptive query execution, as in a stateful stream.
    """

    def __init__(
        self,
        stays: DataFrame,
        max_broadcast: int = MAX_BROADCAST_STAYS,
        stored: bool = False,
    ) -> None:
        self._ids = (
            stays.select(STAY_ID)
            if stored
            else materialize(stays.select(STAY_ID), "ids")
        )
        self._fits_broadcast = self._ids.count() <= max_broadcast

    def thin(self, events: DataFrame) -> DataFrame:
        """Pre-filter events if the stay ids can be broadcast; otherwise return them unchanged."""
        return self(events) if self._fits_broadcast else events

    def __call__(self, events: DataFrame) -> DataFrame:
        if self._fits_broadcast:
            return events.join(broadcast(self._ids), STAY_ID)
        salted_ids = self._ids.withColumn(
            "_salt", explode(sequence(lit(0), lit(_SALTS - 1)))
        )
        salt = pmod(F.hash("*", spark_partition_id()), lit(_SALTS))
        # Force a sort-merge join: Spark's size estimate ignores the exploded rows and could trigger a broadcast.
        return (
            events.withColumn("_salt", salt)
            .join(salted_ids.hint("merge"), [STAY_ID, "_salt"])
            .drop("_salt")
        )
