"""Key lookups against a table too large to broadcast, without shuffling most of the batch."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import keys
from tillhouse.sources.scratch import ZSTD_V2_OPTIONS, ScratchDirectory

# A lookup row with a few numeric columns uses about as much memory as two bare keys.
_KEYS_PER_ROW = 2
# Keys are ranked by log2 of their count in quarter steps, and ties are hashed into ``_LOTS`` buckets.
_STEPS_PER_DOUBLING, _LOTS = 4, 128


class BatchKeyLookup:
    """The fixed-width lookup keys of a batch, ranked by frequency and materialized in ``scratch``.

    ``wanted`` holds the distinct keys. ``look_up`` reads the batch again, so the batch must be deterministic.
    """

    def __init__(self, batch: DataFrame, key: str, scratch: ScratchDirectory):
        self._batch, self._key = batch, key
        frequency_rank = F.floor(
            _STEPS_PER_DOUBLING * F.log2(F.count(key))
        ) * _LOTS + F.pmod(F.xxhash64(key), _LOTS)
        ranked_keys = (
            batch.groupBy(key)
            .agg(frequency_rank.alias("_rank"))
            .filter(F.isnotnull("_rank"))
        )
        self._ranks = scratch.materialize(
            ranked_keys.sortWithinPartitions(key), **ZSTD_V2_OPTIONS
        )
        self.wanted = self._ranks.select(key)
        rank_counts = sorted(
            self._ranks.groupBy("_rank").count().collect(), reverse=True
        )
        running_totals = list(accumulate(count for _, count in rank_counts))
        row_limit = keys.BROADCAST_KEY_LIMIT // _KEYS_PER_ROW
        self._count = max(running_totals, default=0)
        self._highest_rare = next(
            (
                rank
                for (rank, _), total in zip(rank_counts, running_totals, strict=True)
                if total > row_limit
            ),
            None,
        )

    def narrow(self, lookup: DataFrame) -> DataFrame:
        """Filter the lookup table to the batch's keys, if that is possible without a shuffle."""
        return keys.prefilter_by_batch_keys(lookup, self.wanted, self._count)

    def look_up(
        self, lookup: DataFrame, join_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the rows of ``join_fn(batch, lookup)``, broadcasting as much of the lookup as fits.

        ``join_fn`` must be an inner or left join on the key, and ``lookup`` must have one row per key with a
        few numeric columns. The lookup rows of the most frequent keys are broadcast. Only batch rows with
        other keys are shuffled, so hot and null keys never are.
        """
        all_keys_fit = self._highest_rare is None
        frequent_keys = (
            self._ranks
            if all_keys_fit
            else self._ranks.filter(F.col("_rank") > self._highest_rare)
        )
        broadcast_flags = F.broadcast(
            frequent_keys.select(self._key, F.lit(True).alias("_stays"))
        )

        def filter_rows(df: DataFrame, is_broadcast: bool) -> DataFrame:
            flagged = df.join(broadcast_flags, self._key, "left")
            return flagged.filter(
                F.coalesce("_stays", F.isnull(self._key)) == is_broadcast
            ).select(df.columns)

        broadcast_lookup = F.broadcast(filter_rows(lookup, True))
        if all_keys_fit:
            return join_fn(self._batch, broadcast_lookup)
        return join_fn(filter_rows(self._batch, True), broadcast_lookup).unionByName(
            join_fn(filter_rows(self._batch, False), filter_rows(lookup, False))
        )
