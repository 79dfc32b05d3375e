"""Many-to-one lookup joins, such as joining candles to their series' metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.session import checkpoint, get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 << 20

# The fraction of rows sampled to detect hot keys, and a lower bound on the target number of sampled rows per salt.
_SAMPLE_FRACTION = 1 / 64
_MIN_SAMPLED_PER_SALT = 32


class Lookup:
    """A lookup table with one row per key, whose size is estimated once to choose a skew-safe join strategy.

    Tables up to ``max_bytes`` are broadcast to avoid shuffling the large side. If a job uses several lookups, set
    ``one_of`` to their count to split that limit evenly. Above the limit, both sides are shuffled. Hot keys are then
    salted in proportion to their row counts, and only their lookup rows are replicated. ``lookup_df`` is read more than
    once, so it should be materialized or cheap to recompute.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        max_bytes: int = MAX_BROADCAST_BYTES,
        *,
        one_of: int = 1,
    ) -> None:
        self._table = lookup_df
        self._keys = list(keys)
        size_bytes = lookup_df.selectExpr(
            "sum(octet_length(to_json(struct(*))))"
        ).first()[0]
        self._fits = (size_bytes or 0) * one_of <= max_bytes

    def join(
        self, df: DataFrame, salt_by: str | None = None, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to the lookup table, using an inner join or any type of left join.

        ``salt_by`` names a column that varies within a key. Omit it if the keys are unique in ``df``, as none is hot.
        """
        if self._fits:
            return df.join(F.broadcast(self._table), self._keys, how)
        n_salts = None if salt_by is None else self._salts_per_key(df)
        if n_salts is None:
            return df.join(self._table, self._keys, how)
        salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_by), n_salts))
        replicated_df = self._table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df, [*self._keys, "_salt"], how).drop("_salt")

    def _salts_per_key(self, df: DataFrame) -> Column | None:
        """Return the number of salt buckets for each key, or None if there are no hot keys.

        A key is hot if it has more rows than an average partition, so the driver collects fewer keys than partitions.
        """
        key_hash = F.xxhash64(
            *[
                F.col(name).cast(self._table.schema[name].dataType)
                for name in self._keys
            ]
        )
        counts_df = checkpoint(
            df.select(key_hash.alias("key"))
            .sample(_SAMPLE_FRACTION, seed=0)
            .groupBy("key")
            .count()
        )
        avg_partition_rows = counts_df.agg(
            F.sum("count")
        ).scalar() / get_shuffle_partitions(df.sparkSession)
        n_salts = F.ceil(
            F.col("count")
            / F.greatest(avg_partition_rows, F.lit(_MIN_SAMPLED_PER_SALT))
        )
        hot_keys = dict(
            counts_df.select("key", n_salts.alias("salts"))
            .filter("salts > 1")
            .collect()
        )
        if not hot_keys:
            return None
        salts_by_key = F.map_from_arrays(
            F.lit(list(hot_keys)).cast("array<bigint>"), F.lit(list(hot_keys.values()))
        )
        return F.when(key_hash.isin(*hot_keys), salts_by_key[key_hash]).otherwise(1)
