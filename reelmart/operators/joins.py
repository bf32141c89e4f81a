"""Join helpers for skewed data, where one key accounts for a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit, pmod, sequence, when

from reelmart.session import estimate_size_bytes, estimate_shuffle_partitions
from reelmart.sources.scratch import materialize

MAX_HOT_KEYS = 1024
# A small sample is enough to detect hot keys. The choice of salted keys affects only load balancing, not results.
PROBED_SHARE = 0.02
MAX_BROADCAST_BYTES = 4 << 20
MAX_HASHED_BYTES_PER_PARTITION = 16 << 20


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to `lookup`, which must not, using null-safe equality.

    Adaptive query execution broadcasts the lookup if it is small, and otherwise splits a hot key
    across tasks. Skew splitting requires a dedicated shuffle on both sides of the join, which a plain
    join adjacent to an aggregation on the same key lacks. The null-safe condition forces that shuffle,
    and also makes a downstream aggregation partially aggregate rows before shuffling them.
    """
    key_aliases = {name: f"_lookup_{name}" for name in key}
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(
    materialized_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if a materialized table's files fit in `max_bytes`. Larger tables use a shuffle join."""
    return (
        broadcast(materialized_df)
        if estimate_size_bytes(materialized_df) <= max_bytes
        else materialized_df
    )


def stored_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize an aggregate and broadcast it if small. Spark would shuffle the other side before learning its size."""
    return broadcast_if_small(materialize(lookup))


def hint_hash_join(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, so the probe side is streamed without sorting and its hot keys are not buffered.

    A hash table cannot spill, so a lookup whose partitions would be too large falls back to a sort-merge join.
    The hint is also skipped if Spark would broadcast the lookup.
    """
    spark = lookup.sparkSession
    size_bytes = estimate_size_bytes(lookup)
    broadcast_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    hash_join_threshold = MAX_HASHED_BYTES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        lookup.hint("shuffle_hash")
        if broadcast_threshold < size_bytes <= hash_join_threshold
        else lookup
    )


def left_join_skewed_children(
    parents: DataFrame, children: DataFrame, key: str
) -> DataFrame:
    """Compute `parents LEFT JOIN children` when `children` may be skewed on the join key.

    Spark cannot split skewed partitions on the right side of a left join, so this uses an inner join,
    which it can split, and unions the unmatched parents.
    """
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    return parents.join(children, key).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


class Bucketed:
    """A table bucketed by a key. Construction scans it and sets `keyed` if the key is unique and non-null."""

    def __init__(self, df: DataFrame, key: str) -> None:
        self.rows = df
        self.keyed = (
            not df.groupBy(key).count().filter(f"count > 1 OR `{key}` IS NULL").count()
        )


def preserve_bucketing(
    bucketed_df: DataFrame, enriched_df: DataFrame, key: str
) -> DataFrame:
    """Compute `enriched_df`, which is `bucketed_df` with extra columns, while preserving bucketing by `key`.

    Only the inputs to the new columns are shuffled. The new columns are joined back on the key, which must
    be unique and non-null.
    """
    added_cols = [
        name for name in enriched_df.columns if name not in bucketed_df.columns
    ]
    return bucketed_df.join(
        enriched_df.select(key, *added_cols).hint("shuffle_hash"), key
    )


def isin_integers(expression: str, values: Collection[int]) -> Column:
    """Build an `isin` condition for thousands of integers, sending them to the JVM in a single call."""
    if not values:
        return lit(False)
    return expr(
        f"{expression} IN ({', '.join(f'{value:d}L' for value in sorted(values))})"
    )


def build_hot_key_conditions(
    df: DataFrame, hot_key_limits: Mapping[str, int]
) -> dict[str, Column]:
    """Build a condition per integer key matching its most frequent values, up to its limit. All keys share one scan."""
    sample_df = df.select(*hot_key_limits).sample(PROBED_SHARE, seed=0).dropna()
    frequent_df, *other_dfs = [
        sample_df.freqItems([key], support=1 / limit)
        for key, limit in hot_key_limits.items()
    ]
    if other_dfs:
        # Spark merges subqueries that aggregate the same rows.
        frequent_df = df.sparkSession.range(1, numPartitions=1).select(
            *[items_df.scalar() for items_df in (frequent_df, *other_dfs)]
        )
    # Avoid a constant condition: Spark would constant-fold the salt and then shuffle the salted rows twice more.
    return {
        key: isin_integers(f"`{key}`", values or [0])
        for key, values in zip(hot_key_limits, frequent_df.first(), strict=True)
    }


class KeySalter:
    """Salts the hot values of an integer key to spread their rows across partitions.

    Detecting hot values takes one scan, which also adds conditions to `frequent` for the keys in `also_probed`.
    """

    def __init__(
        self, df: DataFrame, key: str, also_probed: Sequence[str] = ()
    ) -> None:
        self.key = [key, "_salt"]
        self._salts = min(2 * estimate_shuffle_partitions(df), MAX_HOT_KEYS)
        self.frequent = build_hot_key_conditions(
            df, {key: self._salts, **dict.fromkeys(also_probed, MAX_HOT_KEYS)}
        )
        self._is_hot = self.frequent[key]

    def dealt(self, df: DataFrame) -> DataFrame:
        """Add a deterministic `_salt` column. Identical rows get the same salt."""
        salt = when(
            self._is_hot, pmod(F.hash(*df.columns), lit(self._salts))
        ).otherwise(0)
        return df.withColumn("_salt", salt)

    def copied(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row for every `_salt` of its key. `lookup` should have few rows per key."""
        salts = sequence(lit(0), when(self._is_hot, self._salts - 1).otherwise(0))
        return lookup.withColumn("_salt", explode(salts))


class SaltedTable:
    """A table that is shuffled and sorted once, then cached for repeated joins on the same integer key.

    Hot keys are salted across partitions. The cache is only an optimization: given a materialized
    input, Spark recomputes any partitions lost with an executor.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        self._salting = salter = KeySalter(df, key)
        salted_df = salter.dealt(df).repartition(
            estimate_shuffle_partitions(df), *salter.key
        )
        self._rows = salted_df.sortWithinPartitions(*salter.key).persist()

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join with a DataFrame that has few rows per key."""
        return self._rows.join(
            self._salting.copied(lookup).hint("merge"), self._salting.key
        ).drop("_salt")

    def release(self) -> None:
        self._rows.unpersist()
