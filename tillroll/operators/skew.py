"""Skew-aware joins that stay balanced when a hot key holds a large share of all rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillroll.concurrency import shuffle_partition_count
from tillroll.functions.lines import all_not_null
from tillroll.operators.sieve import split_by_bloom_filter
from tillroll.storage.scratch import run_with_metrics, spool

# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_PIECE = 500_000
# Caps the broadcast list of hot keys to salt. A key cut from the list holds less than
# 1 / MAX_SPLIT_KEYS of all rows, and is joined unsalted.
MAX_SPLIT_KEYS = 10_000
# A summary with a few numeric columns per key takes about 100 MB at this many rows.
MAX_BROADCAST_ROWS = 1_000_000
# A key that is skewed on both sides is joined in tiles of about this many rows per side.
TILE_ROWS = 2_000

_PIECE = "_piece"


@dataclass(frozen=True)
class KeySummary:
    """Materialized ``rows``, one per key, whose ``size`` column estimates the key's fact count.

    ``count`` is the number of keys, ``largest`` the maximum size and ``total`` the sum of sizes.
    A key with more than ``piece_rows`` facts is joined in salt buckets of about that many rows.
    """

    rows: DataFrame
    keys: list[str]
    size: str
    count: int
    largest: int
    total: int
    piece_rows: int

    def join_onto(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join facts to the summary, which is broadcast only if small on disk."""
        keyed_facts = facts.filter(all_not_null(*self.keys))
        if self.largest <= self.piece_rows:
            joined = keyed_facts.join(self.rows, self.keys, how)
        else:
            keyed_facts, replicated_summary = self._in_pieces(keyed_facts)
            joined = keyed_facts.join(
                replicated_summary, [*self.keys, _PIECE], how
            ).drop(_PIECE)
        if how == "inner":
            return joined
        # Facts with a null key bypass the join: they never match and would all go to one task.
        return joined.unionByName(
            facts.filter(~all_not_null(*self.keys)), allowMissingColumns=True
        )

    def sorted_join_onto(self, facts: DataFrame) -> DataFrame:
        """Left join facts to a numeric summary and sort by key, shuffling the facts only once.

        A small summary is broadcast to the range-partitioned facts. A large one is unioned and
        range-partitioned with the facts, and a window function copies its values to them.
        """
        sort_keys = [*self.keys, _PIECE]
        measures = [name for name in self.rows.columns if name not in self.keys]
        columns = dict.fromkeys([*self.keys, *facts.columns, *measures])
        if self.count <= MAX_BROADCAST_ROWS:
            partitioned = facts.withColumn(
                _PIECE, spark_partition_id()
            ).repartitionByRange(*sort_keys)
            joined = partitioned.join(broadcast(self.rows), self.keys, "left")
        else:
            facts, replicated_summary = self._in_pieces(facts)
            window = Window.partitionBy(*sort_keys)
            joined = (
                facts.withColumn("_is_fact", lit(True))
                .unionByName(replicated_summary, allowMissingColumns=True)
                .repartitionByRange(*sort_keys)
                .withColumns(
                    {
                        name: first(name, ignorenulls=True).over(window)
                        for name in measures
                    }
                )
                .filter("_is_fact")
            )
        return joined.orderBy(*sort_keys).select(*columns)

    def _in_pieces(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Salt the facts, and replicate each summary row across all salt buckets of its key."""
        hot_keys = (
            self.rows.select(
                *self.keys, pieces(self.size, self.piece_rows).alias("_pieces")
            )
            .filter("_pieces > 1")
            .orderBy(desc("_pieces"), *self.keys)
            .limit(MAX_SPLIT_KEYS)
        )
        is_hot_key = col("_pieces").isNotNull()
        salt = when(
            is_hot_key, pmod(deterministic_salt(*facts.columns), "_pieces")
        ).otherwise(0)
        return (
            facts.join(broadcast(hot_keys), self.keys, "left").select(
                *facts.columns, salt.alias(_PIECE)
            ),
            self.rows.withColumn(_PIECE, explode_salts(self.size, self.piece_rows)),
        )


def store_summary(
    rows: DataFrame, keys: Sequence[str], size: str, piece_rows: int | None = None
) -> KeySummary:
    """Materialize a summary and collect its statistics, so joins are planned from its actual size.

    Lower ``piece_rows`` when joined rows are large or expensive to process.
    """
    stored, metrics = run_with_metrics(
        spool, rows, F.count("*"), F.max(size), F.sum(size)
    )
    count, largest, total = (value or 0 for value in metrics)
    return KeySummary(
        stored, list(keys), size, count, largest, total, piece_rows or ROWS_PER_PIECE
    )


def lookup_join(
    facts: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join facts to a single-use summary, salting any hot keys."""
    return store_summary(summary, keys, size).join_onto(facts, how)


def sparse_lookup_join(
    facts: DataFrame, summary: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Run a left :func:`lookup_join` where few facts match; Bloom filter misses skip the shuffle."""
    stored = store_summary(summary, keys, size)
    candidates, unmatched = split_by_bloom_filter(facts, stored.rows, keys)
    return stored.join_onto(candidates, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """An inner join in which the pairs of one key are shared among tasks. Reads each side twice."""
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        count_if("is_left").alias("_left"),
        count_if(~col("is_left")).alias("_right"),
        F.count("*").alias("_both"),
    )
    key_summary = store_summary(key_counts, keys, "_both")
    if key_summary.largest <= TILE_ROWS:
        return left.join(right, list(keys))

    def assign_tiles(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        return (
            key_summary.join_onto(rows)
            .filter(col(other_side) > 0)
            .select(
                *rows.columns,
                pmod(xxhash64(*rows.columns), pieces(this_side, TILE_ROWS)).alias(
                    f"{this_side}_tile"
                ),
                explode_salts(other_side, TILE_ROWS).alias(f"{other_side}_tile"),
            )
            .repartition(shuffle_partition_count(rows), *keys, *tile_keys)
        )

    tile_keys = ["_left_tile", "_right_tile"]
    joined = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left"), [*keys, *tile_keys]
    )
    return joined.drop(*tile_keys)


def semi_join(facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the facts whose join key exists in ``lookup_df``.

    Materializing the distinct keys lets Spark broadcast them if they are few, or otherwise split
    skewed fact partitions. It can do neither when they come directly from an aggregate.
    """
    return facts.join(
        spool(lookup_df.select(*keys).distinct()), list(keys), "left_semi"
    )


def deterministic_salt(*columns: str) -> Column:
    """Return a salt that spreads rows, including duplicates, and is stable across task retries."""
    return xxhash64(spark_partition_id(), *columns)


def pieces(size: str, piece_rows: int | None = None) -> Column:
    """Return the number of salt buckets for a key with ``size`` rows."""
    return expr(f"greatest(ceil({size} / {piece_rows or ROWS_PER_PIECE}), 1)")


def explode_salts(size: str, piece_rows: int | None = None) -> Column:
    """Generate one row per salt bucket (see :func:`pieces`), numbered from 0."""
    return explode(sequence(lit(0), pieces(size, piece_rows) - 1))
