"""Sample-based hot key detection and a skew-resistant lookup join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    zeroifnull,
)

from tillwise.sources import folders
from tillwise.sources.tables import create_constant_table

# Hot keys are divided into splits: this many per shuffle partition, with the total clamped.
SPLITS_PER_PARTITION = 4
MIN_PIECES, MAX_PIECES = 32, 32_768
SAMPLED_ROWS_PER_SPLIT = 20

# A table is broadcast only if its files fit in BROADCAST_BYTES and its uncompressed rows fit in
# UNPACKED_BYTES. Tables within SMALL_TABLE_BYTES skip the second check, which costs a Spark job.
BROADCAST_BYTES = 16 * 2**20
UNPACKED_BYTES = 64 * 2**20
SMALL_TABLE_BYTES = 2**16
_BYTES_PER_VALUE = 16


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes a row's ``keys``, which may be empty."""
    return f"xxhash64({', '.join(f'`{key}`' for key in keys) or 0})"


def sample_for_splits(df: DataFrame) -> DataFrame:
    """Sample ``df`` so that every `SAMPLED_ROWS_PER_SPLIT` rows represent one split.

    The target sample size depends on the number of shuffle partitions, not on the data volume.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_splits = min(max(num_partitions * SPLITS_PER_PARTITION, MIN_PIECES), MAX_PIECES)
    return df.sample(
        min(1.0, num_splits * SAMPLED_ROWS_PER_SPLIT / max(df.count(), 1)), seed=0
    )


def _is_broadcastable(table: DataFrame) -> bool:
    spark = table.sparkSession
    files = table.inputFiles()
    if not folders.files_fit_within_limit(spark, files, BROADCAST_BYTES):
        return False
    if folders.files_fit_within_limit(spark, files, SMALL_TABLE_BYTES):
        return True
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_VALUE * len(
        table.columns
    )
    return table.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= UNPACKED_BYTES


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    row_key: str,
    how: str = "left",
) -> DataFrame:
    """Join ``facts``, identified by ``row_key``, to a lookup with at most one row per join key.

    ``lookup`` must be file-backed, so materialize it if it is computed. A small lookup is
    broadcast, which avoids shuffling the facts. Otherwise, the facts of each hot key are salted
    into as many splits as needed, and the key's lookup row is replicated to each split.
    """
    if _is_broadcastable(lookup):
        return facts.join(broadcast(lookup), list(on), how)

    key_hash = expr(key_hash_sql(on))
    num_splits = coalesce("_pieces", lit(1))
    grouped_sample = sample_for_splits(facts.select(*on)).groupBy(key_hash)
    split_counts_df = grouped_sample.agg(
        ceil(count("*") / SAMPLED_ROWS_PER_SPLIT).alias("_pieces")
    )
    # Collect to the driver so that both sides of the join are guaranteed the same hot keys.
    hot_keys_df = create_constant_table(
        facts.sparkSession,
        split_counts_df.filter(num_splits > 1).collect(),
        _hot="bigint",
        _pieces="int",
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(broadcast(hot_keys_df), key_hash == col("_hot"), "left")
        return joined_df.select(*df.columns, salt.alias("_salt"))

    salted_facts_df = add_salt(facts, pmod(F.hash(row_key), num_splits))
    replicated_lookup_df = add_salt(lookup, explode(sequence(lit(0), num_splits - 1)))
    return salted_facts_df.join(replicated_lookup_df, [*on, "_salt"], how).drop("_salt")
