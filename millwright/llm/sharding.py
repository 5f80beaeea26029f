"""Stable shard assignment with jump consistent hashing, using only built-in Spark functions.

Implements Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). The shard depends only on
the key and the shard count, so no lookup table is needed. Appending a shard moves rows only into the new shard.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.columns import alias_all, null_to_zero
from millwright.llm.rows import (
    evaluate_once,
    restore_passthrough_columns,
    prefix_passthrough_columns,
)
from millwright.operators.lookups import join_lookup
from millwright.operators.skew import get_shuffle_partitions
from millwright.operators.staging import stage, stage_with_metrics

# The multiplier of the paper's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(num_shards) times. The probability of exceeding this limit is below 1e-50 for any shard count.
MAX_JUMPS = 128
# A slice is considered skewed when it exceeds the average rows per partition by more than this margin.
HOT_KEY_MARGIN = 100


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a 64-bit key. Matches the published algorithm bit for bit."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(state: Column, _: Column) -> Column:
        def build_next_state(seed: Column) -> Column:
            scale = F.lit(float(1 << 31)) / (F.shiftrightunsigned(seed, 33) + 1)
            return F.struct(
                *alias_all(
                    seed=seed,
                    shard=state["target"],
                    target=F.floor((state["target"] + 1) * scale),
                )
            )

        return F.when(
            state["target"] < num_shards,
            evaluate_once(_next_seed(state["seed"]), build_next_state),
        ).otherwise(state)

    zero = F.lit(0).cast("long")
    initial_state = F.struct(*alias_all(seed=key.cast("long"), shard=zero, target=zero))
    return F.aggregate(
        F.array_repeat(zero, min(num_shards, MAX_JUMPS)), initial_state, jump
    )["shard"].cast("int")


def shard_for_key(key_col: str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings, so widening an id's type moves no rows."""
    return jump_hash(F.xxhash64(F.col(key_col).cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key_col: str = "doc_id") -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Rows with the same key, including null, share a shard and get distinct slots. Empty input produces empty output.
    Slots are ordered by a second hash of the key, so a shard is read in pseudorandom order. Rows are numbered within
    slices (hash buckets) of a shard and offset by prefix sums, so no task sorts a whole shard. Slices skewed by a
    hot key are salted by input partition id. Input layout affects slots only in those slices and among equal keys.
    """
    df, num_partitions = df.drop("shard", "slot"), get_shuffle_partitions(df)
    sort_key = F.xxhash64(F.col(key_col).cast("string"), F.lit("slot"))
    shard_cols = alias_all(
        shard=shard_for_key(key_col, num_shards),
        slice=F.pmod(sort_key, F.lit(num_partitions)),
        order=sort_key,
    )
    input_partition_id = F.spark_partition_id().alias("origin")
    staged = stage_with_metrics(
        df.select(*prefix_passthrough_columns(df), *shard_cols, input_partition_id),
        n_rows=F.count("*"),
    )

    rows_per_partition = staged.metrics["n_rows"] / num_partitions
    skewed_slices_df = (
        staged.frame.groupBy("shard", "slice")
        .count()
        .where(F.col("count") > rows_per_partition + HOT_KEY_MARGIN)
    )
    salt = F.when(F.col("count").isNotNull(), F.col("origin")).otherwise(0)
    salted_df = (
        join_lookup(staged.frame, skewed_slices_df, ["shard", "slice"], "left")
        .withColumn("salt", salt)
        .drop("count")
    )

    group_cols = ["shard", "slice", "salt"]
    preceding_window = (
        Window.partitionBy("shard")
        .orderBy("slice", "salt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        salted_df.groupBy(group_cols)
        .count()
        .select(
            *group_cols,
            null_to_zero(F.sum("count").over(preceding_window)).alias("base")
        )
    )
    row_number = F.row_number().over(Window.partitionBy(group_cols).orderBy("order"))
    slot = (F.col("base") + row_number - 1).alias("slot")
    return join_lookup(salted_df, offsets_df, group_cols).select(
        *restore_passthrough_columns(salted_df), "shard", slot
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key_col: str = "doc_id"
) -> None:
    """Write ``assign_shards`` output as a new Parquet table partitioned by shard. Each file holds a range of slots."""
    sharded_df = stage(assign_shards(df, num_shards, key_col)).repartitionByRange(
        "shard", "slot"
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their ``shard`` and ``new_shard``."""
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(key_col, num_shards),
            "new_shard": shard_for_key(key_col, new_num_shards),
        }
    )
    return sharded_df.where(F.col("shard") != F.col("new_shard"))


def _next_seed(seed: Column) -> Column:
    """Compute ``seed * LCG_MULTIPLIER + 1`` modulo 2^64, using decimals to avoid overflow errors in ANSI mode."""
    half_modulus, modulus = (
        F.lit(str(1 << bits)).cast("decimal(20, 0)") for bits in (63, 64)
    )
    product = seed.cast("decimal(19, 0)") * F.lit(LCG_MULTIPLIER).cast("decimal(19, 0)")
    return (F.pmod(product + 1 + half_modulus, modulus) - half_modulus).cast("long")
