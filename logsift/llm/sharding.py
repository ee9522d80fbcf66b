"""Deal rows into shards in a reproducible random order that can be computed from a row's number.

Rows get global numbers from their own values, so the numbers do not depend on
how a table is stored or on lost and repeated tasks. A Feistel network permutes the
numbers; those that land outside the range walk on along their cycle until inside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Parts in which rows are numbered side by side; their sizes are summed up in one small table.
NUMBERING_PARTS = 4096
ROUNDS = 4
#: More steps than a walk can take up to 961 rows; beyond, a step fails to end it once in sqrt(rows) times.
WALK_STEPS = 32


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``row_number`` from 0 without gaps, and ``row_count``.

    Repeated rows are counted first and dealt out again afterwards, so no number of
    copies gathers in one place.
    """
    names = rows.columns
    part = F.pmod(F.xxhash64(*names), F.lit(NUMBERING_PARTS))
    counted = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_part", part)
    every = Window.partitionBy(F.lit(0))
    sizes = counted.groupBy("_part").agg(F.sum("_copies").alias("_size"))
    sizes = sizes.select(
        "_part",
        (F.sum("_size").over(every.orderBy("_part")) - F.col("_size")).alias("_before"),
        F.sum("_size").over(every).alias("row_count"),
    )
    inside = Window.partitionBy("_part").orderBy(*names).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.col("_before") + F.sum("_copies").over(inside) - F.col("_copies")
    placed = counted.join(sizes, "_part").withColumn("_first", first)
    numbers = F.sequence(F.col("_first"), F.col("_first") + F.col("_copies") - 1)
    return placed.select(*names, F.explode(numbers).alias("row_number"), "row_count")


def permuted(number: Column, count: Column, seed: int) -> Column:
    """Where ``number`` goes in a permutation of the numbers below a domain of at least ``count`` numbers.

    A number is a pair of digits with bases near the square root of ``count``. Each round moves one
    digit by a hash of the other, which can always be undone, so no two numbers meet.
    """
    high = F.ceil(F.sqrt(count))
    low = F.ceil(count / high)
    left, right = F.floor(number / low), number % low
    for step in range(ROUNDS):
        left = (left + F.pmod(F.xxhash64(F.lit(seed + 2 * step), right), high)) % high
        right = (right + F.pmod(F.xxhash64(F.lit(seed + 2 * step + 1), left), low)) % low
    return left * low + right


def shuffled_shards(rows: DataFrame, shards: int = 40, seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``: shard sizes differ by one row at most, slots run from 0 without gaps.

    The same rows, shard count and seed always give the same result; equal rows
    are interchangeable. Nulls are values like others, an empty table stays empty.
    Columns must be comparable (no maps) and not be named like the new ones.
    """
    place = F.col("_place")
    step = lambda at, _: F.when(at < F.col("row_count"), at).otherwise(permuted(at, F.col("row_count"), seed))
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALK_STEPS)), place, step)
    placed = (
        numbered(rows)
        .withColumn("_place", permuted(F.col("row_number"), F.col("row_count"), seed).cast("long"))
        .withColumn("_place", F.when(place < F.col("row_count"), place).otherwise(walked))
    )
    inside = F.when(place < F.col("row_count"), place).otherwise(F.raise_error(F.lit("no place found; use another seed")))
    return placed.select(*rows.columns, inside.alias("_place")).select(
        *rows.columns, (place % shards).cast("int").alias("shard"), F.floor(place / shards).cast("long").alias("slot")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard as a folder of files ordered by slot; large shards are split over several tasks."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)
