"""Seeded splits, folds and mini-batches.

All of them order rows by a hash of a seed and the row's unique key, so they don't depend on how the input
is partitioned or sorted, and a task that is run again makes the same choice.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from functools import cache
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    expr,
    left,
    lit,
    md5,
    sort_array,
    struct,
    when,
    xxhash64,
)

from brinelab.cluster import ROWS_PER_TASK, repartition_evenly
from brinelab.operators.joins import join_summary
from brinelab.operators.ranking import number_by_hash, values_at_ranks, with_hash_bucket
from brinelab.operators.shaping import repeat_rows
from brinelab.study import KEY, SEED

TRAIN_TEST = {"test": 0.2}
TRAIN_VALIDATION_TEST = {"test": 0.1, "validation": 0.1}

MD5_DIGITS = 32
DIGITS_PER_PASS = 3
SORTED_ROWS = 100_000


def _hash_key(seed: int | Column, purpose: str, key: str) -> Column:
    """Hex MD5 of '<seed>:<purpose>:<key>', which any other tool can reproduce."""
    return md5(concat_ws(":", lit(seed), lit(purpose), col(key)))


def assign_split(
    df: DataFrame,
    shares: Mapping[str, float] = TRAIN_TEST,
    key: str = KEY,
    seed: int | Column = SEED,
    by: Sequence[str] = (),
    purpose: str = "split",
) -> DataFrame:
    """Set ``split``. In hash order, each named side ends at row ceil(n * shares so far); the rest is 'train'.

    Only the rows at the cuts are searched for. Every other row finds its side by comparing its hash with
    theirs, so the table is not shuffled. With ``by``, each group is split on its own.
    """
    position = struct(
        _hash_key(seed, purpose, key).alias("hash"), col(key).alias("key")
    )
    positions = df.select(*by, position.alias("position")).withColumn(
        "hash", col("position.hash")
    )
    ends = list(accumulate(Decimal(str(share)) for share in shares.values()))
    if by:
        ranks = [ceil(col("total") * end) for end in ends]
        cuts = values_at_ranks(
            with_hash_bucket(positions, "hash"), "position", ranks, by
        )
        df = join_summary(df, cuts.select(*by, col("picked").alias("_cuts")), by)
        last_rows = [col("_cuts")[index] for index in range(len(ends))]
    else:
        cuts = _find_split_boundaries(positions, ends) or [(None, None)]
        last_rows = [
            struct(lit(digest).alias("hash"), lit(last).alias("key"))
            for digest, last in cuts
        ]
    sides = [when(position <= last, name) for name, last in zip(shares, last_rows)]
    return df.withColumn("split", coalesce(*sides, lit("train"))).drop("_cuts")


def _find_split_boundaries(
    positions: DataFrame, shares: Sequence[Decimal]
) -> list[Row]:
    """The positions of rank ceil(n * share). Counts by hash prefix narrow each down until few rows are left."""

    @cache
    def longer_prefixes(prefix: str) -> list[tuple[str, int]]:
        rows = positions.filter(col("hash").startswith(prefix))
        return sorted(
            rows.groupBy(left("hash", lit(len(prefix) + DIGITS_PER_PASS)))
            .count()
            .collect()
        )

    def find(known: str, rank: int) -> Row:
        for prefix, size in longer_prefixes(known):
            if rank <= size:
                break
            rank -= size
        if size > SORTED_ROWS and len(prefix) < MD5_DIGITS:
            return find(prefix, rank)
        candidates = positions.filter(col("hash").startswith(prefix))
        return candidates.orderBy("position").offset(rank - 1).first().position

    total = sum(size for _, size in longer_prefixes(""))
    return [find("", math.ceil(total * share)) for share in shares] if total else []


def assign_stable_split(
    df: DataFrame,
    shares: Mapping[str, float] = TRAIN_TEST,
    key: str = KEY,
    seed: int | Column = SEED,
) -> DataFrame:
    """Set ``split`` from the row's key alone, so that no row moves when others are added, also on a stream.

    The named sides take their shares of the range of the hash's first 32 bits in turn, and the rest is 'train'. Sizes
    are therefore only near their shares. Rows that share a ``key``, such as a structure's id, stay on one side.
    """
    ends = list(accumulate(Decimal(str(share)) for share in shares.values()))
    if any(share < 0 for share in shares.values()) or max(ends, default=0) > 1:
        raise ValueError("Shares can't be negative or add up to more than 1.")
    position = conv(left(_hash_key(seed, "split", key), lit(8)), 16, 10).cast("bigint")
    sides = [
        when(position < math.ceil(end * 2**32), name) for name, end in zip(shares, ends)
    ]
    return df.withColumn("split", coalesce(*sides, lit("train")))


def repeated_split(
    df: DataFrame,
    seeds: Iterable[int],
    shares: Mapping[str, float],
    key: str = KEY,
    by: Sequence[str] = (),
) -> DataFrame:
    """One copy of the rows per ``seed``, each split under that seed, all in the same passes."""
    return assign_split(
        repeat_rows(df, "seed", seeds), shares, key, col("seed"), ["seed", *by]
    )


def side(df: DataFrame, *names: str) -> DataFrame:
    """The rows on the named sides of a split."""
    return df.filter(col("split").isin(*names))


def split_sizes(df: DataFrame, batch_size: int = 64) -> DataFrame:
    """The rows and mini-batches on each side of a split."""
    rows = count("*")
    return df.groupBy("split").agg(
        rows.alias("split_rows"), ceil(rows / batch_size).alias("split_batches")
    )


def assign_folds(
    df: DataFrame, folds: int = 5, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """Add ``fold``, from 0, by dealing the shuffled rows in turn, so that sizes differ by at most one."""
    dealt = number_by_hash(df, _hash_key(seed, "fold", key), key)
    return dealt.withColumn("fold", ((col("place") - 1) % folds).cast("int")).drop(
        "place"
    )


def shuffled_batches(
    df: DataFrame, epochs: int, size: int = 64, key: str = KEY, seed: int = SEED
) -> DataFrame:
    """The keys in every mini-batch of every epoch. Each epoch shuffles all rows; its last batch may be short."""
    keys = repartition_evenly(
        df.select(key), key, rows_per_task=math.ceil(ROWS_PER_TASK / epochs)
    )
    copies = repeat_rows(keys, "epoch", range(1, epochs + 1))
    placed = number_by_hash(copies, xxhash64(lit(seed), "epoch", key), key, ["epoch"])
    members = sort_array(collect_list(struct("place", key)))[key]
    batches = placed.groupBy("epoch", expr(f"(place - 1) div {size}").alias("batch"))
    return batches.agg(count("*").cast("int").alias("n_rows"), members.alias("row_ids"))
