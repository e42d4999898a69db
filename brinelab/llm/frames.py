"""Shared helpers for the text operators that join per-row results and group aggregates back to the input rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    col,
    collect_list,
    count_if,
    greatest,
    least,
    size,
    struct,
    when,
)

# Results refer to positions in a text, so the key includes a text hash to distinguish rows with the same id.
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def document_key() -> dict[str, Column]:
    """Return the expressions that compute ``DOCUMENT_KEY_COLUMNS`` for a document."""
    return {"doc_id": col("doc_id").cast("bigint"), "text_hash": F.hash("text")}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY_COLUMNS`` and ``text``, dropping rows with a null id or text."""
    return docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        *named(document_key()), "text"
    )


def unused_column_prefix(df: DataFrame, prefix: str = "_work") -> str:
    """Return a prefix that no column name in ``df`` starts with."""
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


def with_derived_columns(
    df: DataFrame, expr: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate ``expr`` once per row and add the columns that ``derive`` builds from it."""
    temp_col = unused_column_prefix(df)
    return (
        df.withColumn(temp_col, expr)
        .withColumns(dict(derive(col(temp_col))))
        .drop(temp_col)
    )


def join_derived_columns(
    rows: DataFrame,
    results: DataFrame,
    key: Mapping[str, Column],
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to ``rows`` and add the columns that ``derive`` builds from each row's result.

    ``derive`` receives the result as a struct, or null for unmatched rows. ``key`` maps the join key columns of
    ``results`` to expressions over ``rows``. The join key must be unique in ``results``.
    """
    temp_col = unused_column_prefix(rows)
    join_keys = {f"{temp_col}_{column}": expr for column, expr in key.items()}
    result_structs = results.select(*key, struct(*results.drop(*key).columns)).toDF(
        *join_keys, temp_col
    )
    # Avoid a broadcast: results grow with the corpus and compress so well that file size understates their memory use.
    joined = rows.withColumns(join_keys).join(
        result_structs.hint("merge"), list(join_keys), "left"
    )
    return joined.withColumns(dict(derive(col(temp_col)))).drop(*join_keys, temp_col)


def aggregate_by_key(rows: DataFrame, key: str, **aggregations: Column) -> DataFrame:
    """Aggregate by ``key`` for a join back to rows that may be skewed on that key.

    The key is returned as an aggregate to force the join to reshuffle the groups. Without that shuffle, adaptive
    query execution (AQE) can't split a hot key's partition.
    """
    return (
        rows.groupBy(col(key).alias("_key"))
        .agg(F.max(key).alias(key), *named(aggregations))
        .drop("_key")
    )


def block_pairs(members: DataFrame, block_weight: int) -> DataFrame:
    """Return bounded-size block pairs that cover every pair of members in a ``bucket``, regardless of bucket size.

    Each bucket is hash-partitioned by ``node`` into blocks with a total ``weight`` of about ``block_weight``. Each
    block pair produces one row with ``members`` (structs of the columns other than ``bucket`` and ``weight``) and
    ``within`` (true if a block is paired with itself). For two different blocks, a member's ``side`` identifies its
    block. Pairs of ``settled`` members may be skipped, so the row count is linear for a mostly settled bucket.
    """

    def count_blocks(condition: Column) -> Column:
        n_blocks = ceil(
            F.sum(when(condition, col("weight")).otherwise(0)) / block_weight
        )
        return least(n_blocks, count_if(condition))

    is_settled = col("settled")
    # If the bucket fits in one block, settled members don't get separate blocks.
    n_settled = when(
        F.sum("weight") > block_weight, count_blocks(is_settled)
    ).otherwise(0)
    block_counts = aggregate_by_key(
        members, "bucket", n_open=count_blocks(~is_settled), n_settled=n_settled
    )
    block_expr = "pmod(xxhash64(node), {})".format
    replicated = members.join(
        block_counts.filter("n_open > 0").hint("merge"), "bucket"
    ).selectExpr(
        "*",
        f"if(settled AND n_settled > 0, n_open + {block_expr('n_settled')}, {block_expr('n_open')}) AS block",
        "explode(sequence(0L, n_open + if(settled, 0, n_settled) - 1)) AS partner",
    )
    member = struct(
        (col("block") > col("partner")).alias("side"),
        *members.drop("bucket", "weight").columns,
    )
    a = least("block", "partner").alias("a")
    b = greatest("block", "partner").alias("b")
    # Invert the bucket's bits to force a shuffle; otherwise all its blocks would stay in the same join partition.
    pairs = replicated.groupBy(bitwise_not("bucket"), a, b)
    pair_members = pairs.agg(collect_list(member).alias("members"))
    return pair_members.filter(size("members") > 1).selectExpr(
        "a = b AS within", "members"
    )
