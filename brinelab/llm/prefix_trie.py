"""Build a trie of conversation prefixes and measure the savings from computing each shared prefix only once.

Sharding is by conversation id range rather than by prefix, so a greeting or an entire conversation shared by a third
of the corpus causes no skew. Each shard traverses its local trie using bitmaps, and Spark aggregates the shards' nodes
by a 128-bit prefix hash (Zobrist 1970). Long conversations are split into chunks handled by different shards.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lead,
    lit,
    octet_length,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from brinelab.cluster import Workspace, get_shuffle_partitions, store
from brinelab.llm.bitmaps import SHARD_NODES_SCHEMA, ShardingConfig, walk_shards
from brinelab.llm.frames import named
from brinelab.llm.pieces import chunk_groups
from brinelab.operators.joins import salted_join
from brinelab.operators.shaping import union_tables

KEY_HALVES = ("high", "low")
SHARD_KEY_COLUMNS = ["piece", "shard"]
SUBTREE_SUM_COLUMNS = ("n_leaves", "saved_bytes")


def _chunk_turns(turns: DataFrame, turns_per_chunk: int) -> DataFrame:
    content_columns = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    items = turns.where("conv_id IS NOT NULL").select(
        col("conv_id").cast("bigint"),
        struct("turn", *content_columns).alias("item"),
        lit(1).alias("size"),
    )
    return chunk_groups(items, "conv_id", turns_per_chunk)


def number_turns(
    turns: DataFrame, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return each turn's ``conv_id``, ``role``, ``text`` and 1-based ``depth``, using the trie's turn ordering."""
    items = _chunk_turns(turns, sharding.piece_turns).selectExpr(
        "conv_id", "piece", "posexplode(items) AS (index, item)"
    )
    return items.selectExpr(
        "conv_id",
        f"piece * {sharding.piece_turns} + index + 1 AS depth",
        "item.role",
        "item.text",
    )


def _build_keyed_chunks(
    turns: DataFrame, conv_ids: DataFrame | None, turns_per_chunk: int
) -> DataFrame:
    """Build chunks of hashed ``turns``. A conversation in ``conv_ids`` that has no turns gets one empty chunk."""

    def hash_turn(item: Column, index: Column) -> Column:
        key_halves = (
            xxhash64(lit(half), "piece", index, item["role"], item["text"]).alias(half)
            for half in KEY_HALVES
        )
        return struct(*key_halves, octet_length(item["text"]).alias("text_bytes"))

    chunks = _chunk_turns(turns, turns_per_chunk).select(
        "conv_id", "piece", transform("items", hash_turn).alias("turns")
    )
    if conv_ids is None:
        return chunks
    distinct_ids = (
        conv_ids.where("conv_id IS NOT NULL")
        .selectExpr("bigint(conv_id) AS conv_id")
        .distinct()
    )
    all_chunks = chunks.join(distinct_ids, "conv_id", "full")
    return all_chunks.selectExpr(
        "conv_id", "nvl(piece, 0) AS piece", "nvl(turns, array()) AS turns"
    )


def _build_paths(chunks: DataFrame) -> DataFrame:
    """Add ``origin``, the key of the prefix before each chunk, and ``is_last``, set on a conversation's final chunk."""
    chunk_hashes = {
        half: expr(f"aggregate(turns.{half}, 0L, (key, turn) -> key ^ turn)")
        for half in KEY_HALVES
    }
    # This window processes one narrow row per chunk, without the turn arrays.
    chunk_window = Window.partitionBy("conv_id").orderBy("piece")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    origin = struct(
        *(
            zeroifnull(bit_xor(half).over(preceding_window)).alias(half)
            for half in KEY_HALVES
        )
    )
    chunk_origins = chunks.select("conv_id", "piece", *named(chunk_hashes)).select(
        "conv_id",
        "piece",
        origin.alias("origin"),
        lead("piece").over(chunk_window).isNull().alias("is_last"),
    )
    return chunks.join(
        chunk_origins.hint("merge").repartition("piece", "conv_id"),
        ["piece", "conv_id"],
    )


def _merge_shard_nodes(shard_nodes: DataFrame) -> DataFrame:
    """Merge the shards' nodes into one row per node.

    Each row has the node's own contribution to ``SUBTREE_SUM_COLUMNS`` and its slot in the shard containing its
    smallest ``conv_id``.
    """
    home_shard = F.min(
        struct("conv_id", *SHARD_KEY_COLUMNS, "slot", "parent", "depth", "text_bytes")
    ).alias("home")
    counts = F.sum("n_convs").alias("n_convs"), F.sum(size("ends")).alias("n_ends")
    contributions = (
        "bigint(n_ends = n_convs) AS n_leaves",
        "(n_convs - 1) * home.text_bytes AS saved_bytes",
    )
    return (
        shard_nodes.groupBy("node")
        .agg(home_shard, *counts)
        .selectExpr("node", "home.*", "n_convs", "n_ends", *contributions)
    )


def _later_chunk_contributions(shard_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attribute the contributions of a conversation's later chunks to its exit slot in each earlier chunk."""
    chunk_totals = (
        nodes.where("piece > 0")
        .groupBy("conv_id", "piece")
        .agg(*(F.sum(name).alias(name) for name in SUBTREE_SUM_COLUMNS))
    )
    exit_slots = shard_nodes.select(
        *SHARD_KEY_COLUMNS, "slot", explode("continued").alias("conv_id")
    )
    later_window = (
        Window.partitionBy("conv_id")
        .orderBy(desc("piece"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    suffix_sums = union_tables([exit_slots, chunk_totals]).select(
        *SHARD_KEY_COLUMNS,
        "slot",
        *(F.sum(name).over(later_window).alias(name) for name in SUBTREE_SUM_COLUMNS),
    )
    return suffix_sums.where("slot IS NOT NULL")


def _compute_subtree_sums(shard_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sum ``SUBTREE_SUM_COLUMNS`` over each node's subtree in a fixed number of steps, regardless of depth.

    Each node's contribution is counted in one shard, which also contains all its ancestors. Within a shard, a subtree
    is a contiguous range of slots, so its sum is the difference of two running totals.
    """
    boundaries = shard_nodes.selectExpr(
        *SHARD_KEY_COLUMNS,
        "node",
        "stack(2, slot - 1, -1, last_slot, 1) AS (slot, sign)",
    )
    slots = union_tables(
        [
            boundaries,
            nodes.select(*SHARD_KEY_COLUMNS, "slot", *SUBTREE_SUM_COLUMNS),
            _later_chunk_contributions(shard_nodes, nodes),
        ]
    )
    running_window = Window.partitionBy(*SHARD_KEY_COLUMNS).orderBy("slot")
    signed_totals = slots.select(
        "node",
        *(
            (col("sign") * F.sum(name).over(running_window)).alias(name)
            for name in SUBTREE_SUM_COLUMNS
        ),
    )
    return (
        signed_totals.where("node IS NOT NULL")
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in SUBTREE_SUM_COLUMNS))
    )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as two DataFrames that share the join key ``node``.

    ``nodes`` has one row per distinct prefix:

    - ``conv_id``, ``depth``: the smallest conversation id with the prefix, and the prefix length; also a unique key.
    - ``parent``, ``parent_conv_id``: the parent's ``node`` and ``conv_id``.
    - ``n_convs``, ``n_ends``: how many conversations have the prefix, and how many of them end there.
    - ``n_children``: the number of child nodes.
    - ``n_leaves``, ``saved_bytes``: totals over the subtree, including the node itself. Each node saves the UTF-8 size
      of its last turn's text once for every conversation after the first.

    ``ends`` lists the ``conv_ids`` that end at each node, in rows of bounded size that ascend by ``piece``.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_last_turns(self, turns: DataFrame) -> DataFrame:
        """Add each node's last ``role`` and ``text``, giving the ``turns`` with shared prefixes deduplicated."""
        return self.nodes.join(
            number_turns(turns).hint("merge"), ["conv_id", "depth"], "left"
        )


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    sharding: ShardingConfig = ShardingConfig(),
) -> PrefixTrie:
    """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``. The root has depth 0 and no text.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Two turns are equal if their role and
    text match, treating null as empty; texts are compared in full, regardless of length. Duplicate rows count as
    separate turns. Extra columns and rows with a null ``conv_id`` are ignored. Conversations that appear only in
    ``conv_ids`` have no turns and end at the root. If there are no conversations, the trie has no root.
    """
    spark = turns.sparkSession
    with Workspace(spark) as workspace:
        paths = workspace.store(
            _build_paths(
                workspace.store(
                    _build_keyed_chunks(turns, conv_ids, sharding.piece_turns)
                )
            )
        )
        partitioned_paths = paths.repartitionByRange(
            get_shuffle_partitions(spark), "piece", "conv_id"
        )
        walk_partition = partial(walk_shards, sharding=sharding)
        sorted_paths = partitioned_paths.sortWithinPartitions("piece", "conv_id")
        shard_nodes = workspace.store(
            sorted_paths.mapInArrow(
                walk_partition, from_arrow_schema(SHARD_NODES_SCHEMA)
            )
        )

        nodes = workspace.store(_merge_shard_nodes(shard_nodes))
        parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id").hint(
            "merge"
        )
        child_counts = (
            nodes.groupBy(col("parent").alias("node"))
            .agg(count("*").alias("n_children"))
            .hint("merge")
        )
        base_nodes = nodes.select(
            "node", "parent", "conv_id", "depth", "n_convs", "n_ends"
        )
        linked_nodes = (
            salted_join(base_nodes, parents, ["parent"], "left")
            .join(child_counts, "node", "left")
            .fillna(0, "n_children")
        )
        nodes_with_sums = linked_nodes.join(
            _compute_subtree_sums(shard_nodes, nodes).hint("merge"), "node"
        )
        ends = shard_nodes.where(size("ends") > 0).selectExpr(
            "node", "shard AS piece", "ends AS conv_ids"
        )
        return PrefixTrie(store(nodes_with_sums), store(ends))
