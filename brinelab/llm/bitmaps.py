"""Build a prefix trie for each shard of conversations by intersecting vertical bitmaps (Ayres et al. 2002).

Each conversation is assigned one bit in its shard. An inverted index maps each (position, turn) pair to a bitmap of
the matching conversations, so a node's children are its bitmap's intersections with the next position's postings.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa

KEY_BYTES = 16
SHARD_NODES_SCHEMA = pa.schema(
    {
        "piece": pa.int64(),
        "shard": pa.int64(),
        "slot": pa.int32(),
        "last_slot": pa.int32(),
        "node": pa.binary(),
        "parent": pa.binary(),
        "depth": pa.int64(),
        "conv_id": pa.int64(),
        "n_convs": pa.int64(),
        "text_bytes": pa.int64(),
        "ends": pa.list_(pa.int64()),
        "continued": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class ShardingConfig:
    """Limits on how much data a task holds in memory. They do not affect the resulting trie.

    Conversations are split into pieces of ``piece_turns`` turns. A shard groups pieces with the same index from
    consecutive conversations, and is full once it has ``conversations`` pieces or at least ``turns`` turns.
    """

    piece_turns: int = 1024
    conversations: int = 2048
    turns: int = 1 << 16


class Path(NamedTuple):
    """Trie path for one conversation piece. It starts at node ``origin``, and each turn is XORed into the node key."""

    conv_id: int
    piece: int
    is_last: bool
    origin: int
    turns: list[int]
    text_bytes: list[int]


def _combine_key_halves(halves: dict) -> int:
    return (halves["high"] % 2**64) << 64 | halves["low"] % 2**64


def _iter_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[Path]:
    for batch in batches:
        for struct_row in batch.to_struct_array():
            row = struct_row.as_py()
            turns = list(map(_combine_key_halves, row["turns"]))
            sizes = [turn["text_bytes"] for turn in row["turns"]]
            yield Path(
                row["conv_id"],
                row["piece"],
                row["is_last"],
                _combine_key_halves(row["origin"]),
                turns,
                sizes,
            )


def _iter_shards(
    paths: Iterable[Path], sharding: ShardingConfig
) -> Iterator[list[Path]]:
    shard, n_turns = [], 0
    for path in paths:
        is_full = len(shard) >= sharding.conversations or n_turns >= sharding.turns
        if shard and (is_full or path.piece != shard[0].piece):
            yield shard
            shard, n_turns = [], 0
        shard.append(path)
        n_turns += len(path.turns)
    if shard:
        yield shard


def _lowest_set_bit(bitmap: int) -> int:
    return (bitmap & -bitmap).bit_length() - 1


class ShardIndex:
    """Bitmap indexes on (position, turn), length and origin, over paths sorted by conversation id."""

    def __init__(self, paths: list[Path]):
        self.paths = paths
        self.postings = defaultdict(int)
        self.by_length = defaultdict(int)
        self.by_origin = defaultdict(int)
        for path_idx, path in enumerate(paths):
            bit = 1 << path_idx
            self.by_length[len(path.turns)] |= bit
            self.by_origin[path.origin] |= bit
            for posting_key in enumerate(path.turns):
                self.postings[posting_key] |= bit

    def members(self, bitmap: int) -> Iterator[Path]:
        """Yield the paths selected by ``bitmap``, in order."""
        while bitmap:
            yield self.paths[_lowest_set_bit(bitmap)]
            bitmap &= bitmap - 1

    def children(self, bitmap: int, position: int) -> Iterator[tuple[int, int]]:
        """Group the paths in ``bitmap`` by their turn at ``position``, yielding (turn, child bitmap) pairs."""
        bitmap &= ~self.by_length[position]
        while bitmap:
            # Look up the posting for the first remaining path's turn, so the intersection is never empty.
            turn = self.paths[_lowest_set_bit(bitmap)].turns[position]
            child = bitmap & self.postings[position, turn]
            yield turn, child
            bitmap ^= child

    def nodes(self, piece_turns: int) -> list[dict]:
        """Return ``SHARD_NODES_SCHEMA`` rows in depth-first order. A node's subtree spans ``slot`` to ``last_slot``."""
        shard = self.paths[0].conv_id
        piece = self.paths[0].piece
        nodes = []
        stack = [(origin, None, bitmap, 0) for origin, bitmap in self.by_origin.items()]
        ancestors = []
        while stack:
            key, parent, bitmap, position = stack.pop()
            first_path, ending_paths = self.paths[_lowest_set_bit(bitmap)], list(
                self.members(bitmap & self.by_length[position])
            )
            node = {
                "piece": piece,
                "shard": shard,
                "slot": len(nodes),
                "node": key.to_bytes(KEY_BYTES),
                "parent": parent,
                "depth": piece * piece_turns + position,
                "conv_id": first_path.conv_id,
                "n_convs": bitmap.bit_count(),
                "text_bytes": first_path.text_bytes[position - 1] if position else 0,
                "ends": [path.conv_id for path in ending_paths if path.is_last],
                "continued": [
                    path.conv_id for path in ending_paths if not path.is_last
                ],
            }
            for finished_node in ancestors[position:]:
                finished_node["last_slot"] = len(nodes) - 1
            ancestors[position:] = [node]
            nodes.append(node)
            stack += [
                (key ^ turn, node["node"], child, position + 1)
                for turn, child in self.children(bitmap, position)
            ]
        for finished_node in ancestors:
            finished_node["last_slot"] = len(nodes) - 1
        # Drop the root nodes of later pieces, since the preceding piece already emits them.
        return [node for node in nodes if node["parent"] or not piece]


def walk_shards(
    batches: Iterator[pa.RecordBatch], sharding: ShardingConfig
) -> Iterator[pa.RecordBatch]:
    """Split paths into shards and yield each shard's trie nodes. Input must be sorted by piece and conversation id."""
    for shard in _iter_shards(_iter_paths(batches), sharding):
        yield pa.RecordBatch.from_pylist(
            ShardIndex(shard).nodes(sharding.piece_turns), SHARD_NODES_SCHEMA
        )
