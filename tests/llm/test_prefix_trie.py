"""The prefix trie against a dictionary of all prefixes. The chat turns are made up for the tests."""

import random
from collections import defaultdict

import pytest

from brinelab.llm.bitmaps import ShardingConfig
from brinelab.llm.jobs import trie_report
from brinelab.llm.prefix_trie import build_prefix_trie
from brinelab.llm.tables import SCHEMAS, read_text_table
from tests.llm.samples import digest, random_sentence, read_stored_rows, table


def reference_conversations(rows):
    conversations = defaultdict(list)
    normalized_rows = [
        (turn is not None, turn, role or "", text or "", c)
        for c, turn, role, text in rows
        if c is not None
    ]
    for *_, role, text, conv_id in sorted(normalized_rows):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def reference_report(conversations):
    conv_ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    rows = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in sorted(conv_ids_by_prefix, key=len, reverse=True):
        conv_ids, child_rows = conv_ids_by_prefix[prefix], children[prefix]
        saved_bytes = (len(conv_ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent = conv_ids_by_prefix[prefix[:-1]][0] if prefix else None
        subtree_totals = sum(child[5] for child in child_rows) or 1, saved_bytes + sum(
            child[6] for child in child_rows
        )
        rows[prefix] = (
            conv_ids[0],
            len(prefix),
            parent,
            len(conv_ids),
            len(child_rows),
            *subtree_totals,
            digest(terminal_ids),
        )
        children[prefix[:-1]].append(rows[prefix])
    return sorted(rows.values())


def collect_trie_report(trie):
    return sorted(map(tuple, trie_report(trie).collect()))


def make_edge_case_turns():
    rng = random.Random(0)
    messages = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "hé😀"),
        ("use", "rhi"),
        (None, None),
    ]
    rows = [
        (c, turn, *rng.choice(messages))
        for c in range(-20, 100)
        for turn in range(rng.randint(1, 7))
    ]
    rows += [
        (c, 10 * turn, *messages[turn]) for c in range(995, 1055) for turn in range(3)
    ]
    # Long conversations that diverge late; one ends exactly on a chunk boundary.
    for conv_id, length in ((2003, 150), (2001, 90), (2002, 151), (2000, 31)):
        rows += [
            (conv_id, turn, "user", f"{turn} {conv_id * (turn > 120)}")
            for turn in range(length)
        ]
    long_text = random_sentence(1, 100_000)
    rows += [
        (3000, 0, "user", long_text),
        (3001, 0, "user", long_text),
        (3002, 0, "user", f"{long_text}!"),
        (3003, 0, "", ""),
    ]
    rows += [(3004, 1, "user", "b"), (3004, 1, "user", "a"), (3004, None, "user", "z")]
    rows += [rows[0], (None, 0, "user", "hi")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "sharding",
    [ShardingConfig(), ShardingConfig(piece_turns=3, conversations=7, turns=12)],
)
def test_trie_matches_reference_regardless_of_sharding(spark, sharding):
    rows = make_edge_case_turns()
    empty_conversations = {-99: [], 5000: []}
    conv_ids_df = table(
        spark,
        [(conv_id,) for conv_id in [*empty_conversations, 5000, 1, None]],
        "conv_id bigint",
    )
    trie = build_prefix_trie(
        table(spark, rows, SCHEMAS["conversations"]), conv_ids_df, sharding
    )
    assert collect_trie_report(trie) == reference_report(
        reference_conversations(rows) | empty_conversations
    )
    assert (
        max(len(row.conv_ids) for row in trie.ends.collect()) <= sharding.conversations
    )


def test_conversations_can_be_reconstructed_from_trie(spark):
    turns_df = table(spark, make_edge_case_turns(), SCHEMAS["conversations"])
    trie = build_prefix_trie(turns_df)
    reconstructed = {}
    nodes = {row.node: row for row in trie.with_last_turns(turns_df).collect()}
    for terminal in trie.ends.collect():
        node, path = nodes[terminal.node], []
        while node.depth:
            node, path = nodes[node.parent], [(node.role, node.text), *path]
        reconstructed |= dict.fromkeys(terminal.conv_ids, path)
    assert reconstructed == reference_conversations(make_edge_case_turns())


def test_empty_input_produces_no_root(spark):
    assert (
        collect_trie_report(
            build_prefix_trie(table(spark, [], SCHEMAS["conversations"]))
        )
        == []
    )


def test_sample_conversations_trie_matches_reference(spark, small):
    rows = [tuple(row.values()) for row in read_stored_rows(small, "conversations")]
    trie = build_prefix_trie(read_text_table(spark, small, "conversations"))
    assert collect_trie_report(trie) == reference_report(reference_conversations(rows))
