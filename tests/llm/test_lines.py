"""Test line deduplication against a brute-force reference that uses unbanded edit distance."""

import random
from itertools import product

import pytest

from brinelab.llm import lines as lines_module
from brinelab.llm import segments
from brinelab.llm.edit_distance import bounded_edit_distance
from brinelab.llm.jobs import line_deduplication
from brinelab.llm.lines import drop_repeated_lines, remove_repeated_lines
from tests.llm.samples import (
    collect_ordered_rows,
    random_sentence,
    read_stored_rows,
    table,
    with_edge_case_rows,
    split_words,
)


def reference_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def apply_random_edits(line, rng, n_edits, alphabet="abé😀"):
    for _ in range(n_edits):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", *alphabet])
            + line[position + rng.randint(0, 1) :]
        )
    return line


def reference_deduplicate_lines(docs, max_edits):
    def is_near_duplicate(a, b):
        comparable = min(len(a), len(b)) >= 10 and abs(len(a) - len(b)) <= max_edits
        return a == b or (comparable and reference_edit_distance(a, b) <= max_edits)

    seen, deduplicated = set(), {}
    for doc_id, text in sorted({doc for doc in docs if None not in doc}):
        output_lines = []
        for line in text.split("\n"):
            if not split_words(line) or not any(
                is_near_duplicate(line, other) for other in seen
            ):
                output_lines.append(line)
            seen |= {line} if split_words(line) else set()
        deduplicated[doc_id] = "\n".join(output_lines)
    return [deduplicated.get(doc_id, text) for doc_id, text in docs]


def test_bounded_edit_distance_matches_reference():
    rng = random.Random(0)
    short_lines = [
        "".join(letters) for n in range(6) for letters in product("ab", repeat=n)
    ]
    long_lines = [
        "".join(rng.choices("abé", k=rng.randint(5, 40))) for _ in range(1500)
    ]
    for a, b in [
        *product(short_lines, short_lines),
        *(
            (line, apply_random_edits(line, rng, rng.randint(0, 7)))
            for line in long_lines
        ),
    ]:
        distance = reference_edit_distance(a, b)
        for limit in (0, 1, 2, 3, 5, 40):
            assert bounded_edit_distance(a, b, limit) == (
                distance if distance <= limit else None
            ), (a, b, limit)


@pytest.mark.parametrize(("max_edits", "block_bytes"), [(2, 1 << 20), (3, 700)])
def test_deduplication_matches_brute_force_comparison(spark, max_edits, block_bytes):
    rng = random.Random(max_edits)
    lines = [
        "",
        " ",
        "Yes.",
        "Yet.",
        "abababababab",
        random_sentence(1, 4),
        random_sentence(2, 6),
    ]
    while len(lines) < 320:
        lines.append(
            apply_random_edits(rng.choice(lines), rng, rng.randint(0, max_edits + 3))
        )
    rng.shuffle(lines)
    docs = with_edge_case_rows(
        ["\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)]
    )
    rows = collect_ordered_rows(
        remove_repeated_lines(table(spark, docs), max_edits, block_bytes=block_bytes)
    )
    assert [row["text"] for row in rows] == reference_deduplicate_lines(docs, max_edits)
    assert all(
        row["n_lines"] - row["n_removed"] == row["text"].count("\n") + 1
        for row in rows
        if row["text"]
    )
    assert [(row["n_lines"], row["n_removed"]) for row in rows[40:43]] == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_splitting_skewed_buckets_finds_all_near_duplicates(spark, monkeypatch):
    rng = random.Random(0)
    templates = [
        "Posted in the forum by {}",
        "{} said of {}",
        "ababababab{}abababab",
        "{}{}{}",
    ]
    fields = (
        ["".join(rng.choices("abé😀", k=rng.randint(3, 5))) for _ in range(3)]
        for _ in range(400)
    )
    lines = [
        apply_random_edits(
            rng.choice(templates).format(*values), rng, rng.choice([0, 0, 0, 1, 2])
        )
        for values in fields
    ]
    docs = list(
        enumerate(
            "\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)
        )
    )
    monkeypatch.setattr(segments, "CROWD", 12)
    assert [
        row["text"]
        for row in collect_ordered_rows(remove_repeated_lines(table(spark, docs)))
    ] == reference_deduplicate_lines(docs, 2)


def test_templated_lines_avoid_quadratic_comparisons(spark, monkeypatch):
    bucket_sizes = []
    original_block_pairs = lines_module.block_pairs

    def block_pairs_spy(members_df, block_bytes):
        bucket_sizes.extend(
            row["count"] for row in members_df.groupBy("bucket").count().collect()
        )
        return original_block_pairs(members_df, block_bytes)

    monkeypatch.setattr(lines_module, "block_pairs", block_pairs_spy)
    line_expr = "'This entry was filed under the tracking number ' || left(md5(string(id % 20000)), 15) || id DIV 20000"
    deduplicated_df = remove_repeated_lines(
        spark.range(20_050).selectExpr("id AS doc_id", f"{line_expr} AS text")
    )
    assert sorted(
        row.doc_id for row in deduplicated_df.filter("n_removed = 1").collect()
    ) == list(range(20_000, 20_050))
    assert sum(size**2 for size in bucket_sizes) < 5 * 20_000


def test_drops_documents_left_blank_by_deduplication(spark):
    long_line = random_sentence(1, 100_000)
    docs = with_edge_case_rows(
        [
            long_line,
            f"own line\nX{long_line}X",
            f"{long_line[1:]}\n \n",
            f"XX{long_line}XXX",
        ]
    )
    rows = collect_ordered_rows(drop_repeated_lines(table(spark, docs)))
    edge_case_texts = [None, "", " \n\t", "", "own line", long_line, None]
    assert [row["text"] for row in rows] == [
        long_line,
        "own line",
        docs[3][1],
        *edge_case_texts,
    ]
    assert list(rows[0]) == table(spark, []).columns


def test_handles_empty_table(spark):
    assert remove_repeated_lines(table(spark, [])).count() == 0


def test_removes_duplicate_lines_from_sample_corpus(spark, tiny):
    before = {
        line
        for row in read_stored_rows(tiny, "documents")
        for line in row["text"].split("\n")
        if split_words(line)
    }
    after = [
        line
        for row in line_deduplication(spark, tiny).collect()
        for line in row.text.split("\n")
        if split_words(line)
    ]
    assert len(after) == len(set(after)) and set(after) <= before
    for line in before - set(after):
        assert any(
            bounded_edit_distance(line, other, 2)
            for other in before
            if abs(len(other) - len(line)) <= 2
        )
