"""Test substring deduplication against a reference that indexes every sliding window of words."""

import random

import pytest

from brinelab.llm.jobs import repeated_passage_report
from brinelab.llm.substrings import remove_repeated_passages
from tests.llm.samples import (
    digest,
    collect_ordered_rows,
    random_words,
    read_stored_rows,
    table,
    with_edge_case_rows,
    split_words,
)


def reference_deduplicate_substrings(docs, width):
    def get_sliding_windows(text):
        words = split_words(text)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for window in get_sliding_windows(text):
            min_doc_id_by_window.setdefault(window, doc_id)
    for doc_id, text in docs:
        duplicate_starts = [
            start
            for start, window in enumerate(get_sliding_windows(text))
            if doc_id is not None and min_doc_id_by_window[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        yield [
            word for i, word in enumerate(split_words(text)) if i not in removed_indices
        ]


def make_overlapping_texts(seed, width):
    """Build texts from random words, periodic runs, and spans of about ``width`` or more words copied from each other."""
    rng = random.Random(seed)
    texts = [random_words(seed, 12 * width)]
    for i in range(60):
        words = []
        for _ in range(rng.randint(1, 6)):
            source = rng.choice(texts)
            length = rng.choice([width - 1, width, width + 1, 3 * width, 9 * width])
            start = rng.randrange(len(source))
            words += rng.choice(
                [source[start : start + length]] * 4
                + [random_words(seed + i + start, 7), ["la", "di"] * width]
            )
        texts.append(words)
    rng.shuffle(texts)
    return [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in text)
        for text in texts
    ]


@pytest.mark.parametrize("width", [50, 7])
def test_removed_words_match_sliding_window_reference(spark, width):
    texts = make_overlapping_texts(width, width)
    docs = [
        *with_edge_case_rows(
            [*texts, texts[3], " ".join(random_words(5, 40_000)) + " " + texts[2]]
        ),
        (4, texts[7]),
    ]
    rows = collect_ordered_rows(remove_repeated_passages(table(spark, docs), width))
    expected = list(reference_deduplicate_substrings(docs, width))
    assert [split_words(row["text"]) for row in rows] == expected
    for row, (_, text), expected_words in zip(rows, docs, expected):
        assert (row["n_words"], row["n_removed"]) == (
            len(split_words(text)),
            len(split_words(text)) - len(expected_words),
        )
        assert (
            width <= row["longest_repeat"] <= row["n_removed"]
            if row["n_removed"]
            else row["text"] == text
        )
    assert max(row["longest_repeat"] for row in rows) > 4 * width


def test_handles_empty_input(spark):
    assert remove_repeated_passages(table(spark, [])).count() == 0


def test_sample_corpus_report_matches_reference(spark, tiny):
    docs = [(row["doc_id"], row["text"]) for row in read_stored_rows(tiny, "documents")]
    report = {row.doc_id: row for row in repeated_passage_report(spark, tiny).collect()}
    assert [report[doc_id].kept_sha256 for doc_id, _ in docs] == [
        digest(" ".join(words)) for words in reference_deduplicate_substrings(docs, 50)
    ]
    assert any(row.n_removed for row in report.values())
