"""Test decontamination against brute-force and SQL reference implementations."""

import re
from importlib.resources import files

import duckdb
import pytest

from brinelab.llm.decontamination import (
    find_benchmark_hits,
    build_benchmark_windows,
    decontaminate,
    mark_contamination,
)
from brinelab.llm.jobs import contamination_report
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.samples import (
    collect_ordered_rows,
    random_words,
    random_sentence,
    table,
    with_edge_case_rows,
)

BENCHMARK_WORDS = random_words(1, 25)
BENCHMARK_ITEMS = [
    (2, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[3:14])),
    (3, "Two Words"),
    (3, "Two Words"),
    (4, None),
    (5, "?!"),
]
BENCHMARK_ITEMS += [(None, "an item without any id"), (6, "Émile")]
DOCS = with_edge_case_rows(
    [
        f"before {', '.join(BENCHMARK_WORDS[2:15])}. after",
        f"{' '.join(BENCHMARK_WORDS[:9])} interrupted {' '.join(BENCHMARK_WORDS[9:18])}",
        "  (TWO-words) and two_WORDS two",
        "émile is not Émile; an item without any id",
        f"{random_sentence(2, 60_000)} {' '.join(BENCHMARK_WORDS[-10:])}",
    ]
)


def reference_hits(text):
    def tokenize(value):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            re.sub("[A-Z]", lambda m: m[0].lower(), value or ""),
        )

    doc_tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item)) for item_id, item in BENCHMARK_ITEMS if tokenize(item)
    ):
        window_size = min(10, len(item_tokens))
        windows = {
            tuple(item_tokens[i : i + window_size])
            for i in range(len(item_tokens) - window_size + 1)
        }
        for start in (
            i
            for i in range(len(doc_tokens))
            if tuple(doc_tokens[i : i + window_size]) in windows
        ):
            hit_positions |= set(range(start, start + window_size))
            item_ids.add(item_id)
    return len(doc_tokens), len(hit_positions), sorted(item_ids - {None})


@pytest.fixture(scope="module")
def benchmark(spark):
    return table(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_hits_match_brute_force_search(spark, benchmark, broadcast_bytes):
    rows = collect_ordered_rows(
        mark_contamination(
            table(spark, DOCS), benchmark, broadcast_bytes=broadcast_bytes
        )
    )
    assert [(row["n_words"], row["n_hit"], row["item_ids"]) for row in rows] == [
        reference_hits(text) for _, text in DOCS
    ]
    assert (
        rows[0]["hit_spans"] == [{"start": 1, "end": 14}] and rows[1]["hit_spans"] == []
    )


def test_removes_contaminated_spans_or_documents(spark, benchmark):
    docs_df = table(spark, DOCS)
    texts = [
        row["text"]
        for row in collect_ordered_rows(decontaminate(docs_df, benchmark, "spans"))
    ]
    assert texts[:4] == [
        "before after",
        DOCS[1][1],
        "  (and two",
        "émile is not ",
    ] and texts[5:8] == [None, "", " \n\t"]
    clean_df = decontaminate(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert [(row["doc_id"], row["text"]) for row in collect_ordered_rows(clean_df)] == [
        d for d in DOCS if not reference_hits(d[1])[1]
    ]


def test_handles_empty_tables(spark, benchmark):
    assert mark_contamination(table(spark, []), benchmark).count() == 0
    assert decontaminate(table(spark, DOCS[:4]), benchmark.limit(0)).count() == 4


def test_scan_uses_broadcast_join_without_python_udfs(spark, benchmark):
    plan = get_executed_plan(
        find_benchmark_hits(table(spark, DOCS[:4]), build_benchmark_windows(benchmark))
    )
    assert "BroadcastHashJoin [fingerprint" in plan and not re.search(
        "Python|Pandas|InArrow", plan
    )


def test_report_matches_reference_sql(spark, tiny):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{tiny}/{name}.parquet").create_view(name)
    expected = connection.sql(
        (files("brinelab.llm") / "sql/contamination_report.sql").read_text()
    ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(contamination_report(spark, tiny).toArrow(), expected)
