"""Helpers that build small synthetic corpora for testing the text operators."""

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from brinelab.sources.tables import literal_table

VOCABULARY = [
    f"{a}{b}{c}"
    for a in "bdfgklmnprstvz"
    for b in ("a", "e", "i", "ö", "u", "ai")
    for c in "bdklmnprst"
]
# Names that collide with the operators' intermediate or output columns.
COLLIDING_COLUMNS = """_work _kept _clean _row _rule _stratum _cutoffs _blocks _features _key _salt text_hash start end words
    spans node bucket line place site page folder n_words kept class_id host token_ids license origin""".split()


def random_words(seed: int, n_words: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=n_words)


def random_sentence(seed: int, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def table(spark, rows, schema="doc_id bigint, text string", clashing=True):
    """Build a multi-partition DataFrame indexed by ``row_no``, adding colliding column names if ``clashing`` is set."""
    indexed_df = literal_table(
        spark,
        [(*row, row_no) for row_no, row in enumerate(rows)],
        f"{schema}, row_no int",
    )
    extra_columns = {
        name: lit("extra") for name in [*COLLIDING_COLUMNS, "odd.name"] if clashing
    }
    return indexed_df.repartition(3).withColumns(extra_columns)


def collect_ordered_rows(df) -> list[dict]:
    """Collect rows in ``row_no`` order, asserting that column names are unique and pass-through columns are preserved."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["row_no"])
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        row[name] == "extra"
        for row in rows
        for name in ("_work", "start", "text_hash", "node", "odd.name")
    )
    return rows


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign sequential IDs to the texts, then append null, empty and blank texts, a duplicate row and null-ID rows."""
    rows = list(enumerate(texts))
    return [
        *rows,
        (900, None),
        (901, ""),
        (902, " \n\t"),
        (903, ""),
        rows[1],
        (None, texts[0]),
        (None, None),
    ]
