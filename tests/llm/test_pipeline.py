"""Test which documents each corpus pipeline stage removes, and that all stages handle edge cases and empty input."""

from tokenizers import Tokenizer

import corpus_pipeline
from brinelab.llm.bpe import resolve_tokenizer_path
from brinelab.llm.jobs import DOCUMENT_TOKENIZER
from brinelab.llm.tables import SCHEMAS
from tests.llm.samples import random_sentence, read_stored_rows, table


def test_each_stage_removes_expected_documents(spark, tiny, tmp_path):
    benchmark_text = read_stored_rows(tiny, "benchmark")[0]["text"]
    footer = "A footer that many pages share."
    texts = {
        1: f"{random_sentence(1, 200)}\n{footer}",
        2: f"{random_sentence(2, 200)}\n{footer}!",
        3: "too short",
        4: None,
        5: random_sentence(1, 200),
        6: f"{random_sentence(2, 200)} and a few words more",
        7: f"{random_sentence(7, 200)} {benchmark_text}",
        8: "",
        9: "\n".join(random_sentence(100 + line, 500) for line in range(200)),
        None: random_sentence(8, 200),
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs_df, doc_ids_by_stage = table(spark, [*rows, rows[0]], SCHEMAS["documents"]), []
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, tiny).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        doc_ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs_df.select("doc_id").collect())
        )
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 5, 6, 7, 9],
        [0, 1, 1, 2, 6, 7, 9],
        [0, 1, 2, 7, 9],
        [0, 1, 2, 9],
        [0, 1, 2, 9],
    ]
    second_doc = docs_df.filter("doc_id = 2").first()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(DOCUMENT_TOKENIZER))
    assert (second_doc.token_ids, second_doc.n_chars) == (
        tokenizer.encode(random_sentence(2, 200)).ids,
        len(random_sentence(2, 200)),
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table(spark, [], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns
        == ["doc_id", "lang", "source", "n_chars", "token_ids", "n_tokens"]
        and result_df.isEmpty()
    )
