"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output and the folder of input tables. All stages but the last
preserve their input columns. See each operator's docstring for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from brinelab.cluster import Workspace, store
from brinelab.llm.bpe import encode_texts, resolve_tokenizer_path
from brinelab.llm.decontamination import decontaminate
from brinelab.llm.jobs import DOCUMENT_TOKENIZER
from brinelab.llm.lines import drop_repeated_lines
from brinelab.llm.near_duplicates import drop_near_duplicates
from brinelab.llm.quality import calibrate_cutoffs, drop_low_quality
from brinelab.llm.tables import read_text_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules (including null or empty text) or the calibrated cutoffs."""
    return drop_low_quality(
        docs, calibrate_cutoffs(docs, read_text_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, drop documents that lose all words, and update ``n_chars``."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Documents with no words are kept."""
    return decontaminate(docs, read_text_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and the token count ``n_tokens``. Null text produces no tokens."""
    encoded_df = encode_texts(docs, resolve_tokenizer_path(DOCUMENT_TOKENIZER))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder."""
    docs = read_text_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
