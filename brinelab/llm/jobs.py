"""Jobs that run each text operator on a full table. Long results are returned as SHA-256 digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, length, sha2, sort_array

from brinelab.llm.bpe import decode_ids, encode_texts, resolve_tokenizer_path
from brinelab.llm.chat import PIECE_BYTES, format_conversations, decode_conversations
from brinelab.llm.decontamination import mark_contamination
from brinelab.llm.lines import remove_repeated_lines
from brinelab.llm.near_duplicates import mark_near_duplicates
from brinelab.llm.pieces import digest_chunks
from brinelab.llm.prefix_trie import PrefixTrie
from brinelab.llm.quality import QUALITY_METRICS, calibrate_cutoffs, apply_quality_rules
from brinelab.llm.simhash import mark_simhash_duplicates
from brinelab.llm.spans import split_words
from brinelab.llm.style_tree import extract_main_text
from brinelab.llm.substrings import remove_repeated_passages
from brinelab.llm.tables import read_text_table

DOCUMENT_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"


def _digest(values: Column, separator: str) -> Column:
    return sha2(array_join(values.cast("array<string>"), separator), 256)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words covered by a benchmark 10-gram, with a digest of the matching item ids."""
    tables = (
        read_text_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and apply per-language cutoffs calibrated on the labels."""
    docs = read_text_table(spark, data_dir, "documents")
    scored_df = apply_quality_rules(
        docs, calibrate_cutoffs(docs, read_text_table(spark, data_dir, "labels"))
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return scored_df.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", failed_rules, "guarantee"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that appear in an earlier document, and summarise the remaining text."""
    cleaned_df = remove_repeated_passages(read_text_table(spark, data_dir, "documents"))
    text_digest = _digest(split_words("text"), " ").alias("kept_sha256")
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", text_digest, "longest_repeat"
    )


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines within edit distance 2 of an earlier line."""
    cleaned_df = remove_repeated_lines(read_text_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the representative to keep."""
    clustered_df = mark_near_duplicates(read_text_table(spark, data_dir, "documents"))
    return clustered_df.selectExpr("doc_id", "class_id", "doc_id = class_id AS kept")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 2)."""
    clustered_df = mark_simhash_duplicates(
        read_text_table(spark, data_dir, "documents")
    )
    return clustered_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted_df = extract_main_text(read_text_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to token ids and decode it back to text."""
    path = resolve_tokenizer_path(DOCUMENT_TOKENIZER, tokenizer_dir)
    return decode_ids(
        encode_texts(read_text_table(spark, data_dir, "documents"), path), path
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _digest(col("token_ids"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_round_trip(
    turns: DataFrame, tokenizer_dir: str | None = None, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Format conversations, then summarise the turns and loss text decoded from the token ids."""
    path = resolve_tokenizer_path(CHAT_TOKENIZER, tokenizer_dir)
    turn_texts = expr(
        r"transform(turns, turn -> turn.role || '\n' || turn.text || '\n')"
    )
    text_cols = {
        "turns_sha256": array_join(turn_texts, ""),
        "loss_sha256": col("loss_text"),
    }
    size_cols = {
        "n_turns": F.size("turns"),
        "loss_chars": length("loss_text"),
        "formatted_chars": length("formatted"),
        "n_tokens": F.size("token_ids"),
    }
    chunks_df = decode_conversations(
        format_conversations(turns, path, piece_bytes=piece_bytes), path
    )
    metrics_df = chunks_df.withColumns(
        text_cols | {name: size.cast("bigint") for name, size in size_cols.items()}
    )
    return digest_chunks(
        metrics_df, "conv_id", list(text_cols), list(size_cols)
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_tokens",
    )


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Report each node's statistics (one token per byte) and a digest of the comma-joined ids that end at it."""
    end_ids_df = trie.ends.selectExpr(
        "node", "piece", "false AS whole", "concat_ws(',', conv_ids) AS ends_sha256"
    )
    digests_df = digest_chunks(end_ids_df, "node", ["ends_sha256"], separator=",")
    return trie.nodes.join(digests_df.hint("merge"), "node", "left").selectExpr(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        "saved_bytes AS saved_tokens",
        "nvl(ends_sha256, sha2('', 256)) AS ends_sha256",
    )
