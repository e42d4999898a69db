"""Read the text tables from ``<data_dir>/<name>.parquet`` with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from brinelab.sources.tables import read_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table. Documents and pages are expensive per row, so even small files are spread across all cores."""
    return read_parquet(
        spark,
        f"{data_dir}/{name}.parquet",
        SCHEMAS[name],
        spread=name in ("documents", "pages"),
    )
