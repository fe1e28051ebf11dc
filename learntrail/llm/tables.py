"""Schemas and reader for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learntrail.sources.tables import scan

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, selecting the columns declared in ``TABLES``."""
    return scan(spark, f"{data_dir}/{table_name}.parquet", TABLES[table_name])
