"""Pipeline that turns raw documents into token ids for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All but the last return the ``documents`` schema; extra columns are dropped. Rows with a null id
are dropped, rows are deduplicated by id, and an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrail.llm.decontamination import find_contamination
from learntrail.llm.jaccard_join import jaccard_components
from learntrail.llm.jobs import SENTENCEPIECE_MODEL_FILE
from learntrail.llm.language_id import fit_language_identifier, identify_languages
from learntrail.llm.line_dedup import deduplicate_lines
from learntrail.llm.pieces import encode_pieces
from learntrail.llm.tables import TABLES, read_corpus_table
from learntrail.llm.word_encoder import resolve_tokenizer_path
from learntrail.operators.joins import attach
from learntrail.session import materialize

COLUMNS = list(TABLES["documents"])
MIN_LANGUAGE_SCORE = 0.5
# Executor memory usage has grown by the last stage, so use a smaller word cache than a standalone run would.
WORD_CACHE_SIZE = 170_000


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rejected documents and deduplicate by id. Only ids are shuffled, unless very many rows are dropped."""
    docs = docs.select(*COLUMNS).filter(F.col("doc_id").isNotNull())
    flags = docs.select("doc_id", F.lit(False).alias("goes")).union(
        rejected.select("doc_id", F.lit(True))
    )
    flags = flags.groupBy("doc_id").agg(
        F.bool_or("goes").alias("goes"), F.count("*").alias("marks")
    )
    flagged = attach(
        docs,
        materialize(flags.filter(F.col("marks") > 1).drop("marks")),
        ["doc_id"],
        "left",
        "text",
    )
    deduplicated = (
        flagged.filter(~F.col("goes"))
        .groupBy("doc_id")
        .agg(F.max(F.struct(*COLUMNS)).alias("row"))
    )
    return (
        flagged.filter(F.isnull("goes"))
        .select(*COLUMNS)
        .union(deduplicated.select("row.*"))
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang``, then drop documents with no letters or a language score below 0.5."""
    predictions = identify_languages(docs, fit_language_identifier(docs))
    return _exclude_rejected(
        docs, predictions.filter(F.col("score") < MIN_LANGUAGE_SCORE)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines found in three or more documents from all but the last one. Drop documents emptied as a result."""
    cleaned = deduplicate_lines(docs, keep="last", carry=("lang", "source"))
    remaining = cleaned.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return remaining.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact or near duplicates."""
    return _exclude_rejected(
        docs, jaccard_components(docs).filter(F.col("doc_id") != F.col("component_id"))
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _exclude_rejected(docs, contamination.filter(F.col("n_hit") > 0))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text."""
    return encode_pieces(
        docs,
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        remembered_words=WORD_CACHE_SIZE,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
