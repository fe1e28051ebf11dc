"""Job entry points that take ``(spark, data_dir)`` and run one corpus operator over its full input table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrail.llm.columns import in_fold
from learntrail.llm.decontamination import find_contamination
from learntrail.llm.html_extraction import extract_main_text, fit_from_landmarks
from learntrail.llm.jaccard_join import jaccard_components
from learntrail.llm.language_id import fit_language_identifier, identify_languages
from learntrail.llm.lattice import UnigramVocabulary
from learntrail.llm.line_dedup import deduplicate_lines
from learntrail.llm.lm_scoring import LatticeLanguageModel
from learntrail.llm.piece_model import PieceModel
from learntrail.llm.pieces import encode_pieces
from learntrail.llm.tables import read_corpus_table
from learntrail.llm.token_files import read_token_files, write_token_files
from learntrail.llm.top_k import PivotIndex, quantize
from learntrail.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from learntrail.llm.word_encoder import resolve_tokenizer_path
from learntrail.session import resolve_output_folder

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and report whether they round-trip to the original text."""
    return encode_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and summarize the matched items."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token files, then read back each document's location and checksum."""
    folder = f"{resolve_output_folder(spark, output_dir)}/token_files"
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        documents, folder, resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    )
    return read_token_files(spark, folder, with_ids=False)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them in the last, and summarize the result."""
    deduplicated = deduplicate_lines(
        read_corpus_table(spark, data_dir, "documents"), keep="last"
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose sets of five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def url_filter(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = URL_RULES
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to character-level models when no rule matches."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_from_landmarks(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def lm_scoring(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with a subword language model trained on an 80% split of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 1)
    vocabulary = UnigramVocabulary.of(
        PieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir))
    )
    model = LatticeLanguageModel.fit(documents.filter(~held_out), vocabulary)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scored = model.score(documents).withColumn("held_out", held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def top_k_search(
    spark: SparkSession, data_dir: str, k: int = 20, scale: int = 64
) -> DataFrame:
    """For each vector whose id is divisible by 20, find the ``k`` others with the largest quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", scale).alias("vector"))
    return PivotIndex(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k, skip_self=True
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a network trained on an 80% split of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 0)
    predictions = identify_languages(
        documents, fit_language_identifier(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
