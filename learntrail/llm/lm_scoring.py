"""Score documents by their marginal probability under a unigram model of subword pieces.

Pieces never cross whitespace, so a document's lattice is the concatenation of its word lattices, and each distinct word
only needs to be scored once. The most frequent words, which would be hot keys in a join, are broadcast to every task.
All other words are looked up by a join with the full table of training words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learntrail.functions.numeric import coalesce_zero
from learntrail.llm.columns import document_key, select_id_and_text
from learntrail.llm.lattice import Lattice, UnigramVocabulary
from learntrail.llm.tasks import (
    BroadcastModel,
    split_lowercase_words,
    map_large_rows,
    lengths_to_offsets,
    slice_text_batches,
)
from learntrail.operators.batches import to_vector
from learntrail.operators.joins import salted_join
from learntrail.session import materialize

EM_PASSES = 2
PRIOR_WEIGHT = 1000.0
MAX_SHARED_WORDS = 1 << 18
_MAX_SHARED_WORD_LENGTH = 32
_LATTICE_BYTES = 1 << 17
_MAX_UNMERGED_WORDS = 1 << 20


def count_words(documents: DataFrame) -> DataFrame:
    """Return each distinct ``word`` and its ``count``, pre-aggregating within each task before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns(["word", "count"]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_text_batches(batches):
            words, _ = split_lowercase_words(batch.column("text"))
            buffer.append(
                pa.table(
                    {
                        "word": words.dictionary,
                        "count": np.bincount(words.indices.to_numpy()),
                    }
                )
            )
            if sum(map(len, buffer)) >= _MAX_UNMERGED_WORDS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = map_large_rows(
        select_id_and_text(documents).select("text"),
        count_partition,
        "word string, count long",
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def expected_piece_counts(
    words: DataFrame, vocabulary: UnigramVocabulary
) -> np.ndarray:
    """Run the E-step: compute expected piece counts over all segmentations, given rows of ``word`` and ``count``."""
    broadcast_vocab = BroadcastModel(words.sparkSession, vocabulary)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_vocab.load().spellings))
        for batch in slice_text_batches(batches, "word", _LATTICE_BYTES):
            counts += Lattice(
                broadcast_vocab.load(), batch.column("word")
            ).expected_counts(to_vector(batch, "count"))
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    sums = (
        words.mapInArrow(accumulate_counts, "piece long, count double")
        .groupBy("piece")
        .sum("count")
        .toArrow()
    )
    return np.bincount(
        to_vector(sums, "piece"),
        to_vector(sums, "sum(count)"),
        len(vocabulary.spellings),
    )


def add_log_likelihood(words: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``likelihood``, the word's marginal log10 probability, to rows of ``word`` and ``count``."""
    broadcast_vocab = BroadcastModel(words.sparkSession, vocabulary)

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "word", _LATTICE_BYTES):
            likelihoods = Lattice(
                broadcast_vocab.load(), batch.column("word")
            ).log_likelihoods() / math.log(10)
            yield batch.append_column("likelihood", pa.array(likelihoods))

    return words.select("word", "count").mapInArrow(
        score_words, "word string, count long, likelihood double"
    )


@dataclass(frozen=True)
class LatticeLanguageModel:
    """A model of text as independent pieces followed by an end token.

    Piece probabilities are scaled to reserve probability mass for the end token.
    """

    vocabulary: UnigramVocabulary
    end_probability: float
    words: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls, training: DataFrame, vocabulary: UnigramVocabulary, passes: int = EM_PASSES
    ) -> LatticeLanguageModel:
        """Count the training words and re-estimate the vocabulary's scores with ``passes`` iterations of EM.

        The set of pieces is unchanged. Every row is counted, including duplicates, and contributes one end token. If
        the input is empty, the given scores are kept.
        """
        if passes < 1:
            raise ValueError("passes must be positive")
        words = materialize(count_words(training))
        n_documents = training.count()
        n_words, n_distinct = words.agg(
            coalesce_zero(F.sum("count")), F.count("*")
        ).first()
        fitted_vocab = vocabulary
        for _ in range(passes):
            counts = expected_piece_counts(words, fitted_vocab)
            fitted_vocab = vocabulary.reweighted(counts, PRIOR_WEIGHT)
        end_probability = (n_documents + 1) / (n_documents + counts.sum() + 2)
        fitted_vocab = UnigramVocabulary(
            fitted_vocab.spellings,
            fitted_vocab.log_probabilities + math.log1p(-end_probability),
        )
        return cls(
            fitted_vocab,
            float(end_probability),
            words,
            n_documents,
            n_words + n_documents,
            n_distinct + (n_documents > 0),
        )

    def score(
        self, documents: DataFrame, max_shared_words: int = MAX_SHARED_WORDS
    ) -> DataFrame:
        """Score each ``text`` in full, after lowercasing A to Z and splitting on ASCII whitespace.

        Returns ``doc_id``, ``n_tokens`` (the words plus one end token), ``n_known`` (tokens seen in training),
        ``score`` (the model's log10 probability) and ``base_score``, a baseline from a word unigram model with add-0.5
        smoothing. A null or empty text consists of just the end token. Unseen words and characters, and words of any
        length, have a finite score. Rows are deduplicated by id and text; a null id is treated like any other id.
        ``max_shared_words`` limits how many words are broadcast and has no effect on the result.
        """
        partial_scores = materialize(
            self._score_frequent(documents, max_shared_words).dropDuplicates(
                ["document"]
            )
        )
        rare_words = partial_scores.select("document", F.explode("rare").alias("word"))
        rare_counts = (
            rare_words.select("word")
            .distinct()
            .join(self.words, "word", "left")
            .fillna({"count": 0})
        )
        rare_likelihoods = materialize(add_log_likelihood(rare_counts, self.vocabulary))
        scored_rare_words = salted_join(
            rare_words, rare_likelihoods, ["word"], "inner", "document"
        )
        terms = partial_scores.drop("rare").unionByName(
            scored_rare_words.select(
                "document",
                F.lit(0).alias("n_words"),
                *_word_terms(F.col("count")),
                "likelihood",
            )
        )
        sums = terms.groupBy("document").agg(
            *[F.sum(name).alias(name) for name in terms.columns[1:]]
        )

        n_tokens = F.col("n_words") + 1
        end_is_known, end_log_count = _word_terms(F.lit(self.n_documents))
        log_total = math.log10(self.n_tokens + 0.5 * (self.n_distinct + 1))
        return sums.select(
            "document.doc_id",
            n_tokens.alias("n_tokens"),
            (F.col("n_known") + end_is_known).alias("n_known"),
            (F.col("log_count") + end_log_count - n_tokens * log_total).alias(
                "base_score"
            ),
            (F.col("likelihood") + math.log10(self.end_probability)).alias("score"),
        )

    def _score_frequent(self, documents: DataFrame, max_shared_words: int) -> DataFrame:
        """Sum the score terms of each row's frequent words, and return its remaining words in the ``rare`` array."""
        short_words = self.words.filter(
            F.octet_length("word") <= _MAX_SHARED_WORD_LENGTH
        )
        # Bucket the log counts in steps of 1/16 to keep the collected histogram small.
        count_bucket = F.floor(16 * F.log("count"))
        cumulative_size = 0
        min_bucket = math.inf
        for bucket, size in sorted(
            short_words.groupBy(count_bucket).count().collect(), reverse=True
        ):
            if (cumulative_size := cumulative_size + size) <= max_shared_words:
                min_bucket = bucket
        frequent_words = add_log_likelihood(
            short_words.filter(count_bucket >= min_bucket), self.vocabulary
        ).toArrow()
        lookup = pd.DataFrame(
            {
                "log_count": np.log10(to_vector(frequent_words, "count") + 0.5),
                "likelihood": to_vector(frequent_words, "likelihood"),
            },
            pd.Index(to_vector(frequent_words, "word"), dtype=object),
        )
        broadcast_lookup = BroadcastModel(documents.sparkSession, lookup)

        def sum_frequent_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup = broadcast_lookup.load()
            for batch in slice_text_batches(batches):
                words, n_words = split_lowercase_words(batch.column("text"))
                distinct_words = pd.Index(
                    words.dictionary.to_numpy(zero_copy_only=False), dtype=object
                )
                lookup_indices = lookup.index.get_indexer(distinct_words)[
                    words.indices.to_numpy()
                ]
                is_frequent = lookup_indices >= 0
                lookup_indices, doc_indices = (
                    lookup_indices[is_frequent],
                    np.repeat(np.arange(len(batch)), n_words)[is_frequent],
                )
                n_known = np.bincount(doc_indices, minlength=len(batch))
                sums = {
                    name: np.bincount(
                        doc_indices, lookup[name].to_numpy()[lookup_indices], len(batch)
                    )
                    * 1.0
                    for name in lookup
                }
                rare_words = pa.ListArray.from_arrays(
                    lengths_to_offsets(n_words - n_known).astype(np.int32),
                    words.filter(~is_frequent).dictionary_decode(),
                )
                base_columns = {
                    "document": batch.column("document"),
                    "n_words": n_words,
                    "n_known": n_known,
                }
                yield pa.record_batch({**base_columns, **sums, "rare": rare_words})

        schema = (
            "document struct<doc_id: long, version: long>, n_words long, n_known long, log_count double, "
            "likelihood double, rare array<string>"
        )
        return map_large_rows(
            select_id_and_text(documents).select(
                document_key().alias("document"), "text"
            ),
            sum_frequent_terms,
            schema,
        )


def _word_terms(count: Column) -> tuple[Column, Column]:
    return (count > 0).cast("long").alias("n_known"), F.log10(count + 0.5).alias(
        "log_count"
    )
