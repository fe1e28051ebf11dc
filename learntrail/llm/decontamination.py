"""Benchmark contamination detection by winnowing, using only Spark built-in functions.

Winnowing keeps the minimum hash of each run of consecutive word k-grams as a fingerprint (Schleimer, Wilkerson and
Aiken, 2003). Each run covers exactly one window of words, so two texts that share a window also share its fingerprint
and there are no false negatives. The corpus and benchmark are joined on fingerprint, each match is expanded to the
candidate windows that produced it, and the candidates are verified by exact comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learntrail.llm.columns import (
    ascii_lower,
    document_key,
    select_id_and_text,
    bind_once,
)
from learntrail.operators.joins import attach
from learntrail.session import materialize

# Applied after lowercasing: matches digits, a to z, and all non-ASCII characters. The equivalent pattern with
# negated ranges is several times slower in Java.
WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"
WINDOW_WORDS = 10
NGRAM_WORDS = 6
# Above this many matched fingerprints per document, comparing every window is cheaper than scanning the array.
_SMALL_FINGERPRINT_COUNT = 512


def extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


def _starts(array: Column, width: Column | int) -> Column:
    """Return the 1-based start position of every sliding window of ``width`` elements."""
    last_start = F.size(array) - width + 1
    return F.when(last_start >= 1, F.sequence(F.lit(1), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def _get_elements(array: Column, start: Column, length: int) -> list[Column]:
    """Return ``length`` elements from the 1-based ``start``, null if out of bounds. This is cheaper than a slice."""
    return [F.get(array, start + (offset - 1)) for offset in range(length)]


def _ngram_hashes(words: Column, width: Column, gram_words: int) -> Column:
    """Hash each k-gram for windows of ``width`` words. A single window shorter than k words counts as one k-gram."""
    starts = _starts(words, F.least(width, F.lit(gram_words)))
    return F.transform(
        starts,
        lambda start: F.xxhash64(width, *_get_elements(words, start, gram_words)),
    )


def window_fingerprints(words: Column, width: int, gram_words: int) -> Column:
    """Return the minimum k-gram hash in each window of ``width`` words."""
    if width <= gram_words:
        return _ngram_hashes(words, F.lit(width), width)
    num_grams = width - gram_words + 1
    return bind_once(
        _ngram_hashes(words, F.lit(width), gram_words),
        lambda hashes: F.transform(
            _starts(hashes, num_grams),
            lambda start: F.least(*_get_elements(hashes, start, num_grams)),
        ),
    )


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return one row per item and distinct window, with its ``passage``, ``width`` and ``fingerprint``."""

    def sliding_windows(words: Column) -> Column:
        width = F.least(F.size(words), F.lit(window_words))
        return F.transform(
            _starts(words, width), lambda start: F.slice(words, start, width)
        )

    exploded = benchmark.select(
        "item_id",
        F.explode(
            bind_once(extract_words(F.col("text").cast("string")), sliding_windows)
        ).alias("words"),
    )
    width = F.size("words")
    return (
        exploded.filter(width > 0)
        .distinct()
        .select(
            "item_id",
            F.array_join("words", " ").alias("passage"),
            width.alias("width"),
            F.array_min(_ngram_hashes(F.col("words"), width, gram_words)).alias(
                "fingerprint"
            ),
        )
    )


def _match_fingerprints(
    texts: DataFrame, windows: DataFrame, widths: Sequence[int], gram_words: int
) -> DataFrame:
    """Return ``n_words`` and ``shared``, the fingerprints that match the benchmark, for each ``document``."""

    def winnow(words: Column) -> Column:
        fingerprints = F.concat(
            *[window_fingerprints(words, width, gram_words) for width in widths]
        )
        return F.struct(
            F.size(words).alias("n_words"),
            F.array_distinct(fingerprints).alias("chosen"),
        )

    winnowed = texts.select(
        "document", F.inline_outer(F.array(bind_once(extract_words("text"), winnow)))
    )
    exploded = winnowed.select(
        "document",
        "n_words",
        F.posexplode_outer("chosen").alias("place", "fingerprint"),
    )
    benchmark_fingerprints = windows.select(
        "fingerprint", F.lit(True).alias("is_known")
    ).distinct()
    joined = attach(
        exploded, benchmark_fingerprints, ["fingerprint"], "left", "document"
    )
    # Keep each document's first row even without a match, to preserve its word count.
    filtered = joined.filter(F.col("is_known") | (F.coalesce("place", F.lit(0)) == 0))
    shared = F.collect_set(F.when(F.col("is_known"), F.col("fingerprint")))
    return filtered.groupBy("document", "n_words").agg(shared.alias("shared"))


def _extract_candidate_windows(
    candidates: DataFrame, widths: Sequence[int], gram_words: int
) -> DataFrame:
    """Return each document's windows with a matched fingerprint: 0-based ``start`` and ``stop``, and ``passage``."""

    def windows_for_width(words: Column, width: int) -> Column:
        def build_window(fingerprint: Column, start: Column) -> Column:
            passage = F.array_join(F.slice(words, start + 1, width), " ")
            fields = F.struct(
                start.alias("start"),
                (start + width).alias("stop"),
                passage.alias("passage"),
            )
            return F.when(
                (F.size("shared") > _SMALL_FINGERPRINT_COUNT)
                | F.array_contains("shared", fingerprint),
                fields,
            )

        return F.array_compact(
            F.transform(window_fingerprints(words, width, gram_words), build_window)
        )

    windows = bind_once(
        extract_words("text"),
        lambda words: F.concat(*[windows_for_width(words, width) for width in widths]),
    )
    return candidates.select("document", F.inline(windows))


def _covered_positions(windows: Column) -> Column:
    """Return the sorted, distinct word positions covered by the windows."""
    positions = F.transform(
        windows, lambda window: F.sequence(window["start"], window["stop"] - 1)
    )
    return F.sort_array(F.array_distinct(F.flatten(positions)))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted positions into maximal contiguous spans."""
    span_starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    span_ends = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        span_starts,
        span_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("stop")),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Find every span where a document matches ``window_words`` consecutive words of a benchmark item.

    Shorter items must match in full. ASCII case, ASCII punctuation and whitespace are ignored. Returns one row per
    document with ``doc_id``, ``n_words``, ``spans`` (maximal ranges of 0-based word positions, ``stop`` exclusive),
    ``n_hit`` (the number of words in those spans) and the sorted ``item_ids`` that matched.

    Null or empty text in either table has no words and matches nothing. Texts are never truncated. Rows with the same
    id and text are deduplicated, and a null ``doc_id`` is treated as a regular id. Duplicate items count once; an item
    with a null id contributes to ``spans`` but is omitted from ``item_ids``. An empty benchmark produces no matches.
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("window_words and gram_words must be positive")
    texts = select_id_and_text(documents).select(
        document_key().alias("document"), "text"
    )
    windows = materialize(build_benchmark_windows(benchmark, window_words, gram_words))
    widths = sorted(
        {
            window_words,
            *(row.width for row in windows.select("width").distinct().collect()),
        }
    )

    fingerprint_matches = materialize(
        _match_fingerprints(texts, windows, widths, gram_words)
    )
    candidates = attach(
        texts,
        fingerprint_matches.filter(F.size("shared") > 0).drop("n_words"),
        ["document"],
        "inner",
        "text",
    )
    passages = windows.select("passage").distinct()
    hits = materialize(
        attach(
            _extract_candidate_windows(candidates, widths, gram_words),
            passages,
            ["passage"],
            "inner",
            "document",
        )
    )

    coverage = hits.groupBy("document").agg(
        _covered_positions(F.collect_set(F.struct("start", "stop"))).alias("covered")
    )
    matched_passages = hits.select("document", "passage").distinct()
    matched_items = attach(
        matched_passages,
        windows.select("passage", "item_id"),
        ["passage"],
        "inner",
        "document",
    )
    items_by_document = matched_items.groupBy("document").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    covered = F.coalesce("covered", F.array())
    return (
        fingerprint_matches.join(coverage, "document", "left")
        .join(items_by_document, "document", "left")
        .select(
            "document.doc_id",
            F.col("n_words").cast("long"),
            _positions_to_spans(covered).alias("spans"),
            F.size(covered).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )
