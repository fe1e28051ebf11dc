"""URL classification using explicit rules, falling back to character language models trained on the rule matches.

All URL processing uses built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learntrail.functions.numeric import coalesce_zero, sigmoid
from learntrail.llm.columns import ascii_lower, in_fold
from learntrail.operators.joins import Lookup, attach
from learntrail.session import materialize

ALLOW, BLOCK = "allow", "block"
MAX_ORDER = 3
# Model alphabet: a to z, one symbol for all digits, the separators below, a catch-all symbol, and an end marker.
_SEPARATORS = "./?#=&_%:@~+-"
_ALPHABET_SIZE = 26 + 1 + len(_SEPARATORS) + 1 + 1
_CALIBRATION_FOLD = 0
_SCORE_DECIMALS = 2
_NEWTON_STEPS = 50


class Rule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return a struct of the longest matching rule's ``name`` and ``verdict``, or null. Block rules win ties."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _explode_ngrams(order: int) -> Column:
    """Explode ``url`` into n-grams: each symbol, including the end marker, preceded by ``order`` symbols of context."""
    without_scheme = F.regexp_replace(
        ascii_lower(F.coalesce("url", F.lit(""))), "^[a-z]+://", ""
    )
    symbols = F.regexp_replace(
        F.regexp_replace(without_scheme, "[0-9]", "0"), f"[^a-z0{_SEPARATORS}]", "*"
    )
    padded = F.concat(F.lit("^" * order), symbols, F.lit("$"))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order + 1}}}))"), 1)
    ).alias("gram")


@dataclass(frozen=True)
class CharacterMarkovModels:
    """Markov models of allowed and blocked URLs, with Witten-Bell interpolation of all orders up to ``order``.

    A context has more weight the more frequent it is and the fewer distinct symbols follow it, so the effective order
    varies. ``grams`` and ``contexts`` are materialized; each has at most ``alphabet size ** (order + 1)`` rows.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame, order: int) -> CharacterMarkovModels:
        """Count n-grams and contexts over all rows of a DataFrame with ``url`` and ``verdict``."""
        max_order_grams = labelled.select("verdict", _explode_ngrams(order)).groupBy(
            "gram"
        )
        max_order_grams = max_order_grams.agg(
            *[
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in (ALLOW, BLOCK)
            ]
        )
        suffixes = F.explode(
            F.array(
                *[
                    F.right("gram", F.lit(context_size + 1))
                    for context_size in range(order + 1)
                ]
            )
        )
        grams = max_order_grams.select(suffixes.alias("suffix"), ALLOW, BLOCK).groupBy(
            "suffix"
        )
        grams = materialize(
            grams.agg(*[F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)])
        )
        contexts = grams.groupBy(
            F.left("suffix", F.length("suffix") - 1).alias("context")
        ).agg(
            *[F.sum(verdict).alias(f"{verdict}_seen") for verdict in (ALLOW, BLOCK)],
            *[
                F.count_if(F.col(verdict) > 0).alias(f"{verdict}_followers")
                for verdict in (ALLOW, BLOCK)
            ],
        )
        return cls(order, grams, materialize(contexts))

    def probabilities(self, grams: DataFrame) -> DataFrame:
        """Return ``allow_p`` and ``block_p`` per ``gram``: the probability of its last symbol given its context."""
        counts = Lookup(self.grams, ["suffix"])
        contexts = Lookup(self.contexts, ["context"])
        rows = grams.select(
            "gram",
            *[
                F.lit(1 / _ALPHABET_SIZE).alias(f"{verdict}_p")
                for verdict in (ALLOW, BLOCK)
            ],
        )

        def interpolate(verdict: str) -> Column:
            lower_order_p = F.col(f"{verdict}_p")
            n_followers = F.col(f"{verdict}_followers")
            interpolated_p = F.try_divide(
                coalesce_zero(verdict) + n_followers * lower_order_p,
                F.col(f"{verdict}_seen") + n_followers,
            )
            return F.coalesce(interpolated_p, lower_order_p).alias(f"{verdict}_p")

        for context_size in range(self.order + 1):
            suffix = F.right("gram", F.lit(context_size + 1))
            rows = rows.withColumns(
                {"suffix": suffix, "context": F.left(suffix, F.lit(context_size))}
            )
            rows = contexts.attach(
                counts.attach(rows, spread_by="gram"), spread_by="gram"
            )
            rows = rows.select("gram", interpolate(ALLOW), interpolate(BLOCK))
        return rows

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``score``, the mean per-symbol block/allow log-likelihood ratio, to rows with ``page_id`` and ``url``."""
        digest = F.unhex(F.sha2(F.coalesce("url", F.lit("")), 256))
        pages = pages.drop("score").withColumn("digest", digest)
        page_grams = pages.select("page_id", "digest", _explode_ngrams(self.order))
        probabilities = self.probabilities(
            materialize(page_grams.select("gram").distinct())
        )
        log_ratios = materialize(
            probabilities.select(
                "gram", F.log(F.col("block_p") / F.col("allow_p")).alias("ratio")
            )
        )
        scored_grams = attach(page_grams, log_ratios, ["gram"], "inner", "page_id")
        scores = materialize(
            scored_grams.groupBy("digest").agg(F.avg("ratio").alias("score"))
        )
        return attach(pages, scores, ["digest"], "inner", "page_id").drop("digest")


@dataclass(frozen=True)
class UrlClassifier:
    """Character models with a logistic calibration that maps their score to a block probability."""

    models: CharacterMarkovModels
    slope: float
    intercept: float

    @classmethod
    def fit(cls, labelled: DataFrame, order: int = MAX_ORDER) -> UrlClassifier:
        """Train on all URLs with a ``verdict``. Calibrate on a 20% holdout, scored by models trained on the rest."""
        is_holdout = in_fold("url", _CALIBRATION_FOLD)
        calibration_models = CharacterMarkovModels.fit(
            labelled.filter(~is_holdout), order
        )
        scored = calibration_models.score(
            labelled.filter(is_holdout).select("page_id", "url", "verdict")
        )
        # Smoothing keeps scores within a few hundred of zero, which bounds the size of the collected histogram.
        histogram = (
            scored.groupBy(F.round("score", _SCORE_DECIMALS), F.col("verdict") == BLOCK)
            .count()
            .collect()
        )
        platt_params = _fit_platt_scaling(
            *np.array(sorted(histogram), float).reshape(-1, 3).T
        )
        return cls(CharacterMarkovModels.fit(labelled, order), *platt_params)

    def classify(self, urls: DataFrame) -> DataFrame:
        probability = sigmoid(self.slope * F.col("score") + self.intercept)
        return self.models.score(urls).withColumn("block_probability", probability)


def _fit_platt_scaling(
    scores: np.ndarray, is_blocked: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept. Both are 0 unless both verdicts are present."""
    n_blocked = counts @ is_blocked
    n_allowed = counts @ (1 - is_blocked)
    weights = np.zeros(2)
    if n_blocked and n_allowed:
        targets = np.where(
            is_blocked, (n_blocked + 1) / (n_blocked + 2), 1 / (n_allowed + 2)
        )
        features = np.c_[scores, np.ones(len(scores))]
        for _ in range(_NEWTON_STEPS):
            probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
            hessian = features.T * (
                counts * probabilities * (1 - probabilities)
            ) @ features + 1e-6 * np.eye(2)
            weights -= np.linalg.solve(
                hessian, features.T @ (counts * (probabilities - targets))
            )
    return float(weights[0]), float(weights[1])


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    block_above: float = 0.5,
    order: int = MAX_ORDER,
) -> DataFrame:
    """Allow or block each ``url`` by its longest matching rule, falling back to models trained on the matched URLs.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none matches), ``verdict``, ``score`` and
    ``block_probability``. A null URL, or one without ``://``, has an empty host and path and is classified by the
    models, which accept URLs of any length. Each input row yields one output row, including duplicates and null ids.
    If the rules do not yield examples of both verdicts, every probability is 0.5. A probability equal to
    ``block_above`` is allowed.
    """
    urls = pages.select("page_id", F.col("url").cast("string"))
    parsed = urls.withColumns({"host": url_host("url"), "path": url_path("url")})
    with_rule = parsed.withColumn(
        "rule", match_longest_rule(F.col("host"), F.col("path"), rules)
    )
    labelled = with_rule.select("page_id", "url", "rule.verdict").dropna(
        subset="verdict"
    )
    classifier = UrlClassifier.fit(labelled, order)
    predicted_verdict = F.when(
        F.col("block_probability") > block_above, BLOCK
    ).otherwise(ALLOW)
    return classifier.classify(with_rule).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", predicted_verdict).alias("verdict"),
        "score",
        "block_probability",
    )
