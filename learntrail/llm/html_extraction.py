"""Main text extraction from web pages, using a conditional random field (CRF) over each page's DOM tree.

Each node has one of three states: content, boilerplate, or frame (a container of both). Unary potentials score a
node's state from its features, and pairwise potentials score each parent-child pair, so evidence propagates through
the tree: a long paragraph in a comment section is dropped, while a one-word paragraph in the article is kept. On a
tree, one upward and one downward pass of sum-product belief propagation give the exact marginals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learntrail.llm.page_tree import BOILERPLATE_CUES, FEATURES, PageForest
from learntrail.llm.tasks import (
    log_sum_exp,
    map_large_rows,
    to_python_list,
    softmax,
    slice_text_batches,
)
from learntrail.operators.batches import runs

FRAME, CONTENT, BOILERPLATE = STATES = range(3)
MAX_TRAINING_PAGES = 300
MAX_TRAINING_PAGE_BYTES = 1 << 18
TRAINING_STEPS = 60

_IMPOSSIBLE_LOG_POTENTIAL = -50.0
_LEARNING_RATE = 0.3
# Initial weights and regularization target, as (frame, content, boilerplate) scores. Features that never occur in the
# labelled pages keep these values.
_PRIOR_WEIGHTS = {
    "text": (_IMPOSSIBLE_LOG_POTENTIAL, 0, 0),
    "root": (1, 0, -6),
    "headline": (-2, 3, 0),
    "heading": (-2, 1, 0),
    "paragraph": (-2, 0.5, 0),
    "article": (-10, 15, 0),
    "main": (1, 5, -5),
    "article_name": (1, 1.5, 0),
    "chrome": (-20, -20, 0),
    "chrome_name": (-8, -8, 0),
    "form": (-8, -8, 0),
    "hidden": (_IMPOSSIBLE_LOG_POTENTIAL, _IMPOSSIBLE_LOG_POTENTIAL, 0),
    "link_share": (-1, -2.5, 0),
    "short_text": (0, -0.3, 0),
    "long_text": (0, 1.5, 0),
    "core": (0, 6, -3),
    "around_core": (3, 0, -3),
    "beside_article": (-4, -4, 0),
    "in_aside": (-0.5, -0.5, 0),
}
# Indexed by edge type (regular child, or child with a boilerplate cue), parent state and child state. A child with a
# cue may be boilerplate under any parent, so that ads inside an article do not lower the article's score.
_PRIOR_POTENTIALS = (
    (
        (-1, -1.5, -0.5),
        (-8, 0, -4),
        (_IMPOSSIBLE_LOG_POTENTIAL, _IMPOSSIBLE_LOG_POTENTIAL, 0),
    ),
    (
        (-1, -1.5, 0),
        (-8, 0, 0),
        (_IMPOSSIBLE_LOG_POTENTIAL, _IMPOSSIBLE_LOG_POTENTIAL, 0),
    ),
)


@dataclass(frozen=True)
class ContentModel:
    """CRF log potentials: ``weights`` by feature and state, ``potentials`` by edge type, parent and child state."""

    weights: np.ndarray
    potentials: np.ndarray

    @classmethod
    def prior(cls) -> ContentModel:
        weights = [_PRIOR_WEIGHTS.get(name, (0, 0, 0)) for name in FEATURES]
        return cls(np.array(weights, float), np.array(_PRIOR_POTENTIALS, float))

    def marginals(
        self, forest: PageForest, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute node marginals and expected edge counts from the unary ``scores``."""
        edge_type = forest.has(*BOILERPLATE_CUES).astype(np.intp)
        inside = scores.copy()
        messages = np.zeros_like(scores)
        for level in reversed(forest.levels):
            messages[level] = log_sum_exp(
                self.potentials[edge_type[level]] + inside[level, None, :], 2
            )
            np.add.at(inside, forest.parent[level], messages[level])

        state_probs = np.zeros_like(scores)
        edge_counts = np.zeros_like(self.potentials)
        state_probs[forest.roots] = softmax(inside[forest.roots])
        for level in forest.levels:
            conditional = np.exp(
                self.potentials[edge_type[level]]
                + inside[level, None, :]
                - messages[level, :, None]
            )
            joint = state_probs[forest.parent[level], :, None] * conditional
            state_probs[level] = joint.sum(1)
            np.add.at(edge_counts, edge_type[level], joint)
        return state_probs, edge_counts

    def trained(
        self, forest: PageForest, is_content: np.ndarray, penalty: float
    ) -> ContentModel:
        """Fit a copy to the text labels by AdaGrad, with latent element states and L2 ``penalty`` toward this model."""
        features = forest.features()
        is_text = forest.has("text")
        observed = np.where(is_content, CONTENT, BOILERPLATE)[:, None]
        label_mask = np.where(
            is_text[:, None] & (observed != STATES), 10 * _IMPOSSIBLE_LOG_POTENTIAL, 0
        )
        model = ContentModel(self.weights.copy(), self.potentials.copy())
        params = (model.weights, model.potentials)
        initial_params = (self.weights, self.potentials)
        squared_grad_sums = [np.full_like(initial, 0.01) for initial in initial_params]
        for _ in range(TRAINING_STEPS):
            scores = np.einsum("nf,fs->ns", features, model.weights)
            (clamped, clamped_edges), (free, free_edges) = (
                model.marginals(forest, s) for s in (scores + label_mask, scores)
            )
            gradients = (
                np.einsum("nf,ns->fs", features, clamped - free),
                clamped_edges - free_edges,
            )
            for param, initial, squared_sum, gradient in zip(
                params, initial_params, squared_grad_sums, gradients
            ):
                regularized_grad = gradient / max(len(forest.roots), 1) - penalty * (
                    param - initial
                )
                squared_sum += regularized_grad**2
                param += _LEARNING_RATE * regularized_grad / np.sqrt(squared_sum)
        return model

    def main_texts(self, pages: list[str]) -> list[str]:
        """Return each page's text blocks with a content probability above 0.5, joined by spaces."""
        forest = PageForest(pages)
        state_probs, _ = self.marginals(forest, forest.features() @ self.weights)
        content_nodes = np.flatnonzero(
            forest.has("text") & (state_probs[:, CONTENT] > 0.5)
        )
        texts = [""] * len(pages)
        for page_slice in runs(forest.page[content_nodes]):
            texts[forest.page[content_nodes[page_slice.start]]] = " ".join(
                forest.texts[node] for node in content_nodes[page_slice]
            )
        return texts


def _html_column() -> Column:
    return F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")


def _sample_pages(pages: DataFrame, max_pages: int) -> pa.Table:
    """Sample up to ``max_pages`` distinct pages within the size limit, deterministically by a hash of their HTML."""
    eligible = pages.filter(F.octet_length("html") <= MAX_TRAINING_PAGE_BYTES)
    hash_fraction = F.pmod(F.xxhash64("html"), 1 << 40) / (1 << 40)
    sampled = eligible.filter(
        hash_fraction * eligible.count() < 2 * max_pages
    ).distinct()
    return sampled.orderBy(hash_fraction, *pages.columns).limit(max_pages).toArrow()


def fit_content_model(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ContentModel:
    """Train on up to ``max_pages`` rows of ``html`` and ``main_text``, skipping rows with a null in either column.

    A block is labelled as content if it matches the next unmatched part of the main text. Empty input gives the prior.
    """
    sample = _sample_pages(
        labelled_pages.select("html", "main_text").dropna(), max_pages
    )
    forest = PageForest(to_python_list(sample["html"]))
    target_texts = [
        " ".join(text.split()) + " " for text in to_python_list(sample["main_text"])
    ]
    is_content = np.zeros(len(forest.texts), bool)
    offsets = [0] * len(target_texts)
    for node in np.flatnonzero(
        forest.has("text") & ~forest.below(forest.has("chrome", "hidden"))
    ):
        page = forest.page[node]
        is_content[node] = target_texts[page].startswith(
            forest.texts[node] + " ", offsets[page]
        )
        offsets[page] += is_content[node] * (len(forest.texts[node]) + 1)
    return ContentModel.prior().trained(forest, is_content, penalty=0.05)


def fit_from_landmarks(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ContentModel:
    """Train on up to ``max_pages`` pages, using their ``<article>`` tags as weak labels instead of manual annotation.

    These pages are not representative of pages without landmarks, so regularization toward the prior is stronger.
    """
    sample = _sample_pages(
        pages.select(_html_column()).filter(F.col("html").rlike(r"(?i)<article[\s>]")),
        max_pages,
    )
    forest = PageForest(to_python_list(sample["html"]))
    in_article = forest.below(forest.has("article"))
    is_excluded = (
        forest.has("chrome", "hidden") | forest.has("chrome_name", "form") & in_article
    )
    return ContentModel.prior().trained(
        forest, in_article & ~forest.below(is_excluded), penalty=1.0
    )


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Extract the main text from the full ``html``, removing boilerplate such as menus, ads, forms and comments.

    Returns ``page_id``, ``url`` and ``text`` for every input row, including duplicates and rows with a null ``page_id``
    or ``url``. Character references are decoded, whitespace is collapsed, and blocks are joined in document order.
    A null or empty page, or one without content, produces empty text. Unclosed and misnested tags are tolerated at
    any length and depth. A block with a content probability of exactly 0.5 is dropped. No shuffle is required.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "html"):
            texts = pa.array(
                model.main_texts(to_python_list(batch.column("html"))), pa.string()
            )
            yield batch.drop_columns("html").append_column("text", texts)

    input_df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), _html_column()
    )
    return map_large_rows(
        input_df, extract_partition, "page_id long, url string, text string"
    )
