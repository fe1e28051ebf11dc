"""Test main-text extraction on synthetic pages, and message passing against brute-force enumeration of all states."""

import html
import re
from itertools import product

import numpy as np
import pytest

from learntrail.llm import jobs
from learntrail.llm.html_extraction import (
    ContentModel,
    extract_main_text,
    fit_content_model,
    fit_from_landmarks,
)
from learntrail.llm.page_tree import PageForest
from learntrail.llm.tables import read_corpus_table
from tests.llm.support import random_text, with_colliding_columns

FIRST = random_text(40, 1)
SECOND = random_text(30, 2)
OTHER = random_text(60, 3)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.<p>{SECOND}"
TEXT = f"Title {FIRST} Yes. {SECOND}"
LINKS = "<ul>" + "<li><a href='/x'>Some link</a>" * 6 + "</ul>"
LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
    f"<aside><p>{OTHER}</aside></main><footer>{OTHER}</footer>",
    "clutter inside": f"<article><header><h1>Title</h1></header><div class='ad'>{OTHER}</div><p>{FIRST}<p>Yes."
    f"<form><label>Mail</label><button>Go</button></form><p>{SECOND}<p hidden>{OTHER}<footer>Tags</footer>"
    f"<section id='comments'><h2>Comments</h2><article><p>{OTHER}<p>{OTHER}</article></section></article>",
    "many adverts": f"<article>{BODY}{'<div class=ad>Buy</div>' * 50}</article>",
    "long comments": f"<article>{BODY}</article><div class='commentList'>{f'<div><p>{OTHER}</p></div>' * 99}</div>",
    "unnamed notice": f"<div><p>{OTHER}</p></div><article>{BODY}</article><section><p>{OTHER}<p>{OTHER}</section>",
    "main only": f"<div>Hi</div><div role='main'>{BODY}<div class='share'>Share this</div></div><div>{OTHER}</div>",
    "named divs": f"<div id='top'>{LINKS}</div><div class='page with-sidebar'><div class='post'>{BODY}</div>"
    f"<div class='sidebar'><p>{OTHER}</div></div><div class='cookie-notice'>{OTHER}</div>",
    "plain divs": f"<div>{LINKS}</div><div><div>{BODY}</div><div>{LINKS}</div></div><div>&copy; Site</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td><a href=/a>Terms</a> | <a href=/b>Help</a></table>",
    "all in a form": f"<form><nav>{LINKS}</nav><article>{BODY}</article></form>",
}
MARKUP_CASES = {
    None: "",
    "": "",
    "<nav>Only a menu</nav>": "",
    "just  text": "just text",
    "<article>a<b>b</b>c<br>d &amp;lt; &#233;&#x41; 1 < 2\n\t&bogus;</article>": "abc d &lt; éA 1 < 2 &bogus;",
    "<title>t</title><script>x = '</p><p>'</script><STYLE>p{}</STYLE><ARTICLE a='>'><!-- <p>no -->yes": "yes",
    "<article><p>see <a href=x>this</a></div></span><p><a href=y>Source</a><p>end<!-- open": "see this Source end",
    f"<article>a &#{'9' * 5000}; b<a href='unclosed": "a \ufffd b",
    "<article>" + "<div>" * 50_000 + f"{FIRST}<nav><div>{OTHER}": FIRST,
    "<article>" + f"<p>{FIRST}" * 5000: " ".join([FIRST] * 5000),
}


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_from_landmarks(read_corpus_table(spark, small_dir, "pages"))


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page in read_corpus_table(spark, medium_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(jobs.html_extraction(spark, medium_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(model, layout):
    assert (
        model.main_texts([LAYOUTS[layout]])
        == ContentModel.prior().main_texts([LAYOUTS[layout]])
        == [TEXT]
    )


def test_edge_case_rows(spark, model):
    rows = [(page_id, "u", page) for page_id, page in enumerate(MARKUP_CASES)] + [
        (None, None, "just  text")
    ] * 2
    pages = with_colliding_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )
    result = extract_main_text(pages.withColumn("text", pages.url), model)
    assert result.collect() == [
        (page_id, url, MARKUP_CASES[page]) for page_id, url, page in rows
    ]
    assert extract_main_text(
        pages.limit(0), fit_from_landmarks(pages.limit(0))
    ).isEmpty()


def test_marginals_match_brute_force_enumeration():
    forest = PageForest(["<div>a<nav>b</nav></div>c", "d"])
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(len(forest.parent), 3))
    potentials = rng.normal(size=(2, 3, 3))
    assignments = np.array(list(product(range(3), repeat=len(scores))))
    children = np.flatnonzero(forest.parent >= 0)
    edge_types = np.broadcast_to(
        forest.has("chrome")[children] * 1, assignments[:, children].shape
    )
    edge_indices = (
        edge_types,
        assignments[:, forest.parent[children]],
        assignments[:, children],
    )
    probs = np.exp(
        scores[np.arange(len(scores)), assignments].sum(1)
        + potentials[edge_indices].sum(1)
    )
    probs /= probs.sum()

    node_marginals, edge_marginals = ContentModel(np.zeros(0), potentials).marginals(
        forest, scores
    )
    np.testing.assert_allclose(
        node_marginals, np.einsum("a,ans->ns", probs, np.eye(3)[assignments])
    )
    np.testing.assert_allclose(
        edge_marginals,
        np.einsum(
            "a,aek,aep,aec->kpc", probs, *(np.eye(3)[index] for index in edge_indices)
        )[:2],
    )


def test_training_on_labelled_pages_corrects_prior_errors(spark):
    def make_labelled_page(seed):
        text = random_text(30 + seed, seed)
        return (
            f"<article><p>{text}<ul><li>{random_text(3, seed)}<li>{random_text(2, -seed)}</ul></article>",
            text,
        )

    train_df = spark.createDataFrame(
        [*map(make_labelled_page, range(20)), (None, "x")],
        "html string, main_text string",
    ).coalesce(1)
    held_out_pages, expected = zip(*map(make_labelled_page, range(20, 30)))
    assert ContentModel.prior().main_texts(held_out_pages) != list(expected)
    assert fit_content_model(train_df).main_texts(held_out_pages) == list(expected)
