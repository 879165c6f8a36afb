"""Tests for main text extraction. All pages, notices and reader comments are synthetic."""

import html
import re

import numpy as np
import pytest

from stockmart.llm import queries
from stockmart.llm.bilstm import BiLSTM, train
from stockmart.llm.html_blocks import extract_text_blocks
from stockmart.llm.main_text import (
    SAMPLE_PAGE_BYTES,
    extract_main_text,
    fit_labeller,
    sample_html,
)
from tests.llm.samples import to_multiset, generate_text, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIRST, SECOND, OTHER = (generate_text(seed, 40) for seed in range(3))
LINKS = "<ul><li><a href='/'>Home</a><li><a href=/a>About us</a><li><a href=/b>Shop</a></ul>"
LAYOUTS = [
    f"""<header><h1>Site</h1>{LINKS}</header><div id=cookieBanner>{OTHER}</div><main><article>
    <h1>Title</h1><p>{FIRST}<div class="ad-slot">{OTHER}</div><p>{SECOND}
    <section id=comments><h2>Replies</h2><p>{OTHER}</section></article><aside><p>{OTHER}</aside>
    <form><label>Mail</label><button>Send</button></form></main><footer>{OTHER}</footer>""",
    f"""<body class="has-sidebar"><div class=menu>{LINKS}</div><div class="post-content">
    <h2>Title</h2><div>{FIRST}</div><blockquote>{SECOND}</blockquote></div>
    <div class=sidebar>{OTHER}</div><div>All rights reserved</div></body>""",
    f"""<html><body><div>{LINKS}</div><div><h1>Title</h1><p>{FIRST}<p>{SECOND}</div>
    <div>{LINKS}</div>""",
]


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a<b>b</b>\n c<br>d<P>&lt;p&gt; &amp;amp; &#x1F642;",
            ["ab c d", "<p> &amp; 🙂"],
        ),
        (
            "<title>t</title><script>x='</p>'</SCRIPT ><style>p{}</style>a<!-- <p> -->b",
            ["ab"],
        ),
        ("<!DOCTYPE html><p title='>'>1 < 2</div>3<p>4<a href='", ["1 < 2", "3", "4"]),
        ("a<svg/>b<script>never closed", ["ab"]),
        ("<div>" * 20_000 + "deep" + "<!--" * 20_000, ["deep"]),
    ],
    ids=["inline", "unshown", "broken", "unclosed", "deep"],
)
def test_extracts_text_blocks(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model, lengths = BiLSTM.initial(3, rng), [2, 4, 1]
    features = rng.normal(size=(7, 3))
    labels = rng.integers(2, size=7)

    def loss(weights):
        logits = BiLSTM(weights).logits(features, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in model.gradients(features, lengths, labels).items():
        perturbation = rng.normal(size=gradient.shape) * 1e-6
        weights_plus, weights_minus = (
            {**model.weights, name: model.weights[name] + sign * perturbation}
            for sign in (1, -1)
        )
        predicted_delta = (gradient * perturbation).sum()
        assert (loss(weights_plus) - loss(weights_minus)) / 2 == pytest.approx(
            predicted_delta, rel=1e-4, abs=0
        )


def test_bilstm_uses_context_from_both_directions():
    rng = np.random.default_rng(1)
    sequences = []
    for start, end in np.sort(rng.integers(12, size=(300, 2))):
        timesteps = np.arange(12)
        features = np.column_stack([timesteps == start, timesteps == end, np.ones(12)])
        sequences.append(
            (features, ((start <= timesteps) & (timesteps <= end)).astype(float))
        )
    model = train(sequences[:250], steps=200)
    for features, labels in sequences[250:]:
        assert ((model.logits(features, [12]) > 0) == labels).all()


def test_sampling_deduplicates_pages(spark):
    distinct_pages = [f"<p>page {number}" for number in range(8)]
    all_pages = [*distinct_pages * 50, None, "", "x" * (SAMPLE_PAGE_BYTES + 1)]
    pages = table(spark, [(1, "u", page) for page in all_pages], PAGES_SCHEMA)
    full_sample = sample_html(pages, 20)
    assert sorted(full_sample) == distinct_pages
    assert sample_html(pages.repartition(3), 5) == full_sample[:5]


@pytest.mark.parametrize("with_sample", [True, False])
def test_handles_unseen_layouts_and_edge_cases(spark, corpus_dir, with_sample):
    sample = queries.read_table(spark, corpus_dir, "pages")
    labeller = fit_labeller(sample if with_sample else sample.limit(0))
    cases = [
        (n, "u", page, f"Title\n{FIRST}\n{SECOND}") for n, page in enumerate(LAYOUTS)
    ]
    cases += [cases[0], (None, None, None, ""), (5, "", "", "")]
    cases += [(6, "u", f"<nav>{LINKS}</nav>", "")]
    cases += [(7, "u", "<article>" + f"<p>{FIRST}" * 9000, "\n".join([FIRST] * 9000))]

    texts = extract_main_text(
        table(spark, [case[:3] for case in cases], PAGES_SCHEMA), labeller
    )
    assert to_multiset(texts) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(table(spark, [], PAGES_SCHEMA), labeller).collect() == []


def test_extracts_articles_from_out_of_sample_pages(spark, data_root):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    input_dir = str(data_root / "sf0.1")
    pages = queries.read_table(spark, input_dir, "pages").collect()
    expected = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    ]
    assert to_multiset(queries.page_texts(spark, input_dir)) == to_multiset(expected)
