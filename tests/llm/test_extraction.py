"""Test content model inference and article extraction across layouts, using synthetic pages."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import sorted_rows, make_pages, random_text, stated
from tests.support import data_folder
from touchline.llm import dom, extraction, jobs
from touchline.llm.content_model import ContentModel, Forest, sum_product
from touchline.llm.dom import parse
from touchline.llm.layouts import PageGenerator

LONG = random_text("article", 40)
OTHER = random_text("other", 60)
BODY = f"""<h1>Fish &amp; chips</h1><p>{LONG}<p>Yes,\n  <b>real</b>ly<br>so.</p>
    <div class="ad-slot">{OTHER}</div><script>document.write("</p>no")</script><!-- no -->
    <ul><li>One<li><a href="/">Two</a></ul><p hidden>no</p><form><p>{OTHER}</p></form>
    <table><tr><td>3&nbsp;&lt; 4<td>&#233;</table><blockquote><p>{LONG}.</p></blockquote>"""
BLOCKS = [
    "Fish & chips",
    LONG,
    "Yes, really so.",
    "One",
    "Two",
    "3 < 4",
    "é",
    f"{LONG}.",
]
LINKS = "<ul>" + "<li><a href='/'>Elsewhere</a>" * 5 + "</ul>"
COMMENTS = f"<h2>Replies</h2>{f'<article><p>{OTHER}</p></article>' * 40}"
LAYOUTS = [
    f"<title>no</title><header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article>"
    f"<aside><article><p>{OTHER}</article></aside><footer>{OTHER}",
    f"<main><article>{BODY}<section id=comments>{COMMENTS}</section></article></main><p>{OTHER}",
    f"<body class='has-sidebar'><div>{LINKS}</div><div id=cookieBanner><p>{OTHER}</div>"
    f"<div class=x1>{BODY}</div><div class=sidebar><p>{OTHER}</div><div>© Site</div>",
    f"<form id=page><div class=menu>{LINKS}</div><div role=main>{BODY}</div></form>",
    f"<div class=post>{BODY}</div><div class=comment-list>{COMMENTS}</div>",
    BODY,
]


@pytest.fixture(scope="module")
def model(spark):
    pages = jobs.read_table(spark, data_folder("sf0.01"), "pages")
    return extraction.fit_content_model(extraction.synthesize_labelled_pages(pages))


def test_sum_product_matches_brute_force():
    rng = np.random.default_rng(0)
    parent = np.array([-1, 0, 0, 1, 1, 3])
    evidence = rng.normal(0, 2, (6, 3))
    transitions = rng.uniform(0.05, 1, (3, 3))
    marginals = np.zeros((6, 3))
    pair_marginals = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=6)):
        edges = np.r_[states, 0][parent], states
        weight = np.exp(evidence[range(6), states].sum()) * transitions[edges].prod()
        marginals[range(6), states] += weight
        np.add.at(pair_marginals, edges, weight)
    levels = [*map(np.array, ([0], [1, 2], [3, 4], [5]))]
    actual = sum_product(parent, levels, evidence, transitions)
    total = marginals[0].sum()
    assert np.allclose(actual[0], marginals / total) and np.allclose(
        actual[1], pair_marginals / total
    )


@pytest.mark.parametrize("number", range(len(LAYOUTS)))
def test_extracts_article_from_unseen_layouts(model, number):
    for content_model in (model, ContentModel.prior()):
        assert (
            extraction.main_texts([LAYOUTS[number]], content_model)[0].split("\n\n")
            == BLOCKS
        )


@pytest.mark.parametrize(
    ("part", "blocks"),
    [
        (
            f"<section id=side-effects><h2>Risks</h2><p>{OTHER}</section>",
            ["Risks", OTHER],
        ),
        (
            "<section id=side-effects><h2>Risks</h2><p>None.</section>",
            ["Risks", "None."],
        ),
        (f"<section id=related-work><p>{OTHER}</section>", [OTHER]),
        (f"<div class=elementor-widget><p>{OTHER}</div>", [OTHER]),
        (f"<section>{COMMENTS}</section>", []),
        (f"<article><p>{OTHER} {OTHER}</article>", []),
        (f"<div class=related-work><h3>More</h3>{LINKS}</div>", []),
        ("<div class=social-links>Follow us</div>", []),
    ],
    ids=range(8),
)
def test_text_and_links_outweigh_class_and_id_inside_article(model, part, blocks):
    page = f"<nav>{LINKS}</nav><article><h1>Title</h1><p>{LONG}</p>{part}</article>"
    assert extraction.main_texts([page], model)[0].split("\n\n") == [
        "Title",
        LONG,
        *blocks,
    ]


@pytest.mark.parametrize("headline", ["", "<h1>Title</h1>"])
def test_keeps_article_with_boilerplate_like_tag_class(model, headline):
    page = (
        f"<article class='post tag-social'>{headline}<p>{LONG}</article><p>Powered by X"
    )
    expected = ["Title"] * bool(headline) + [LONG]
    assert extraction.main_texts([page], model)[0].split("\n\n") == expected


def test_drops_sibling_comments_without_class_or_id(model):
    page = f"<main><article>{BODY}</article><section>{COMMENTS}</section></main>"
    assert extraction.main_texts([page], model)[0].split("\n\n") == BLOCKS


@pytest.mark.parametrize("depth", [10, 70, 5000])
def test_nesting_depth_does_not_affect_extraction(model, depth):
    page = f"{'<div>' * depth}<div>{LINKS}</div><div>{BODY}</div>{'</div>' * depth}"
    assert extraction.main_texts([page], model)[0].split("\n\n") == BLOCKS
    unclosed_text = extraction.main_texts([f"<article>{'<div>a line' * depth}"], model)[
        0
    ]
    assert unclosed_text.split("\n\n") == ["a line"] * depth


def by_rule(page):
    """Extract text inside article markup, skipping elements marked or named as boilerplate."""
    nodes, states = parse(page), [None]
    for node in nodes[1:]:
        is_boilerplate = (
            node.clutter_markup
            or node.insert_name
            or node.names & dom.PAGE_CHROME_NAMES
        )
        in_article = states[node.parent] or node.article_markup or None
        states.append(
            False if is_boilerplate or states[node.parent] is False else in_article
        )
    return "\n\n".join(
        node.text for node, state in zip(nodes, states) if state and node.text
    )


def test_trained_model_beats_prior_and_rule_baseline_on_held_out_pages(model):
    sample_texts = [random_text(seed, 30) for seed in range(50)]
    held_out, expected_blocks = zip(
        *(PageGenerator(sample_texts, 10**9 + seed).page() for seed in range(300))
    )

    def accuracy(texts):
        return np.mean(
            [
                text.split("\n\n") == blocks
                for text, blocks in zip(texts, expected_blocks)
            ]
        )

    trained_accuracy = accuracy(extraction.main_texts(held_out, model))
    assert trained_accuracy >= 0.9
    assert (
        trained_accuracy
        > accuracy(extraction.main_texts(held_out, ContentModel.prior())) + 0.1
    )
    assert trained_accuracy > accuracy(map(by_rule, held_out)) + 0.1


def test_training_learns_site_specific_class_names(spark):
    def make_labelled_page(page_id):
        blocks = [random_text((page_id, index), 20) for index in range(4)]
        parts = [f"<div class=absatz><p>{block}</div>" for block in blocks]
        advert = f"<div class=werbung><p>{random_text(page_id, 20)}</div>"
        parts.insert(random.Random(page_id).randrange(5), advert)
        return page_id, f"<article>{''.join(parts)}</article>", "\n\n".join(blocks)

    rows = [*map(make_labelled_page, range(60)), (None, None, None), (99, "<p>x", None)]
    labelled = spark.createDataFrame(
        rows, "page_id long, html string, main_text string"
    )
    _, held_out, expected = map(list, zip(*map(make_labelled_page, range(100, 130))))
    assert (
        extraction.main_texts(held_out, extraction.fit_content_model(labelled))
        == expected
    )
    assert extraction.main_texts(held_out, ContentModel.prior()) != expected


def test_gradient_matches_finite_differences():
    forest = Forest([parse(f"<article><div class=ad><p>{LONG}</div></article>")])
    weights = np.random.default_rng(0).normal(size=ContentModel.prior().weights.shape)
    delta = np.random.default_rng(1).normal(size=weights.shape) * 1e-6
    low, high = (
        np.log(ContentModel(weights + sign * delta).content(forest)[-1])
        for sign in (-1, 1)
    )
    gradient = ContentModel(weights).gradient(forest, np.array([True]))
    assert (gradient * delta).sum() == pytest.approx((high - low) / 2, rel=1e-4)


def test_handles_edge_case_pages(spark, model):
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (None, "u", "just text", "just text"),
        (
            3,
            "u",
            f"<nav>{LINKS}</nav><div class=ad>{OTHER}</div><footer>{OTHER}</footer>",
            "",
        ),
        (4, "u", "<article>" + "<div>" * 5000 + "deep", "deep"),
        (5, "u", "<article>" + f"<p>{LONG}" * 5000, "\n\n".join([LONG] * 5000)),
        (
            6,
            "u",
            f"</div><![odd]><p>a < b &#{'9' * 5000};</span></p></p>",
            "a < b \ufffd",
        ),
        *[(7, "u", "<p>twice", "twice")] * 2,
    ]
    actual = extraction.extract_main_text(
        make_pages(spark, [case[:3] for case in cases]), model
    )
    assert sorted_rows(actual.collect()) == sorted_rows(
        (*case[:2], case[3]) for case in cases
    )


def test_handles_empty_input(spark, tmp_path):
    make_pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert jobs.page_texts(spark, str(tmp_path)).isEmpty()


def test_job_extracts_every_article_element(spark):
    data_dir, expected = data_folder("sf0.1"), []
    for row in stated(data_dir, "FROM pages").to_pylist():
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", " ", block) for block in re.split("<p>|<h1>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert sorted_rows(jobs.page_texts(spark, data_dir).collect()) == sorted_rows(
        expected
    )
