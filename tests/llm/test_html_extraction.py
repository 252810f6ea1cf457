"""Test HTML block parsing, the decision tree and text extraction on hand-written pages."""

import html
import re
from html.parser import HTMLParser
from itertools import product

import numpy as np
import pytest

from formlearn.llm import jobs
from formlearn.llm.block_features import FEATURES, NEIGHBOUR_FEATURES, block_features
from formlearn.llm.decision_tree import predict_row, fit_tree
from formlearn.llm.html_blocks import parse_page
from formlearn.llm.html_examples import labelled_pages
from formlearn.llm.html_extraction import TextExtractor
from tests.helpers import collect_rows
from tests.llm.corpora import collect_by_id, make_df, random_text

TITLE = "A day at sea"
FIRST = random_text(1, 60)
LAST = random_text(2, 45)
NOISE = random_text(3, 25)
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}<h2>Later</h2><p>Yes.</p><p>{LAST}</p>"
LINKS = "<ul>" + "<li><a href='/x'>some page</a>" * 5 + "</ul>"
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Site</a></h1><p>{NOISE}</header><nav>{LINKS}</nav><main>
        <article>{ARTICLE}<footer>{NOISE}</footer></article>
        <section id=comments><article><p>{random_text(4, 300)}</article></section></main>
        <aside><p>{NOISE}</aside><form><label>{NOISE}</label></form><footer>{NOISE}</footer>""",
    "classes": f"""<body class=has-sidebar><form><div class=cookieBanner>{NOISE}</div>
        <div class="page with-sidebar"><div class=entry-content>{ARTICLE}
        <div class=ad-slot>{NOISE}</div></div><div id=sidebar>{NOISE}</div></div></form>""",
    "bare boxes": f"""<div class=c1>{LINKS}</div><div class=c2><div class=c3>{ARTICLE}</div>
        <div class=c4><div><b>Ann</b><p>{NOISE}</div><div><b>Bo</b><p>{NOISE}</div></div></div>
        <div class=c5>&copy; Site</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{NOISE}<tr><td>&copy; Site</table>",
}

# Layouts absent from the training data. Each `{}` is a placeholder for an article paragraph.
REPLY = f"<b>Ann</b> wrote:<p>{random_text(6, 70)}</p>"
UNSEEN_LAYOUTS = {
    "text around a figure": """<main><div class=text>{}{}{}</div><figure><img src=a.png></figure>
        <div class=text>{}{}</div></main>""",
    "sections named like furniture": """<article>{}<section id=side-effects>{}{}</section>
        <section id=social-impact>{}</section></article>""",
    "a category named like furniture": '<article class="post category-legal">{}{}</article>',
    "a list of comments": f"<article>{{}}{{}}<ol class=commentlist><li>{REPLY}<li>{REPLY}</ol>",
    "German comments": f"<article>{{}}{{}}<div class=kommentare><p>{NOISE}<p>{NOISE}</div>",
    "a paragraph in each box": "<article>"
    + "<div><div>{}</div></div>" * 4
    + "</article>",
    "a teaser in the sidebar": f"<main>{{}}{{}}</main><aside><article>{REPLY}</article></aside>",
    "unnamed columns": f"<div><div>{{}}{{}}{{}}</div><div><p>Also read</p>{LINKS}</div></div>",
    "unnamed comments": "<div>{}{}{}</div>"
    + f"<div>{REPLY}<a href=/r>Reply</a></div>" * 3,
}


@pytest.fixture(scope="module")
def extractor(spark):
    return TextExtractor.fit(labelled_pages(spark))


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<P>a\n <b>b</B>c&nbsp;&lt;i&gt; &#x1F600;<p>d", ["a bc <i> 😀", "d"]),
        (
            "<script>x='</p>'</SCRIPT><style>p{}</style><!-- <p>no --><title>no</title>a",
            ["a"],
        ),
        ("<p title='a > b'>1 < 2<br>3<br> <br>4</i>", ["1 < 2 3", "4"]),
        (
            "<div hidden>no</div><svg/>a<select><option>no</select><p style=display:none>no",
            ["a"],
        ),
        ("a<!-- never closed", ["a"]),
        ("&#" + "9" * 5000, ["�"]),
        ("<div>" * 50_000 + "a" + "</b>" * 50_000 + "<a " * 50_000, ["a"]),
    ],
    ids=range(7),
)
def test_parses_text_blocks(page, blocks):
    assert [block.text for block in parse_page(page).blocks] == blocks


class ReferenceBlockParser(HTMLParser):
    """Split text into blocks at every tag except `<a>`, using the standard library parser."""

    def __init__(self, page):
        super().__init__()
        self.pieces, self.in_link = [["", ""]], False
        self.feed(page)

    def handle_starttag(self, tag, attributes):
        self.in_link = tag == "a" and bool(attributes)
        self.pieces += [["", ""]] * (tag != "a")

    def handle_endtag(self, tag):
        self.handle_starttag(tag, [])

    def handle_data(self, data):
        self.pieces[-1][0] += data
        self.pieces[-1][1] += data * self.in_link


def test_blocks_match_stdlib_parser(spark):
    for row in collect_rows(labelled_pages(spark, 90)):
        assert [
            (block.text, block.link_density) for block in parse_page(row["html"]).blocks
        ] == [
            (text, len(link_text.replace(" ", "")) / len(text.replace(" ", "")))
            for text, link_text in ReferenceBlockParser(row["html"]).pieces
            if text
        ]


def test_link_density_counts_linked_characters():
    [block] = parse_page("<p><a href=x>ab</a> <a name=y>cd</a> efgh").blocks
    assert block.link_density == 0.25


def test_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).integers(10, size=(600, 3)).astype(float)
    labels = (features[:, 0] > 3) & (features[:, 2] < 6)
    tree = fit_tree(features[:400], labels[:400], depth=3, min_leaf=1)
    assert [predict_row(tree, row) for row in features[400:]] == labels[400:].tolist()


def test_extracts_main_text_across_layouts(spark, extractor):
    long_text = random_text(5, 200_000)
    pages = LAYOUTS | {
        "null": None,
        "empty": "",
        "menu": LINKS,
        "long": f"{LINKS}<p>{long_text}",
    }
    rows = collect_by_id(
        extractor.extract(make_df(spark, pages.items(), "name string, html string")),
        "name",
    )
    expected = dict.fromkeys(LAYOUTS, "\n".join([TITLE, FIRST, "Later", "Yes.", LAST]))
    expected |= {"null": "", "empty": "", "menu": "", "long": long_text}
    assert {name: row["text"] for name, row in rows.items()} == expected


def test_handles_unseen_layouts_with_varying_paragraph_lengths(spark, extractor):
    pages = []
    for (name, layout), n_words in product(UNSEEN_LAYOUTS.items(), (30, 60, 150)):
        paragraphs = [
            random_text(10 + n, n_words + 3 * n) for n in range(layout.count("{}"))
        ]
        body = layout.format(*(f"<p>{paragraph}</p>" for paragraph in paragraphs))
        page = f"<div>{LINKS}</div>{body}</article><div>&copy; Site</div>"
        pages.append((f"{name}, {n_words}", page, "\n".join(paragraphs)))
    rows = collect_rows(
        extractor.extract(
            make_df(spark, pages, "name string, html string, main string")
        )
    )
    assert [row["name"] for row in rows if row["text"] != row["main"]] == []


def test_tree_depends_on_neighbour_features(spark, extractor):
    features, labels = [], []
    for row in collect_rows(labelled_pages(spark, 200, seed=2)):
        page = parse_page(row["html"])
        features += block_features(page, extractor.suspicion)
        labels += [block.text in row["main_text"].split("\n") for block in page.blocks]
    ablated_features = np.where(np.isin(FEATURES, NEIGHBOUR_FEATURES), 0, features)
    n_errors, n_errors_ablated = (
        sum(
            predict_row(extractor.tree, block) != label
            for block, label in zip(matrix, labels)
        )
        for matrix in (features, ablated_features)
    )
    assert n_errors < 0.02 * len(labels) and n_errors_ablated > 5 * n_errors


def test_precision_and_recall_on_held_out_pages(spark, extractor):
    rows = collect_rows(extractor.extract(labelled_pages(spark, seed=1)))
    actual, expected = (
        [set(row[name].split()) for row in rows] for name in ("text", "main_text")
    )
    n_correct = sum(len(a & b) for a, b in zip(actual, expected))
    assert n_correct >= 0.96 * max(sum(map(len, actual)), sum(map(len, expected)))


def test_page_texts_job_extracts_article_text(spark, learning_dir):
    rows = collect_by_id(jobs.page_texts(spark, learning_dir), "page_id")
    for page_id, page in collect_by_id(
        f"{learning_dir}/pages.parquet", "page_id"
    ).items():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (html.unescape(part).split() for part in re.split("<[^>]*>", article))
        text = "\n".join(" ".join(block) for block in blocks if block)
        assert (rows[page_id]["text"], rows[page_id]["n_chars"]) == (text, len(text))
