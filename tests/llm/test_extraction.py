"""All pages in this file are synthetic test data."""

import html
import re
from itertools import product

import numpy as np
import pytest

from inkmeter.llm.extraction.dom import parse_blocks
from inkmeter.llm.extraction.features import PRIOR_WEIGHTS, PageBatch
from inkmeter.llm.extraction.main_text import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from inkmeter.llm.extraction.tree_model import TreeFeatures, Forest, compute_marginals
from inkmeter.llm.queries import page_main_texts
from inkmeter.llm.rows import read_table
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    generate_text,
    stored_rows,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"

BLOCKS = [
    "A headline",
    generate_text(1, 60),
    "Short.",
    "A subheading",
    "first item",
    "second item",
]
BLOCKS.append(f"{generate_text(2, 40)} More here.")
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = (
    f"<p>{BLOCKS[1]}</p><p>Short.</p><h2>A subheading</h2><ul><li>first item<li>second item</ul>"
    f"<p>{generate_text(2, 40)} <a href='/x'>More</a> here.</p>"
)
LINKS = "".join(f"<li><a href='/{n}'>{generate_text(n, 3)}</a></li>" for n in range(6))
COMMENTS = "".join(
    f"<div><a href='/u'>reader{n}</a><p>{generate_text(20 + n, 70)}</p></div>"
    for n in range(4)
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article><header>{TITLE}</header>
        {BODY}<aside>{generate_text(7, 30)}</aside><div class="ad-slot">{generate_text(8, 20)}</div></article>
        <section id="comments"><article>{COMMENTS}</article></section></main><footer>{generate_text(9, 30)}</footer>""",
    "named": f"""<body class="has-sidebar"><div id="header">{generate_text(6, 9)}</div>
        <div class="cookieBanner">{generate_text(7, 30)}</div>
        <div class="wrap with-sidebar"><div class="post">{TITLE}<div class="entry-content">{BODY}</div></div>
        <div class="sidebar"><p>{generate_text(8, 90)}</p></div><div class="comment-list">{COMMENTS}</div></div>""",
    "nameless": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">We use cookies. <button>Agree</button></div>
        <div class="x3"><div class="x4">{TITLE}{BODY}</div><div class="x5"><h3>More</h3><ul>{LINKS}</ul>
        <p>{generate_text(8, 15)}</p></div></div><div class="x6">© Some Site. {generate_text(9, 9)}</div>""",
    "table": f"""<table><tr><td colspan=2>Some Site<tr><td><ul>{LINKS}</ul><td>{TITLE}{BODY}
        <tr><td colspan=2><a href="/a">About</a> | <a href="/b">Terms</a></table>""",
    "long comments": f"""<div><div>{TITLE}{BODY}</div><div>{COMMENTS * 3}</div></div><div>{generate_text(9, 25)}</div>""",
    "announced": f"""<article>{TITLE}{BODY}<h3>Related posts</h3><p>{generate_text(7, 20)}</p><h3>4 Comments</h3>{COMMENTS}""",
    "line breaks": f"""<div><ul>{LINKS}</ul></div><div>{TITLE}{"<br> <br>".join(BLOCKS[1:])}</div><div>Site</div>""",
    "named wrapper": f"""<div class="content-sidebar-wrap"><main>{TITLE}{BODY}</main></div><div>{COMMENTS}</div>""",
    "teasers": f"""<div>{TITLE}{BODY}</div><div><article><h2><a href="/">Next</a></h2>{generate_text(8, 40)}</article></div>""",
    "one form": f"""<form><nav><ul>{LINKS}</ul></nav><div>{TITLE}{BODY}<div hidden>{generate_text(7, 30)}</div></div>
        <div class="footer">{generate_text(9, 20)}</div></form>""",
}


@pytest.fixture(scope="module")
def weights(spark, medium_data):
    return train_extractor(label_by_markup(read_table(spark, medium_data, "pages")))


def extract_page_text(page: str, weights: np.ndarray) -> str:
    batch = PageBatch([page])
    return batch.joined(compute_marginals(batch.evidence(), weights)[0] > 0.5)[0]


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    forest = Forest(
        np.array([0, 0, 1, 1, 0, 4, 5, 7, 7]), np.array([0, 1, 2, 2, 1, 2, 3, 0, 1])
    )
    features = TreeFeatures(forest, rng.normal(size=(9, 3)), rng.normal(size=(9, 2)))
    weights = rng.normal(size=7)
    label_assignments = np.array(list(product([False, True], repeat=9)))
    states = [
        (labels, labels & ~labels[forest.parents], ~labels & labels[forest.parents])
        for labels in label_assignments
    ]
    potentials = np.exp([features.statistics(*state) @ weights for state in states])
    assert np.allclose(
        compute_marginals(features, weights),
        np.average(states, axis=0, weights=potentials),
    )


def test_parses_blocks_from_malformed_html():
    page = """<title>No</title><script>x="</p>no"</script><!-- <p>no --><p>a&amp;b&#233;&lt;p&gt; <b>c\n\t d<br>e
        <p>f</b>g</i></div><![bad]> h<hr>i<span style="display: none">no<span>no</span>no</span>j<div>k < l"""
    assert [node.text for node in parse_blocks(page) if node.text] == [
        "a&bé<p> c d e",
        "fg h",
        "ij",
        "k < l",
    ]


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<!--",
        "<",
        "&a",
        '<a b="',
        "</",
        "<![CDATA[x",
        "<?x",
        "9",
        "<a =",
        "</b>",
    ],
)
def test_parses_pathological_html_in_linear_time(piece):
    assert parse_blocks(f"<p>First.</p>&#{piece * 200_000}")[2].text == "First."


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(weights, layout):
    assert extract_page_text(LAYOUTS[layout], weights).split("\n\n") == BLOCKS
    assert extract_page_text(LAYOUTS[layout], PRIOR_WEIGHTS).split("\n\n") == BLOCKS


def test_generalizes_to_pages_outside_training_sample(spark, large_data):
    expected = []
    for row in stored_rows(large_data, "pages"):
        blocks = re.split(
            r"</?(?:p|h1)>",
            re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1],
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows_equal(page_main_texts(spark, large_data), expected)


def test_labels_can_override_prior(spark):
    pages = [
        (
            f"<div><h1>Title {n}</h1><p>{generate_text(n, 50)}</p></div>",
            generate_text(n, 50),
        )
        for n in range(30)
    ]
    weights = train_extractor(
        table(spark, [*pages[1:], (None, None)], "html string, main_text string"),
        firmness=0.001,
    )
    assert (
        extract_page_text(pages[0][0], PRIOR_WEIGHTS)
        != extract_page_text(pages[0][0], weights)
        == pages[0][1]
    )


def test_edge_case_rows(spark, weights):
    long_text = generate_text(1, 200_000)
    pages = [
        None,
        "",
        "<nav>menu</nav>",
        "Plain text.",
        "<div>" * 5000 + "Deep text.",
        f"<article><p>{long_text}",
    ]
    rows = [
        *((page_id, "u", page) for page_id, page in enumerate(pages)),
        (None, None, pages[3]),
        (None, None, pages[3]),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA)).selectExpr(
            "*", "1 text"
        ),
        weights,
    )
    expected = [
        "",
        "",
        "",
        "Plain text.",
        "Deep text.",
        long_text,
        "Plain text.",
        "Plain text.",
    ]
    assert_rows_equal(
        extracted_df.select("page_id", "url", "text"),
        [(*row[:2], text) for row, text in zip(rows, expected)],
    )


def test_empty_table(spark):
    pages_df = table(spark, [], PAGE_SCHEMA)
    assert (
        extract_main_text(
            pages_df, train_extractor(label_by_markup(pages_df))
        ).collect()
        == []
    )
