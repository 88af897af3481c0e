import html
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatesift.llm import queries
from gatesift.llm.html_text import (
    cluster_threshold,
    extract_text,
    extract_main_text,
    gaussian_smooth,
)
from tests.llm.corpus import (
    collect_by_id,
    make_df,
    random_text,
    read_stored_rows,
    with_clashing_columns,
)

PAGE = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "text": pa.string(),
    }
)

# Synthetic page layouts, ranging from fully semantic HTML to no semantic markup.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1><p>By someone"
    "</p></header>{first}<aside>{noise}</aside>{rest}<footer>{noise}</footer></article>"
    "<section id='comments'><article><p>{comment}</p></article></section></main><footer>{noise}</footer>",
    "classes": "<div class='page with-sidebar'><div id='topNav'>{menu}</div><div class='cookie-bar'>{noise}</div>"
    "<div class='post'><h1>{title}</h1>{first}<div class='ad-slot'>{noise}</div>{rest}</div>"
    "<div class='comments'><div><p>{comment}</p></div></div><div class='sidebar'><p>{noise}</p></div></div>",
    "bare divs": "<div>{menu}</div><div>{noise}</div><div><div><h1>{title}</h1>{first}{rest}</div><div>{menu}</div>"
    "</div><div><div><b>Ann</b><p>{noise}</p></div><div><b>Bo</b><p>{comment}</p></div></div><div>{noise}</div>",
    "table": "<table><tr><td colspan=2>{menu}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<tr><td>{noise}</table>",
    "flat": "<div>{menu}</div><h1>{title}</h1>{first}{rest}{menu}<div><a href='/'>Home</a> &copy; Someone</div>",
    "split body": "<form><div>{menu}</div><div><h1>{title}</h1></div><div><div class='text'>{first}</div>"
    "<div>{menu}</div><div class='text'>{rest}</div></div><div>{noise}</div></form>",
    "sections": "<div>{menu}</div><div><h1>{title}</h1><section>{first}</section><section>{rest}</section></div>{menu}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    for seed in range(40):
        rng = random.Random(seed)
        blocks = [
            random_text(rng, num_words)
            for num_words in (
                5,
                60,
                2,
                45,
                *rng.choices([1, 8, 90], k=rng.randint(1, 6)),
            )
        ]
        html_blocks = [
            f"<p>{block}</p>".replace(" ", " <a href='/x'>", 1) for block in blocks[1:]
        ]
        html_blocks = [
            re.sub(r"(<a [^>]*>\w+)", r"\1</a>", block) for block in html_blocks
        ]
        page = LAYOUTS[layout].format(
            title=blocks[0],
            first="".join(html_blocks[:2]),
            rest="\n".join(html_blocks[2:]),
            menu="<ul>"
            + "".join(f"<li><a href='/'>{random_text(rng, 2)}</a>" for _ in range(6))
            + "</ul>",
            noise=random_text(rng, 12, "south"),
            comment=random_text(rng, 150, "north"),
        )
        assert (
            extract_main_text(
                f"<html><head><title>Site</title></head><body>{page}</body></html>"
            ).split("\n")
            == blocks
        )


@pytest.mark.parametrize(
    "layout",
    [
        "<div><div class='lead'>{0}</div><div class='body'>{1}</div><section>{2}</section></div>",
        "<div><div class='lead'>{0}</div><div><div class='body'>{1}</div></div><div>{2}</div></div>",
        "<main><div class='lead'>{0}</div><div><div class='body'>{1}</div>{menu}</div><div>{2}</div></main>",
        "<div>{0}<div class='body'>{1}</div>{menu}{2}</div>",
        "<div class='lead'>{0}</div>{1}<div class='more'>{2}</div>",
    ],
    ids=["siblings", "wrapped", "main", "loose paragraphs", "no container"],
)
def test_extracts_full_article_split_across_different_containers(layout):
    rng = random.Random(0)
    parts = [
        [random_text(rng, 50) for _ in range(num_paragraphs)]
        for num_paragraphs in (3, 8, 2)
    ]
    menu = "<ul>" + "<li><a href='/'>Elsewhere</a>" * 6 + "</ul>"
    page = layout.format(
        *("".join(f"<p>{block}</p>" for block in part) for part in parts), menu=menu
    )
    actual = extract_main_text(
        f"<body>{menu}{page}<div class='sidebar'>{random_text(rng, 80)}</div>{menu}<div>Imprint</div></body>"
    )
    assert actual.split("\n") == [block for part in parts for block in part]


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = (
        "<style>p{}</style><script>x='</p><p>no'</script><article><!-- no --><p> Fish &amp;\n\tchips&#33; <b>un"
        "<i>broken<br>next&nbsp;line<p hidden>no<p>1 &lt; 2<span style='display: none'>no</span> &amp;lt;<ul><li>a<li>b"
    )
    assert (
        extract_main_text(page) == "Fish & chips! unbroken\nnext line\n1 < 2 &lt;\na\nb"
    )


def test_smoothing_and_clustering_keep_short_line_and_exclude_menu():
    smoothed = gaussian_smooth(
        np.array([0, 0, 0, 2, 0, 0, 0, 5, 5, 1, 5, 5, 0, 0.0]), sigma=1
    )
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        7,
        8,
        9,
        10,
        11,
    ]


TAGS = "p div a li td tr h1 article main header nav section body html script br span".split()
MALFORMED_HTML_FRAGMENTS = [
    f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")
] + ["<", "<![", "<!--", "&#", "<b hidden>", "<i class=ad>"]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(MALFORMED_HTML_FRAGMENTS)
        | st.sampled_from(["word ", "some longer text " * 5]),
        max_size=40,
    ).map("".join)
)
def test_malformed_html_yields_trimmed_non_empty_lines(page):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_main_text(page).splitlines()
    )


def test_extract_text_handles_edge_case_pages(spark):
    blocks = [random_text(random.Random(seed), 30) for seed in range(15_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><a href='/'>Only a menu</a></nav>", ""),
        ("No markup at all", "No markup at all"),
        ("<div>" * 20_000 + "Deep down", "Deep down"),
        (
            "<p>Large &#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;",
            "Large \N{REPLACEMENT CHARACTER} A",
        ),
        ("<p>" + "<p>".join(blocks), "\n".join(blocks)),
    ] * 2
    pages_df = with_clashing_columns(
        make_df(spark, [(None, None, page, "stale") for page, _ in cases], PAGE)
    )
    assert extract_text(pages_df).select("html", "text").collect() == cases
    assert extract_text(make_df(spark, [], PAGE)).collect() == []


def test_extract_page_texts_returns_article_for_every_page(spark, sample_dir):
    actual = collect_by_id(queries.extract_page_texts(spark, sample_dir), "page_id")
    for page in read_stored_rows(sample_dir, "pages"):
        blocks = re.split(
            r"<[^>]*>",
            re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert list(actual[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]
