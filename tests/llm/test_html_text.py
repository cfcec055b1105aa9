"""Test main text extraction on synthetic pages that wrap the same article in different layouts."""

import html
import math
import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_words
from touchline.llm import html_text
from touchline.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from touchline.llm.queries import page_texts
from touchline.session import create_local_dataframe
from touchline.sources.tables import read_table

BLOCKS = [
    "A title",
    "Short lead.",
    *(" ".join(generate_words(size, size)) for size in (60, 3, 45, 80)),
    "The end.",
]
FILLER = [" ".join(generate_words(25, 900 + n)) for n in range(4)]
PARTS = {
    "title": f"<h1>{BLOCKS[0]}</h1>",
    "first": "".join(f"<p>{block}</p>\n" for block in BLOCKS[1:4]),
    "second": "".join(f"<p>{block}" for block in BLOCKS[4:]),
    "divs": "".join(f"<div class=t>{block}</div>" for block in BLOCKS[1:]),
    "broken": "<br><br>".join(BLOCKS[1:]),
    "links": "<ul>"
    + "".join(f'<li><a href="/{n}">Link {n}</a>' for n in range(8))
    + "</ul>",
    "talk": "".join(
        f'<div><a href="/u">Reader</a><p>{text}</p></div>' for text in FILLER
    ),
    "flat": "".join(f"<p>{text}</p>" for text in FILLER),
    "menu": " ".join(f'<a href="/{n}">Section {n}</a>' for n in range(5)),
    "note": FILLER[0],
}
LAYOUTS = [
    "<header>{links}</header><main><article><header>{title}</header>{first}<aside>{note}</aside>{second}"
    "<footer>{note}</footer></article><section id=comments>{talk}{talk}{talk}</section></main>",
    "<div class='cookieNotice'>{note}</div><div class='page has-sidebar'><div class=post>{title}{first}"
    "<div class=ad-slot>{note}</div>{second}</div><div class=sidebar><p>{note}</p></div></div>",
    "<div>{links}</div><div><div>{title}{first}{second}</div><div>{links}<p>{note}</div></div><div>{talk}</div>",
    "<form><table><tr><td>{links}<td>{title}{broken}<td>{links}</table></form><div>{note}</div>",
    "<div class=a>{links}</div><div class=b>{title}<div class=c>{divs}</div></div><div class=d>{links}{note}</div>",
    "<nav>{links}</nav>{title}<div class=part>{first}</div><div>{links}</div><div class=part>{second}</div>",
    "<div>{title}<div>{first}</div><div>{second}</div></div><div><p>{note}</p></div>",
    "<div>{title}{first}{second}</div><div>{flat}{flat}{flat}</div><div><p>{menu}</p></div>",
    "<main><header>{title}<p>By nobody</p></header><div class=a>{first}</div><div class=b>{second}</div><p>{menu}",
    "<p>{note}</p>{title}{first}{second}<h3>Your say</h3><div class=x>{note}</div><div class=y>{note}</div>",
    "<div><h1><a href=/>Site</a></h1></div><div>{title}<div class=q>{first}{second}</div></div><div>{flat}{flat}{flat}",
    "<article>{title}{first}<div class=cookiebar>{note}</div>{second}<ol class=commentlist><li>{note}</ol></article>",
    "{links}{title}{first}<script>var a = '<p>';</script><p hidden>{note}</p>{second}"
    "<form>{note}</form><div>© Us</div>",
    "<main><div>{title}{first}{second}</div><div><h3>Comments</h3>{talk}</div></main>",
    "<article>{title}{first}{second}<section><h2>Comments (4)</h2>{talk}</section></article>",
    "<article>{title}{first}{second}<article><p>{note}</p></article><article><p>{note}</p></article></article>",
    "<article>{title}{first}{second}</article><section><article>{flat}{flat}{flat}</article></section>",
    "<main><article>{title}{first}{second}</article><div>{flat}{flat}{flat}</div></main>",
    "<div role=main>{title}{first}{second}</div><div>{flat}{flat}{flat}{flat}{flat}{flat}{flat}{flat}</div>",
    "<article>{title}{first}<div aria-label=Advertisement><p>{note}</div>{second}<div itemprop=comment><p>{note}",
    "<article>{title}{first}<div>Advertisement</div><div data-ad-slot=12><p>{note}</p></div>{second}</article>",
    "<main>{title}<article>{first}{second}</article></main><footer>{note}</footer>",
    "<div class=content-sidebar-wrap><div>{title}{first}{second}</div><div class=sidebar>{flat}</div></div>"
    "<div id=comments>{flat}{flat}{flat}{flat}</div>",
    "<article class='post comments-open'>{title}{first}{second}</article><div id=comments>{flat}{flat}{flat}</div>",
    "<div>{title}{first}{second}<h3>4 responses</h3>{flat}<h3>Leave a reply</h3></div>",
    "<article>{title}{first}{second}<h3>Related articles</h3>{links}</article>",
    "<form><div>{links}</div><div>{title}{first}{second}</div></form><div class=comments>{flat}{flat}{flat}</div>",
    "<article>{title}<section id=side-effects>{first}</section><section id=social-history>{second}</section></article>",
    "{links}<article>{title}<section id=binary-search>{first}</section><div class=cookie-recipe>{second}</div>",
    "<article>{title}{first}<div class=werbung>{note}</div>{second}<div class=kommentare>{flat}</div></article>",
    "<article>{title}{first}<div class=publicidad>{note}</div>{second}<ol id=commentaires><li>{note}</ol></article>",
    "<article>{title}{first}<div class=ad-leaderboard><b>Buy</b> now</div>{second}</article>",
    "<div>{title}{links}<div>{first}{second}</div></div>",
    "<main>{title}{links}<article>{first}{second}</article></main>",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title></head><body>{layout.format(**PARTS)}</body></html>"
    assert main_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>Ale &amp;\n\t pie&#33; <b>un</b>split &lt;p&gt; <a href=x>caf&eacute;",
            "Ale & pie! unsplit <p> café",
        ),
        ("just text", "just text"),
        ("<p>kept</p><!-- never closed", "kept"),
        ("<p>cut off <a href='x", "cut off"),
        ("<![if x]><p>a<![bad[ b ]]>", "a"),
        ("<nav><a href=x>Home</a></nav><footer>Only furniture</footer>", ""),
        (f"<p>&#{'9' * 5_000};</p>", "�"),
        ("<div><a href=x>Home</a></div><div>© Nobody</div>", ""),
        (
            "<h2 class=section-header>Use</h2><pre>x <span class=comment># why</span></pre>",
            "Use\nx # why",
        ),
        (
            "<div><p>These are the results.<p>Look.<table><tr><td>a<td>1",
            "These are the results.\nLook.\na\n1",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            "<article><h1>C<h2>Comments<p>Use //.<h2>Loops<p>Use for.",
            "C\nComments\nUse //.\nLoops\nUse for.",
        ),
        (
            "<article><h1>Live</h1><article><p>Kick-off.</article><article><p>Goal.",
            "Live\nKick-off.\nGoal.",
        ),
    ],
    ids=range(13),
)
def test_handles_entities_whitespace_and_malformed_markup(page, expected):
    assert main_text(page) == expected


A, B, C, D = FILLER
LINKED_ITEM = f"<article><p>{A}<p>{B}<ul><li><a href=x>The whole report</a></ul><p>{C}<p>{D}{PARTS['links']}</article>"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            '<p>Here <span class="legal-term">habeas corpus</span> applies.',
            ["Here habeas corpus applies."],
        ),
        (
            f"<p>{A}<p>{'<a href=x>Adaline Brookfield</a>, ' * 3}won.",
            [A, f"{'Adaline Brookfield, ' * 3}won."],
        ),
        (
            f"<p>{A}<ul><li>{B}<li>See <a href=x>the whole report</a></ul>",
            [A, B, "See the whole report"],
        ),
        (
            f"<p>{A}<table><tr><td><a href=x>Kalo</a><td>A small town</table>",
            [A, "Kalo", "A small town"],
        ),
        (
            f"<h2>One</h2><p>{A}</article><article><h2>Two</h2><p>{B}",
            ["One", A, "Two", B],
        ),
    ],
    ids=["named span", "linked names", "linked item", "linked cell", "two articles"],
)
def test_preserves_article_content_regardless_of_class_names_or_links(page, expected):
    assert (
        main_text(
            f"<nav>{PARTS['links']}</nav><main><article>{page}</article></main>"
        ).split("\n")
        == expected
    )


@pytest.mark.parametrize(
    "text", ["The shop is closed today because of the storm.", "Closed."]
)
def test_extracts_short_article(text):
    assert main_text(f"<div>{PARTS['links']}</div><div>{text}</div>") == text


@pytest.mark.parametrize(
    ("step", "stand_in"),
    [("smooth", lambda values, _: values), ("cluster_threshold", min)],
)
def test_smoothing_and_clustering_distinguish_content_links_from_menus(
    monkeypatch, step, stand_in
):
    expected = "\n".join([A, B, "The whole report", C, D])
    assert main_text(LINKED_ITEM) == expected
    monkeypatch.setattr(html_text, step, stand_in)
    assert main_text(LINKED_ITEM) != expected


def test_main_text_matches_reference_ratios_smoothing_and_clustering():
    rng, n_retained_link_runs = random.Random(2), 0
    for _ in range(200):
        lines = [
            (rng.random() < 0.4, " ".join(generate_words(rng.choice([1, 5, 60]), n)))
            for n in range(24)
        ]
        lines.insert(0, (False, " ".join(generate_words(100, 0))))
        ratios = [
            0 if is_link else math.log1p(min(len(text), 200)) for is_link, text in lines
        ]
        gaussian_kernel = {
            offset: math.exp(-(offset**2) / 2) for offset in range(-3, 4)
        }
        smoothed = [
            sum(
                ratios[min(max(i + offset, 0), 24)] * weight
                for offset, weight in gaussian_kernel.items()
            )
            for i in range(25)
        ]

        def sum_squared_errors(threshold, values=smoothed):
            upper_cluster = [value for value in values if value >= threshold]
            return sum(
                (value - (value >= threshold) * sum(upper_cluster) / len(upper_cluster))
                ** 2
                for value in values
            )

        threshold, expected = min(smoothed, key=sum_squared_errors), []
        for is_link, indices in groupby(
            range(25), [is_link for is_link, _ in lines].__getitem__
        ):
            run = list(indices)
            if not is_link or min(smoothed[i] for i in run) >= threshold:
                expected = expected + [lines[i][1] for i in run]
                n_retained_link_runs = n_retained_link_runs + is_link
        page = "".join(
            f"<ul><li><a href=x>{text}</a></ul>" if is_link else f"<p>{text}</p>"
            for is_link, text in lines
        )
        assert main_text(f"<article>{page}").split("\n") == expected
    assert n_retained_link_runs > 100


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <a> </a> <b> <svg> <nav> <h1> <br> <! < > & x".split()
        )
    )
)
def test_arbitrary_markup_produces_no_errors_or_blank_lines(tokens):
    assert "\n\n" not in main_text("".join(tokens))


def test_smoothing_and_clustering():
    assert smooth(np.full(3, 2.0), 1.0) == pytest.approx(2.0)
    assert smooth(np.eye(9)[4], 1.0)[3:6] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert cluster_threshold(np.array([0.2, 5.0, 0.0, 4.0, 1.0])) == 4.0


def test_handles_edge_case_pages_and_empty_tables(spark):
    long_text = " ".join(generate_words(100_000, 1))
    rows = [
        (None, None, "old"),
        (1, "", "old"),
        *[(2, "<p>twice", "old")] * 2,
        (3, f"<article><p>{long_text}", "old"),
    ]
    schema = "page_id long, html string, text string"
    actual = extract_main_text(create_local_dataframe(spark, rows, schema)).collect()
    assert sorted(map(tuple, actual), key=str) == [
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, long_text),
        (None, ""),
    ]
    assert extract_main_text(create_local_dataframe(spark, [], schema)).collect() == []


def test_query_extracts_article_element_from_every_sample_page(spark, medium_folder):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", inner_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_table(spark, medium_folder, "pages").collect()
    }
    actual = page_texts(spark, medium_folder).collect()
    assert {row.page_id: row.text for row in actual} == expected and all(
        row.n_chars == len(row.text) for row in actual
    )
