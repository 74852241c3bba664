"""Tests for wrapper induction and article extraction. All pages are synthetic."""

import html
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.made_up import (
    generate_text,
    collect_sorted_rows,
    sample,
    add_conflicting_columns,
)
from tidemark.llm import queries
from tidemark.llm.extraction import SlotReader, extract_main_text
from tidemark.llm.html_tokens import tokenize_page
from tidemark.llm.wrappers import Term, generalise, page_to_wrapper
from tidemark.session import create_local_df


def infer_test_wrapper(pages) -> Term:
    return Term.from_json(
        reduce(
            generalise, (page_to_wrapper(*tokenize_page(page)) for page in pages)
        ).to_json()
    )


def extract_articles(pages: list[str]) -> list[str]:
    reader = SlotReader(infer_test_wrapper(pages))
    return [reader.read(tokenize_page(page)[0]) for page in pages]


def unmarked_page(seed: int) -> tuple[str, str]:
    """Return a page without semantic tags or meaningful class names, and its expected article text."""
    blocks = [
        generate_text(seed, 5),
        *(generate_text(100 * seed + n + 50, 60) for n in range(1 + seed % 4)),
    ]
    menu = "".join(
        f'<li><a href="/{n}">{generate_text(seed + n, 1)}</a>'
        for n in range(3 + seed % 3)
    )
    comments = "".join(
        f"<div class=r><div>{generate_text(n, 1)}</div><p>{generate_text(seed + n, 15)}</div>"
        for n in range(seed % 9)
    )
    advert = "<div class=k>Buy one and get another one free.</div>" * (seed % 2)
    body = "".join(f"<p>{block}</p>" for block in blocks[1:])
    page = f"""<div class=a><ul>{menu}</ul></div><div class=b>This site keeps a record of all of your visits.</div>
        <div class=c><div class=d><h1>{blocks[0]}</h1>{advert}{body}<p>Tell your friends about us.</p></div>
        <div class=e>{comments}</div><div class=f>{generate_text(-seed, 6)}</div></div><div class=g>All rights kept.</div>"""
    return page, "\n".join(blocks)


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>x", "<h1>b</h1><p>x"], "<h1>#slot</h1><p>#text</p>"),
        (["<h1>a</h1><p>x", "<p>y"], "(<h1>#text</h1>)?<p>#slot</p>"),
        (["<li>a<li>b", "<li>c<li>d<li>e"], "(<li>#slot</li>)+"),
        (["<li>c<li>d<li>e", "<li>a<li>b"], "(<li>#slot</li>)+"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"], "(<dt>#slot</dt><dd>#slot</dd>)+"),
        (
            ["<div>a</div><div>b</div>", "<div>c</div><div>d</div>"],
            "<div>#slot</div><div>#slot</div>",
        ),
        (
            ["<p>top<p>a<p>end", "<p>top<p>b<p>c<p>end"],
            "<p>#text</p>(<p>#slot</p>)+<p>#text</p>",
        ),
    ],
)
def test_mismatches_become_slots_and_optional_or_repeated_groups(pages, expression):
    assert infer_test_wrapper(pages).expression() == f"<page>{expression}</page>"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.text("abcd", max_size=9), min_size=1, max_size=4),
        min_size=1,
        max_size=3,
    )
)
def test_merged_wrapper_matches_all_input_pages(groups):
    def build_page(classes: str) -> str:
        return "".join(
            f"<div class={name}>{classes[i:]}</div>" for i, name in enumerate(classes)
        )

    wrapper = reduce(
        generalise, (infer_test_wrapper(map(build_page, group)) for group in groups)
    )
    pattern = re.sub(r"<div\.(.)>#\w+</div>|</?page>", r"\1", wrapper.expression())
    assert all(re.fullmatch(pattern, classes) for group in groups for classes in group)


def test_wrapper_size_is_bounded_with_unique_css_classes():
    pages = [
        f"<div class={generate_text(seed, 1)}{generate_text(-seed, 1)}><p>{generate_text(seed, 9)}</div>"
        for seed in range(400)
    ]
    assert len(infer_test_wrapper(pages).children) == 1
    assert extract_articles(pages) == [generate_text(seed, 9) for seed in range(400)]


def page_with_a_class_of_its_own(
    seed: int, story: str = "story", side: str = "side"
) -> tuple[str, str]:
    class_suffix = "".join(chr(ord("a") + int(digit)) for digit in str(seed))
    blocks = [generate_text(10 * seed + n, 40) for n in range(3)]
    body = "".join(f"<p>{block}</p>" for block in blocks)
    page = f"<div class=x{class_suffix}></div><div class={story}>{body}</div><div class={side}><p>{generate_text(-seed, 9)}</div>"
    return page, "\n".join(blocks)


@pytest.mark.parametrize("tasks", [1, 3])
@pytest.mark.parametrize("count", [20, 300])
def test_recurring_classes_keep_slots_regardless_of_page_count(count, tasks):
    pages, expected = zip(
        *map(page_with_a_class_of_its_own, range(1, count + 1)), strict=True
    )
    wrapper = reduce(
        generalise, (infer_test_wrapper(pages[task::tasks]) for task in range(tasks))
    )
    reader = SlotReader(wrapper)
    assert (
        sum(
            reader.read(tokenize_page(page)[0]) == text
            for page, text in zip(pages, expected, strict=True)
        )
        == count
    )
    assert {"div.story", "div.side"} <= {term.label for term in wrapper.children}
    assert len(wrapper.children) < 30


def test_distinguishes_new_classes_after_rare_classes_are_merged():
    last_page, expected = page_with_a_class_of_its_own(100, "essay", "margin")
    assert (
        extract_articles(
            [
                *(page_with_a_class_of_its_own(seed)[0] for seed in range(1, 100)),
                last_page,
            ]
        )[-1]
        == expected
    )


def test_wrapper_extracts_article_without_semantic_markup():
    pages, expected = zip(*map(unmarked_page, range(1, 13)), strict=True)
    assert extract_articles(pages) == list(expected)
    assert extract_articles(pages[:1]) != list(expected[:1])


@pytest.mark.parametrize(
    "layout",
    [
        "{advert}<div>{headline}{body}</div>{remarks}<div><p>{footer}</p></div>",
        "{advert}<div>{headline}{body}{remarks}</div><div><p>{footer}</p></div>",
        "<div>{headline}<div>{body}</div>{remarks}</div>{advert}",
        "<table><tr><td>{advert}<td>{headline}{body}<tr><td>{remarks}{footer}</table>",
    ],
)
def test_distinguishes_classless_containers_by_position_and_structure(layout):
    pages, expected = [], []
    for seed in range(1, 20):
        blocks = [
            generate_text(seed, 5),
            *(
                generate_text(100 * seed + n + 50, 20 + 30 * n)
                for n in range(2 + seed % 4)
            ),
        ]
        comments = "".join(
            f"<div>{generate_text(n, 1)}<p>{generate_text(seed + n, 25)}</div>"
            for n in range(seed % 4)
        )
        parts = {
            "headline": f"<h1>{blocks[0]}</h1>",
            "body": "".join(f"<p>{block}</p>" for block in blocks[1:]),
            "advert": f"<div><p>{generate_text(seed + 7, 8)}</p></div>"
            * (seed % 3 > 0),
            "remarks": comments and f"<div><h3>Readers say</h3>{comments}</div>",
        }
        pages.append(layout.format(footer=generate_text(seed + 9, 6), **parts))
        expected.append("\n".join(blocks))
    assert extract_articles(pages) == expected


@pytest.mark.parametrize(
    ("page", "article"),
    [
        (
            "<p>a <b>b</b>c &amp;lt; &#233;\n\t d&nbsp;<p> <p>e<br>f",
            "a bc &lt; é d\ne\nf",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><P title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<header>h</header><nav>n</nav><aside>s</aside><p>a<form>f</form><footer>f",
            "a",
        ),
        (
            "<p>x<article><header><h1><a href=/>t</a></h1></header><p>a<div id=comments><p>c</div></article>",
            "t\na",
        ),
        (
            "<article><p>a<div class='ad-slot'>b</div><ul><li>c<li>d</ul><table><tr><td>e<td>f</table>",
            "a\nc\nd\ne\nf",
        ),
        (
            "<div class=has-sidebar><p>a <button>go</button>b</div></div><p hidden>c",
            "a b",
        ),
        ("<form><nav>n</nav><main><p>a</main></form>", "a"),
        ("<div>" * 3000 + "a<p>b" + "</div>" * 3000, "a\nb"),
        ("a<!-- never closed <p>b", "a"),
    ],
    ids=range(9),
)
def test_html_parsing_matches_browser_behaviour(page, article):
    assert extract_articles([page]) == [article]


@pytest.mark.parametrize("count", [1, 8])
@pytest.mark.parametrize(
    "layout",
    [
        "<main>{headline}<section class=lead>{lead}</section><section class=body>{body}</section>{remarks}</main>",
        "<div>{headline}<div><div class=lead>{lead}</div><div class=body>{body}</div></div></div><div>{other}</div>",
        "<div><div class=top>{headline}</div><div class=lead>{lead}</div><div class=body>{body}</div></div>",
        "<main><section class=lead>{headline}{lead}</section><section class=body>{body}</section></main>{other}",
    ],
    ids=range(4),
)
def test_extracts_full_article_split_across_different_sections(layout, count):
    pages, expected = [], []
    for seed in range(1, count + 1):
        blocks = [
            generate_text(seed, 5),
            *(generate_text(100 * seed + n, 40) for n in range(5)),
        ]
        lead, body = (
            "".join(f"<p>{block}</p>" for block in part)
            for part in (blocks[1:3], blocks[3:])
        )
        boilerplate = {
            "remarks": f"<div class=comments><p>{generate_text(seed + 20, 30)}</div>",
            "other": generate_text(seed + 40, 9),
        }
        pages.append(
            layout.format(
                headline=f"<h1>{blocks[0]}</h1>", lead=lead, body=body, **boilerplate
            )
        )
        expected.append("\n".join(blocks))
    assert extract_articles(pages) == expected


def test_duplicate_page_text_is_not_treated_as_boilerplate():
    pages = [
        f"<nav>{n}</nav><h1>Same</h1><p>{generate_text(1, 30)}" for n in range(9)
    ] + ["<h1>Other</h1><p>text"]
    assert extract_articles(pages) == [f"Same\n{generate_text(1, 30)}"] * 9 + [
        "Other\ntext"
    ]


@pytest.mark.side_by_side
def test_handles_hosts_across_partitions_and_edge_case_rows(spark):
    long_article_blocks = [generate_text(n, 12) for n in range(20_000)]
    rows = [
        (n, f"https://me@{'HOT' if n % 2 else 'hot'}.example:8/{n}", *unmarked_page(n))
        for n in range(1, 40)
    ]
    rows += [
        (50, None, "<p>no host", "no host"),
        (None, "nonsense", "bare", "bare"),
        (52, "//a.example", None, ""),
    ]
    rows += [
        (53, "//a.example", "", ""),
        *[(54, "//b.example", "<p>twice", "twice")] * 2,
    ]
    rows += [
        (
            55,
            "//c.example",
            "<p>".join(long_article_blocks),
            "\n".join(long_article_blocks),
        )
    ]
    pages_df = add_conflicting_columns(
        create_local_df(
            spark, rows, "page_id long, url string, html string, expected string"
        )
    )
    extracted_df = extract_main_text(
        pages_df.withColumn("text", F.lit(0)).repartition(4)
    )
    assert collect_sorted_rows(extracted_df) == collect_sorted_rows(
        pages_df.withColumn("text", F.col("expected"))
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


@pytest.mark.side_by_side
def test_page_articles_query_returns_all_article_blocks(spark, medium_tables):
    expected = []
    for page in sample(medium_tables, "pages").itertuples():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(queries.page_articles(spark, medium_tables).collect()) == sorted(
        expected
    )
