"""Test that main text extraction recovers articles exactly from synthetic page templates."""

from html import escape
from random import Random

import pytest

from dishledger.llm.main_text import extract_main_text, infer_host_paths
from tests.comparing import rows
from tests.llm.corpus import generate_text, table

SCHEMA = "page_id long, url string, html string"
TEMPLATES = {
    "semantic": """<!DOCTYPE html><html><head><title>{noise}</title><style>p{{}}</style>
        <script>var t="</p><article>";</script></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav><ul><li><a href="/">Home<li><a href="/a">About</ul></nav>
        <main><article><header><h1>{title}</h1></header><div class="ad">{noise}</div>{body}
        <aside>{noise}</aside><footer>{noise}</footer><form><p>{noise}<input></form>
        <section id="comments"><article><p>{noise}</p></article></section></article></main>
        <!-- <p>{noise}</p> --><footer>{noise}</footer>""",
    "classes": """<form id="page"><div class="sidebar-layout"><div id="header">{noise}</div>
        <div class="cookieBanner">{noise}</div><div class="post post-{number}" title="a > b">
        <h1>{title}</h1><div class="text">{body}</div><span style="display: none">{noise}</span>
        </div><div class="sidebar"><p>{noise}</p></div></div></form>""",
    "unnamed": """<BODY><TABLE><TR><TD class=a><A href=x>{noise}</A><TD class=b><H2>{title}</H2>
        {body}<TR><TD class=c>All rights reserved</TABLE>""",
    "nameless": """<div>We use cookies.</div><div><h2>{title}</h2>{body}<div>Share:
        <a href=a>Mail</a> | <a href=b>Printer</a> | <a href=c>Messenger app</a></div></div>
        <div><p>All rights reserved.</div>""",
    "remarks": """<div class="text has-comments tag-ads-{number}"><h2>{title}</h2>{body}</div>
        <div class="k">{remarks}</div>""",
    "sections": """<div class="css-{number}x9f"><section><h2>{title}</h2></section>
        <section>{body}</section></div><div class="z"><a href="/">{noise}</a></div>""",
}


def extract_text_by_page(spark, pages, **options):
    return dict(
        rows(
            extract_main_text(table(spark, pages, SCHEMA), **options), "page_id", "text"
        )
    )


def test_extracts_articles_from_every_template(spark):
    rng, pages, expected = Random(1), [], {}
    for host, template in [*TEMPLATES.items()] * 6:
        title, *blocks = [
            f"{generate_text(rng, rng.randint(5, 60))} <&>"
            for _ in range(rng.randint(2, 6))
        ]
        closing_tag, page_id = rng.choice(["</p>", ""]), len(pages)
        html_blocks = (escape(block).replace(" ", " \n <b>", 1) for block in blocks)
        body = "".join(f"<p> {block}{closing_tag}" for block in html_blocks)
        comments = "".join(
            f"<div class=r><p>{generate_text(rng, 30)}</div>" for _ in range(6)
        )
        template_args = {
            "noise": generate_text(rng, 400),
            "number": page_id,
            "remarks": comments,
        }
        html = template.format(title=escape(title), body=body, **template_args)
        pages.append((page_id, f"https://{host}.invalid/{page_id}", html))
        expected[page_id] = "\n".join([title, *blocks])
    assert extract_text_by_page(spark, pages) == expected


@pytest.mark.parametrize("busy_hosts", [0, 1, 9])
def test_host_path_overrides_outlier_page_and_excludes_boilerplate(spark, busy_hosts):
    rng = Random(2)
    articles = ["Brief.", "", *[generate_text(rng, 60) for _ in range(8)]]
    comments = [generate_text(rng, 300), *[generate_text(rng, 10) for _ in range(9)]]
    boilerplate = generate_text(rng, 200)
    pages = [
        (
            page_id,
            f"http://user@News.invalid:80/{page_id}",
            f"<div class=w><div class='a n{page_id}'><p>{article}</div><div class=b>{comment}</div>"
            f"<div class=c>{boilerplate}</div></div>",
        )
        for page_id, (article, comment) in enumerate(zip(articles, comments))
    ]
    pages += [pages[0]] * 50
    assert rows(infer_host_paths(table(spark, pages, SCHEMA)), "host", "path") == [
        ("news.invalid", "body > div.w > div.a.n")
    ]
    other_layout = (10, "http://news.invalid/", "<main>Its own</main>")
    without_host = (11, None, pages[0][2])
    text_by_page = extract_text_by_page(
        spark, [*pages, other_layout, without_host], busy_hosts=busy_hosts
    )
    assert list(text_by_page.values()) == [*articles, "Its own", comments[0]]


def test_skewed_hosts_stay_distributed_with_one_output_row_per_page(spark):
    pages_df = spark.range(0, 600, numPartitions=6).selectExpr(
        "id as page_id",
        "case id % 3 when 0 then '//hot.invalid' when 1 then '//' || id || '.invalid' end as url",
        "'<main>page ' || id as html",
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        extracted_df = extract_main_text(pages_df, busy_hosts=2)
        result_rows = rows(
            extracted_df.selectExpr("page_id", "text", "spark_partition_id() as task")
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [row[:2] for row in result_rows] == [
        (page_id, f"page {page_id}") for page_id in range(600)
    ]
    for skewed_group in (0, 2):
        assert (
            len(
                {
                    partition_id
                    for page_id, _, partition_id in result_rows
                    if page_id % 3 == skewed_group
                }
            )
            == 6
        )


def test_handles_edge_cases_and_malformed_html(spark):
    expected = {
        None: "",
        "": "",
        "<nav>Menu</nav><div class=ads>Buy</div>": "",
        "1 < 2 &amp;lt; 3&nbsp;&#x1F600; &bogus;": "1 < 2 &lt; 3 😀 &bogus;",
        "<p>one<br>two</i></div><p>un<b>broken": "one two\nunbroken",
        "<p>kept<script>cut off": "kept",
        '<p>kept<a href="cut off': "kept",
        f"&#{'9' * 5000};": "�",
        "<div><span>" * 20_000 + "deep": "deep",
        "<p>word" * 50_000: "\n".join(["word"] * 50_000),
    }
    pages = [
        (page_id, f"//host{page_id}.invalid", html)
        for page_id, html in enumerate(expected)
    ]
    assert list(extract_text_by_page(spark, pages).values()) == list(expected.values())
    assert extract_text_by_page(spark, [(None, "no address", "text")]) == {None: "text"}


def test_empty_input_returns_no_text(spark):
    assert extract_text_by_page(spark, []) == {}
