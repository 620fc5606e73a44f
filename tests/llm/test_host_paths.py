"""Test main-text extraction. All pages and URLs are synthetic."""

import re
from collections import Counter
from html import unescape

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.host_paths import extract_main_text, learn_host_paths
from martwright.llm.html_blocks import Page
from martwright.llm.jobs import extract_page_texts
from tests.llm.corpora import stored, table, to_multiset

ARTICLE_HTML = "<h1>Title</h1><p>First paragraph of the story.</p><p>Second one.</p>"
ARTICLE_TEXT = "Title\nFirst paragraph of the story.\nSecond one."
BOILERPLATE_HTML = "<p>" + "Words that are not the story. " * 20 + "</p>"


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def text_of(html: str) -> str:
    page = Page(html)
    return page.text(best) if (best := page.best()) else ""


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav>{BOILERPLATE_HTML}</nav>{ARTICLE_HTML}<footer>{BOILERPLATE_HTML}</footer>",
        f"<article>{ARTICLE_HTML}<section id=comments><article>{BOILERPLATE_HTML}</article></section></article>",
        f"<div class='page has-sidebar'><div>{ARTICLE_HTML}</div><div class=sideBar>{BOILERPLATE_HTML}</div></div>",
        f"<div class=nav-open><main>{ARTICLE_HTML}<aside>{BOILERPLATE_HTML}</aside></main></div>",
        f"<div class=sidebar-left><article class=comments-open>{ARTICLE_HTML}</article></div>",
        f"<div class=content-sidebar><div>{ARTICLE_HTML}</div><div class=sidebar>{BOILERPLATE_HTML}</div></div>",
        f"<div>{ARTICLE_HTML.replace('<h1>Title</h1>', '<header><h1>Title</h1></header>')}</div>",
        f"<header><h1>Site</h1><p>Since 1990</p><p>Open daily</p></header><div>{ARTICLE_HTML}</div>",
        f"<form><div>{ARTICLE_HTML}</div></form><form><label>Your name</label><input></form>",
        f"<article>{ARTICLE_HTML}<div class=ad-slot>{BOILERPLATE_HTML}</div><p class=notice>Closed</p></article>",
        f"<article>{ARTICLE_HTML}<span class=ad><b>Buy</b></span><p hidden>x<ul><li><a>More</a></article>",
        f"<article>{ARTICLE_HTML.replace('<h1>Title</h1>', '<header><h1>Title</h1>By me</header>')}",
        f"<div>{ARTICLE_HTML.replace('</h1>', '</h1><div class=body>')}</div></div>",
        f"<div><div>{ARTICLE_HTML.replace('</h1>', '</h1></div><div><div>')}</div></div></div><p>Terms",
        f"<div class=box>{ARTICLE_HTML}</div><div class=box><p>A reader says something else.</p></div>",
        f"<title>T</title><script>'</p><p>x'</script><style>p{{}}</style><!-- <p>x -->{ARTICLE_HTML}",
        f"<div role=navigation>{BOILERPLATE_HTML}</div><div title='a > b'>{ARTICLE_HTML}<button>Like</button><p",
        f"<TABLE><TR><TD><A>Home</A><BR><A>News</A><TD>{ARTICLE_HTML}</TABLE>",
    ],
)
def test_removes_boilerplate_and_keeps_full_article(html):
    assert text_of(html) == ARTICLE_TEXT


def test_keeps_short_section_of_multipart_article():
    html = f"<div class=part>{BOILERPLATE_HTML}</div><div>Buy</div><div class=part><p>The end.</p></div>"
    assert text_of(html).endswith("story.\nThe end.")


def test_blocks_are_decoded_trimmed_and_joined_in_order():
    html = """<article>Lead <p> a&amp;b &lt;p&gt;&#233;&#x1F600; \n\t 1 < 2 <b>bo<i>ld</b>!<p>
        <a href=x>A link</a><ul><li>one<li>two</ul><table><tr><td>c<td>d</table>end<br>line"""
    assert (
        text_of(html)
        == "Lead\na&b <p>é😀 1 < 2 bold!\nA link\none\ntwo\nc\nd\nend\nline"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! -- = ' \" / p div a svg td script & x".split() + [" "]
        )
    )
)
def test_parses_arbitrary_malformed_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in text_of("".join(fragments)).split("\n")
    )


def test_learned_host_path_overrides_page_heuristic(spark):
    def make_page(post_id: int, article: str) -> str:
        return f"<div class='post-{post_id} x'>{article}</div><div class=extra>{BOILERPLATE_HTML}</div>"

    typical_rows = [
        (n, f"https://One.example:8080/{n}", make_page(n, BOILERPLATE_HTML * 3))
        for n in range(4)
    ]
    outlier_rows = [
        (10, "http://one.example/short", make_page(10, ARTICLE_HTML)),
        (11, "http://one.example/other-template", f"<section>{ARTICLE_HTML}</section>"),
        (12, "http://two.example/short", make_page(12, ARTICLE_HTML)),
    ]
    pages_df = pages(spark, typical_rows + outlier_rows)
    assert set(to_multiset(learn_host_paths(pages_df))) == {
        ("one.example", ("body>div.post-#.x",), None)
    }
    texts = dict(extract_main_text(pages_df).select("page_id", "text").collect())
    assert texts[10] == texts[11] == ARTICLE_TEXT != texts[12]


def test_removes_only_repeated_template_text_from_articles(spark):
    def make_page(title: str, body: str, note: str) -> str:
        return f"""<article><h1>{title}</h1><div class=k7><h3>Join</h3><p>Pay us.</p></div>
            <h2 id=method>Method</h2><p>{body}</p><p>Enjoy.</p><p class=q>{note}</p></article>"""

    articles_by_host = {
        "cooks": [(f"Dish {n}", f"Stir {n} times.", "Ours.") for n in range(6)],
        "copies": [("Soup", f"Stir {n} times.", "Ours.") for n in range(9)],
        "few": [(f"Dish {n}", "Stir.", "Ours.") for n in range(4)],
        "divided": [(f"Dish {n}", "Stir.", f"Note {n % 2}.") for n in range(12)],
    }
    articles_by_host["cooks"].append(("Stew", "Wait.", "A note of its own."))
    rows, expected = [], {}
    for host, articles in articles_by_host.items():
        for title, body, note in articles:
            promo = ["Join", "Pay us."] if host in ("copies", "few") else []
            notes = [] if (host, note) == ("cooks", "Ours.") else [note]
            expected[len(rows)] = "\n".join(
                [title, *promo, "Method", body, "Enjoy.", *notes]
            )
            rows.append(
                (len(rows), f"http://{host}.example/", make_page(title, body, note))
            )
    extracted_df = extract_main_text(pages(spark, rows))
    assert dict(extracted_df.select("page_id", "text").collect()) == expected


def test_returns_one_row_per_edge_case_page(spark):
    cases = {
        (1, "http://a.example/", None): "",
        (2, None, ""): "",
        (None, "not a url", "plain 😀 text"): "plain 😀 text",
        (2, "", "&#" + "9" * 5000): "\ufffd",
        (3, "http://a.example/", "<nav>Only a menu</nav>"): "",
        (4, "http://a.example/", "<article>" + "<div><b>deep" * 20_000): "\n".join(
            ["deep"] * 20_000
        ),
    }
    extracted_df = extract_main_text(pages(spark, [*cases, *cases])).drop("path")
    assert to_multiset(extracted_df) == {
        (*row[:2], text, len(text)): 2 for row, text in cases.items()
    }


def test_job_extracts_article_from_every_sample_page(spark, sample):
    expected = Counter()
    for page_id, html in stored(sample, "pages", "page_id", "html"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        blocks = (" ".join(unescape(fragment).split()) for fragment in fragments)
        expected[page_id, "\n".join(filter(None, blocks))] += 1
    assert to_multiset(extract_page_texts(spark, sample), "page_id", "text") == expected
