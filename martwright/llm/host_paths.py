"""Extract the main text of web pages using container paths learned per host.

Scoring a page in isolation is unreliable: a short article may sit next to a long unlabeled sidebar.
However, a host's pages share a few templates. Each page therefore votes for the path of its
highest-scoring container, such as ``body>div.post-#>article``. Votes are aggregated per host, and a
second pass extracts text from the top paths. A page with no text at any of those paths falls back
to its own highest-scoring container.

A template may also insert notices inside the article, under uninformative class names. Pages
therefore also vote on their nested blocks (``insets``), the paths below the container. A nested
block with identical text across most of a host's headlines is boilerplate. Page-specific text is
never dropped, even on such a path.

Edge cases: null or empty HTML and pages without content produce empty text. Malformed markup is
parsed on a best-effort basis. A page whose URL is null or has no host is scored in isolation. Ties
go to the earlier container. Duplicate rows each vote and are each returned, extra columns are
ignored, and an empty table produces no rows. Pages are never truncated.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.documents import settle, sanitize_text
from martwright.llm.html_blocks import Page
from martwright.operators.joins import lookup

# Minimum share of a host's votes for a path to be selected. Also bounds the paths kept per host.
MIN_VOTE_SHARE = 0.2

# Minimum share and count of a host's headlines a nested block must appear under to be boilerplate.
MIN_BOILERPLATE_SHARE = 0.6
MIN_BOILERPLATE_ARTICLES = 5

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def extract_main_text(pages: DataFrame, min_share: float = MIN_VOTE_SHARE) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, ``n_chars`` and source ``path``."""
    return extract_with_host_paths(
        pages, settle(learn_host_paths(pages, min_share), "host-paths")
    )


def learn_host_paths(pages: DataFrame, min_share: float = MIN_VOTE_SHARE) -> DataFrame:
    """Return the main content ``paths`` for each ``host``, ordered by descending vote count.

    A path needs at least two votes and ``min_share`` of the host's total. ``boilerplate`` holds the
    digests of the nested blocks that the host's template repeats, or null if there are none.
    """

    @F.arrow_udf("struct<path: string, story: long, insets: array<long>>")
    def vote_udf(htmls: pa.Array) -> pa.Array:
        fields = {
            "path": pa.string(),
            "story": pa.int64(),
            "insets": pa.list_(pa.int64()),
        }
        return pa.array(
            (_compute_page_vote(html.as_py()) for html in htmls), pa.struct(fields)
        )

    host_pages = _with_host(pages).filter("host IS NOT NULL")
    raw_votes = host_pages.select("host", vote_udf("html").alias("ballot")).select(
        "host", "ballot.*"
    )
    votes = settle(raw_votes, "ballots").filter("path IS NOT NULL")
    return _select_top_paths(votes, min_share).join(
        _find_boilerplate(votes), "host", "left"
    )


def extract_with_host_paths(pages: DataFrame, host_paths: DataFrame) -> DataFrame:
    """Extract main text using ``learn_host_paths`` output, which may come from an earlier crawl."""

    @F.arrow_udf("struct<text: string, path: string>")
    def extract_udf(
        htmls: pa.Array, paths: pa.Array, boilerplate: pa.Array
    ) -> pa.Array:
        rows = zip(htmls, paths, boilerplate)
        extracted = (
            _extract_page_text(*(value.as_py() for value in row)) for row in rows
        )
        return pa.array(
            extracted, pa.struct({"text": pa.string(), "path": pa.string()})
        )

    return (
        lookup(_with_host(pages), host_paths, "host")
        .select(
            "page_id", "url", extract_udf("html", "paths", "boilerplate").alias("found")
        )
        .selectExpr(
            "page_id",
            "url",
            "found.text",
            "bigint(length(found.text)) AS n_chars",
            "found.path",
        )
    )


def _select_top_paths(votes: DataFrame, min_share: float) -> DataFrame:
    path_counts = votes.groupBy("host", "path").count()
    host_totals = path_counts.groupBy("host").agg(F.sum("count").alias("turnout"))
    return (
        lookup(path_counts, host_totals, "host", how="inner")
        .filter(
            (F.col("count") >= 2) & (F.col("count") >= min_share * F.col("turnout"))
        )
        .groupBy("host")
        .agg(F.expr("sort_array(collect_list(struct(-count, path))).path AS paths"))
    )


def _find_boilerplate(votes: DataFrame) -> DataFrame:
    """Return, per host, the digests of the nested blocks that recur in most of its articles.

    Votes are deduplicated by headline so that duplicate pages do not inflate the counts. A host's
    resulting list is about the size of a single page's.
    """
    articles = votes.groupBy("host", "story").agg(F.max("insets").alias("insets"))
    host_totals = articles.groupBy("host").agg(F.count("*").alias("turnout"))
    recurring_blocks = (
        articles.select("host", F.explode("insets").alias("inset"))
        .groupBy("host", "inset")
        .count()
        .filter(F.col("count") >= MIN_BOILERPLATE_ARTICLES)
    )
    return (
        lookup(recurring_blocks, host_totals, "host", how="inner")
        .filter(F.col("count") >= MIN_BOILERPLATE_SHARE * F.col("turnout"))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("inset")).alias("boilerplate"))
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    return pages.select(
        "page_id", "url", host.alias("host"), sanitize_text("html").alias("html")
    )


def _compute_page_vote(html: str) -> tuple[str, int, list[int]] | None:
    page = Page(html)
    container = page.best()
    return container and (container.path, *page.digests(container))


def _extract_page_text(
    html: str, paths: list[str] | None, boilerplate: list[int] | None
) -> tuple[str, str | None]:
    page = Page(html)
    container = page.best(paths or ())
    return (
        (page.text(container, set(boilerplate or ())), container.path)
        if container
        else ("", None)
    )
