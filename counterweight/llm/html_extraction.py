"""Main-text extraction from web pages using per-host voting.

Pages on the same host usually share a template. Each page scores its containers and votes for the
tag-class path of the highest-scoring one. Spark aggregates the votes by host, and each page is then
parsed again to extract the text at the paths selected for its host. This corrects pages where a
long sidebar would otherwise outscore a short article.

Only the votes are shuffled, as long as the selected paths are small enough to broadcast.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    inline_outer,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from counterweight.llm.hot_keys import look_up, with_group_aggregates
from counterweight.llm.html_outline import PageOutline, extract_page_text
from counterweight.llm.texts import text_bytes
from counterweight.workspace import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"
)


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without user info, port or ``www.``, or null if absent."""
    return nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))


def select_content_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Select the content ``paths`` for each ``host`` by vote, most reliable first.

    A path needs at least ``min_votes`` votes to be a candidate and at least ``min_share`` of its
    host's candidate votes to be selected, so each host has at most ``1 / min_share`` paths. Paths
    are ranked by their vote share among the pages that contain them, which distinguishes multiple
    templates on one host. Ties are broken by the path string.
    """
    votes_type = pa.list_(pa.struct({"path_id": pa.int64(), "path": pa.string()}))

    @arrow_udf("array<struct<path_id: long, path: string>>")
    def get_votes(batch: pa.Array) -> pa.Array:
        return pa.array(
            [PageOutline(_decode_html(html)).ballot() for html in batch], votes_type
        )

    with_host = pages.select(extract_host("url").alias("host"), "html").dropna(
        subset="host"
    )
    page_votes = with_host.select("host", inline_outer(get_votes(text_bytes("html"))))
    vote_counts = page_votes.groupBy("host", "path_id").agg(
        expr("max(path) AS path"),
        expr("count(path) AS votes"),
        expr("count(path) / (count(*) + 1) AS reliability"),
    )
    candidates = materialize(vote_counts.filter(col("votes") >= max(min_votes, 1)))
    totals = with_group_aggregates(
        candidates, ["host"], [F.sum("votes").alias("cast")], "path_id"
    )
    selected_by_host = totals.filter(col("votes") >= min_share * col("cast")).groupBy(
        "host"
    )
    ranked = sort_array(collect_list(struct(-col("reliability"), "path")))
    return selected_by_host.agg(ranked["path"].alias("paths"))


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``path``.

    The text excludes menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments. Character references are decoded, whitespace within a block is collapsed, and
    blocks are separated by a blank line. ``path`` identifies the container the text came from.

    Pass ``host_paths`` to reuse the ``select_content_paths`` output of an earlier crawl. Pages with
    no host, or with none of their host's paths, fall back to their own highest-scoring container.
    Null or empty HTML produces empty text. Duplicate rows each count as a vote and are preserved.
    """

    @arrow_udf("text string, path string")
    def extract(batch: pa.Array, path_lists: pa.Array) -> pa.Array:
        pairs = zip(batch, path_lists.to_pylist(), strict=True)
        results = [
            extract_page_text(_decode_html(html), paths or ()) for html, paths in pairs
        ]
        return pa.array(results, pa.struct({"text": pa.string(), "path": pa.string()}))

    pages = pages.select("page_id", "url", "html")
    host_paths = (
        select_content_paths(pages)
        if host_paths is None
        else host_paths.select("host", "paths")
    )
    joined = look_up(
        pages, extract_host("url"), host_paths, "paths", spread_by="page_id"
    )
    extracted = joined.select(
        "page_id", "url", extract(text_bytes("html"), "paths").alias("found")
    )
    return extracted.select("page_id", "url", "found.*")


def _decode_html(html: pa.BinaryScalar) -> str:
    return html.as_py().decode(errors="replace")
