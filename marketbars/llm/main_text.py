"""Extract the main text of web pages by voting on content paths per host.

Scoring a single page is unreliable: a long comment can outscore a short article. Pages on the same
host share a few templates, so each page votes for the path of its best container, and a second
pass extracts the text of every page at the selected paths.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.batches import make_text_udf
from marketbars.llm.html_page import Page
from marketbars.operators.joins import join_lookup
from marketbars.runtime import materialize


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info or port, or null if it has no host."""
    host_pattern = (
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return F.nullif(F.lower(F.regexp_extract(url, host_pattern, 1)), F.lit(""))


def select_content_paths(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Return the ``paths`` per ``host`` whose votes reach both ``min_share`` and ``min_votes``.

    Paths are sorted by descending votes, then by name; a host has at most ``1 / min_share`` of them.
    Pages with no host or no content do not vote, and duplicate rows each cast a vote.
    """

    def find_best_paths(sources: pa.Array) -> pa.Array:
        best_containers = (
            Page(source).best_container() for source in sources.to_pylist()
        )
        return pa.array(
            [container and container.path() for container in best_containers],
            pa.string(),
        )

    with_host = pages.select(extract_host("url").alias("host"), "html").filter(
        "host IS NOT NULL"
    )
    page_paths = with_host.select(
        "host", make_text_udf(find_best_paths, "STRING")("html").alias("path")
    )
    votes = materialize(
        page_paths.groupBy("host", "path").agg(F.count("path").alias("votes"))
    )
    totals = votes.groupBy("host").agg(F.sum("votes").alias("total"))
    vote_threshold = F.greatest(F.col("total") * min_share, F.lit(max(min_votes, 1)))
    selected_paths = join_lookup(votes, totals, ["host"]).filter(
        F.col("votes") >= vote_threshold
    )
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path")))
    return selected_paths.groupBy("host").agg(ranked["path"].alias("paths"))


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return each row's ``page_id`` and ``url`` with the article ``text`` extracted from ``html``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, markup and reader
    comments are removed. Character references are decoded, and single spaces separate words and
    blocks, regardless of page length. The text is empty if the HTML is null or has no article.

    ``paths`` defaults to ``select_content_paths(pages)``. A page with no host or no matching path
    falls back to its own best container. There is one output row per input row, including rows with
    null or duplicate ids, so empty input returns no rows. Other columns are ignored.
    """

    def extract_texts(sources: pa.Array, path_lists: pa.Array) -> pa.Array:
        rows = zip(sources.to_pylist(), path_lists.to_pylist())
        return pa.array(
            [Page(source).main_text(host_paths or ()) for source, host_paths in rows],
            pa.string(),
        )

    with_host = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    with_paths = join_lookup(
        with_host,
        select_content_paths(pages) if paths is None else paths,
        ["host"],
        "left",
    )
    text = make_text_udf(extract_texts, "STRING")("html", "paths")
    return with_paths.select("page_id", "url", text.alias("text"))
