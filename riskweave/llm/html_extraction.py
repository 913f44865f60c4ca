"""Article extraction from web pages using per-host path voting.

Pages on the same host share templates. Each page votes for the tag and class path of its highest-scoring
container (see ``html_outline``), Spark aggregates the votes by host, and a second pass extracts text using each
host's top paths. This locates a short article even when a long comment thread dominates its page.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.frames import (
    broadcast_if_small,
    text_as_binary,
    column,
    materialize,
    join_lookup,
)
from riskweave.llm.html_outline import Outline
from riskweave.runtime import ship_package

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:[Ww]{3}\.)?([^/?#:]+)"
)


def extract_articles(
    pages: DataFrame,
    min_share: float = 0.2,
    min_votes: int = 2,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add a ``text`` column with the article's text blocks in document order, one per line.

    HTML entities are decoded and whitespace is collapsed. Menus, headers, footers, sidebars, notices, ads, forms,
    scripts, styles and comments are excluded. Extraction uses the first path from ``learn_host_paths`` that
    contains text in the page, falling back to the page's highest-scoring container.

    Null, empty and text-free pages yield an empty string. Long and malformed pages are parsed in full. A page whose
    URL is null or has no host always uses the fallback. Duplicate rows each vote and are preserved. Empty input
    returns no rows. Other columns pass through, and an existing ``text`` column is overwritten.
    """
    host_paths = broadcast_if_small(
        materialize(
            learn_host_paths(pages, min_share, min_votes, url_col, html_col),
            "host-paths",
        )
    )
    extract_udf = F.arrow_udf(_extract_article_texts, "string")

    def build_article_struct(match: Column) -> Column:
        return F.struct(
            extract_udf(text_as_binary(html_col), match["paths"]).alias("text")
        )

    return join_lookup(
        pages,
        _extract_host(url_col),
        host_paths.withColumnRenamed("host", "key"),
        build_article_struct,
    )


def learn_host_paths(
    pages: DataFrame,
    min_share: float = 0.2,
    min_votes: int = 2,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each ``host`` with the ``paths`` that received at least ``min_votes`` and ``min_share`` of its votes.

    Paths are sorted by descending vote count, then by name. A path is the sequence of normalised element labels
    starting at the body, such as ``body div.page div.post-``.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    ship_package(pages.sparkSession)
    page_paths = pages.select(
        _extract_host(url_col).alias("host"),
        F.arrow_udf(_predict_article_paths, "string")(text_as_binary(html_col)).alias(
            "path"
        ),
    )
    path_votes = materialize(
        page_paths.groupBy("host", "path").count(), "path-votes"
    ).where("host != '' AND path IS NOT NULL")
    host_totals = path_votes.groupBy("host").agg(F.sum("count").alias("total"))
    # At most 1 / min_share paths can qualify, and Spark applies this per-host limit before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("count"), "path")
    )
    return (
        path_votes.withColumn("place", rank)
        .where(F.col("place") <= int(1 / min_share + 1e-9))
        .join(host_totals, "host")
        .where(
            (F.col("count") >= min_votes)
            & (F.col("count") >= min_share * F.col("total"))
        )
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "path")))["path"].alias(
                "paths"
            )
        )
    )


def _extract_host(url_col: str) -> Column:
    return F.lower(F.regexp_extract(column(url_col), _HOST_PATTERN, 1))


def _parse_outline(page: pa.Scalar) -> Outline:
    return Outline(page.as_py().decode(errors="replace"))


def _predict_article_paths(pages: pa.Array) -> pa.Array:
    best_containers = (_parse_outline(page).best() for page in pages)
    return pa.array(
        [container and " ".join(container.path()) for container in best_containers],
        pa.string(),
    )


def _extract_article_texts(pages: pa.Array, winners: pa.Array) -> pa.Array:
    texts = []
    for outline, paths in zip(map(_parse_outline, pages), winners):
        containers = next(
            filter(
                None, (outline.at_path(path.split()) for path in paths.as_py() or ())
            ),
            None,
        )
        texts.append(
            outline.text_in(containers or list(filter(None, [outline.best()])))
        )
    return pa.array(texts, pa.string())
