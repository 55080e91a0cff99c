"""Extract each page's main text by removing the lines it shares with its nearest neighbour by URL.

Pages with similar URLs usually share a template, so lines that appear in the same order in both are
treated as boilerplate. Pages are compared by line hash, so the comparison shuffles no line text.
"""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.pages.alignment import longest_common_subsequence
from nightledger.llm.pages.lines import extract_page_lines
from nightledger.llm.support.batches import map_batches, map_column
from nightledger.llm.support.steps import stepwise
from nightledger.operators.sequences import with_neighbours
from nightledger.storage.scratch import materialize

# Captures the host and the path of a URL.
_URL_PATTERN = r"^\s*(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^/?#:]*)[^/?#]*([^?#]*)"
# Aligning a page costs far more than sorting a row, so large hosts are split into small partitions.
_PAGE_COST = 100


def extract_main_text(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``.

    Blocks are joined by blank lines, with HTML entities decoded and whitespace collapsed. A line is
    removed if it is in the longest common subsequence with a reference page. The reference is the
    adjacent page on the same host in path order, preferring the longer common path prefix and then
    the earlier page. Duplicates and other versions of the page, which have the same path or contain
    all of its lines, are never used as the reference.

    Diffing misses ads that vary between pages, and mistakes a paragraph shared by two articles for
    boilerplate. With ``trust_markup``, the page's own boilerplate and article markup resolves those
    cases; see ``extract_page_lines``.

    Null html is treated as empty, and a page whose URL is null or has no host has no reference. Ids
    do not affect the result, and duplicate rows get the same text. Other columns are ignored, and
    empty input gives empty output.
    """

    def parse_html(htmls: pa.Array) -> list:
        return [
            [extract_page_lines(html or "", trust_markup) for html in htmls.to_pylist()]
        ]

    schema = "lines array<struct<text: string, is_declared: boolean>>"
    host = F.lower(F.regexp_extract("url", _URL_PATTERN, 1))
    parsed = map_column(
        pages, "html", ["page_id", "url"], parse_html, schema
    ).withColumns({"host": host, "page": F.xxhash64(host, "lines")})
    with stepwise(pages.sparkSession) as scope:
        fingerprints = parsed.filter("host != '' AND size(lines) > 0").groupBy(
            "host",
            "page",
            F.transform("lines.text", lambda text: F.xxhash64(text)).alias("hashes"),
            F.col("lines.is_declared").alias("is_declared"),
        )
        fingerprints = fingerprints.agg(
            F.min(F.regexp_extract("url", _URL_PATTERN, 2)).alias("path")
        )
        neighbour_fields = F.struct("path", "hashes")
        paired = with_neighbours(
            materialize(fingerprints, "outlines"),
            ["host"],
            ["path", "page"],
            {"before": (neighbour_fields, -1), "after": (neighbour_fields, 1)},
            row_cost=_PAGE_COST,
        )
        shared_lines = map_batches(paired, _diff_pages, "page long, shared array<int>")
        shared_lines = scope.outlive(shared_lines.filter("size(shared) > 0"), "shared")

    line_indices = F.transform("lines", lambda _, i: i)
    content_indices = F.coalesce(F.array_except(line_indices, "shared"), line_indices)
    blocks = F.transform(content_indices, lambda i: F.get("lines", i)["text"])
    return parsed.join(shared_lines, "page", "left").select(
        "page_id", "url", F.array_join(blocks, "\n\n").alias("text")
    )


def _diff_pages(batch: pa.RecordBatch) -> list:
    return [batch["page"], [_find_shared_lines(page) for page in batch.to_pylist()]]


def _find_shared_lines(page: dict) -> list[int]:
    """Return the indices of lines aligned with the reference page, excluding declared content."""
    path, hashes = page["path"], page["hashes"]
    neighbours = [
        other
        for other in (page["before"], page["after"])
        if other and other["path"] != path
    ]
    for other in sorted(
        neighbours, key=lambda other: -len(commonprefix([other["path"], path]))
    ):
        if set(hashes).isdisjoint(other["hashes"]):
            break
        shared = longest_common_subsequence(
            np.array(hashes), np.array(other["hashes"])
        ).tolist()
        if len(shared) < len(hashes):
            return [i for i in shared if not page["is_declared"][i]]
    return []
