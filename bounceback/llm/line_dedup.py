"""Line-level deduplication across sites.

A line repeated within one site may be real content; a line shared by many sites is boilerplate. Each line hash gets
a HyperLogLog sketch of its sites. Sketches merge on the map side, so even a line in a third of all documents shuffles
only one small sketch per task. Only lines whose estimate is too close to the threshold to trust are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.llm.expressions import document_key, text_or_empty
from bounceback.llm.frames import IsolatedFrame, quoted_col, skew_join_totals
from bounceback.operators.skew import broadcast_if_small
from bounceback.sources.storage import staged

_WHITESPACE = " \t\v\f\r"
# An estimate within this many standard errors of the threshold is replaced by an exact count.
_MARGIN_STD_ERRORS = 6


def find_cross_site_lines(
    docs: DataFrame,
    fewest_sites: int = 5,
    site_col: str = "source",
    sketch_bits: int = 10,
) -> DataFrame:
    """Return the lines found on at least ``fewest_sites`` sites, as ``line_hash``, ``n_sites`` and ``first_doc_id``.

    ``is_exact`` indicates whether ``n_sites`` is exact or estimated from a sketch of ``2 ** sketch_bits`` registers.
    Lines are trimmed before comparison, and blank lines are ignored. Null sites count as a single site.
    """
    site_hash = F.xxhash64(quoted_col(site_col)).alias("site")
    lines = _hash_lines(docs, "doc_id", site_hash)
    margin = max(
        1.0, _MARGIN_STD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits) * fewest_sites
    )
    estimates = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("n_sites"),
        F.min("doc_id").alias("first_doc_id"),
    )
    candidates = staged(
        estimates.where(F.col("n_sites") >= fewest_sites - margin), "line-spread"
    )
    is_above_margin = F.col("n_sites") > fewest_sites + margin
    borderline = candidates.where(~is_above_margin).select("line_hash")
    exact_counts = (
        lines.join(
            broadcast_if_small(borderline, borderline.count()), "line_hash", "left_semi"
        )
        .groupBy("line_hash")
        .agg(
            F.count_distinct("site").alias("n_sites"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .where(F.col("n_sites") >= fewest_sites)
    )
    approx_counts = candidates.where(is_above_margin).withColumn(
        "is_exact", F.lit(False)
    )
    return staged(
        approx_counts.unionByName(exact_counts.withColumn("is_exact", F.lit(True))),
        "widespread-lines",
    )


def remove_cross_site_lines(
    docs: DataFrame,
    fewest_sites: int = 5,
    site_col: str = "source",
    keep_first: bool = False,
) -> DataFrame:
    """Add ``clean_text``, the text without the lines found by ``find_cross_site_lines``, and ``n_removed_lines``.

    With ``keep_first``, each line is kept in the rows with the lowest ``doc_id`` (nulls last) that contain it, so one
    copy of a widely mirrored article is retained. Text with no removed lines is returned unchanged, null stays null,
    and text with every line removed becomes empty. Duplicate rows do not increase the site count.
    """
    boilerplate = find_cross_site_lines(docs, fewest_sites, site_col).select(
        "line_hash", "first_doc_id"
    )
    isolated = IsolatedFrame(docs, "doc_id", "text", key=document_key())
    matches = _hash_lines(isolated.rows, "doc_id", "key").join(
        broadcast_if_small(boilerplate, boilerplate.count()), "line_hash"
    )
    if keep_first:
        matches = matches.where(~F.col("doc_id").eqNullSafe(F.col("first_doc_id")))
    removals = matches.groupBy("key").agg(F.collect_set("line_number").alias("removed"))
    joined = skew_join_totals(isolated.rows, removals, "key", "left").withColumn(
        "lines", F.split(text_or_empty(), "\n")
    )
    lines = F.col("lines")
    remaining = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed"),
        lambda i: lines[i],
    )
    cleaned = joined.withColumns(
        {
            "n_removed_lines": F.coalesce(F.array_size("removed"), F.lit(0)).cast(
                "bigint"
            ),
            "clean_text": F.when(F.col("removed").isNull(), F.col("text")).otherwise(
                F.concat_ws("\n", remaining)
            ),
        }
    )
    return isolated.result(cleaned, "n_removed_lines", "clean_text")


def _hash_lines(docs: DataFrame, *keep_cols: Column | str) -> DataFrame:
    lines = docs.select(
        *keep_cols,
        F.posexplode(F.split(text_or_empty(), "\n")).alias("line_number", "line")
    )
    trimmed = F.btrim("line", F.lit(_WHITESPACE))
    return (
        lines.where(trimmed != "")
        .withColumn("line_hash", F.unhex(F.md5(trimmed)))
        .drop("line")
    )
