"""An exact Jaccard self-join on word shingles, with prefix filters under several global orders (Rong et al., 2013).

Under any global ordering of shingles, similar sets must share a shingle in their prefixes. The join uses three orders.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. The first order puts rare shingles first, and its prefixes form an inverted index: nodes that share a prefix shingle
   fall in the same *bucket*. A shingle's position bounds the size of the largest set that its node can match through
   it (``partner``), and a node is a *leader* if that bound is at least its own size. The smaller node of a matching
   pair is always a leader. So a bucket is partitioned into size bands, each with its leaders and the nodes that can
   match the smallest of them. The remaining candidates are grouped into *neighbourhoods*, each keyed by the lowest
   leader id in its bands (``anchor``).
3. Full shingle sets are materialised only for those candidates. Within a neighbourhood, a pair must share a prefix
   shingle under each of the three orders, and only pairs that pass all three filters are verified.

A large neighbourhood, such as the near-duplicates of one page, is partitioned into blocks. Each block is first searched
from the most central node, which assigns most of it to one connected *core*. Only the non-core nodes are then compared
across blocks, and two non-leaders never are. So no pair is missed, no task holds more than two blocks, and the cost is
roughly linear both for a connected group and for pages that share a template without matching.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from bounceback.llm.buffers import release_memory, with_memory_release
from bounceback.llm.components import connected_components
from bounceback.llm.expressions import document_key, text_or_empty
from bounceback.llm.frames import PASSTHROUGH, IsolatedFrame, skew_join_totals
from bounceback.llm.shingles import (
    prefix_length,
    shingle_sets,
    sorted_runs,
    verify_similar_pairs,
)
from bounceback.operators.skew import broadcast_if_small
from bounceback.sources.storage import checkpoint_rows, scratch_scope, staged

_FREQUENCY_CELLS = 1 << 22
# Prefix shingles a pair must share, since a single one may be chance. Indexed prefixes are extended by this minus one.
_SHARED_IN_INDEX = 3
# In buckets with at most this many nodes, pairs are pruned individually by set size and shingle position.
_SMALL_BUCKET = 48
_IS_LEADING = "partner >= size"
_MIN_BAND_WIDTH = 0.01
_SHINGLES_PER_BLOCK = 500_000
# Verifying a tile allocates several times its size, so release memory after tiles at least this large.
_LARGE_TILE_BYTES = 512 << 10
_LINK_FIELDS = "left bigint, right bigint, similarity double, in_core boolean"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are tokenised on ASCII whitespace, with A to Z lower-cased. A text with fewer words is a single shingle. A
    null or blank text has an empty set and matches nothing, not even its duplicates. Shingles are compared by their
    64-bit hashes. ``block_nodes`` controls task size and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_nodes: int = 512

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.block_nodes) < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and sizes must be positive"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_shingles``, ``component_id`` and ``component_size``.

        Matching rows form connected components. A component's id is its lowest ``doc_id``, or null if all are null.
        Rows are matched on text alone, even when they share an id.
        """
        isolated = IsolatedFrame(docs, "text", key=document_key())
        labelled = isolated.rows.drop("text").join(self._labels(docs), "key")
        return isolated.result(
            labelled, "n_shingles", "component_id", "component_size", without=("text",)
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the row with the lowest ``doc_id`` (nulls last) from each component, unchanged.

        Ties are broken by a digest of the text and then by the other columns, so a duplicated row is kept once.
        """
        isolated = IsolatedFrame(docs, "doc_id", "text", key=document_key())
        canonical_keys = self._labels(docs).where("is_first").select("key", "key_rows")
        rows = isolated.rows.join(
            broadcast_if_small(canonical_keys, canonical_keys.count()), "key"
        )
        first_row = F.min_by(
            F.struct("doc_id", "text", PASSTHROUGH), F.col(PASSTHROUGH).cast("string")
        )
        deduplicated = (
            rows.where("key_rows > 1")
            .groupBy("key")
            .agg(first_row.alias("row"))
            .select("row.*")
        )
        return isolated.result(
            rows.where("key_rows = 1")
            .select(deduplicated.columns)
            .unionByName(deduplicated)
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct shingle sets, and the mapping from documents to nodes.

        The first DataFrame has ``left`` < ``right`` and ``similarity``; the second has ``doc_id`` and ``node`` for each
        input row. Near-duplicates produce a quadratic number of pairs, which ``components`` avoids. A row without words
        gets its own node, shared only with duplicates of that row. Null and duplicate ids are preserved, and other
        columns are dropped. Empty input returns two empty DataFrames.
        """
        with scratch_scope(docs.sparkSession):
            members, nodes, edges = self._search(docs, every_pair=True)
            endpoints = F.least("left", "right").alias("left"), F.greatest(
                "left", "right"
            ).alias("right")
            membership = members.join(
                nodes.select("set_key", "node"), "set_key"
            ).select("doc_id", "node")
            return checkpoint_rows(
                edges.select(*endpoints, "similarity").distinct()
            ), checkpoint_rows(membership)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _labels(self, docs: DataFrame) -> DataFrame:
        """Return one row per document key, with its component and an ``is_first`` flag for the canonical document."""
        with scratch_scope(docs.sparkSession):
            members, nodes, edges = self._search(docs, every_pair=False)
            roots = nodes.join(connected_components(edges), "node", "left")
            keys = members.groupBy("key", "doc_id", "set_key", "n_shingles").agg(
                F.count("*").alias("key_rows")
            )
            joined = skew_join_totals(
                keys,
                roots.select("set_key", F.coalesce("root", "node").alias("root")),
                "set_key",
            )
            key_roots = staged(joined.drop("set_key"), "components")
            first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias(
                "first"
            )
            totals = key_roots.groupBy("root").agg(
                first_doc, F.sum("key_rows").alias("component_size")
            )
            labelled = skew_join_totals(key_roots, totals, "root").withColumns(
                {
                    "component_id": F.col("first.doc_id"),
                    "is_first": F.col("key") == F.col("first.key"),
                }
            )
            return checkpoint_rows(labelled.drop("root", "first", "doc_id"))

    def _search(
        self, docs: DataFrame, every_pair: bool
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the rows with their set keys and prefixes, the distinct sets as nodes, and the edges between nodes."""
        texts = docs.select(
            "doc_id", document_key().alias("key"), text_or_empty().alias("text")
        )
        frequencies = self._frequencies(texts)
        # Empty sets must not match each other, so fall back to the document key.
        indexed = self._shingled(texts, frequencies, whole=False).withColumns(
            {
                "set_key": F.coalesce("set_key", "key"),
                "row": F.monotonically_increasing_id(),
            }
        )
        members = staged(indexed, "prefixes")
        set_aggs = (F.first(name).alias(name) for name in ("n_shingles", "shingles"))
        nodes = staged(
            members.groupBy("set_key").agg(F.min("row").alias("node"), *set_aggs),
            "nodes",
        )
        neighbours = staged(self._neighbourhoods(nodes), "neighbourhoods")
        candidates = members.select("key", F.col("row").alias("node")).join(
            neighbours, "node", "left_semi"
        )
        candidate_texts = texts.join(
            broadcast_if_small(candidates, neighbours.count()), "key"
        ).select("node", "text")
        sets = self._shingled(
            candidate_texts.dropDuplicates(["node"]), frequencies, whole=True
        )
        return (
            members,
            nodes,
            self._links(
                neighbours, staged(sets.select("node", "shingles"), "sets"), every_pair
            ),
        )

    def _frequencies(self, texts: DataFrame) -> Broadcast:
        """Broadcast approximate shingle frequencies as a fixed-size hashed count of repeats among nearby documents.

        The counts only determine the first order. The join is exact under any order; a good one keeps buckets small.
        """

        @with_memory_release
        def count_repeats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shingles in sorted_runs(
                hashes
                for batch in batches
                for hashes in shingle_sets(batch["text"], width)
            ):
                cells, counts = np.unique(
                    _frequency_cells(shingles[1:][shingles[1:] == shingles[:-1]]),
                    return_counts=True,
                )
                yield pa.record_batch({"cell": cells, "repeats": counts})

        width = self.shingle_words
        by_cell = (
            texts.select("text")
            .mapInArrow(count_repeats, "cell int, repeats bigint")
            .groupBy("cell")
        )
        cell_levels = by_cell.agg(
            (1 + F.log2(F.sum("repeats"))).cast("tinyint").alias("level")
        ).toArrow()
        levels = np.zeros(_FREQUENCY_CELLS, np.uint8)
        levels[cell_levels["cell"].to_numpy()] = cell_levels["level"].to_numpy()
        return texts.sparkSession.sparkContext.broadcast(levels)

    def _shingled(
        self, texts: DataFrame, frequencies: Broadcast, whole: bool
    ) -> DataFrame:
        """Replace each text with its shingle set's digest and size, and the full set or its prefix, rarest first."""

        @with_memory_release
        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                digests, sizes, shingles = [], [], []
                for hashes in shingle_sets(batch["text"], width):
                    length = (
                        len(hashes)
                        if whole
                        else prefix_length(len(hashes), ratio) + _SHARED_IN_INDEX - 1
                    )
                    shingles.append(
                        hashes[
                            np.argsort(
                                frequencies.value[_frequency_cells(hashes)],
                                kind="stable",
                            )[:length]
                        ].view(np.int64)
                    )
                    digests.append(xxh3_128_digest(hashes) if len(hashes) else None)
                    sizes.append(len(hashes))
                yield (
                    batch.drop_columns("text")
                    .append_column("set_key", pa.array(digests, pa.binary()))
                    .append_column("n_shingles", pa.array(sizes, pa.int64()))
                    .append_column("shingles", pa.array(shingles, pa.list_(pa.int64())))
                )

        width, ratio = self.shingle_words, self._ratio
        added_fields = StructType.fromDDL(
            "set_key binary, n_shingles bigint, shingles array<bigint>"
        )
        return texts.mapInArrow(
            shingle_batches, StructType([*texts.drop("text").schema, *added_fields])
        )

    def _overlap_needed(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap that sets of these sizes need to reach the threshold."""
        divisor = self._ratio.numerator + self._ratio.denominator
        return F.call_function(
            "div",
            self._ratio.numerator * (size + other_size) + divisor - 1,
            F.lit(divisor),
        )

    def _neighbourhoods(self, nodes: DataFrame) -> DataFrame:
        """Group nodes by ``anchor`` so that every matching pair shares an anchor. ``ties`` approximates centrality."""
        postings = nodes.selectExpr(
            "node", "n_shingles AS size", "posexplode(shingles) AS (place, shingle)"
        )
        buckets = postings.groupBy("shingle").count().where("count > 1")
        buckets = staged(
            buckets.select(
                "shingle", (F.col("count") <= _SMALL_BUCKET).alias("is_small")
            ),
            "buckets",
        )
        # Upper bound on the overlap if this shingle is among the first _SHARED_IN_INDEX that a pair shares.
        max_overlap = F.least(
            F.col("size") - F.col("place") + _SHARED_IN_INDEX - 1, F.col("size")
        )
        shared = staged(
            postings.join(buckets, "shingle")
            .withColumn("reach", max_overlap)
            .drop("place"),
            "postings",
        )
        candidates = self._of_small_buckets(shared.where("is_small")).unionByName(
            self._of_large_buckets(shared.where("NOT is_small"))
        )
        members = candidates.groupBy("anchor", "node", "size")
        return members.agg(
            F.count("*").alias("ties"), F.max("partner").alias("partner")
        )

    def _of_small_buckets(self, postings: DataFrame) -> DataFrame:
        entries = F.col("entries")

        def generate_pairs(entry: Column, i: Column) -> Column:
            def can_match(other: Column) -> Column:
                return F.least(entry["reach"], other["reach"]) >= self._overlap_needed(
                    entry["size"], other["size"]
                )

            def make_pair(other: Column) -> Column:
                return F.struct(
                    entry["node"], entry["size"], other["node"], other["size"]
                )

            return F.transform(F.filter(F.slice(entries, 1, i), can_match), make_pair)

        buckets = postings.groupBy("shingle").agg(
            F.sort_array(F.collect_list(F.struct("node", "size", "reach"))).alias(
                "entries"
            )
        )
        pair_cols = ("node", "size", "other", "other_size")
        exploded_pairs = F.inline(
            F.flatten(F.transform(entries, generate_pairs))
        ).alias(*pair_cols)
        candidates = buckets.select(entries[0]["node"].alias("anchor"), exploded_pairs)
        min_shared = F.least(
            self._overlap_needed(F.col("size"), F.col("other_size")),
            F.lit(_SHARED_IN_INDEX),
        )
        pairs = candidates.groupBy(*pair_cols).agg(
            F.min("anchor").alias("anchor"), F.count("*").alias("shared")
        )
        endpoints = F.expr(
            "stack(2, node, size, other_size, other, other_size, size) AS (node, size, partner)"
        )
        return pairs.where(F.col("shared") >= min_shared).select("anchor", endpoints)

    def _of_large_buckets(self, postings: DataFrame) -> DataFrame:
        """Group candidates by the size band of each pair's smaller node, so a tiny set does not weaken the pruning."""

        def size_band(size_col: str) -> Column:
            return F.floor(
                F.log(size_col) / max(-math.log(self.threshold), _MIN_BAND_WIDTH)
            )

        numerator, denominator = self._ratio.as_integer_ratio()
        postings = postings.withColumns(
            {
                "partner": F.expr(
                    f"reach * {numerator + denominator} DIV {numerator} - size"
                ),
                "least_partner": F.expr(
                    f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
                ),
            }
        )
        leaders = postings.where(_IS_LEADING).groupBy(
            "shingle", size_band("size").alias("band")
        )
        bands = leaders.agg(
            F.min("node").alias("anchor"), F.min("size").alias("smallest")
        )
        probes = postings.withColumn(
            "band", F.explode(F.sequence(size_band("least_partner"), size_band("size")))
        )
        joined = skew_join_totals(probes, bands, ["shingle", "band"])
        max_partner_size = F.least(
            "partner", F.when(F.col("band") < size_band("size"), F.col("size") - 1)
        )
        candidates = joined.where(
            "greatest(smallest, least_partner) <= least(partner, size)"
        )
        return candidates.select(
            "anchor", "node", "size", max_partner_size.alias("partner")
        )

    def _block_count(self) -> Column:
        return F.ceil(
            F.greatest(
                F.count("*") / self.block_nodes, F.sum("size") / _SHINGLES_PER_BLOCK
            )
        )

    def _links(
        self, neighbours: DataFrame, sets: DataFrame, every_pair: bool
    ) -> DataFrame:
        centre = F.max_by("node", F.struct(F.expr(_IS_LEADING), "ties", -F.col("node")))
        totals = neighbours.groupBy("anchor").agg(
            self._block_count().alias("blocks"), centre.alias("centre")
        )
        candidates = staged(skew_join_totals(neighbours, totals, "anchor"), "blocks")
        is_centre = F.col("node") == F.col("centre")
        tile_id = F.explode(
            F.when(is_centre, _all_partition_ids("blocks")).otherwise(
                F.array(_hash_partition_id("blocks"))
            )
        )
        assignments = candidates.select(
            "anchor",
            "node",
            "partner",
            tile_id.alias("tile"),
            is_centre.alias("in_core"),
        )
        block_edges = staged(self._verified(assignments, sets, every_pair), "links")

        core = (
            block_edges.where("in_core")
            .select("anchor", F.col("right").alias("node"), "in_core")
            .distinct()
        )
        multi_block = candidates.where("blocks > 1").join(
            core, ["anchor", "node"], "left"
        )
        in_core = (is_centre | F.col("in_core").isNotNull()) & F.lit(not every_pair)
        multi_block = staged(
            multi_block.select(
                "anchor", "node", "size", "partner", in_core.alias("in_core")
            ),
            "strays",
        )
        if multi_block.where("NOT in_core").isEmpty():
            return block_edges
        return block_edges.unionByName(
            staged(self._verified(self._visits(multi_block), sets, every_pair), "links")
        )

    def _visits(self, split: DataFrame) -> DataFrame:
        """Assign tiles that compare non-core leaders with all nodes, and other non-core nodes with core leaders."""
        join_keys = ["anchor", "of_leaders"]
        probes = split.where("NOT in_core").withColumn(
            "of_leaders", F.expr(_IS_LEADING)
        )
        totals = probes.groupBy(join_keys).agg(
            self._block_count().alias("visits"), F.max("partner").alias("wanted")
        )
        probe_groups = F.expr(
            f"IF(in_core AND {_IS_LEADING}, array(true, false), array(true))"
        )
        candidates = split.withColumn("of_leaders", F.explode(probe_groups))
        targets = staged(
            skew_join_totals(candidates, totals, join_keys).where("size <= wanted"),
            "hosts",
        )
        grids = targets.groupBy(*join_keys, "visits").agg(
            self._block_count().alias("blocks")
        )

        def assign_tiles(
            nodes: DataFrame, partition_col: str, replication_col: str
        ) -> DataFrame:
            partitioned = skew_join_totals(nodes, grids, join_keys).withColumn(
                partition_col, _hash_partition_id(partition_col)
            )
            replicated = partitioned.withColumn(
                replication_col, F.explode(_all_partition_ids(replication_col))
            )
            tile = F.struct("of_leaders", "blocks", "visits").alias("tile")
            return replicated.select("anchor", "node", "partner", tile, "in_core")

        return (
            assign_tiles(targets.drop("visits"), "blocks", "visits")
            .union(assign_tiles(probes, "visits", "blocks"))
            .distinct()
        )

    def _verified(
        self, assignments: DataFrame, sets: DataFrame, every_pair: bool
    ) -> DataFrame:
        """Verify the candidate pairs in each tile and return the matches as edges."""

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            shingles = tile["shingles"].combine_chunks()
            nodes = tile["node"].to_pylist()
            node_sets = np.split(
                shingles.flatten().to_numpy().view(np.uint64),
                shingles.offsets.to_numpy()[1:-1],
            )
            edges = list(
                verify_similar_pairs(
                    node_sets,
                    tile["in_core"].to_numpy(),
                    ratio,
                    every_pair,
                    tile["partner"].to_numpy(),
                )
            )
            if shingles.nbytes >= _LARGE_TILE_BYTES:
                release_memory()
            return pa.table(
                {
                    "anchor": pa.repeat(tile["anchor"][0], len(edges)),
                    "left": pa.array([nodes[edge[0]] for edge in edges], pa.int64()),
                    "right": pa.array([nodes[edge[1]] for edge in edges], pa.int64()),
                    "similarity": pa.array([edge[2] for edge in edges], pa.float64()),
                    "in_core": pa.array([edge[3] for edge in edges], pa.bool_()),
                }
            )

        ratio = self._ratio
        tiles = assignments.join(sets, "node").groupBy("anchor", "tile")
        return tiles.applyInArrow(verify_tile, f"anchor bigint, {_LINK_FIELDS}")


def _frequency_cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(_FREQUENCY_CELLS - 1)).astype(np.int32)


def _hash_partition_id(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(num_partitions_col))


def _all_partition_ids(num_partitions_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(num_partitions_col) - 1)
