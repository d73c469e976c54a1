"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) falls within a band, excluding both very common
words and rare ones such as typos and serial numbers. A document's first signature is the hash of its sorted distinct
lexicon terms. A single edit changes that hash, so signatures are also computed over random subsets of the lexicon: a
subset with none of the edited terms keeps its signature. Subsets are sampled at several densities so that, for any
document length, some of them contain only a few of its terms.

A large cluster of near-duplicates would push its own terms out of the band. To prevent this, documents with the same
shingle MinHash are grouped into a family, and each family's weight in the document frequencies is capped at 1/10,000
of the corpus. Terms too frequent for the band form a secondary lexicon, used to pad documents with too few in-band
terms.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.llm.expressions import let, find_matches, text_or_empty, window_hashes
from bounceback.llm.frames import PASSTHROUGH, IsolatedFrame
from bounceback.operators.skew import broadcast_if_small
from bounceback.sources.storage import staged

_TERM_PATTERN = r"[\p{L}\p{N}]+"
_SUBSETS_PER_DENSITY = 16
# Ten bits of a term's hash assign it to one subset. The upper six select the density, using these value ranges.
_DENSITIES = (range(21, 64), range(5, 21), range(1, 5), range(1))
_COMPARED_SUBSETS = 19
# Signatures use at least 1/N of a document's terms from the two lexicons combined.
_KNOWN_PER_SIGNED = 3
_FAMILY_SHINGLE_SIZE = 5
_LARGE_FAMILIES = 10_000
# Fixed-point weight of one document. Integer weights keep sums independent of summation order.
_WHOLE_TEXT = 1 << 24


@dataclass(frozen=True)
class Lexicon:
    """Seeded term hashes used to build fingerprints. Fingerprints are only comparable within the same lexicon.

    ``size`` is the number of ``in_band`` terms, and ``secondary_size`` the number too frequent for the band.
    """

    terms: DataFrame
    size: int
    secondary_size: int
    seed: int


def build_lexicon(
    docs: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(2000),
    seed: int = 0,
) -> Lexicon:
    """Build a lexicon of lowercased alphanumeric terms whose IDF, ``ln(n_docs / doc_freq)``, is in or below the band.

    Duplicates and near-duplicates share their family's weight, and texts are never shuffled. Regardless of corpus
    size, the lexicon has at most ``exp(max_idf)`` times as many terms as an average document.
    """

    def extract_features(terms: Column) -> Column:
        return F.struct(
            _family_minhash(terms).alias("family"),
            F.array_distinct(terms).alias("terms"),
        )

    family_counts = staged(
        docs.groupBy(let(_hash_terms(seed), _family_minhash).alias("family")).count(),
        "families",
    )
    max_family_weight = max(docs.count() // _LARGE_FAMILIES, 1)
    [weighted_doc_count] = family_counts.selectExpr(
        f"sum(least(count, {max_family_weight}))"
    ).first()
    # Each of these families has more than 1/10,000 of the rows, so there are fewer than 10,000 to broadcast.
    large_families = family_counts.where(F.col("count") > max_family_weight)
    doc_weights = large_families.selectExpr(
        "family", f"greatest({max_family_weight * _WHOLE_TEXT} DIV count, 1) AS share"
    )
    weighted_docs = docs.select(
        F.inline(F.array(let(_hash_terms(seed), extract_features)))
    ).join(F.broadcast(doc_weights), "family", "left")
    term_weights = weighted_docs.selectExpr(
        "explode(terms) AS term", f"coalesce(share, {_WHOLE_TEXT}) AS share"
    )
    doc_frequencies = term_weights.groupBy("term").agg(
        (F.sum("share") / _WHOLE_TEXT).alias("texts")
    )
    idf = F.log(F.lit(weighted_doc_count) / F.col("texts"))
    lexicon_df = doc_frequencies.where(idf <= max_idf).select(
        "term", (idf >= min_idf).alias("in_band")
    )
    terms = staged(lexicon_df, "lexicon")
    return Lexicon(
        terms,
        *terms.selectExpr("count_if(in_band)", "count_if(NOT in_band)").first(),
        seed,
    )


def fingerprint_documents(
    docs: DataFrame, lexicon: Lexicon, key: str = "doc_id"
) -> DataFrame:
    """Replace ``text`` with ``n_terms`` (the number of distinct in-band terms) and ``signatures`` (``array<bigint>``).

    Signatures use a document's in-band terms, padded with its lowest-hash secondary terms up to a third of both sets
    combined. The first signature covers all of these terms. The next 64 cover subsets and are null for empty subsets.
    A document with no lexicon terms, such as an empty one, falls back to its text hash and matches only exact
    duplicates. Texts are never shuffled, and neither are their terms if ``docs`` is partitioned by ``key``.
    """
    isolated = IsolatedFrame(
        docs,
        key,
        "text",
        text_hash=F.xxhash64(text_or_empty()),
        partition=F.spark_partition_id(),
    )
    # Duplicates are only grouped within a partition, so no group can be too large for a task.
    group_keys = (key, "partition", "text_hash")
    terms_df = isolated.rows.select(
        *group_keys,
        PASSTHROUGH,
        F.array_distinct(_hash_terms(lexicon.seed)).alias("terms"),
    )
    # Prepend a null sentinel for the document row. Only that entry carries the passthrough columns and the term array.
    terms_with_sentinel = F.concat(F.array(F.lit(None).cast("bigint")), "terms")
    zipped = F.arrays_zip(terms_with_sentinel, F.array("terms"), F.array(PASSTHROUGH))
    exploded_df = terms_df.select(
        *group_keys, F.inline(zipped).alias("term", "terms", PASSTHROUGH)
    )
    lexicon_df = broadcast_if_small(
        lexicon.terms.selectExpr("term AS known"), lexicon.size + lexicon.secondary_size
    )
    # Sentinel rows use the text hash as their join key; otherwise a shuffle join would send them all to one task.
    is_known = F.col("term").isNotNull() & (
        F.coalesce("term", "text_hash") == F.col("known")
    )
    # Spark sorts everything a task collects into arrays. Most terms are known, so collect and subtract the unknown ones.
    known_terms = F.array_except(
        F.flatten(F.collect_set("terms")), F.collect_set("term")
    )
    known_terms_df = (
        exploded_df.join(lexicon_df, is_known, "left_anti")
        .groupBy(*group_keys)
        .agg(known_terms.alias("terms"), F.collect_list(PASSTHROUGH).alias("rows"))
    )
    # Bounded by ``exp(min_idf)`` times the term count of an average document, regardless of corpus size.
    secondary_terms = (
        lexicon.terms.where("NOT in_band").agg(F.collect_list("term")).scalar()
    )
    with_secondary_df = known_terms_df.withColumn(
        "secondary", F.array_intersect("terms", secondary_terms)
    )
    signatures_df = with_secondary_df.withColumn(
        "terms", F.array_except("terms", "secondary")
    ).select(
        key,
        F.size("terms").cast("bigint").alias("n_terms"),
        _compute_signatures(F.col("terms"), F.col("secondary")).alias("signatures"),
        F.explode("rows").alias(PASSTHROUGH),
    )
    return isolated.result(signatures_df, "n_terms", "signatures", without=("text",))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures over the full lexicon and the sparsest non-empty subsets.

    A subset is non-empty if either document has terms in it. These subsets contain about one term each, so the result
    approximates the Jaccard similarity of the term sets at any document length: 1 only for identical term sets, and
    about 0 for unrelated documents.
    """

    def compute_match_ratio(matches: Column) -> Column:
        compared = F.filter(
            matches, lambda _, i: (i == 0) | (i >= F.size(matches) - _COMPARED_SUBSETS)
        )
        return F.size(F.array_remove(compared, False)) / F.size(compared)

    subset_matches = F.zip_with(
        left, right, lambda a, b: F.when(F.coalesce(a, b).isNotNull(), a.eqNullSafe(b))
    )
    return let(F.array_compact(subset_matches), compute_match_ratio)


def format_fingerprint(signatures: Column) -> Column:
    """Format a fingerprint as colon-separated hex signatures, with an empty field for each empty subset."""
    return F.lower(
        F.array_join(
            F.transform(signatures, lambda signature: F.hex(signature)), ":", ""
        )
    )


def _hash_terms(seed: int) -> Column:
    return F.transform(
        find_matches(F.lower(text_or_empty()), _TERM_PATTERN),
        lambda term: F.xxhash64(F.lit(seed), term),
    )


def _family_minhash(terms: Column) -> Column:
    """Return the minimum shingle hash. Two documents share it with probability equal to their Jaccard similarity."""
    return F.coalesce(
        F.array_min(window_hashes(terms, _FAMILY_SHINGLE_SIZE)), F.xxhash64(terms)
    )


def _compute_signatures(in_band: Column, secondary: Column) -> Column:
    def build_signatures(terms: Column) -> Column:
        return F.concat(
            F.array(F.coalesce(_signature(terms), "text_hash")),
            _subset_signatures(terms),
        )

    target_size = F.greatest(
        F.size(in_band),
        F.ceil((F.size(in_band) + F.size(secondary)) / _KNOWN_PER_SIGNED).cast("int"),
    )
    return let(
        F.sort_array(
            F.slice(F.concat(in_band, F.sort_array(secondary)), 1, target_size)
        ),
        build_signatures,
    )


def _signature(terms: Column) -> Column:
    return F.when(F.size(terms) > 0, F.xxhash64(terms))


def _subset_signatures(terms: Column) -> Column:
    def hash_subsets(sampled_terms: Column) -> Column:
        def hash_subset(index: Column) -> Column:
            return let(
                F.filter(
                    sampled_terms,
                    lambda term: term.bitwiseAND(_SUBSETS_PER_DENSITY - 1) == index,
                ),
                _signature,
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit(_SUBSETS_PER_DENSITY - 1).cast("bigint")),
            hash_subset,
        )

    def sample_terms(buckets: range) -> Column:
        return F.filter(
            terms,
            lambda term: F.shiftright(term, 4)
            .bitwiseAND(63)
            .between(buckets[0], buckets[-1]),
        )

    return F.flatten(F.transform(F.array(*map(sample_terms, _DENSITIES)), hash_subsets))
