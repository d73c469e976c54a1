import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from bounceback.llm import jaccard_join
from bounceback.llm.components import connected_components
from bounceback.llm.jaccard_join import JaccardJoin
from bounceback.llm.shingles import candidate_matrix, verify_similar_pairs
from bounceback.operators.frames import literal_frame
from tests.llm.brute_force import jaccard_components, jaccard_links, build_shingles
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    collect_records,
    count_records_by,
)
from tests.support import LARGE_SCALE_SETTINGS, collect_rows, override_settings


def make_near_duplicates() -> list[str]:
    """Generate near-duplicates: a large cluster without its source text, small clusters, an edit chain, and short texts."""
    rng = random.Random(8)

    def apply_edits(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            index = rng.randrange(len(words))
            words[index : index + rng.randint(0, 1)] = [
                f"w{rng.randrange(9999)}"
            ] * rng.randint(0, 1)
        return " ".join(words)

    texts = [apply_edits(generate_prose(70, 1), rng.randint(1, 5)) for _ in range(160)]
    texts += [
        apply_edits(generate_prose(20 + n // 3, 10 + n // 3), rng.randint(0, 2))
        for n in range(120)
    ]
    texts.append(generate_prose(60, 2))
    for _ in range(12):
        texts.append(apply_edits(texts[-1], 2))
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(150)]
    return [*texts, "A\tb\nC d e f", "a b c d e f g", "É", "é", "ONE"]


def test_components_match_brute_force_when_buckets_are_split_into_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_SMALL_BUCKET", 6)
    rows = make_edge_case_rows() + list(enumerate(make_near_duplicates(), start=10))
    with override_settings(spark, LARGE_SCALE_SETTINGS):
        result = collect_records(
            JaccardJoin(3, 0.8, block_nodes=16).components(
                make_documents_df(spark, rows)
            )
        )
    actual = count_records_by(
        result, "doc_id", "n_shingles", "component_id", "component_size"
    )
    assert actual == jaccard_components(rows, 3, Fraction(4, 5))


def test_pairs_match_brute_force_edges_between_distinct_shingle_sets(spark):
    texts = make_near_duplicates() + [row[1] for row in make_edge_case_rows()]
    pairs_df, membership_df = JaccardJoin(2, 0.75, block_nodes=40).pairs(
        make_documents_df(spark, enumerate(texts))
    )
    shingles_by_node = {
        node: build_shingles(texts[doc_id], 2)
        for doc_id, node in collect_rows(membership_df)
    }
    actual = [
        (frozenset((shingles_by_node[left], shingles_by_node[right])), similarity)
        for left, right, similarity in collect_rows(pairs_df)
    ]
    expected = jaccard_links(
        {build_shingles(text, 2) for text in texts}, Fraction(3, 4)
    )
    assert dict(actual) == expected and len(actual) == len(expected) > 1000
    assert 0.75 in expected.values() and membership_df.count() == len(texts)


def test_verification_scales_linearly_for_templated_pages_with_short_outliers(
    spark, monkeypatch
):
    def make_site_pages(site_name: str, num_pages: int) -> list[str]:
        template = [f"{site_name}{n}" for n in range(300)]
        page_suffixes = (
            [f"{site_name}-{page}-{n}" for n in range(22)] for page in range(num_pages)
        )
        outliers = [template[:size] for size in (40, 150, 250, 280, 292)] + [
            template[9:]
        ]
        return [
            " ".join(words)
            for words in (*(template + words for words in page_suffixes), *outliers)
        ]

    def spy_on_verify(join, assignments_df, shingle_sets, every_pair):
        assignment_counts.update(
            node for (node,) in collect_rows(assignments_df.select("node"))
        )
        return original_verify(join, assignments_df, shingle_sets, every_pair)

    assignment_counts = Counter()
    original_verify = JaccardJoin._verified
    monkeypatch.setattr(JaccardJoin, "_verified", spy_on_verify)
    small_site = make_site_pages("a", 150)
    large_site = make_site_pages("b", 300)
    rows = list(enumerate(small_site + large_site))
    # With a single partition, each node ID equals its row index.
    docs_df = literal_frame(spark, rows, "doc_id bigint, text string").coalesce(1)
    actual = Counter(
        collect_rows(JaccardJoin(3, 0.9, block_nodes=16).components(docs_df))
    )
    assert actual == jaccard_components(rows, 3, Fraction(9, 10))
    small_site_total = sum(
        count for node, count in assignment_counts.items() if node < len(small_site)
    )
    assert (
        0 < assignment_counts.total() - small_site_total <= 2.3 * small_site_total
        and assignment_counts.total() <= 6 * len(rows)
    )


def test_additional_orderings_prune_prefix_filter_false_positives():
    shingles = np.random.default_rng(0).integers(1, 2**63, (60, 100), np.uint64)
    shingles[:, 0] = 2**62 + 12345
    shingles[1, :98] = shingles[0, :98]
    assert np.argwhere(
        np.triu(candidate_matrix(list(shingles), Fraction(9, 10)), 1)
    ).tolist() == [[0, 1]]


def test_connected_group_yields_only_spanning_tree_edges():
    shingle_sets = [
        np.append(np.arange(50), 100 + n).astype(np.uint64) for n in range(80)
    ]
    assert (
        len(
            list(
                verify_similar_pairs(
                    shingle_sets, np.arange(80) == 3, Fraction(9, 10), every_pair=False
                )
            )
        )
        == 79
    )


def test_connected_components_maps_chain_and_hub_to_min_node_id(spark):
    edges = (
        [(n + 1, n) for n in range(12)]
        + [(999, n) for n in range(100, 400)]
        + [(5, 5), (0, 1), (2000, 2000)]
    )
    actual = collect_rows(
        connected_components(literal_frame(spark, edges, "left bigint, right bigint"))
    )
    assert sorted(actual) == [(n, 0) for n in range(1, 13)] + [
        (n, 100) for n in (*range(101, 400), 999)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_records(JaccardJoin().components(make_documents_df(spark, []))) == []
    assert list(
        map(collect_rows, JaccardJoin().pairs(make_documents_df(spark, [])))
    ) == [[], []]


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0)
