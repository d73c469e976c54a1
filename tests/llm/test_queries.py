"""Test the LLM queries on the sample corpus with their default parameters."""

import zlib
from collections import Counter
from fractions import Fraction
from hashlib import sha256

import duckdb
import pandas as pd
import pytest

from bounceback.llm import quality_rules, queries
from tests.llm import brute_force
from tests.support import assert_same_rows, pairwise_auc, collect_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, queries.QUALITY_MEASURES_SQL),
        (queries.cross_site_line_removal, queries.CROSS_SITE_LINE_REMOVAL_SQL),
    ],
    ids=["quality", "lines"],
)
def test_results_match_reference_sql(spark, medium_folder, query, statement):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{medium_folder}/documents.parquet'"
        )
        expected = connection.sql(statement)
        assert_same_rows(
            collect_rows(query(spark, medium_folder).select(expected.columns)),
            expected.fetchall(),
        )


def test_line_removal_matches_brute_force(spark, medium_folder):
    docs = pd.read_parquet(f"{medium_folder}/documents.parquet").to_dict("records")
    expected = brute_force.remove_cross_site_lines(docs, 5)
    assert any(removed for _, removed, _ in expected)
    assert_same_rows(
        collect_rows(queries.cross_site_line_removal(spark, medium_folder)), expected
    )


def test_line_rules_agree_with_quality_labels(
    spark, medium_folder, sample_texts, sample_labels
):
    rows = collect_rows(
        queries.quality_verdicts(spark, medium_folder).select(
            "doc_id", "kept", "base_failed"
        )
    )
    phrases = quality_rules._NAVIGATION_PHRASES, quality_rules._BOILERPLATE_PHRASES
    assert all(
        passed == brute_force.passes_quality_rules(sample_texts[doc_id], *phrases)
        for doc_id, passed, _ in rows
    )
    verdicts = {
        doc_id: passed for doc_id, passed, base_failed in rows if not base_failed
    }
    confusion = Counter(
        (label, verdicts[doc_id])
        for doc_id, label in sample_labels.items()
        if doc_id in verdicts
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_near_duplicate_components_match_brute_force(
    spark, medium_folder, sample_texts
):
    expected = brute_force.jaccard_components(
        list(sample_texts.items()), 3, Fraction(9, 10)
    )
    assert (
        Counter(collect_rows(queries.near_duplicate_components(spark, medium_folder)))
        == expected
    )


def test_token_digests_match_reference_tokenizer(
    spark, medium_folder, sample_texts, tokenizer
):
    encoded = (
        (n, brute_force.encode_token_bytes(tokenizer, text), text.encode())
        for n, text in sample_texts.items()
    )
    expected = [
        (n, len(ids) // 4, sha256(ids).hexdigest(), sha256(text).hexdigest())
        for n, ids, text in encoded
    ]
    assert_same_rows(
        collect_rows(queries.token_round_trip(spark, medium_folder)), expected
    )


def test_base_pii_spans_match_brute_force_and_secrets_are_detected(
    spark, medium_folder, sample_texts
):
    rows = collect_rows(queries.personal_data_spans(spark, medium_folder))
    extra_counts = Counter()
    assert len(rows) == len(sample_texts)
    for doc_id, *counts, digest, spans in rows:
        base = [
            ":".join(map(str, span))
            for span in brute_force.find_base_pii_spans(sample_texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in base)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(base).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in base] == base
        extra_counts.update(
            span.split(":")[0] for span in spans.split(",") if span and span not in base
        )
    assert (
        extra_counts.pop("secret")
        >= sum(text.count('token = "') for text in sample_texts.values())
        > 0
    )
    assert extra_counts.total() <= 2


def test_shard_manifest_lists_each_document_once(spark, medium_folder, sample_texts):
    manifest = queries.shard_manifest(spark, medium_folder).toPandas()
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for n, text in sample_texts.items()
    ]
    assert_same_rows(manifest.iloc[:, :4].itertuples(index=False), expected)
    assert [
        sorted(slots) == list(range(len(slots)))
        for _, slots in manifest.groupby("shard").slot
    ] == [True] * 8
    assert set(manifest.query("shard != grown_shard").grown_shard) == {8}


def test_detects_licence_notices_without_false_positives(
    spark, medium_folder, sample_texts
):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    for doc_id, _, _, matches in collect_rows(
        queries.licence_findings(spark, medium_folder)
    ):
        text = sample_texts[doc_id]
        assert {licence for notice, licence in notices.items() if notice in text} <= {
            m["licence"] for m in matches
        }
        assert not matches or "licens" in text.lower() or "rights" in text.lower()


def test_packing_efficiency_is_close_to_best_fit_decreasing(
    spark, medium_folder, sample_texts, tokenizer
):
    segments = queries.packed_sequences(spark, medium_folder).toArrow().to_pylist()
    tokens = {
        doc_id: brute_force.encode_token_bytes(tokenizer, text, 2)
        for doc_id, text in sample_texts.items()
    }
    for row in segments:
        assert row["ids_crc32"] == zlib.crc32(
            tokens[row["doc_id"]][4 * row["start"] :][: 4 * row["length"]]
        )
    lengths = brute_force.get_sequence_lengths(segments)
    assert max(lengths) <= 1024 and 4 * sum(lengths) == sum(map(len, tokens.values()))
    assert len(lengths) <= 1.005 * brute_force.best_fit_decreasing(
        [row["length"] for row in segments], 1024
    )


def test_quality_scores_predict_holdout_without_leakage(
    spark, medium_folder, sample_texts, sample_labels, tmp_path
):
    scores = queries.quality_scores(spark, medium_folder).toPandas()
    assert (
        sorted(scores.doc_id) == sorted(sample_texts)
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    holdout = (
        scores.assign(label=scores.doc_id.map(sample_labels)).query("held_out").dropna()
    )
    assert (
        pairwise_auc(holdout.label, holdout.score) > 0.95
        and (holdout.label == holdout.predicted).mean() > 0.95
    )

    labels = pd.read_parquet(f"{medium_folder}/labels.parquet")
    flipped_labels = labels.quality.mask(
        labels.doc_id.isin(holdout.doc_id), 1 - labels.quality
    )
    labels.assign(quality=flipped_labels).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_folder}/documents.parquet")
    rerun_scores = queries.quality_scores(spark, str(tmp_path)).toPandas()
    assert list(rerun_scores.score) == pytest.approx(list(scores.score))


def test_vector_packing_emits_each_token_once_with_little_padding(
    spark, medium_folder, sample_texts, tokenizer
):
    segments = (
        queries.vector_packed_sequences(spark, medium_folder).toArrow().to_pylist()
    )
    tokens = {
        n: brute_force.encode_token_bytes(tokenizer, text, 1)
        for n, text in sample_texts.items()
    }
    offsets = Counter()
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        token_bytes, start = tokens[segment["doc_id"]], offsets[segment["doc_id"]]
        assert (segment["start"], 4 * segment["doc_tokens"]) == (
            start,
            len(token_bytes),
        )
        assert segment["ids_crc32"] == zlib.crc32(
            token_bytes[4 * start :][: 4 * segment["length"]]
        )
        offsets[segment["doc_id"]] += segment["length"]
    assert offsets == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in tokens.items()
    }
    lengths = brute_force.get_sequence_lengths(segments)
    assert max(lengths) <= 2048 and sum(lengths) > 0.995 * 2048 * len(lengths)


def test_alignment_metrics_match_brute_force(
    spark, medium_folder, sample_texts, both_tokenizers
):
    alignments = [
        brute_force.compute_alignment(*both_tokenizers, text)
        for text in sample_texts.values()
    ]
    scores = brute_force.link_scores([alignment["links"] for alignment in alignments])
    expected = [
        (
            doc_id,
            len(alignment["a_tokens"]),
            len(alignment["b_tokens"]),
            alignment["n_groups"],
            *score,
        )
        + (alignment["groups"] and sha256(alignment["groups"].encode()).hexdigest(),)
        for doc_id, alignment, score in zip(
            sample_texts, alignments, scores, strict=True
        )
    ]
    assert_same_rows(
        collect_rows(queries.tokenizer_alignment(spark, medium_folder)), expected
    )


def test_periodic_run_report_matches_brute_force(spark, medium_folder, sample_texts):
    expected = [
        (n, *brute_force.summarize_runs(brute_force.split_words(text)))
        for n, text in sample_texts.items()
    ]
    assert_same_rows(
        collect_rows(
            queries.periodic_run_report(queries.read_documents(spark, medium_folder))
        ),
        expected,
    )


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.licence_findings])
def test_scan_plans_have_no_shuffles_or_python_udfs(spark, small_folder, query, capsys):
    query(spark, small_folder).explain()
    plan = capsys.readouterr().out
    assert not [node for node in ("Exchange", "Python", "Arrow") if node in plan]
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
