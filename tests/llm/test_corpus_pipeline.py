import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.brute_force import get_sequence_lengths, encode_token_bytes
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    collect_records,
    count_records_by,
)
from tests.support import Stop, get_published_folder, collect_rows

FOOTER = "Thanks for reading this page."


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, tokenizer, tmp_path, monkeypatch
):
    article = generate_prose(400, 1)
    rows = [
        (10 + n, f"{generate_prose(50, 10 + n)}\n{FOOTER}", "en", f"site {n}")
        for n in range(5)
    ]
    rows += [
        (1, "too short."),
        (2, f"Home | News | Sport\n{article}"),
        (3, article.replace(". ", ". Indeed ", 2)),
        (4, article),
        # The email address is synthetic.
        (5, f"{generate_prose(40, 5)} Write to jo@example.com today."),
    ]
    make_documents_df(spark, rows, extra=()).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def inject_failure(*_):
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(corpus_pipeline, "find_personal_data", inject_failure)
        corpus_pipeline.run_resumable(spark, str(tmp_path), str(tmp_path / "out"))
    monkeypatch.setattr(corpus_pipeline, "apply_quality_rules", inject_failure)
    chunks = (
        corpus_pipeline.run_resumable(spark, str(tmp_path), str(tmp_path / "out"))
        .toArrow()
        .to_pylist()
    )

    stage_outputs = [
        pq.read_table(get_published_folder(tmp_path / "out" / name)).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [len(output) for output in stage_outputs] == [9, 9, 7, 7]
    for row in (row for output in stage_outputs for row in output):
        assert list(row) == ["doc_id", "text", "lang", "source", "n_chars"] and row[
            "n_chars"
        ] == len(row["text"])
    expected = {10 + n: generate_prose(50, 10 + n) for n in range(5)} | {
        10: rows[0][1],
        2: article,
    }
    expected[5] = f"{generate_prose(40, 5)} Write to [EMAIL] today."
    assert {row["doc_id"]: row["text"] for row in stage_outputs[-1]} == expected
    assert max(get_sequence_lengths(chunks)) <= 1024
    for doc_id, text in expected.items():
        doc_chunks = sorted(
            (chunk["piece"], chunk["tokens"])
            for chunk in chunks
            if chunk["doc_id"] == doc_id
        )
        assert b"".join(tokens for _, tokens in doc_chunks) == encode_token_bytes(
            tokenizer, text, 2
        )


def test_line_dedup_keeps_first_cross_site_copy_and_drops_short_remainders(spark):
    article = "\n".join(generate_prose(100, n) for n in range(5))
    rows = [
        (n, f"{article}\n{generate_prose(8 * n, 50 + n)}", "en", f"site {n}")
        for n in range(5)
    ]
    rows += [
        (10 + n, f"{generate_prose(18 + n, 10 + n)}\n{FOOTER}", "en", f"site {n}")
        for n in range(5)
    ]
    deduplicated_df = corpus_pipeline.remove_boilerplate(
        spark, make_documents_df(spark, rows), ""
    ).select("doc_id", "text")
    assert sorted(collect_rows(deduplicated_df)) == [
        rows[0][:2],
        rows[5][:2],
        *((10 + n, generate_prose(18 + n, 10 + n)) for n in (2, 3, 4)),
    ]


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("quality_rules", 6),
        ("line_dedup", 12),
        ("near_duplicates", 10),
        ("personal_data", 12),
    ],
)
def test_stages_preserve_schema_and_values_of_edge_case_rows(spark, name, row_count):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = make_documents_df(
        spark,
        make_edge_case_rows(),
        (
            *CONFLICTING_COLUMNS,
            "kept",
            "clean_text",
            "spans",
            "n_removed_lines",
            "is_first",
        ),
    )
    result_df = stage(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    output_counts = count_records_by(collect_records(result_df), *docs_df.columns)
    assert output_counts.total() == row_count and output_counts <= count_records_by(
        collect_records(docs_df), *docs_df.columns
    )


def test_packing_handles_edge_case_rows(spark, tokenizer):
    docs_df = make_documents_df(
        spark,
        make_edge_case_rows(),
        (*CONFLICTING_COLUMNS, "tokens", "length", "offset"),
    )
    sequence_lengths = get_sequence_lengths(
        corpus_pipeline.pack_sequences(spark, docs_df, "").toArrow().to_pylist()
    )
    assert 4 * sum(sequence_lengths) == sum(
        len(encode_token_bytes(tokenizer, row[1], 2)) for row in make_edge_case_rows()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
