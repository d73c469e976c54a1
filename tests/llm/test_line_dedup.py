from collections import Counter
from hashlib import md5

from bounceback.llm.line_dedup import remove_cross_site_lines, find_cross_site_lines
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    collect_records,
    count_records_by,
)
from tests.support import LARGE_SCALE_SETTINGS, collect_rows, override_settings

FOOTER = "Follow us."
SITES = ("a", "b", "c", "d", None)


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    cross_site_rows = [
        (20 + n, f"own {n}\n\n {FOOTER}\r\nfour\n{FOOTER}", "en", site)
        for n, site in enumerate(SITES[:4])
    ]
    cross_site_rows.append((24, f"own 4\n\n{FOOTER}", "en", None))
    single_site_rows = [(100 + n, "house style\n", "en", "a") for n in range(50)]
    unchanged_rows = make_edge_case_rows() + single_site_rows
    rows = [
        *unchanged_rows,
        *cross_site_rows,
        cross_site_rows[0],
        (None, FOOTER, "en", "a"),
    ]
    with override_settings(spark, LARGE_SCALE_SETTINGS):
        result = collect_records(
            remove_cross_site_lines(make_documents_df(spark, rows))
        )
    expected = [(20 + n, 2, f"own {n}\n\nfour") for n in (0, 0, 1, 2, 3)] + [
        (24, 1, "own 4\n"),
        (None, 1, ""),
    ]
    expected += [(row[0], 0, row[1]) for row in unchanged_rows]
    assert count_records_by(
        result, "doc_id", "n_removed_lines", "clean_text"
    ) == Counter(expected)


def test_keep_first_retains_duplicate_line_for_lowest_doc_id(spark):
    rows = [
        (doc_id, FOOTER, "en", site)
        for doc_id, site in zip((None, 9, 3, 4, 5), SITES, strict=True)
    ]
    result = collect_records(
        remove_cross_site_lines(make_documents_df(spark, rows), keep_first=True)
    )
    assert [row["doc_id"] for row in result if row["clean_text"]] == [3] and len(
        result
    ) == 5


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    site_counts = [3, *range(190, 211), 900]
    rows = [
        (
            n,
            "\n".join(f"on {n_sites}" for n_sites in site_counts if n < n_sites),
            "en",
            f"site {n}",
        )
        for n in range(900)
    ]
    lines_df = find_cross_site_lines(
        make_documents_df(spark, rows), fewest_sites=200, sketch_bits=6
    )
    counts_by_hash = {
        line_hash: (n_sites, exact)
        for line_hash, n_sites, exact in collect_rows(
            lines_df.select("line_hash", "n_sites", "is_exact")
        )
    }
    estimate, is_exact = counts_by_hash.pop(md5(b"on 900").digest())
    assert not is_exact and 600 < estimate < 1300
    assert counts_by_hash == {
        md5(f"on {n_sites}".encode()).digest(): (n_sites, True)
        for n_sites in range(200, 211)
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_records(remove_cross_site_lines(make_documents_df(spark, []))) == []
