from collections import Counter

import numpy as np
import pytest

from bounceback.llm.alignment import align_tokens, count_links, score_links
from bounceback.llm.galloping import galloping_search
from bounceback.llm.vocabulary import (
    SentencePieceVocabulary,
    Vocabulary,
    default_tokenizer_path,
)
from bounceback.operators.frames import literal_frame
from tests.llm.brute_force import compute_alignment, link_scores
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    collect_records,
    count_records_by,
    make_tokenizer_edge_cases,
)
from tests.support import collect_rows

FIELDS = ("a_tokens", "b_tokens", "n_groups", "groups", "links", "overlaps")
SPECIAL_TEXTS = [
    "<s> a </s><unk> <|endoftext|> <0x41>",
    "a piece's own ▁ mark",
    " ",
    "f(x);\r\n}\r\n",
    "1234567890" * 9,
]


@pytest.fixture(scope="module")
def encoders(spark) -> tuple[Vocabulary, SentencePieceVocabulary]:
    byte_level_vocabulary = Vocabulary(
        spark, default_tokenizer_path(), special_tokens=False
    )
    return byte_level_vocabulary, SentencePieceVocabulary(
        spark, default_tokenizer_path("piece_bpe_32k.model")
    )


def to_storage_format(value):
    return np.array(value, "<u4").tobytes() if isinstance(value, list) else value


class ReadCountingArray:
    def __init__(self, values: np.ndarray):
        self.values, self.reads = values, 0

    def __len__(self) -> int:
        return len(self.values)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        self.reads += len(indices)
        return self.values[indices]


@pytest.mark.parametrize("size", [0, 1, 2, 32, 33, 1500, 40_000])
def test_galloping_search_matches_searchsorted_with_reads_logarithmic_in_gap_size(size):
    rng = np.random.default_rng(size)
    ends = ReadCountingArray(np.cumsum(rng.integers(1, 4, 100_000)))
    targets = np.sort(rng.choice(ends.values[-1], size, replace=False)) + 1
    assert list(galloping_search(targets, ends)) == list(
        np.searchsorted(ends.values, targets)
    )
    assert ends.reads <= 2.5 * size * np.log2(4 * len(ends) / max(size, 1))


def test_groups_links_and_overlaps_match_brute_force(spark, encoders, both_tokenizers):
    rows = make_edge_case_rows() + list(
        enumerate(make_tokenizer_edge_cases() + SPECIAL_TEXTS, start=10)
    )
    expected = [compute_alignment(*both_tokenizers, row[1]) for row in rows]
    assert {
        np.sign(len(alignment["a_tokens"]) - len(alignment["b_tokens"]))
        for alignment in expected
    } == {-1, 0, 1}
    aligned = align_tokens(
        make_documents_df(spark, rows, (*CONFLICTING_COLUMNS, "links", "N_BEST")),
        *encoders,
    )
    expected_rows = (
        (row[0], *map(to_storage_format, alignment.values()))
        for row, alignment in zip(rows, expected, strict=True)
    )
    assert count_records_by(collect_records(aligned), "doc_id", *FIELDS) == Counter(
        expected_rows
    )

    expected_scores = zip(
        rows, link_scores([alignment["links"] for alignment in expected]), strict=True
    )
    actual = count_records_by(
        collect_records(score_links(aligned)),
        "doc_id",
        "n_links",
        "n_best",
        "count_sum",
    )
    assert actual == Counter((row[0], *score) for row, score in expected_scores)


@pytest.mark.parametrize("texts", [[], [None, "", "not ▁ spelled back"]])
def test_texts_without_tokens_return_zeros_and_empty_input_returns_no_rows(
    spark, encoders, texts
):
    result = collect_records(
        score_links(align_tokens(make_documents_df(spark, enumerate(texts)), *encoders))
    )
    actual = [
        [
            row[name]
            for name in (*FIELDS[:4], "overlaps", "n_links", "n_best", "count_sum")
        ]
        for row in result
    ]
    assert actual == [[b"", b"", 0, "", b"", 0, 0, 0]] * len(texts)


def test_tied_links_are_all_marked_best(spark):
    links = [[(1, 7), (2, 7), (3, 7)], [(1, 7), (2, 7), (3, 8)], None]
    aligned = literal_frame(
        spark, enumerate(map(to_storage_format, links)), "n int, links binary"
    )
    link_counts = sorted(collect_rows(count_links(aligned)))
    assert link_counts == [
        (1, 7, 2, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
        (3, 8, 1, True),
    ]
    assert sorted(collect_rows(score_links(aligned))) == [
        (0, 3, 2, 5),
        (1, 3, 3, 5),
        (2, 0, 0, 0),
    ]
