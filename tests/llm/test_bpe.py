import json
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bounceback.llm.bpe import decode_documents, encode_documents, build_word_table
from bounceback.llm.frames import text_job_settings
from bounceback.llm.vocabulary import Vocabulary
from bounceback.operators.frames import literal_frame
from bounceback.sources.storage import get_checkpoint_folder, children
from tests.llm.brute_force import encode_token_bytes
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    collect_records,
    count_records_by,
    make_tokenizer_edge_cases,
)
from tests.support import collect_rows


@pytest.mark.parametrize("broadcast_bytes", [1 << 30, 3000, 0])
def test_encoding_matches_tokenizer_and_round_trips(
    spark, vocabulary, tokenizer, broadcast_bytes
):
    rows = make_edge_case_rows() + list(
        enumerate(make_tokenizer_edge_cases(), start=10)
    )
    encoded_df = encode_documents(
        make_documents_df(spark, rows), vocabulary, broadcast_bytes, round_trip=True
    )
    result = collect_records(
        decode_documents(encoded_df.withColumnRenamed("text", "at_once"), vocabulary)
    )
    expected = Counter(
        (row[0], encode_token_bytes(tokenizer, row[1]), row[1] or "") for row in rows
    )
    assert (
        count_records_by(result, "doc_id", "tokens", "text")
        == count_records_by(result, "doc_id", "tokens", "at_once")
        == expected
    )


def test_operators_preserve_session_config(spark, vocabulary):
    original_conf = spark.conf.getAll
    with text_job_settings(spark):
        tuned_conf = spark.conf.getAll
        assert (
            encode_documents(
                make_documents_df(spark, [(1, "a cat")]), vocabulary
            ).count()
            == 1
        )
        assert spark.conf.getAll == tuned_conf != original_conf
    assert original_conf.items() <= spark.conf.getAll.items()


def test_retains_only_coded_texts_checkpoint_for_final_join(
    spark, vocabulary, tokenizer
):
    checkpoint_dir = get_checkpoint_folder(spark)
    existing_checkpoints = set(children(spark, checkpoint_dir))
    encoded_df = encode_documents(
        make_documents_df(spark, [(1, "a cat, a cat")]), vocabulary
    )
    assert [
        name.rpartition("-")[0]
        for name in set(children(spark, checkpoint_dir)) - existing_checkpoints
    ] == ["coded-texts"]
    assert collect_rows(encoded_df.select("tokens")) == [
        (encode_token_bytes(tokenizer, "a cat, a cat"),)
    ]


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary):
    words_df = build_word_table(
        make_documents_df(spark, [(1, "a cat, a cat"), (2, "a cat")]), vocabulary
    )
    assert sorted(collect_rows(words_df.select("word", "count"))) == [
        (" a", 1),
        (" cat", 3),
        (",", 1),
        ("a", 2),
    ]


def test_decoding_arbitrary_ids_matches_tokenizer(spark, vocabulary, tokenizer):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(90, 260), 50_256, 60_000, 30_000], k=n % 9)
        for n in range(400)
    ]
    rows = [(n, np.array(ids, "<u4").tobytes()) for n, ids in enumerate(id_lists)] + [
        (400, None)
    ]
    decoded_df = decode_documents(
        literal_frame(spark, rows, "n int, tokens binary").coalesce(2), vocabulary
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + [""]
    assert sorted(collect_rows(decoded_df.select("n", "text"))) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_has_no_tokens(spark, vocabulary, rows):
    result = collect_records(
        decode_documents(
            encode_documents(make_documents_df(spark, rows), vocabulary), vocabulary
        )
    )
    assert [(row["tokens"], row["text"]) for row in result] == [(b"", "")] * len(rows)


def encode_words_to_ids(vocabulary: Vocabulary, words: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, "<u2").tolist()
        for ids in vocabulary.encode_words(pa.array(words)).to_pylist()
    ]


def test_unicode_word_encoding_matches_tokenizer(vocabulary, tokenizer):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x10400)])
    words = [f" a{c}'s 1{c}1  {c}{c}." for c in characters] + [
        "",
        " " * 300,
        "ab" * 200,
        "a<|endoftext|>b",
    ]
    expected = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    assert encode_words_to_ids(vocabulary, words) == [
        encoding.ids for encoding in expected
    ]


def test_merges_apply_in_rank_order_not_token_id_order(spark, tokenizer, tmp_path):
    config = json.loads(tokenizer.to_str())
    path = tmp_path / "reversed.json"
    config["model"]["merges"].reverse()
    path.write_text(json.dumps(config))
    words = [" information", " the", " readmissions"]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(str(path)).encode_batch(
            words, add_special_tokens=False
        )
    ]
    assert (
        encode_words_to_ids(Vocabulary(spark, str(path)), words)
        == expected
        != [tokenizer.encode(w).ids for w in words]
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
