import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bounceback.llm.vocabulary import Vocabulary, default_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="session")
def both_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_level_tokenizer = Tokenizer.from_file(default_tokenizer_path())
    byte_level_tokenizer.encode_special_tokens = True
    return byte_level_tokenizer, SentencePieceProcessor(
        model_file=default_tokenizer_path("piece_bpe_32k.model")
    )


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark, default_tokenizer_path())


@pytest.fixture(scope="session")
def sample_texts(medium_folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{medium_folder}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def sample_labels(medium_folder) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_folder}/labels.parquet").to_pylist()
    }
