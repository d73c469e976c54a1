"""Reports that run the text operators on a folder's full ``documents`` table with production parameters.

Texts and token ids are reported as digests, so that two runs can be compared without moving either corpus.
The ``*_SQL`` constants are DuckDB reference queries that the tests use to check results, or some of their columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.llm.alignment import align_tokens, score_links
from bounceback.llm.bpe import encode_documents
from bounceback.llm.examples import build_document_examples
from bounceback.llm.expressions import text_or_empty
from bounceback.llm.frames import text_job_settings
from bounceback.llm.jaccard_join import JaccardJoin
from bounceback.llm.licences import scan_licences
from bounceback.llm.line_dedup import remove_cross_site_lines
from bounceback.llm.packing import chunk_documents, pack_chunks
from bounceback.llm.periodic_runs import collapse_periodic_runs, most_repeated_run
from bounceback.llm.personal_data import find_personal_data
from bounceback.llm.quality_classifier import fit_rule_ensemble
from bounceback.llm.quality_rules import apply_quality_rules
from bounceback.llm.sharding import assign_shards, shard_for_key
from bounceback.llm.span_labelers import KINDS
from bounceback.llm.vector_packing import SequenceLimits, pack_examples
from bounceback.llm.vocabulary import (
    SentencePieceVocabulary,
    Vocabulary,
    default_tokenizer_path,
    token_count,
)
from bounceback.sources.tables import read_parquet, table_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
# Every token of a plain document contributes to the loss, so a lower loss-token limit could only be met by padding.
_LONG_SEQUENCE_LIMITS = SequenceLimits(tokens=2048, segments=128, loss_tokens=2048)
_END_OF_EXAMPLE = 1
_MAX_PADDING = 8
_ARROW_BATCH_BYTES = 16 << 20
_SHARD_WEIGHTS = (1.0,) * 8
_NUM_FOLDS = 5
_QUALITY_THRESHOLD = 0.3

QUALITY_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, eight) AS found
    FROM (
        SELECT doc_id, start,
            list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    ) WHERE len(eight) = 8
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM windows, range(8) AS steps(step)
    WHERE found > 1 GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(lines.n, 0) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
"""

CROSS_SITE_LINE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, coalesce(string_split(text, chr(10)), [NULL]) AS parts FROM documents)
    )
), widespread AS (
    SELECT content, true AS goes FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
    GROUP BY content HAVING count(*) >= 5
)
SELECT doc_id, count(goes) AS n_removed_lines,
    if(count(goes) = count(*), '', string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL)) AS clean_text
FROM lines LEFT JOIN widespread USING (content) GROUP BY doc_id
"""


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table from a folder."""
    return read_parquet(spark, table_path(folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking texts whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    with text_job_settings(spark, _ARROW_BATCH_BYTES):
        components = JaccardJoin(shingle_words=3, threshold=0.9).components(
            _read_texts(spark, folder)
        )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    vocabulary = Vocabulary(spark, default_tokenizer_path())
    with text_job_settings(spark, _ARROW_BATCH_BYTES):
        encoded = encode_documents(
            _read_texts(spark, folder), vocabulary, round_trip=True
        )
    return encoded.select(
        "doc_id",
        token_count("tokens").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def cross_site_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines that appear in five or more sources."""
    with text_job_settings(spark):
        cleaned = remove_cross_site_lines(_read_texts(spark, folder, "source"))
    return cleaned.select("doc_id", "n_removed_lines", "clean_text")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the ``certain`` spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(name: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == name))
            .cast("bigint")
            .alias(f"n_{name}")
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(_read_texts(spark, folder)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in KINDS if kind.certain),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot across eight equally weighted shards, and its shard if a ninth is added."""
    content = text_or_empty().cast("binary")
    records = _read_texts(spark, folder).select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = shard_for_key(F.col("doc_id"), (*_SHARD_WEIGHTS, 1.0))
    return assign_shards(records, _SHARD_WEIGHTS).withColumn(
        "grown_shard", rebalanced_shard
    )


def licence_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected in each document, with the Dice coefficient of the best match."""
    return scan_licences(_read_texts(spark, folder)).drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, its failed lines per rule, and whether it passes the filter."""
    return apply_quality_rules(_read_texts(spark, folder)).drop("text", "clean_text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk with its position in a packed sequence of at most 1,024 tokens."""
    vocabulary = Vocabulary(spark, default_tokenizer_path())
    chunks = chunk_documents(
        _read_texts(spark, folder), vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    with text_job_settings(spark, _ARROW_BATCH_BYTES):
        return pack_chunks(
            chunks.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"),
            SEQUENCE_TOKENS,
        )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood of good quality with a rule ensemble fitted on the training split of ``labels``."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(0)
    docs = _read_texts(spark, folder)
    labels = read_parquet(spark, table_path(folder, "labels"))
    scored = fit_rule_ensemble(docs, labels.where(~held_out)).score(docs)
    predicted = (F.col("score") >= _QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def vector_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document segment with its position in a packed sequence of at most 2,048 tokens and 128 segments."""
    examples = build_document_examples(
        _read_texts(spark, folder),
        Vocabulary(spark, default_tokenizer_path()),
        _END_OF_EXAMPLE,
    )
    with text_job_settings(spark, _ARROW_BATCH_BYTES):
        packed = pack_examples(
            examples.withColumn("doc_tokens", token_count("tokens")),
            _LONG_SEQUENCE_LIMITS,
            _MAX_PADDING,
        )
    checksum = F.crc32("tokens").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and score the alignment links by frequency."""
    bpe_vocab = Vocabulary(spark, default_tokenizer_path(), special_tokens=False)
    sentencepiece_vocab = SentencePieceVocabulary(
        spark, default_tokenizer_path("piece_bpe_32k.model")
    )
    aligned = align_tokens(
        _read_texts(spark, folder), bpe_vocab, sentencepiece_vocab
    ).select(
        "doc_id",
        token_count("a_tokens").alias("n_a"),
        token_count("b_tokens").alias("n_b"),
        "n_groups",
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256"),
        "links",
    )
    with text_job_settings(spark, _ARROW_BATCH_BYTES):
        scored = score_links(aligned)
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of all runs and the collapsed text."""
    collapsed = collapse_periodic_runs(docs.select("doc_id", "text")).withColumn(
        "strongest", most_repeated_run(F.col("runs"))
    )
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length DIV strongest.period AS exponent_milli"),
        F.sha2(F.concat_ws("", run_lines), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def _read_texts(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return read_documents(spark, folder).select("doc_id", "text", *extra_columns)
