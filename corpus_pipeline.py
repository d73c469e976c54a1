"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input folder. All but the last preserve the input
columns and update ``n_chars`` when the text changes. Columns outside the ``documents`` schema pass through
regardless of name, nulls in ``lang``, ``source`` and ``doc_id`` are preserved, and empty input produces
empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.llm.frames import IsolatedFrame, text_job_settings
from bounceback.llm.jaccard_join import JaccardJoin
from bounceback.llm.line_dedup import remove_cross_site_lines
from bounceback.llm.packing import chunk_documents, pack_chunks
from bounceback.llm.personal_data import find_personal_data
from bounceback.llm.quality_rules import apply_quality_rules, meets_retention_thresholds
from bounceback.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, read_documents
from bounceback.llm.vocabulary import Vocabulary, default_tokenizer_path
from bounceback.session import start_session
from bounceback.sources.storage import JobOutput, create_scratch_folder
from bounceback.sources.tables import table_path

# Shuffles grow each executor's heap to its limit, leaving little memory for Python workers.
# A smaller batch size never truncates or drops text.
_ARROW_BATCH_BYTES = 8 << 20


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts, and remove failing lines from the rest.

    Duplicate rows get the same result.
    """
    isolated = IsolatedFrame(docs, "text")
    return _replace_text(
        isolated, apply_quality_rules(isolated.rows).where("kept"), "clean_text"
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in five or more sources from all but their first document, and drop the resulting stubs.

    Documents that lose lines are rechecked against the quality thresholds for word count and removed text. This drops
    a mirrored article with one unique line, whose remaining text would no longer be detected as a near-duplicate. Null
    and empty texts pass through unchanged. Duplicate rows are cleaned identically.
    """
    isolated = IsolatedFrame(docs, "doc_id", "text", "source")
    with text_job_settings(spark):
        cleaned = remove_cross_site_lines(isolated.rows, keep_first=True)
    should_keep = (F.col("n_removed_lines") == 0) | meets_retention_thresholds(
        F.col("text"), F.col("clean_text")
    )
    return _replace_text(isolated, cleaned.where(should_keep), "clean_text")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster linked by a Jaccard similarity of at least 0.8 on 5-word shingles.

    Null and empty texts never match and are kept. Duplicate rows are reduced to one.
    """
    with text_job_settings(spark, _ARROW_BATCH_BYTES):
        return JaccardJoin(shingle_words=5, threshold=0.8).drop_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped, and null and empty texts are unchanged."""
    isolated = IsolatedFrame(docs, "text")
    return _replace_text(isolated, find_personal_data(isolated.rows), "masked_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its tokens and position in a sequence. Only ``doc_id`` passes through.

    A null or empty text becomes a single end-of-document token, and duplicate rows are packed once per occurrence.
    """
    vocabulary = Vocabulary(spark, default_tokenizer_path())
    chunks = chunk_documents(
        docs.select("doc_id", "text"), vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    with text_job_settings(spark, _ARROW_BATCH_BYTES):
        return pack_chunks(
            chunks.withColumn("ids_crc32", F.crc32("tokens")), SEQUENCE_TOKENS
        )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on a folder's documents, writing stage outputs to the shared checkpoint folder."""
    return run_resumable(spark, sf_dir, create_scratch_folder(spark, "corpus"))


def run_resumable(spark: SparkSession, sf_dir: str, output_folder: str) -> DataFrame:
    """Write each stage's output as Parquet under the stage name. A rerun resumes from the first missing output."""
    output = JobOutput(
        spark,
        output_folder,
        [table_path(sf_dir, "documents")],
        [name for name, _ in STAGES],
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.table(name, partial(stage, spark, docs, sf_dir))
    return docs


def _replace_text(
    isolated: IsolatedFrame, rows: DataFrame, new_text_col: str
) -> DataFrame:
    docs = isolated.result(rows.withColumn("text", F.col(new_text_col)))
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, mask and pack a folder's documents."
    )
    parser.add_argument("input", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a folder for the result of each stage")
    arguments = parser.parse_args()
    run_resumable(start_session("corpus"), arguments.input, arguments.output)
