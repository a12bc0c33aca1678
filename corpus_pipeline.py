"""Four-stage pipeline that converts raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written to Parquet and read
back as the next stage's ``docs``, so losing an executor only recomputes tasks from one stage. All
stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from dimwright.llm.byte_bpe import tokenizer_file
from dimwright.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from dimwright.llm.line_dedup import drop_repeated_lines
from dimwright.llm.near_duplicates import drop_near_duplicates
from dimwright.llm.packing import chunk_documents, pack_pieces
from dimwright.llm.queries import BYTE_BPE_FILE
from dimwright.sources.scratch import new_scratch_folder

MIN_LANGUAGE_SCORE = 0.5


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Nest the input row in a struct so columns added by an operator cannot overwrite it."""
    return docs.selectExpr("doc_id", "text", "struct(*) AS original").withColumn(
        "original", col("original").withField("text", lit(""))
    )


def _unpack_original_row(df: DataFrame) -> DataFrame:
    original = col("original").withField("text", col("text"))
    return df.select(original.alias("original")).select("original.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not mostly in one of the labelled languages.

    The model is trained on the input's ``lang`` column. If no document is labelled, all are dropped.
    """
    predictions = identify_languages(
        _pack_original_row(docs), train_language_model(docs)
    )
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return _unpack_original_row(predictions.filter(is_known))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by at least five documents and update ``n_chars``.

    Only the first document keeps the line. Documents reduced to whitespace are dropped.
    """
    is_emptied = (col("n_dropped") > 0) & ~col("text").rlike(r"\S")
    cleaned = _unpack_original_row(
        drop_repeated_lines(_pack_original_row(docs)).filter(~is_emptied)
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, 0.8 similarity)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into 1,024-token sequences."""
    return pack_pieces(
        chunk_documents(docs, tokenizer_file(BYTE_BPE_FILE)), docs.count()
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to a new folder in ``output_dir``, or by default to scratch storage that lasts
    until the application ends. Empty input is supported. See each operator for its edge cases.
    """
    folder = output_dir or new_scratch_folder(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
