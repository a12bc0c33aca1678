"""Predefined corpus jobs over the ``documents``, ``embeddings`` or files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dimwright.llm.byte_bpe import tokenizer_file
from dimwright.llm.embedding_dedup import near_duplicate_vectors
from dimwright.llm.fingerprints import fingerprint_documents
from dimwright.llm.fixity import audit_replicas
from dimwright.llm.language import identify_languages, train_language_model
from dimwright.llm.licences import scan_licences
from dimwright.llm.line_dedup import drop_repeated_lines
from dimwright.llm.near_duplicates import near_duplicate_groups
from dimwright.llm.packing import chunk_documents, pack_pieces
from dimwright.llm.sentence_pieces import encode_n_best
from dimwright.llm.token_counts import count_tokens, list_token_files
from dimwright.sources.filesystem import HadoopFolder

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence texts and notices in each document."""
    return scan_licences(_read_documents(spark, data_dir))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate frequent lines, keeping each in its last document, and report document stats."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    return drop_repeated_lines(documents, keep="last").selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def best_segmentations(
    spark: SparkSession,
    data_dir: str,
    *,
    n_best: int = 4,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the ``n_best`` SentencePiece segmentations of each document."""
    model_path = tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir)
    return encode_n_best(_read_documents(spark, data_dir), model_path, n_best=n_best)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint of each document for similarity estimation."""
    return fingerprint_documents(_read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def near_duplicate_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 3,
    threshold: float = 0.85,
) -> DataFrame:
    """Cluster documents by word shingle similarity and mark the first of each cluster as kept."""
    documents = _read_documents(spark, data_dir)
    return near_duplicate_groups(
        documents, shingle_words=shingle_words, threshold=threshold
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Assign each document piece a training sequence and offset, keeping padding low."""
    documents = _read_documents(spark, data_dir)
    tokenizer_path = tokenizer_file(BYTE_BPE_FILE, tokenizer_dir)
    pieces = chunk_documents(documents, tokenizer_path, capacity=capacity).selectExpr(
        "doc_id", "start", "length", "crc32(token_ids) AS ids_crc32", "doc_tokens"
    )
    return pack_pieces(pieces, documents.count(), capacity=capacity)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training to measure accuracy."""
    held_out = expr("crc32(CAST(doc_id AS STRING)) % 4 <=> 2")
    documents = _read_documents(spark, data_dir)
    model = train_language_model(documents.filter(~held_out))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.93,
    audit_every: int = 50,
) -> DataFrame:
    """Cluster same-label embeddings by cosine similarity and keep the first of each cluster."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return near_duplicate_vectors(
        embeddings, threshold=threshold, audit_every=audit_every
    )


def archive_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrupt WARC records, treating each subdirectory of ``data_dir`` as a replica."""
    replica_names = HadoopFolder(spark, data_dir).names()
    return audit_replicas(spark, {name: f"{data_dir}/{name}" for name in replica_names})


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    *,
    separator: int = 50256,
    token_type: str = "<u2",
) -> DataFrame:
    """Index documents and their token counts in the flat .bin token files under ``data_dir``."""
    return count_tokens(
        list_token_files(spark, data_dir), separator, token_type=token_type
    ).drop("root")
