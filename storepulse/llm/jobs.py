"""Jobs that run the operators with production settings, given a session and a corpus folder.

The folder contains the Parquet tables `documents`, `pages`, `benchmark`, `labels` and `embeddings`.
Jobs return digests in place of full texts or token lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import (
    byte_bpe,
    decontamination,
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    line_dedup,
    secret_scan,
    sharding,
    token_files,
    toxicity,
    warc,
)
from storepulse.llm.word_cache import get_tokenizer_path
from storepulse.session import configure_session, create_scratch_folder

NUM_SHARDS = 24
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{folder}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Flag a third of the ids as the holdout set for evaluation. Null ids are never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_toxicity(docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    labels = read_table(docs.sparkSession, folder, "labels")
    return toxicity.ToxicityModel.fit(
        docs, labels.filter(~is_held_out(F.col("doc_id")))
    )


def byte_bpe_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenized = byte_bpe.round_trip(docs, get_tokenizer_path("byte_bpe_50k.tiktoken"))
    return tokenized.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents linked to it."""
    classes = jaccard_join.find_similar_documents(
        read_table(spark, folder, "documents")
    )
    return classes.select("row_key.doc_id", "class_id", "n_links", "class_size")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document match benchmark passages, and which items match."""
    hits = decontamination.find_benchmark_hits(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return hits.select(
        "row_key.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive, then read each record back through the URL index."""
    pages = read_table(spark, folder, "pages")
    archive_path = create_scratch_folder(spark).path
    warc.write_archive(pages, archive_path)
    return warc.read_records(pages, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    dataset_path = create_scratch_folder(spark).path
    docs = read_table(spark, folder, "documents")
    token_files.write_token_files(
        docs, dataset_path, get_tokenizer_path("word_bpe_49k.json"), EOS_TOKEN_ID
    )
    return token_files.read_token_files(spark, dataset_path, as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and a digest of the remainder."""
    cleaned = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", digest)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    return (
        fit_toxicity(docs, folder)
        .score(docs.select("doc_id", "text"))
        .select(
            "row.doc_id",
            is_held_out(F.col("row.doc_id")).alias("held_out"),
            "score",
            (F.col("score") >= toxicity.TOXICITY_THRESHOLD)
            .cast("int")
            .alias("predicted"),
        )
    )


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and position within it. Shards are balanced by byte size."""
    sharded = sharding.shard_documents(
        read_table(spark, folder, "documents"), NUM_SHARDS
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    duplicates = exact_dedup.find_exact_duplicates(
        read_table(spark, folder, "documents")
    )
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", digest)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    base_kinds = "assign", "access", "hex"
    return secret_scan.scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with byte-level BPE and decode them again."""
    return byte_bpe_digests(read_table(spark, folder, "documents"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's same-label near-duplicate count, component id and keep flag."""
    components = embedding_dedup.find_similar_embeddings(
        read_table(spark, folder, "embeddings")
    )
    return components.select("row.vec_id", "n_links", "component_id", "kept")
