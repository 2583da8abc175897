"""Pipeline from raw documents to training tokens. Each stage consumes the previous stage's output.

A stage takes a session, the documents and the corpus directory. All but the last preserve the input
schema. Null texts, null or duplicate ids and empty tables are handled by the underlying operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import decontamination, jaccard_join, jobs, line_dedup, toxicity
from storepulse.session import configure_session, materialize_and_cleanup


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`.

    Nothing is dropped unless the labels include both classes.
    """
    return toxicity.drop_toxic(docs, jobs.fit_toxicity(docs, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update `n_chars`, preserving all rows and null texts."""
    configure_session(spark)
    is_changed = F.col("n_dropped") > 0
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    cleaned_df = line_dedup.drop_repeated_lines(docs)
    return cleaned_df.select(
        F.when(is_changed, row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    configure_session(spark)
    return jaccard_join.deduplicate_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    return jobs.byte_bpe_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    return _run_stages(spark, sf_dir, len(STAGES))


@materialize_and_cleanup
def _run_stages(spark: SparkSession, sf_dir: str, count: int) -> DataFrame:
    """Run the first `count` stages.

    Once a stage's output is materialized, its input and intermediate data are deleted.
    """
    if count > 1:
        docs = _run_stages(spark, sf_dir, count - 1)
    else:
        docs = jobs.read_table(spark, sf_dir, "documents")
    _, stage = STAGES[count - 1]
    return stage(spark, docs, sf_dir)
