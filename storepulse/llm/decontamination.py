"""Detect and remove training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.documents import exclude_rows
from storepulse.llm.inverted_index import InvertedIndex
from storepulse.session import materialize, create_scratch_folder

WINDOW_WORDS = 10


def find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return `row_key`, `n_words`, `n_hit` and the sorted matching `items` and word `spans` per row.

    `benchmark` has `item_id` and `text` columns. Every n-gram of `window` words in an item is
    searched for; shorter items are matched in full. A word counts as a hit if it is part of any
    match. A match may contain up to `slop` intervening words, which also count as hits.

    Null texts have no words, so they never match. Item ids are compared as strings; rows with the
    same id form one item, and a null id is treated as the empty string. Duplicate documents each
    get an output row, and empty input yields no rows.
    """
    index = InvertedIndex.build(
        docs, (create_scratch_folder(docs.sparkSession) / "postings").path
    )
    return find_hits_in_index(index, benchmark, window, slop)


def find_hits_in_index(
    index: InvertedIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Like `find_benchmark_hits`, but query a stored index that can be reused across benchmarks."""
    queries = benchmark.select(F.col("item_id").alias("query_id"), "text")
    hits_per_doc = (
        index.search(queries, window, slop)
        .groupBy("segment", "slot")
        .agg(
            F.array_sort(F.collect_set("query_id")).alias("items"),
            F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        )
    )
    spans = F.coalesce("spans", F.array())
    return (
        index.documents()
        .join(hits_per_doc, ["segment", "slot"], "left")
        .select(
            "row_key",
            "n_words",
            _count_covered_words(spans).alias("n_hit"),
            F.coalesce("items", F.array()).alias("items"),
            spans.alias("spans"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs` that have no benchmark hits."""
    hits = find_benchmark_hits(docs, benchmark, window).filter(F.col("n_hit") > 0)
    return exclude_rows(docs, materialize(hits.select("row_key").distinct()))


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        word_count = acc.words + max_end - F.greatest(acc.reach, span.start)
        return F.struct(max_end.alias("reach"), word_count.alias("words"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("reach"), zero.alias("words")), merge_span
    ).words
