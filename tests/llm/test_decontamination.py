import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from storepulse.llm.decontamination import find_benchmark_hits, drop_contaminated
from storepulse.llm.inverted_index import InvertedIndex
from storepulse.session import create_local_df
from tests.llm.support import documents, generate_text
from tests.support import assert_rows


def generate_texts(seed, count, max_words):
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("abcde", k=rng.randint(0, max_words)))
        for _ in range(count)
    ]


def find_phrase_spans(words, phrase, slop):
    """Yield the (start, exclusive end) span of every match of `phrase` within `slop`."""
    for start in range(len(words)):
        window = range(start + 1, min(start + len(phrase) + slop, len(words)))
        for rest in combinations(window, len(phrase) - 1):
            if [words[position] for position in (start, *rest)] == phrase:
                yield start, (start, *rest)[-1] + 1


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_segments_and_query_blocks(
    spark, tmp_path, slop
):
    texts = generate_texts(1, 60, 14)
    queries = generate_texts(2, 40, 5)
    index = InvertedIndex.build(
        documents(spark, enumerate(texts)), str(tmp_path / "index")
    )
    queries_df = create_local_df(spark, enumerate(queries), "query_id int, text string")
    matches = index.search(queries_df, slop=slop, block_bytes=300).join(
        index.documents(), ["segment", "slot"]
    )
    actual = matches.select(
        "row_key.doc_id",
        F.col("query_id").cast("int"),
        F.explode(F.sequence("start", F.col("end") - 1)),
    )
    actual = set(map(tuple, actual.collect()))
    expected = {
        (doc_id, query_id, position)
        for doc_id, text in enumerate(texts)
        for query_id, query in enumerate(queries)
        if query
        for start, end in find_phrase_spans(text.split(), query.split(), slop)
        for position in range(start, end)
    }
    # A proximity match is the shortest span around its rarest word, so it may cover fewer words.
    assert actual <= expected if slop else actual == expected
    assert {hit[:2] for hit in actual} == {hit[:2] for hit in expected}


def test_proximity_search_finds_passage_with_inserted_word(spark):
    words = generate_text(1, 10).split()
    docs = documents(
        spark, [(1, " ".join(["start", *words[:5], "inserted", *words[5:], "end"]))]
    )
    benchmark = create_local_df(
        spark, [(7, " ".join(words))], "item_id long, text string"
    )
    assert find_benchmark_hits(docs, benchmark).first().n_hit == 0
    hit = find_benchmark_hits(docs, benchmark, slop=1).first()
    assert (hit.n_hit, hit.items, hit.spans) == (11, ["7"], [(1, 12)])


def test_search_scales_to_long_runs_of_one_word(spark):
    docs = documents(spark, [(1, "la " * 200_000)])
    benchmark = create_local_df(spark, [(1, "la " * 20)], "item_id long, text string")
    hit = find_benchmark_hits(docs, benchmark).first()
    assert (hit.n_words, hit.n_hit, hit.spans) == (200_000, 200_000, [(0, 200_000)])


def test_drops_only_contaminated_rows(spark):
    passage = generate_text(1, 12)
    clean_rows = [
        (1, "same id, but clean"),
        (None, None),
        (3, generate_text(1, 9)),
        (3, generate_text(1, 9)),
    ]
    docs = documents(
        spark, [(1, f"So: {passage.upper()}!"), (None, passage), *clean_rows]
    )
    benchmark = create_local_df(spark, [(1, passage)], "item_id long, text string")
    assert_rows(drop_contaminated(docs, benchmark), documents(spark, clean_rows))
