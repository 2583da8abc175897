import random
from collections import Counter, defaultdict

import pytest

from storepulse.llm import chosen_path, jaccard_join, jobs
from storepulse.llm.components import connected_components
from storepulse.llm.jaccard_join import deduplicate_documents, find_similar_documents
from storepulse.session import create_local_df
from tests.llm.support import documents, generate_text, read_rows, split_words
from tests.support import assert_rows


def build_shingles(text):
    words = split_words(text)
    starts = range(max(len(words) - 4, 1))
    return (
        {tuple(words[start : start + 5]) for start in starts} if words else {text or ""}
    )


def brute_force_classes(rows, threshold=0.8):
    """Return (doc_id, minimum ID in its class, link count, class size) for each row."""
    shingle_sets = [build_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    classes, link_counts = [{i} for i in range(len(rows))], [0] * len(rows)
    for i, shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            n for shingle in shingles for n in inverted_index[shingle]
        ).items():
            if (
                j != i
                and overlap / (len(shingles) + len(shingle_sets[j]) - overlap)
                >= threshold
            ):
                link_counts[i] += 1
                if classes[i] is not classes[j]:
                    merged = classes[i] | classes[j]
                    classes = [
                        merged if n in merged else old for n, old in enumerate(classes)
                    ]
    ids = [
        [rows[n][0] for n in members if rows[n][0] is not None] for members in classes
    ]
    return [
        (doc_id, min(ids[i], default=None), link_counts[i], len(classes[i]))
        for i, (doc_id, _) in enumerate(rows)
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def compute_classes(docs_df, **kwargs):
    result_df = find_similar_documents(docs_df, **kwargs)
    return result_df.select("row_key.doc_id", "class_id", "n_links", "class_size")


def test_classes_and_links_match_brute_force(spark, corpus):
    rows = read_rows(corpus, "documents", "doc_id", "text")
    assert_rows(jobs.near_duplicate_classes(spark, corpus), brute_force_classes(rows))


def test_tiling_large_groups_does_not_drop_or_duplicate_links(spark):
    passage = generate_text(2, 60)
    words = generate_text(3, 600).split()
    texts = [
        *(
            apply_random_edits(generate_text(1, 200), seed, 1 + seed % 3)
            for seed in range(150)
        ),
        *(f"{passage} {generate_text(100 + seed, 50)}" for seed in range(100)),
        *(" ".join(words[start : start + 200]) for start in range(0, 400, 10)),
        *[generate_text(1, 200)] * 30,
    ]
    rows = list(enumerate(texts))
    result_df = compute_classes(
        documents(spark, rows), recall=0.9999, small_bucket=8, block_nodes=32
    )
    assert_rows(result_df, brute_force_classes(rows))


def test_tile_rows_scale_linearly_with_near_duplicate_count(spark, monkeypatch):
    original_tiles = jaccard_join._tiles
    tile_row_counts = []

    def tiles_spy(*args):
        tile_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    for num_duplicates in (100, 400):
        edit_counts = [3, 4, 5, 6] + [1, 2] * (num_duplicates // 2)
        rows = [
            (seed, apply_random_edits(generate_text(1, 200), seed, count))
            for seed, count in enumerate(edit_counts)
        ]
        result_df = compute_classes(
            documents(spark, rows), recall=0.9999, block_nodes=16
        )
        assert_rows(result_df, brute_force_classes(rows))
    assert tile_row_counts[1] <= 5 * tile_row_counts[0] and tile_row_counts[
        1
    ] < 2 * len(rows)


def test_links_pairs_at_threshold_but_not_below(spark):
    rows = []
    for pair in range(200):
        words = [f"w{pair}x{position}" for position in range(104)]
        prefix = words[: 84 if pair % 2 else 83]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(prefix))]
    actual_rows = compute_classes(documents(spark, rows)).collect()
    linked_pairs = {row.doc_id // 2 for row in actual_rows if row.n_links}
    assert linked_pairs <= set(range(1, 200, 2)) and len(linked_pairs) >= 99


def test_dedup_keeps_one_row_per_class_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (4, text),
        (4, text),
        (9, apply_random_edits(text, 1, 1)),
        (None, text),
        (4, "other"),
        (None, "x"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = deduplicate_documents(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df, documents(spark, [(4, text), (4, "other"), (None, "x")])
    )


def test_required_runs_increase_with_depth_and_recall():
    required_runs = chosen_path.required_runs
    assert (
        required_runs(0.9, 0.8, 2)
        < required_runs(0.99, 0.8, 2)
        < required_runs(0.99, 0.8, 6)
    )
    assert required_runs(0.99, 1.0, 6) == 1
    with pytest.raises(ValueError):
        required_runs(1.0, 0.8, 2)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 520)),
        (700, 700),
    ]
    result_df = connected_components(create_local_df(spark, edges, "a long, b long"))
    expected_star = [(node, 500) for node in [*range(501, 520), 900]]
    assert_rows(result_df, [(node, 0) for node in range(1, 100)] + expected_star)
