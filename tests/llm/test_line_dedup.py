from storepulse.folders import StorageFolder
from storepulse.llm.line_dedup import (
    LineRuns,
    apply_runs,
    drop_repeated_lines,
    hash_lines,
)
from tests.llm.support import BOILERPLATE, documents, generate_text
from tests.support import assert_rows, get_executed_plan, find_shuffled_scans


def select_kept_texts(cleaned_df):
    return cleaned_df.select("row.doc_id", "kept_text")


def test_drops_long_frequent_lines_except_in_max_id_document(spark):
    infrequent_line = "this line is in two documents"
    short_line = "nineteen characters"
    docs_df = documents(
        spark,
        [
            (1, f"{BOILERPLATE}\n{infrequent_line}\n{short_line}\n{infrequent_line}"),
            (2, f" {BOILERPLATE.upper()}\r\n{short_line}\n{infrequent_line}"),
            (3, f"{BOILERPLATE}\n{short_line}\n{BOILERPLATE}"),
        ],
    )
    cleaned_df = drop_repeated_lines(docs_df, batches=2)
    assert_rows(
        select_kept_texts(cleaned_df),
        [
            (1, f"{infrequent_line}\n{short_line}\n{infrequent_line}"),
            (2, f"{short_line}\n{infrequent_line}"),
            (3, f"{BOILERPLATE}\n{short_line}\n{BOILERPLATE}"),
        ],
    )
    assert cleaned_df.select("row.*").columns == docs_df.columns
    assert not any(
        keyword in get_executed_plan(cleaned_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_out_of_order_batches_are_compacted_and_resumable(spark, tmp_path):
    def make_text(doc_id):
        return "\n".join(
            generate_text(seed, 8) for seed in (0, 1 + doc_id // 3, 100 + doc_id // 2)
        )

    def make_batch(*ids):
        return documents(spark, [(doc_id, make_text(doc_id)) for doc_id in ids])

    runs = LineRuns(StorageFolder(spark, str(tmp_path)), runs_per_level=2)
    for ids in [(4, 6, 8), (1, 2), (9, 0)]:
        runs = runs.add(hash_lines(make_batch(*ids)))
    runs.save()
    assert [run.level for run in runs.runs] == [1, 0]
    runs = LineRuns.open(spark, str(tmp_path)).add(hash_lines(make_batch(3, 5, 7)))
    assert [run.level for run in runs.runs] == [2]

    all_docs_df = make_batch(*range(10))
    incremental_df = apply_runs(all_docs_df, hash_lines(all_docs_df), runs)
    assert_rows(
        select_kept_texts(incremental_df),
        select_kept_texts(drop_repeated_lines(all_docs_df, batches=1)),
    )


def test_new_batch_skips_lines_resolved_by_existing_runs(spark, tmp_path):
    runs = LineRuns(StorageFolder(spark, str(tmp_path)))
    runs = runs.add(hash_lines(documents(spark, [(n, BOILERPLATE) for n in (7, 8, 9)])))
    runs = runs.add(
        hash_lines(documents(spark, [(1, BOILERPLATE), (2, generate_text(1, 10))]))
    )
    assert [row.owner for row in spark.read.parquet(runs.runs[-1].path).collect()] == [
        2
    ]


def test_stored_runs_are_joined_without_a_shuffle(spark, tmp_path):
    lines_df = hash_lines(documents(spark, [(n, BOILERPLATE) for n in (7, 8, 9)]))
    runs = LineRuns(StorageFolder(spark, str(tmp_path)), bucket_count=3).add(lines_df)
    entries_df = runs.buckets.deal(
        lines_df.selectExpr("hash", "row_key.doc_id AS owner")
    )
    joined_df = runs.unsettled(entries_df, runs.runs[0])
    assert "SortMergeJoin" in get_executed_plan(joined_df) and not find_shuffled_scans(
        joined_df
    )
