"""Line-level deduplication across documents, using only built-in Spark functions.

Line statistics are stored LSM-style, in levels of sorted runs of line hashes. Each batch of
documents is sort-merge anti-joined against the existing runs, and the entries that can still affect
the result are written as a new run. A full level is compacted into one run at the next level, so a
hash is rewritten only once per level and a batch is joined against only a few runs. All runs share
the same bucketing, so the joins never shuffle them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.folders import StorageFolder
from storepulse.llm.documents import to_keyed_rows, lower_ascii, row_key, sanitize_text
from storepulse.session import materialize, create_scratch_folder
from storepulse.sources.buckets import BucketSpec

MIN_LINE_LENGTH = 20
MIN_DOCUMENTS = 3
NUM_BATCHES = 4
RUNS_PER_LEVEL = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"
RUN_SCHEMA = "hash binary, documents long, owner long"


@dataclass(frozen=True)
class Run:
    level: int
    path: str


@dataclass(frozen=True)
class LineRuns:
    """Tracks each line hash's document count and owner, the largest document id containing it.

    Instances are immutable: `add` writes new runs and returns a new version, so a failed batch
    leaves the previous version intact. Each document id must appear in only one batch.
    """

    folder: StorageFolder
    min_documents: int = MIN_DOCUMENTS
    runs_per_level: int = RUNS_PER_LEVEL
    runs: tuple[Run, ...] = ()
    version: int = 0
    # Defaults to the session's shuffle partition count at the time the first batch is added.
    bucket_count: int | None = None

    def __post_init__(self) -> None:
        if self.runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")

    def add(self, lines: DataFrame) -> LineRuns:
        """Ingest a batch of `hash_lines` output and compact any levels that become full."""
        entries = lines.groupBy("hash").agg(
            F.count_distinct(F.struct("row_key.doc_id")).alias("documents"),
            F.max("row_key.doc_id").alias("owner"),
        )
        entries = self.buckets.deal(entries)
        for run in self.runs:
            entries = self.unsettled(entries, run)
        runs = [*self.runs, self._write(entries, 0)]
        level = 0
        while (
            len(level_runs := [run for run in runs if run.level == level])
            >= self.runs_per_level
        ):
            level += 1
            runs[-len(level_runs) :] = [self._write(self._merged(level_runs), level)]
        bucket_count = self.buckets.count
        return replace(
            self, runs=tuple(runs), version=self.version + 1, bucket_count=bucket_count
        )

    @property
    def buckets(self) -> BucketSpec:
        default_spec = BucketSpec.sized_for(self.folder.spark, ["hash"])
        return replace(default_spec, count=self.bucket_count or default_spec.count)

    def repeated(self) -> DataFrame:
        """Return `hash` and `owner` for lines that occur in at least `min_documents` documents."""
        merged = self._merged(self.runs)
        return merged.filter(F.col("documents") >= self.min_documents).select(
            "hash", "owner"
        )

    def save(self) -> None:
        """Write this version's manifest so that a later application can `open` it."""
        run_structs = [F.struct(F.lit(run.level), F.lit(run.path)) for run in self.runs]
        manifest = self.folder.spark.range(1, numPartitions=1).select(
            F.lit(self.version).alias("version"),
            F.lit(self.min_documents).alias("min_documents"),
            F.lit(self.runs_per_level).alias("runs_per_level"),
            F.lit(self.buckets.count).alias("bucket_count"),
            F.array(*run_structs)
            .cast("array<struct<level int, path string>>")
            .alias("runs"),
        )
        manifest.write.mode("append").parquet((self.folder / "versions").path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LineRuns:
        """Load the latest version saved under `path`."""
        folder = StorageFolder(spark, path)
        manifest = (
            spark.read.parquet((folder / "versions").path)
            .orderBy(F.desc("version"))
            .first()
        )
        runs = tuple(Run(*run) for run in manifest.runs)
        return cls(folder, **(manifest.asDict() | {"runs": runs}))

    def unsettled(self, entries: DataFrame, run: Run) -> DataFrame:
        """Drop entries whose line is already repeated in `run` and whose owner cannot change."""
        run_entries = self.buckets.read(self.folder.spark, run.path, RUN_SCHEMA)
        repeated_entries = run_entries.filter(F.col("documents") >= self.min_documents)
        known_owners = repeated_entries.select(
            F.col("hash").alias("known"), F.col("owner").alias("known_owner")
        )
        owner_unchanged = F.col("owner").isNull() | (
            F.col("owner") <= F.col("known_owner")
        )
        same_hash = F.col("hash") == F.col("known")
        return entries.join(
            known_owners.hint("merge"), same_hash & owner_unchanged, "left_anti"
        )

    def _merged(self, runs: Sequence[Run]) -> DataFrame:
        """Aggregate the entries of `runs` by hash.

        Reads plain Parquet because Spark 4.1 can group a union of bucketed scans incorrectly.
        """
        entries = self.folder.spark.read.schema(RUN_SCHEMA).parquet(
            *(run.path for run in runs)
        )
        agg_exprs = F.sum("documents").alias("documents"), F.max("owner").alias("owner")
        return entries.groupBy("hash").agg(*agg_exprs)

    def _write(self, entries: DataFrame, level: int) -> Run:
        run = Run(level, (self.folder / f"level-{level}-{uuid.uuid4().hex[:16]}").path)
        self.buckets.write(entries, run.path)
        return run


def hash_lines(docs: DataFrame, min_length: int = MIN_LINE_LENGTH) -> DataFrame:
    """Return `row_key`, zero-based `line_no` and a 128-bit `hash` for each normalized line.

    Lines shorter than `min_length` after trimming are skipped.
    """
    lines = docs.select(
        row_key().alias("row_key"), _split_lines().alias("lines")
    ).select("row_key", F.posexplode("lines").alias("line_no", "line"))
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    digest = F.unhex(F.left(F.sha2(lower_ascii(F.col("trimmed")), 256), F.lit(32)))
    return (
        lines.select("row_key", "line_no", trimmed.alias("trimmed"))
        .filter(F.length("trimmed") >= min_length)
        .select("row_key", "line_no", digest.alias("hash"))
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_LINE_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Return each input row as the struct `row`, with `kept_text`, `n_lines` and `n_dropped`.

    Texts are split on line feeds; a null or empty text is one empty line. Lines are normalized for
    comparison by trimming whitespace and lowercasing A-Z. A normalized line of at least
    `min_length` code points that occurs in at least `min_documents` documents is kept only in the
    document with the largest id, which retains all its occurrences. Rows that share an id count as
    one document, as do all rows with a null id, which ranks lowest. Every row is returned, even if
    all its lines are dropped. Empty input returns no rows.

    Documents are ingested in `batches` id ranges, largest ids first, so that most repeated lines
    are resolved early. The result does not depend on the number of batches.
    """
    lines = materialize(hash_lines(docs, min_length))
    runs = LineRuns(create_scratch_folder(docs.sparkSession), min_documents)
    batch_col = _batch_number(lines, batches)
    for batch_idx in range(batches):
        runs = runs.add(lines.filter(batch_col == batch_idx))
    return apply_runs(docs, lines, runs)


def apply_runs(docs: DataFrame, lines: DataFrame, runs: LineRuns) -> DataFrame:
    """Like `drop_repeated_lines`, for documents whose `hash_lines` output is already in `runs`."""
    dropped_lines = materialize(
        lines.join(materialize(runs.repeated()), "hash")
        .filter(~F.col("row_key.doc_id").eqNullSafe(F.col("owner")))
        .groupBy("row_key")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    doc_lines = to_keyed_rows(docs).join(dropped_lines, "row_key", "left")
    doc_lines = doc_lines.select(
        "row", "dropped", _split_lines("row.text").alias("lines")
    )
    kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    is_unchanged = F.col("dropped").isNull()
    return doc_lines.select(
        "row",
        F.when(is_unchanged, sanitize_text("row.text"))
        .otherwise(kept_text)
        .alias("kept_text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(is_unchanged, 0)
        .otherwise(F.size("dropped"))
        .cast("long")
        .alias("n_dropped"),
    )


def _split_lines(column: str = "text") -> Column:
    return F.split(sanitize_text(column), "\n")


def _batch_number(lines: DataFrame, batches: int) -> Column:
    """Return a batch index that range-partitions lines about evenly by descending document id."""
    doc_id = F.col("row_key.doc_id")
    quantiles = [batch_idx / batches for batch_idx in range(batches)]
    boundaries = lines.agg(F.percentile_approx(doc_id, quantiles, 100)).first()[0] or []
    below_flags = [
        F.coalesce(doc_id < boundary, F.lit(True)).cast("int")
        for boundary in boundaries[1:]
    ]
    return sum(below_flags, F.lit(0))
