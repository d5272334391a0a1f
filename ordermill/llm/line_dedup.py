"""Incremental cross-document line deduplication using a log-structured merge (LSM) index.

The index stores the hash of every line seen so far in sorted, bucketed Parquet runs. Each new batch
is checked against the runs with a sort-merge anti join that neither shuffles nor re-sorts them, and
the unseen hashes become a level 0 run. A full level is compacted into a single run on the next
level, so the number of runs joined per batch grows only logarithmically.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordermill.llm.corpus import join_on_document_key, document_key, text_or_empty
from ordermill.llm.expressions import ascii_lower, let
from ordermill.session import session_settings
from ordermill.sources import buckets, files
from ordermill.sources.scratch import new_scratch_dir

_WHITESPACE = " \t\n\v\f\r"
# Use two 64-bit hashes, since a single one would have collisions on a large corpus.
_HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_SCHEMA = StructType(
    [StructField(name, LongType()) for name in (*_HASH_COLUMNS, "owner")]
)
# Without this setting, Spark re-sorts bucketed files even though they are already sorted.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class LineIndex:
    """Index of line hashes from all batches, persisted in a directory that later jobs can reopen.

    Batch ids start at 0. Each batch is committed atomically after its run is written, so a job can
    be retried after failing at any point: replaying a batch returns the same result.
    """

    def __init__(self, spark: SparkSession, index_dir: str, runs_per_level: int = 3):
        if runs_per_level < 2:
            raise ValueError("A level must hold at least two runs.")
        self._spark = spark
        self._folder = index_dir
        self._runs_per_level = runs_per_level
        initial_state = self._state(0)
        self._buckets = (
            initial_state["buckets"]
            if initial_state
            else buckets.shuffle_aligned_bucket_count(spark)
        )

    def dedupe(self, batch_id: int, docs: DataFrame, min_length: int = 10) -> DataFrame:
        """Deduplicate like :func:`dedupe_lines`, also removing lines seen in earlier batches."""
        return _remove_lines(
            docs, self.repeats(batch_id, _hash_lines(docs, min_length))
        )

    def repeats(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Index a batch of hashed lines and return the duplicates, i.e. lines owned by another document."""
        state = self._state(batch_id) or self._add(batch_id, lines)
        new_run = self._read(state["levels"][0][-1])
        hash_conditions = [lines[name] == new_run[name] for name in _HASH_COLUMNS]
        # Including the owner in the join key spreads even the most frequent line across all tasks.
        return lines.join(
            new_run,
            [*hash_conditions, lines["key.doc_id"].eqNullSafe(new_run.owner)],
            "left_anti",
        )

    def levels(self, batch_id: int) -> list[list[str]]:
        """Return the run ids on each level after the given batch was committed."""
        state = self._state(batch_id)
        if state is None:
            raise ValueError(f"Batch {batch_id} has not been added.")
        return state["levels"]

    def _add(self, batch_id: int, lines: DataFrame) -> dict:
        levels = self._compacted(self.levels(batch_id - 1)) if batch_id else [[]]
        new_hashes = lines.groupBy(*_HASH_COLUMNS).agg(
            F.min("key.doc_id").alias("owner")
        )
        for run_id in (run_id for level in levels for run_id in level):
            new_hashes = new_hashes.join(
                self._read(run_id).hint("merge"), _HASH_COLUMNS, "left_anti"
            )
        levels[0].append(self._write(new_hashes))
        state = {"buckets": self._buckets, "levels": levels}
        files.publish_text(self._spark, self._state_path(batch_id), json.dumps(state))
        return state

    def _compacted(self, levels: list[list[str]]) -> list[list[str]]:
        if len(levels[0]) < self._runs_per_level:
            return levels
        merged_run_id = self._write(reduce(DataFrame.union, map(self._read, levels[0])))
        next_level, *higher_levels = levels[1:] or [[]]
        return [[], *self._compacted([[*next_level, merged_run_id], *higher_levels])]

    def _write(self, hashes: DataFrame) -> str:
        run_id = uuid.uuid4().hex
        with session_settings(self._spark, _SORTED_BUCKET_SCAN_CONF):
            buckets.write_bucketed(
                hashes,
                self._run_path(run_id),
                _HASH_COLUMNS,
                self._buckets,
                _HASH_COLUMNS,
            )
        return run_id

    def _read(self, run_id: str) -> DataFrame:
        path = self._run_path(run_id)
        return buckets.read_bucketed(
            self._spark, path, _RUN_SCHEMA, _HASH_COLUMNS, self._buckets, _HASH_COLUMNS
        )

    def _state(self, batch_id: int) -> dict | None:
        if not files.exists(self._spark, self._state_path(batch_id)):
            return None
        return json.loads(files.read_text(self._spark, self._state_path(batch_id)))

    def _state_path(self, batch_id: int) -> str:
        return f"{self._folder}/batches/{batch_id:010d}.json"

    def _run_path(self, run_id: str) -> str:
        return f"{self._folder}/runs/{run_id}"


def dedupe_lines(docs: DataFrame, min_length: int = 10, batches: int = 4) -> DataFrame:
    """Remove lines from ``text`` that also appear in a document with a smaller id.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    ASCII letters; those shorter than ``min_length`` code points after trimming are always kept.
    Adds ``n_lines`` (original line count) and ``dropped_lines`` (zero-based positions). The corpus
    is loaded into a new index in ``batches`` id ranges; the batch count does not affect the result.

    Null or empty text counts as one empty line and is left unchanged; long texts are not truncated.
    Duplicates within a document are kept, and rows with the same id count as one document. Null ids
    sort last. Empty input returns no rows.
    """
    spark = docs.sparkSession
    scratch_dir = new_scratch_dir(spark, "line-index")
    lines = _hash_lines(docs, min_length)
    bounds = _compute_id_bounds(docs, batches)
    above_bound_flags = [
        F.coalesce(F.col("key.doc_id") > bound, F.lit(True)).cast("int")
        for bound in bounds
    ]
    batched_lines = lines.withColumn("batch", sum(above_bound_flags, F.lit(0)))
    batched_lines.write.option("parquet.enable.dictionary", False).parquet(
        f"{scratch_dir}/lines", partitionBy="batch"
    )
    staged_lines = spark.read.schema(batched_lines.schema).parquet(
        files.literal_path(f"{scratch_dir}/lines")
    )

    index = LineIndex(spark, f"{scratch_dir}/index")
    duplicates = [
        index.repeats(n, staged_lines.filter(F.col("batch") == n))
        for n in range(len(bounds) + 1)
    ]
    return _remove_lines(docs, reduce(DataFrame.union, duplicates))


def _compute_id_bounds(docs: DataFrame, batches: int) -> list[int]:
    """Return inclusive upper id bounds for roughly equal-sized batches, omitting the last."""
    quantiles = [n / batches for n in range(1, batches + 1)]
    (bounds,) = docs.agg(
        F.percentile_approx("doc_id", quantiles, 100 * batches)
    ).first()
    return sorted(set(bounds or []))[:-1]


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the document ``key``, ``position`` and hash of each normalized line that meets ``min_length``."""
    return (
        docs.select(document_key(), "text")
        .select("key", F.posexplode(_lines()).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(_WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", ascii_lower(F.col("line")))
        .withColumns(
            dict(zip(_HASH_COLUMNS, (F.xxhash64("line"), F.xxhash64(F.lit(1), "line"))))
        )
        .drop("line")
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    def rebuild_text(lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped_lines"
        )
        return F.array_join(
            F.transform(retained_positions, lambda position: lines[position]), "\n"
        )

    dropped_positions = F.sort_array(F.collect_set("position")).alias("dropped_lines")
    is_unchanged = F.isnull("dropped_lines")
    return join_on_document_key(
        docs, duplicates.groupBy("key").agg(dropped_positions)
    ).withColumns(
        {
            "text": F.when(is_unchanged, F.col("text")).otherwise(
                let(_lines(), rebuild_text)
            ),
            "dropped_lines": F.coalesce("dropped_lines", F.array()),
            "n_lines": F.size(_lines()).cast("long"),
        }
    )
