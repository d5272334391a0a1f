"""A versioned, merge-on-read Parquet table with atomic upserts.

Plain Parquet has no MERGE, and corrections are spread so evenly across keys that copy-on-write
would rewrite the whole table for every batch. Instead, each write adds a directory, called a
*segment*, and then commits a small numbered manifest listing the segments of the new version::

    <table>/data/<unique name>/*.parquet
    <table>/versions/0000000007.json

On read, later segments override earlier ones by key. Files are immutable, so a failed write is
never visible, and any earlier version can be read or restored. Writers use optimistic concurrency:
if two overlap, the second commit fails.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.operators.keyed import keep_last, upsert, build_upsert_history
from ordermill.session import broadcast_threshold_bytes, session_settings
from ordermill.sources import files
from ordermill.sources.buckets import (
    bucket_count,
    copy_bucketed,
    read_bucketed,
    register_external_table,
    small_bucket_count,
    in_memory_sort_conf,
    write_bucketed,
    write_in_place,
)

MAX_SEGMENTS = 16
# Upserts up to this size are cheap to merge on every read, regardless of table size.
SMALL_UPSERTS_BYTES = 2**28
# In-memory size of a row containing a single numeric key.
_KEY_BYTES = 16


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table after this job read it. It is safe to rerun this job."""


@dataclass(frozen=True)
class Segment:
    """A directory of rows with unique keys, bucketed by key into ``buckets`` files if set."""

    path: str
    byte_count: int
    buckets: int | None = None


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    ``marks`` holds each writer's progress marker and is carried forward between versions. Markers
    are committed atomically with the data, so a restarted job resumes from them. ``note`` holds
    metadata for this commit only. ``changed_in`` is the number of the last version that changed
    any row. ``rewritten`` maps the paths of rewritten historical segments to their replacements.
    """

    number: int
    changed_in: int
    segments: tuple[Segment, ...]
    marks: Mapping[str, Any]
    note: Mapping[str, Any]
    rewritten: Mapping[str, Segment] = field(default_factory=dict)


class StoredTable:
    """A versioned table stored at ``path``, created empty if it does not exist.

    Without a ``key``, upserts are plain appends. Compaction sorts each file by ``sort_by`` to
    enable data skipping on those columns. Upserts use the bucket count of the base (first) segment,
    which is bucketed from the first write if ``bucketed`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        bucketed: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.sort_by = list(sort_by or key)
        self._bucketed = bucketed
        # Spark only recognizes that a union of segments preserves bucketing if the key is aliased.
        self._aliases = {column: f"stored_{column}" for column in key}
        self._same_key = " AND ".join(map(" = ".join, self._aliases.items()))
        self._built_on: int | None = None
        self._versions: dict[int, Version] = {}
        self._latest_seen = (
            files.count_matches(spark, f"{self.path}/versions", "*.json") - 1
        )
        if self._latest_seen < 0:
            self._write_version(Version(0, 0, (), {}, {}))

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return True if a table exists at ``path``."""
        return files.exists(spark, f"{path}/versions")

    def current(self) -> Version:
        """Return the latest version committed by any writer."""
        while files.exists(self.spark, self._version_path(self._latest_seen + 1)):
            self._latest_seen += 1
        return self.version(self._latest_seen)

    def version(self, number: int) -> Version:
        """Return a version by number. Version numbers are consecutive, starting at 0."""
        if number not in self._versions:
            manifest = json.loads(
                files.read_text(self.spark, self._version_path(number))
            )
            manifest["segments"] = tuple(
                Segment(**segment) for segment in manifest["segments"]
            )
            manifest["rewritten"] = {
                old_path: Segment(**s)
                for old_path, s in manifest.get("rewritten", {}).items()
            }
            self._versions[number] = Version(**manifest)
        return self._versions[number]

    def mark(self, name: str) -> Any:
        """Return the current value of a progress marker, or None if it is unset."""
        return self.current().marks.get(name)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot, by default the current version. Later writes do not affect it."""
        return self.read_segments((version or self.current()).segments)

    def read_segments(self, segments: Sequence[Segment]) -> DataFrame:
        """Read and merge segments, with later ones overriding earlier ones by key.

        The first segment is the large base, which is only filtered by the keys of the others. This
        needs no shuffle if it is bucketed, and no shuffle of the base if the keys can be broadcast.
        """
        segments = self._standing_for(segments)
        if not segments:
            return self.spark.createDataFrame([], self.schema).limit(0)
        if len(segments) == 1:
            return self._scan(segments[0])
        if not self.key:
            paths = (
                files.literal_path(self._location(segment.path)) for segment in segments
            )
            return self.spark.read.schema(self.schema).parquet(*paths)
        base, *upserts = segments
        changes_df = self.stack(upserts).withColumnsRenamed(self._aliases)
        key_cols = list(self._aliases.values())
        latest_df = (
            changes_df
            if len(upserts) == 1
            else keep_last(changes_df, key_cols, ["step"])
        )
        keys_df = (
            changes_df.hint("shuffle_hash")
            if _keys_fit_in_memory(base, upserts)
            else changes_df
        )
        target_df = self._scan(base).withColumnsRenamed(self._aliases)
        return upsert(
            target_df, latest_df.drop("step"), key_cols, keys_of=keys_df
        ).toDF(*self.schema.names)

    def beside(self, rows: DataFrame, struct_name: str) -> DataFrame:
        """Left join ``rows`` to the table by key, adding the stored row as a nullable struct.

        If the table is bucketed, only ``rows`` is shuffled.
        """
        key_cols = (
            F.col(column).alias(alias) for column, alias in self._aliases.items()
        )
        stored_df = self.read().select(*key_cols, F.struct("*").alias(struct_name))
        return rows.join(stored_df, F.expr(self._same_key), "left").drop(
            *self._aliases.values()
        )

    def read_with_earlier(self, version: Version, struct_name: str) -> DataFrame:
        """Read each current row with its values in an earlier version as a struct (null if absent).

        Only keys written since that version can differ, so only those rows are joined to it.
        """
        current = self.current()
        row_struct = F.struct(*self.schema.names).alias(struct_name)
        current_df = self.read(current)
        changed_segments = self._written_between(version, current)
        if not changed_segments:
            return current_df.select("*", row_struct)
        key_cols = [
            F.col(column).alias(alias) for column, alias in self._aliases.items()
        ]
        keys_df = self.stack(changed_segments).select(*key_cols)
        join_cond = F.expr(self._same_key)
        if current.segments and _keys_fit_in_memory(
            current.segments[0], changed_segments
        ):
            keys_df = keys_df.hint("shuffle_hash")
        previous_df = (
            self.read(version)
            .join(keys_df, join_cond, "semi")
            .select(*key_cols, row_struct)
        )
        changed_df = current_df.join(keys_df, join_cond, "semi").join(
            previous_df, join_cond, "left"
        )
        unchanged_df = current_df.join(keys_df, join_cond, "anti").select(
            "*", row_struct
        )
        return unchanged_df.union(changed_df.drop(*self._aliases.values()))

    def select_statement(self) -> str:
        """Return SQL equivalent to :meth:`read` on a keyed table, for use in a persistent view."""
        columns = ", ".join(self.schema.names)
        table_names = [
            register_external_table(
                self.spark, self.location(s), self.schema, self.key, s.buckets
            )
            for s in self.current().segments
        ]
        if not table_names:
            nulls = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
            return f"SELECT {', '.join(nulls)} WHERE false"
        if len(table_names) == 1:
            return f"SELECT {columns} FROM {table_names[0]}"
        aliases = {
            column: self._aliases.get(column, column) for column in self.schema.names
        }
        aliased_cols = ", ".join(map(" AS ".join, aliases.items()))
        changes_sql = " UNION ALL ".join(
            f"SELECT {aliased_cols}, {step} AS step FROM {name}"
            for step, name in enumerate(table_names[1:])
        )
        key_cols = ", ".join(self._aliases.values())
        row_number_sql = (
            f"row_number() OVER (PARTITION BY {key_cols} ORDER BY step DESC)"
        )
        return f"""
            SELECT {columns} FROM {table_names[0]}
            ANTI JOIN (SELECT {key_cols} FROM ({changes_sql})) ON {self._same_key}
            UNION ALL SELECT {", ".join(aliases.values())}
            FROM (SELECT *, {row_number_sql} AS age FROM ({changes_sql})) WHERE age = 1
        """

    def stack(self, segments: Sequence[Segment]) -> DataFrame:
        """Union segments, adding each segment's 1-based position as ``step``."""
        segment_dfs = (
            self._scan(segment).selectExpr("*", f"{step} AS step")
            for step, segment in enumerate(self._standing_for(segments), start=1)
        )
        return reduce(DataFrame.union, segment_dfs)

    def location(self, segment: Segment) -> str:
        """Return the directory of a segment."""
        return self._location(segment.path)

    def read_states(self, start: Version, upserts: Sequence[Segment]) -> DataFrame:
        """Read the table state at ``start`` and after each upsert, in a single scan.

        Adds a ``states`` bitmask column: bit 0 is set on rows present in ``start``, and bit *i* on
        rows present after the *i*-th upsert.
        """
        if not upserts:
            return self.read(start).withColumn("states", F.lit(1).cast("bigint"))
        target_df = self.read(start).withColumnsRenamed(self._aliases)
        changes_df = self.stack(upserts).withColumnsRenamed(self._aliases)
        history_df = build_upsert_history(
            target_df, changes_df, list(self._aliases.values()), len(upserts)
        )
        return history_df.toDF(*self.schema.names, "states")

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Reject commits inside the block if another job has committed since the block began.

        The check is optimistic, so a killed job cannot leave a stale lock.
        """
        self._built_on = self.current().number
        try:
            yield
        finally:
            self._built_on = None

    def stage(self, rows: DataFrame, buckets: int | None = None) -> Segment:
        """Write rows with unique keys as an uncommitted segment, not yet visible to readers."""
        buckets = buckets or self._buckets()
        return self._segment(
            self._write(rows.selectExpr(*self.schema.names), buckets), buckets
        )

    def stage_each(
        self, rows: DataFrame, label: Column, labels: Sequence[Any], row_count: int = 0
    ) -> list[Segment]:
        """In one pass, stage a segment for each of ``labels``, the dates or numbers in ``label``.

        If ``row_count`` is large, the rows are bucketed via intermediate unbucketed Parquet files,
        which are far smaller than the equivalent shuffle data.
        """
        buckets = self._buckets()
        labelled_df = rows.select(*self.schema.names, label.alias("label"))
        if not buckets or self._are_few(row_count):
            return self._write_each(labelled_df, "label", labels, buckets)
        with session_settings(self.spark, in_memory_sort_conf(self.spark)):
            unbucketed_segments = self._write_each(labelled_df, "label", labels, None)
        with self._discarding(unbucketed_segments):
            return self._in_buckets(unbucketed_segments, buckets)

    def publish(
        self,
        segment: Segment,
        marks: Mapping[str, Any] | None = None,
        commit_metadata: Mapping[str, Any] | None = None,
    ) -> Version:
        """Commit a staged segment as an upsert: update matching keys and insert the rest."""
        parent = self.current()
        merged_marks = {**parent.marks, **(marks or {})}
        return self._advance(
            parent, (*parent.segments, segment), merged_marks, commit_metadata
        )

    def upsert(
        self, rows: DataFrame, marks: Mapping[str, Any] | None = None
    ) -> Version:
        """Stage and commit rows, which must have unique keys."""
        return self.publish(self.stage(rows), marks)

    def replace(
        self,
        rows: DataFrame,
        marks: Mapping[str, Any] | None = None,
        buckets: int | None = None,
    ) -> Version:
        """Atomically overwrite the table with ``rows``, clearing all previous progress markers."""
        return self._advance(self.current(), (self.stage(rows, buckets),), marks or {})

    def adopt(self, parquet_path: str) -> Version:
        """Register existing Parquet data as the table's content without copying or modifying it."""
        segment = self._segment(files.qualify_path(self.spark, parquet_path))
        return self._advance(self.current(), (segment,), {})

    def restore(self, version: Version) -> Version:
        """Restore an earlier version's rows and progress markers in a metadata-only commit."""
        return self._advance(
            self.current(), self._standing_for(version.segments), version.marks
        )

    def rewrite_history(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> list[Segment]:
        """Atomically apply a key-preserving transformation to every version.

        Returns the superseded segments, which are no longer read by any version.
        """
        parent = self.current()
        all_segments = [
            s
            for number in range(parent.number + 1)
            for s in self.version(number).segments
        ]
        resolved_segments = dict(zip(all_segments, self._standing_for(all_segments)))
        replacements = {
            s: self.stage(transform(self._scan(s)), s.buckets)
            for s in set(resolved_segments.values())
        }
        rewritten = {
            segment.path: replacements[resolved]
            for segment, resolved in resolved_segments.items()
        }
        segments = tuple(replacements[segment] for segment in parent.segments)
        self._advance(replace(parent, rewritten=rewritten), segments, parent.marks)
        return list(replacements)

    def compact(self, buckets: int | None = None) -> Version:
        """Compact into one segment bucketed by key. ``buckets`` defaults to a size-based count."""
        parent = self.current()
        buckets = buckets or self._suitable_buckets(parent)
        if not self.key or len(parent.segments) < 2:
            return self._merge_segments(parent, 0, buckets if self.key else None)
        # Segments with the same bucket count are merged bucket by bucket, without a shuffle.
        aligned = self._in_buckets(parent.segments, buckets)
        with self._discarding(
            [segment for segment in aligned if segment not in parent.segments]
        ):
            output_dir = self._write(
                self.read_segments(aligned), buckets, write=write_in_place
            )
        return self._rearrange(parent, [self._segment(output_dir, buckets)])

    def bucket_if_due(self, row_count: int) -> None:
        """Bucket an unbucketed table if the incoming rows have too many keys to broadcast.

        Otherwise, every subsequent read would shuffle the whole table to find the superseded rows.
        """
        parent = self.current()
        if (
            self.key
            and parent.segments
            and not (_get_bucket_count(parent) or self._are_few(row_count))
        ):
            buckets = self._suitable_buckets(parent)
            self._rearrange(parent, self._in_buckets(parent.segments, buckets))

    def compact_if_due(self) -> None:
        """Compact as needed to keep reads cheap, at a cost proportional to the upserted data.

        A keyed table is rewritten in buckets once its upserts exceed ``SMALL_UPSERTS_BYTES``, and
        again whenever they also exceed a quarter of the base segment; in between, only the upsert
        segments are merged. An unkeyed table needs no deduplication, so only runs of small segments
        are merged.
        """
        parent = self.current()
        sizes = [segment.byte_count for segment in parent.segments]
        threshold_bytes = sizes[0] / 4 if _get_bucket_count(parent) else 0
        if self.key and sum(sizes[1:]) > max(threshold_bytes, SMALL_UPSERTS_BYTES):
            self.compact()
        elif self.key and len(sizes) > MAX_SEGMENTS:
            self._merge_segments(parent, 1, None)
        elif (
            len(sizes) > MAX_SEGMENTS
            and max(sizes[-MAX_SEGMENTS:]) <= SMALL_UPSERTS_BYTES
        ):
            self._merge_segments(parent, len(sizes) - MAX_SEGMENTS, None)

    def _merge_segments(
        self, parent: Version, start_index: int, buckets: int | None
    ) -> Version:
        merged = self.stage(self.read_segments(parent.segments[start_index:]), buckets)
        return self._rearrange(parent, [*parent.segments[:start_index], merged])

    def _rearrange(self, parent: Version, segments: Sequence[Segment]) -> Version:
        """Commit a new segment layout that contains the same rows."""
        version = replace(
            parent, number=parent.number + 1, segments=tuple(segments), note={}
        )
        return self._write_version(version)

    def _in_buckets(self, segments: Sequence[Segment], buckets: int) -> list[Segment]:
        """Return the segments, using uncommitted rebucketed copies where bucket counts differ."""
        mismatched = [segment for segment in segments if segment.buckets != buckets]
        if not mismatched:
            return list(segments)
        steps = range(1, len(mismatched) + 1)
        with session_settings(
            self.spark, in_memory_sort_conf(self.spark, len(mismatched))
        ):
            rebucketed = self._write_each(
                self.stack(mismatched), "step", steps, buckets, copy_bucketed
            )
        replacements = dict(zip(mismatched, rebucketed))
        return [replacements.get(segment, segment) for segment in segments]

    @contextmanager
    def _discarding(self, temp_segments: Sequence[Segment]) -> Iterator[None]:
        """On exit, delete the directory that :meth:`_write_each` created for these segments."""
        try:
            yield
        finally:
            for parent_dir in {
                self.location(segment).rpartition("/")[0] for segment in temp_segments
            }:
                files.discard(self.spark, parent_dir)

    def _advance(
        self,
        parent: Version,
        segments: tuple[Segment, ...],
        marks: Mapping[str, Any],
        commit_metadata: Mapping[str, Any] | None = None,
    ) -> Version:
        number = parent.number + 1
        version = Version(
            number, number, segments, marks, commit_metadata or {}, parent.rewritten
        )
        return self._write_version(version)

    def _write_version(self, version: Version) -> Version:
        conflict_error = ConcurrentWriteError(f"Another job is writing to {self.path}.")
        if self._built_on not in (None, version.number - 1):
            raise conflict_error
        manifest_json = json.dumps(asdict(version))
        try:
            files.publish_text(
                self.spark, self._version_path(version.number), manifest_json
            )
        except FileExistsError as error:
            raise conflict_error from error
        if self._built_on is not None:
            self._built_on = version.number
        self._versions[version.number] = version
        return version

    def _buckets(self) -> int | None:
        """Return the bucket count for the next segment."""
        version = self.current()
        if self._bucketed and not version.segments:
            return bucket_count(self.spark, 0)
        return _get_bucket_count(version)

    def _suitable_buckets(self, version: Version) -> int:
        """Return the bucket count for a rewrite, keeping the current one unless it is too low."""
        size_bytes = sum(segment.byte_count for segment in version.segments)
        return max(
            bucket_count(self.spark, size_bytes),
            _get_bucket_count(version) or small_bucket_count(size_bytes),
        )

    def _are_few(self, row_count: int) -> bool:
        """Return True if the keys of ``row_count`` rows fit within the broadcast threshold."""
        return row_count * _KEY_BYTES <= max(broadcast_threshold_bytes(self.spark), 0)

    def _write(
        self,
        rows: DataFrame,
        buckets: int | None,
        partition_by: str | None = None,
        write: Callable[..., None] = write_bucketed,
    ) -> str:
        output_dir = files.new_folder_path(f"{self.path}/data")
        if buckets:
            write(rows, output_dir, self.key, buckets, self.sort_by, partition_by)
        else:
            rows.write.parquet(output_dir, partitionBy=partition_by)
        return output_dir.removeprefix(f"{self.path}/")

    def _write_each(
        self,
        rows: DataFrame,
        partition_by: str,
        labels: Sequence[Any],
        buckets: int | None,
        write: Callable[..., None] = write_bucketed,
    ) -> list[Segment]:
        output_dir = self._write(rows, buckets, partition_by, write)
        paths = [f"{output_dir}/{partition_by}={value}" for value in labels]
        for path in paths:
            # Spark writes no directory for an empty partition, so create one as an empty segment.
            files.make_folder(self.spark, self._location(path))
        return [self._segment(path, buckets) for path in paths]

    def _written_between(self, start: Version, end: Version) -> list[Segment]:
        """Return the segments added or removed by data changes, ignoring compactions."""
        changed_segments: set[Segment] = set()
        for version in map(self.version, range(start.number + 1, end.number + 1)):
            if version.changed_in == version.number:
                changed_segments |= set(version.segments) ^ set(
                    self.version(version.number - 1).segments
                )
        return sorted(changed_segments, key=self.location)

    def _standing_for(self, segments: Sequence[Segment]) -> tuple[Segment, ...]:
        rewritten = self.current().rewritten
        return tuple(rewritten.get(segment.path, segment) for segment in segments)

    def _scan(self, segment: Segment) -> DataFrame:
        location = self._location(segment.path)
        if segment.buckets:
            return read_bucketed(
                self.spark, location, self.schema, self.key, segment.buckets
            )
        return self.spark.read.schema(self.schema).parquet(files.literal_path(location))

    def _segment(self, path: str, buckets: int | None = None) -> Segment:
        return Segment(
            path, files.total_bytes(self.spark, self._location(path)), buckets
        )

    def _location(self, path: str) -> str:
        """Resolve a segment path. Managed segments use relative paths so the table can be moved."""
        return f"{self.path}/{path}" if path.startswith("data/") else path

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"


def _get_bucket_count(version: Version) -> int | None:
    return version.segments[0].buckets if version.segments else None


def _keys_fit_in_memory(base: Segment, upserts: Sequence[Segment]) -> bool:
    """Return True if each bucket's changed keys fit in a hash table, so the join needs no sort."""
    upsert_bytes = sum(segment.byte_count for segment in upserts)
    return bool(base.buckets) and upsert_bytes <= base.buckets * SMALL_UPSERTS_BYTES
