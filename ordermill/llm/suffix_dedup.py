"""Exact substring deduplication (Lee et al., 2022) using a distributed merge sort of suffixes.

1. Store the corpus in blocks, which are not shuffled again.
2. Count anchors across blocks. A suffix with a unique anchor cannot be a duplicate and is skipped.
3. Sort the remaining suffixes in each block, and partition them into front-coded runs by bucket.
4. Merge each bucket's runs with a loser tree. This yields a partition of the sparse suffix array
   and its longest common prefix (LCP) lengths, which identify the duplicate spans.
5. Join the spans back to their blocks and remove them.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.llm import sorted_runs
from ordermill.llm.batches import (
    build_binary_array,
    find_sorted,
    group_by_key,
    build_list_array,
    flatten_list_array,
    lengths_to_offsets,
    sum_segments,
    split_batches,
    flatten_text_bytes,
)
from ordermill.llm.blocks import (
    generate_block_ids,
    pack_batch,
    store_blocks,
    unpack_blocks,
    join_messages,
)
from ordermill.llm.sparse_suffixes import AnchorSampler
from ordermill.llm.workers import ship_package_to_executors
from ordermill.session import shuffle_partitions
from ordermill.sources.scratch import materialize

_MAX_LENGTH = 10_000
# Approximate number of record bytes that a block sorts at a time.
_RUN_BYTES = 8 << 20
# Number of anchors (hash and count) that fit in the memory used by one record.
_ANCHORS_PER_RECORD = 10
_MAX_DOC_ID = 2**63 - 1
_SPANS_SCHEMA = "block long, starts array<int>, ends array<int>"
_RUNS_SCHEMA = f"{_SPANS_SCHEMA}, bucket long, tails binary, shared binary, doc_ids binary, anchors binary"
_ADDED_COLUMNS_SCHEMA = (
    "n_bytes long, removed array<struct<start:bigint,end:bigint>>, kept binary"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 100,
    block_bytes: int = 8 << 20,
    bucket_records: int = 150_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts earlier.

    Occurrences are ordered by document ID, then by offset; matches never cross documents. ``text``
    is replaced by ``n_bytes`` (its UTF-8 length), ``removed`` (the maximal removed spans) and
    ``kept`` (the remaining bytes). ``kept`` is binary because a span may end mid-character. Each
    task merges about ``bucket_records`` suffixes at a time. Block and bucket sizes do not affect
    the result.

    Null text is treated as empty, invalid UTF-8 is repaired first, and long texts are processed in
    full. Null IDs sort last. Rows with the same ID, including duplicate rows, are ranked in storage
    order. Empty input produces empty output.
    """
    if not 2 <= min_length <= _MAX_LENGTH:
        raise ValueError(f"A repeat must have 2 to {_MAX_LENGTH} bytes.")
    ship_package_to_executors(docs.sparkSession)
    sampling = AnchorSampler(min_length)
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias(
        "order"
    )
    passthrough = F.struct("*").dropFields("text", *added_schema.names).alias("row")
    prepared = docs.select(
        passthrough, sort_key, F.make_valid_utf8("text").alias("text")
    )
    packed = prepared.mapInArrow(
        partial(_pack_blocks, block_bytes), "block long, size long, docs binary"
    )
    blocks = store_blocks(packed, "texts")

    def get_num_buckets(num_records: float) -> int:
        return max(
            shuffle_partitions(docs.sparkSession),
            math.ceil(num_records / bucket_records),
        )

    estimated_anchors = 2 * _total(blocks, "size") / (sampling.reach + 2)
    anchor_counts = blocks.mapInArrow(
        partial(
            _count_anchors,
            sampling,
            get_num_buckets(estimated_anchors / _ANCHORS_PER_RECORD),
        ),
        "block long, bucket long, hashes array<bigint>, counts array<int>",
    )
    classified = anchor_counts.groupBy("bucket").applyInArrow(
        lambda bucket: _classify_anchors(bucket, hot_count=bucket_records),
        "block long, repeated array<bigint>, hot array<bigint>, usual_count long, hot_count long",
    )
    classified = materialize(classified, "anchors")

    estimated_records = _total(
        classified, F.col("usual_count") + F.col("hot_count") * (sampling.reach + 2) / 2
    )
    runs = join_messages(blocks, classified, "repeated", "hot").mapInArrow(
        partial(_sort_blocks, sampling, get_num_buckets(estimated_records)),
        _RUNS_SCHEMA,
    )
    spans = runs.groupBy("bucket").applyInArrow(
        lambda bucket: _merge_bucket_runs(sampling, bucket), _SPANS_SCHEMA
    )
    schema = StructType([prepared.schema["row"], *added_schema])
    deduplicated = join_messages(blocks, spans, "starts", "ends").mapInArrow(
        _remove_spans, schema
    )
    return deduplicated.select("row.*", *added_schema.names)


def _total(df: DataFrame, column: Column | str) -> float:
    return df.agg(F.sum(column)).first()[0] or 0


def _pack_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, docs in zip(generate_block_ids(), split_batches(batches, block_bytes)):
        data, _ = flatten_text_bytes(docs["text"])
        yield pa.record_batch(
            {"block": [block], "size": [len(data)], "docs": [pack_batch(docs)]}
        )


def _count_anchors(
    sampling: AnchorSampler, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, docs in unpack_blocks(batches, "docs"):
        segments = sampling.stretches(*flatten_text_bytes(docs["text"]))
        hashes, counts = np.unique(segments["hash"], return_counts=True)
        order, bucket_ids, offsets = group_by_key(hashes % buckets)
        yield pa.record_batch(
            {
                "block": np.full(len(bucket_ids), block),
                "bucket": bucket_ids,
                "hashes": build_list_array(hashes[order], offsets),
                "counts": build_list_array(counts[order].astype(np.int32), offsets),
            }
        )


def _classify_anchors(bucket: pa.Table, hot_count: int) -> pa.Table:
    """Return each block's repeated anchors, separating hot keys too frequent for one task."""
    (hashes, offsets), (counts, _) = flatten_list_array(
        bucket["hashes"]
    ), flatten_list_array(bucket["counts"])
    anchor_ids = hashes.dictionary_encode().indices.to_numpy()
    hashes = hashes.to_numpy()
    counts = counts.to_numpy()
    totals = np.bincount(anchor_ids, counts)[anchor_ids]
    is_regular = (totals > 1) & (totals <= hot_count)
    is_hot = totals > hot_count
    columns = {
        "block": bucket["block"],
        "repeated": build_list_array(
            hashes[is_regular], lengths_to_offsets(is_regular)[offsets]
        ),
        "hot": build_list_array(hashes[is_hot], lengths_to_offsets(is_hot)[offsets]),
        "usual_count": sum_segments(counts * is_regular, offsets, np.int64),
        "hot_count": sum_segments(counts * is_hot, offsets, np.int64),
    }
    return pa.table(columns).filter(columns["usual_count"] + columns["hot_count"] > 0)


def _sort_blocks(
    sampling: AnchorSampler, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(_RUN_BYTES // sampling.width, sampling.reach + 1)

    def iter_chunks(
        segments: np.ndarray, size: int = chunk_size
    ) -> Iterator[np.ndarray]:
        return (
            segments[start : start + size] for start in range(0, len(segments), size)
        )

    for block, docs, repeated_hashes, hot_hashes in unpack_blocks(
        batches, "docs", "repeated", "hot"
    ):
        sorter = _BlockSorter(sampling, block, docs)
        for chunk in iter_chunks(sorter.anchored_at(repeated_hashes)):
            segments, records = sorter.distinct(chunk)
            yield sorter.runs(segments, records, segments["hash"] % buckets)
        # Partition each window of a hot anchor by its own content hash to avoid skew.
        for chunk in iter_chunks(sorter.anchored_at(hot_hashes)):
            for subchunk in iter_chunks(
                sorter.distinct(chunk)[0], chunk_size // (sampling.reach + 1)
            ):
                windows, records = sorter.distinct(sampling.single_windows(subchunk))
                bucket_ids = [
                    xxhash.xxh3_64_intdigest(record) % buckets for record in records
                ]
                yield sorter.runs(windows, records, np.array(bucket_ids))
        yield sorter.own_repeats(xxhash.xxh3_64_intdigest(str(block)) % buckets)


class _BlockSorter:
    """Builds one block's sorted runs. Local duplicate records are resolved here, not shuffled."""

    def __init__(self, sampling: AnchorSampler, block: int, docs: pa.RecordBatch):
        data, self._offsets = flatten_text_bytes(docs["text"])
        self._sampling = sampling
        self._block = block
        self._ids = docs["order"].to_numpy()
        self._surroundings = sampling.surroundings(data)
        self._stretches = sampling.stretches(data, self._offsets)
        self._copies = [self._stretches[:0]]

    def anchored_at(self, hashes: np.ndarray) -> np.ndarray:
        return self._stretches[
            find_sorted(np.sort(hashes), self._stretches["hash"]) >= 0
        ]

    def distinct(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first occurrence of each distinct segment and its record, sorted by record."""
        segments = segments[np.lexsort((segments["anchor"], self._doc_ids(segments)))]
        records = self._sampling.records(self._surroundings, segments)
        order = sorted_runs.argsort_byte_rows(records)
        is_duplicate = (
            sorted_runs.common_prefix_lengths(records[order]) == self._sampling.width
        )
        self._copies.append(segments[order[is_duplicate]])
        return segments[order[~is_duplicate]], records[order[~is_duplicate]]

    def runs(
        self, segments: np.ndarray, records: np.ndarray, buckets: np.ndarray
    ) -> pa.RecordBatch:
        """Build one front-coded run per bucket."""
        order, bucket_ids, offsets = group_by_key(buckets)
        segments = segments[order]
        records = records[order]
        lcps = sorted_runs.common_prefix_lengths(records)
        lcps[offsets[:-1]] = 0
        tails = sorted_runs.front_code(records, lcps)
        metadata = (
            lcps.astype(np.int16),
            self._doc_ids(segments),
            segments["anchor"].copy(),
        )
        return self._rows(
            bucket_ids,
            [pa.nulls(len(bucket_ids), pa.list_(pa.int32()))] * 2,
            [
                build_binary_array(
                    tails, lengths_to_offsets(self._sampling.width - lcps)[offsets]
                ),
                *(
                    build_binary_array(values, offsets * values.itemsize)
                    for values in metadata
                ),
            ],
        )

    def own_repeats(self, bucket_id: int) -> pa.RecordBatch:
        """Return the spans of local duplicates, which pass through the merge stage unchanged."""
        duplicates = np.concatenate(self._copies)
        spans = _merge_spans(duplicates["start"], duplicates["end"], self._offsets)
        span_columns = [pa.array([bounds], pa.list_(pa.int32())) for bounds in spans]
        return self._rows(np.array([bucket_id]), span_columns, [pa.array([b""])] * 4)

    def _rows(
        self, buckets: np.ndarray, span_columns: list, run_columns: list
    ) -> pa.RecordBatch:
        names = [
            "block",
            "starts",
            "ends",
            "bucket",
            "tails",
            "shared",
            "doc_ids",
            "anchors",
        ]
        return pa.record_batch(
            [np.full(len(buckets), self._block), *span_columns, buckets, *run_columns],
            names,
        )

    def _doc_ids(self, segments: np.ndarray) -> np.ndarray:
        return self._ids[
            np.searchsorted(self._offsets, segments["anchor"], "right") - 1
        ]


def _merge_bucket_runs(sampling: AnchorSampler, bucket: pa.Table) -> pa.Table:
    """Merge a bucket's sorted runs and return the duplicate spans, grouped by block."""
    local_spans = bucket.select(["block", "starts", "ends"]).drop_null()
    lcp_bytes, run_offsets = flatten_text_bytes(bucket["shared"].combine_chunks())
    if not len(lcp_bytes):
        return local_spans
    run_offsets //= 2
    run_lcps = np.split(lcp_bytes.view(np.int16), run_offsets[1:-1])
    runs = [
        sorted_runs.decode_run(tails.as_py(), lengths.tolist(), sampling.width)
        for tails, lengths in zip(bucket["tails"], run_lcps)
    ]
    record_buffer = bytearray()
    lcps = array("q")
    run_ids = array("q")
    width = sampling.width
    for record, lcp, run_id in sorted_runs.merge_runs(runs):
        lcps.append(lcp)
        run_ids.append(run_id)
        if lcp < width:
            record_buffer += record

    # The merge preserves order within each run, so a stable sort realigns the metadata.
    merge_order = np.argsort(np.argsort(run_ids, kind="stable"))
    doc_ids = flatten_text_bytes(bucket["doc_ids"].combine_chunks())[0].view(np.int64)[
        merge_order
    ]
    anchors = flatten_text_bytes(bucket["anchors"].combine_chunks())[0].view(np.int32)[
        merge_order
    ]
    blocks = bucket["block"].to_numpy()[run_ids]
    ranks = np.argsort(np.lexsort((anchors, blocks, doc_ids)))
    records = np.frombuffer(record_buffer, np.uint8).reshape(-1, width)
    before, after = _duplicate_prefix_lengths(
        sampling, records, np.asarray(lcps), ranks
    ).T

    matches = np.flatnonzero(after)
    order, block_ids, offsets = group_by_key(blocks[matches])
    span_bounds = (
        (bounds[matches[order]]).astype(np.int32)
        for bounds in (anchors - before, anchors + after)
    )
    spans = pa.table(
        [block_ids, *(build_list_array(bounds, offsets) for bounds in span_bounds)],
        local_spans.schema,
    )
    return pa.concat_tables([local_spans, spans])


def _duplicate_prefix_lengths(
    sampling: AnchorSampler,
    unique_records: np.ndarray,
    lcps: np.ndarray,
    ranks: np.ndarray,
) -> np.ndarray:
    """Return the duplicated length before and after the anchor of each merged suffix.

    Every occurrence of a record after the first is duplicated in full.
    """
    is_new = lcps < sampling.width
    record_ids = np.cumsum(is_new) - 1
    min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_new))
    partial_extents = sampling.repeated_extents(unique_records, lcps[is_new], min_ranks)
    is_duplicate = ranks > min_ranks[record_ids]
    return np.where(
        is_duplicate[:, None],
        sampling.extents(unique_records)[record_ids],
        partial_extents[record_ids],
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each document."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (
        np.diff(np.searchsorted(offsets, starts, "right")) > 0
    )
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, docs, starts, ends in unpack_blocks(batches, "docs", "starts", "ends"):
        data, offsets = flatten_text_bytes(docs["text"])
        starts, ends = _merge_spans(starts, ends, offsets)
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )

        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "row": docs["row"],
                "n_bytes": np.diff(offsets),
                "removed": build_list_array(spans, span_offsets),
                "kept": build_binary_array(
                    data[keep_mask],
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )
