"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

Documents with identical shingle sets are reduced to one representative. Representatives that share
an LSH band are compared by odd sketch to form candidate clusters without reading any text. Text is
then joined for cluster members only, and every match is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import odd_sketch
from ordermill.llm.batches import (
    build_list_array,
    split_batches,
    sorted_unique,
    flatten_text_bytes,
)
from ordermill.llm.corpus import KEY_FIELD, join_on_document_key, document_key
from ordermill.llm.linking import find_linked_components
from ordermill.llm.words import TokenizedTexts
from ordermill.llm.workers import ship_package_to_executors
from ordermill.operators.skew import salted_join_groups
from ordermill.sources.scratch import materialize

_BATCH_BYTES = 4 << 20
# Bytes of text per unit of tile weight. Longer texts count as multiple rows.
_ROW_BYTES = 8 << 10
_SKETCH_SCHEMA = (
    f"{KEY_FIELD}, n_shingles long, digest binary, bands array<bigint>, sketch binary"
)


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    once: bool = False,
    tile_rows: int = 1000,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept``.

    Text is split on ASCII whitespace and ASCII-lowercased. Two documents match if the Jaccard
    similarity of their shingle sets is at least ``threshold``. There are no false positives; the
    false negative rate is at most 1 in 100,000 at the threshold and far lower above it.

    Text shorter than one shingle forms a single shingle. Null or blank text never matches, and long
    texts are not truncated. ``component_id`` is null only if all ids in the component are. Duplicate
    rows get the same result, or are deduplicated if ``once`` is set. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    ship_package_to_executors(docs.sparkSession)
    texts = docs.select(document_key(), "text")
    sketch_batches = partial(
        _compute_sketches, shingle_words, odd_sketch.choose_rows_per_band(threshold)
    )
    sketches = materialize(texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA), "sketches")
    non_empty_docs = sketches.filter("n_shingles > 0")
    representatives = non_empty_docs.groupBy("digest").agg(
        *(
            F.any_value(name).alias(name)
            for name in ("key", "n_shingles", "bands", "sketch")
        ),
        F.min("key.doc_id").alias("first_id"),
        F.count("*").alias("size"),
    )
    representatives = materialize(
        representatives.withColumn("node", F.monotonically_increasing_id()), "sets"
    )

    min_similarity = odd_sketch.similarity_lower_bound(threshold)
    clusters = find_linked_components(
        representatives.selectExpr("explode(bands) AS group", "node", "1 AS weight"),
        representatives.select("node", "sketch"),
        partial(_SketchMatcher, min_similarity),
        tile_rows,
    )
    cluster_members = materialize(
        _join_sketches_and_texts(clusters, representatives, texts), "families"
    )
    components = find_linked_components(
        cluster_members.selectExpr("root AS group", "node", "weight"),
        cluster_members.select("node", "sketch", "n_shingles", "text"),
        partial(
            _JaccardMatcher, min_similarity, shingle_words, Fraction(str(threshold))
        ),
        tile_rows,
    )

    component_ids = materialize(
        _assign_component_ids(components, representatives), "components"
    )
    empty_docs = sketches.filter("n_shingles = 0").withColumn(
        "component_id", F.col("key.doc_id")
    )
    columns = [
        "key",
        "n_shingles",
        "component_id",
        "key.doc_id <=> component_id AS kept",
    ]
    results = salted_join_groups(
        non_empty_docs, component_ids, ["digest"], "size", "key"
    ).selectExpr(*columns)
    return join_on_document_key(
        docs,
        results.union(empty_docs.selectExpr(*columns)).dropDuplicates(["key"]),
        once,
    )


def _compute_sketches(
    shingle_words: int, band_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        words = TokenizedTexts.of(batch["text"])
        shingle_sets = _build_shingle_sets(
            words.shingle_hashes(shingle_words), words.shingle_offsets(shingle_words)
        )
        signatures = np.stack(
            [
                odd_sketch.compute_minhash_signature(shingles)
                for shingles in shingle_sets
            ]
        )
        bands = odd_sketch.compute_band_keys(signatures, band_rows)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "bands": build_list_array(
                    bands.ravel(), np.arange(len(shingle_sets) + 1) * bands.shape[1]
                ),
                "sketch": [
                    sketch.tobytes()
                    for sketch in odd_sketch.build_odd_sketches(signatures)
                ],
            }
        )


def _build_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [
        sorted_unique(doc_shingles)
        for doc_shingles in np.split(shingles, offsets[1:-1])
    ]


def _assign_component_ids(
    components: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Label each distinct shingle set with the minimum document id in its component."""
    min_ids = (
        components.join(representatives, "node")
        .groupBy("root")
        .agg(F.min("first_id").alias("lowest"), F.count("*").alias("nodes"))
    )
    labeled_nodes = salted_join_groups(
        components, materialize(min_ids, "firsts"), ["root"], "nodes", "node"
    )
    return representatives.join(labeled_nodes, "node", "left").selectExpr(
        "digest", "size", "coalesce(lowest, first_id) AS component_id"
    )


def _join_sketches_and_texts(
    clusters: DataFrame, representatives: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join the members of each candidate cluster with their sketches and texts."""
    return (
        clusters.join(
            representatives.select("node", "key", "sketch", "n_shingles"), "node"
        )
        .join(texts, "key")
        .dropDuplicates(["key"])
        .withColumn("weight", F.ceil(F.octet_length("text") / _ROW_BYTES))
    )


class _SketchMatcher:
    """Matches rows whose odd sketch similarity estimate is high enough that they may meet the threshold."""

    def __init__(self, min_similarity: float, rows: pa.Table):
        sketch_bytes, _ = flatten_text_bytes(rows["sketch"].combine_chunks())
        self._floor = min_similarity
        self._sketches = sketch_bytes.view(np.uint64).reshape(len(rows), -1)

    def candidates(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        estimates = odd_sketch.estimate_jaccard(
            self._sketches[left], self._sketches[right]
        )
        left_idx, right_idx = np.nonzero(estimates >= self._floor)
        order = np.argsort(-estimates[left_idx, right_idx])
        return left[left_idx[order]], right[right_idx[order]]

    def confirms(self, left: int, right: int) -> bool:
        return True


class _JaccardMatcher(_SketchMatcher):
    """Matches rows whose exact Jaccard similarity, computed on unhashed shingles, meets the threshold."""

    def __init__(
        self,
        min_similarity: float,
        shingle_words: int,
        threshold: Fraction,
        rows: pa.Table,
    ):
        super().__init__(min_similarity, rows)
        self._shingle_words = shingle_words
        self._texts = rows["text"]
        self._part, self._whole = threshold.as_integer_ratio()
        self._sizes = rows["n_shingles"].to_pylist()

    def confirms(self, left: int, right: int) -> bool:
        min_size, max_size = sorted((self._sizes[left], self._sizes[right]))
        if min_size * self._whole < max_size * self._part:
            return False
        shingle_sets, mask = self._exact
        mask[shingle_sets[left]] = True
        overlap = int(np.count_nonzero(mask[shingle_sets[right]]))
        mask[shingle_sets[left]] = False
        return (
            overlap * self._whole
            >= (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
            * self._part
        )

    @cached_property
    def _exact(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Each row's shingle set, plus a reusable boolean mask for computing intersections."""
        words = TokenizedTexts.of(self._texts.combine_chunks())
        ids = words.shingle_ids(self._shingle_words)
        return _build_shingle_sets(
            ids, words.shingle_offsets(self._shingle_words)
        ), np.zeros(ids.max() + 1, bool)
