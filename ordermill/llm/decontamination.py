"""Detect benchmark test items that have leaked into training documents.

Items are indexed with BM25, using word trigrams as terms. Each passage of each document is a query
that retrieves all items that reach their score threshold. Each candidate item is then verified by
measuring how much of its question and answer the matching passages contain.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ordermill.llm.batches import (
    find_sorted,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_bounds,
    sorted_unique,
)
from ordermill.llm.corpus import join_on_document_key, document_key, text_or_empty
from ordermill.llm.wand import BlockMaxIndex, bm25_weights
from ordermill.llm.words import TokenizedTexts
from ordermill.llm.workers import ship_package_to_executors
from ordermill.sources.scratch import materialize

_TERM_WORDS = 3
# Sliding window stride in words. Each passage is two strides long.
_STRIDE = 64
# A passage retrieves an item if it scores at least this fraction of the item's self-match score.
_RETRIEVAL_SHARE = 0.2
# Impacts are normalized by their item's threshold, so the cutoff is 1 minus a rounding tolerance.
_FULL_MATCH_THRESHOLD = 1 - 1e-9
_BATCH_BYTES = 4 << 20
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
            "longest_run": pa.int64(),
        }
    )
)


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a question and an answer after the last question mark.

    An item without such an answer is treated as a completion task whose last third is the answer.
    """
    text = F.regexp_replace(text_or_empty(), r"\s+", " ")
    words = F.split(F.trim(text), " ")
    prompt_length = F.size(words) - F.floor(F.size(words) / 3).cast("int")
    answer = F.substring_index(text, "?", -1)
    has_answer = text.contains("?") & (F.trim(answer) != "")
    return benchmark.select(
        "item_id",
        F.when(has_answer, F.left(text, F.length(text) - F.length(answer)))
        .otherwise(F.array_join(F.slice(words, 1, prompt_length), " "))
        .alias("question"),
        F.when(has_answer, F.trim(answer))
        .otherwise(F.array_join(F.slice(words, prompt_length + 1, F.size(words)), " "))
        .alias("answer"),
    )


def mark_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_overlap: float = 0.6,
    min_run: int = 13,
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``leaks``: the ``item_id``, BM25 ``score`` and overlaps of each item found in a document.

    ``items`` has an integer ``item_id``, a ``question`` and an ``answer``. Case and punctuation are
    ignored. An item has leaked if matching terms cover ``min_overlap`` of the words of both its
    question and its answer, or ``min_run`` consecutive words. Documents are not shuffled unless the
    items exceed ``index_bytes``; then each shard of that size gets its own index and corpus scan.

    Null or empty texts have no leaks, and long texts are not truncated. An empty question or answer
    counts as fully covered. Items without words never match, and items of one or two words only
    match documents consisting of exactly those words. Duplicate items count once, and duplicate
    documents get the same leaks. Empty ``items`` yields no leaks, and empty ``docs`` yields no rows.
    """
    if min_run < _TERM_WORDS:
        raise ValueError(f"A run must have at least {_TERM_WORDS} words.")
    ship_package_to_executors(docs.sparkSession)
    text_cols = [
        F.make_valid_utf8(F.ifnull(c, F.lit(""))).alias(c)
        for c in ("question", "answer")
    ]
    items = items.select(F.col("item_id").cast("long"), *text_cols).distinct()
    (total_bytes,) = items.agg(
        F.sum(F.octet_length("question") + F.octet_length("answer") + 8)
    ).first()
    num_shards = math.ceil((total_bytes or 1) / index_bytes)

    def build_leaks_column(shard_id: int) -> Column:
        shard = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_shards)) == shard_id
        )
        detector = _LeakDetector(
            shard.toArrow().sort_by("item_id"), min_overlap, min_run
        )
        detector_bc = docs.sparkSession.sparkContext.broadcast(detector)

        @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
        def find_leaks(texts: pa.Array) -> pa.Array:
            batches = (texts[bounds] for bounds in slice_bounds(texts, _BATCH_BYTES))
            return pa.array(
                [
                    leaks
                    for batch in batches
                    for leaks in detector_bc.value.leaks(batch)
                ],
                _LEAKS_TYPE,
            )

        return find_leaks(F.make_valid_utf8("text")).alias("leaks")

    if num_shards == 1:
        return docs.withColumn("leaks", build_leaks_column(0))
    results = (
        materialize(docs.select(document_key(), build_leaks_column(i)), "leaks")
        for i in range(num_shards)
    )
    merged = F.sort_array(F.flatten(F.collect_set("leaks"))).alias("leaks")
    return join_on_document_key(
        docs, reduce(DataFrame.union, results).groupBy("key").agg(merged)
    )


class _LeakDetector:
    """A BM25 index of benchmark items, with each item's term sequence stored for verification."""

    def __init__(self, items: pa.Table, min_overlap: float, min_run: int):
        question, answer = (
            items[column].combine_chunks() for column in ("question", "answer")
        )
        words = TokenizedTexts.of(
            pc.binary_join_element_wise(question, answer, " ")
        ).plain()
        self._min_overlap = min_overlap
        self._min_run = min_run
        self._item_ids = items["item_id"].to_pylist()
        self._all_words = np.diff(words.offsets)
        self._question_words = np.diff(TokenizedTexts.of(question).plain().offsets)
        self._offsets = words.shingle_offsets(_TERM_WORDS)
        self._hashes, self._terms = np.unique(
            words.shingle_hashes(_TERM_WORDS), return_inverse=True
        )

        occurrences = self._terms * len(items) + offsets_to_segment_ids(self._offsets)
        postings, posting_indices, counts = np.unique(
            occurrences, return_inverse=True, return_counts=True
        )
        terms, item_indices = np.divmod(postings, len(items))
        weights = bm25_weights(terms, item_indices, counts)
        weights_by_item = np.split(
            (weights / counts)[posting_indices], self._offsets[1:-1]
        )
        self._thresholds = np.array(
            [self._threshold(term_weights) for term_weights in weights_by_item]
        )
        self._index = BlockMaxIndex(
            terms, item_indices, weights / self._thresholds[item_indices]
        )

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Return the verified leaks for each text."""
        candidates = defaultdict(list)
        for text_idx, terms in self._passages(TokenizedTexts.of(texts).plain()):
            for item_idx, impact in self._index.search(terms, _FULL_MATCH_THRESHOLD):
                candidates[text_idx, item_idx].append((impact, terms))
        leaks = [[] for _ in range(len(texts))]
        for text_idx, item_idx in sorted(candidates):
            impacts, terms = zip(*candidates[text_idx, item_idx])
            if leak := self._verified(item_idx, max(impacts), np.concatenate(terms)):
                leaks[text_idx].append(leak)
        return leaks

    def _threshold(self, term_weights: np.ndarray) -> float:
        """Return a threshold low enough that any ``min_run`` consecutive words retrieve the item."""
        if not len(term_weights):
            return 1.0
        window = np.ones(min(self._min_run - _TERM_WORDS + 1, _STRIDE))
        return min(
            _RETRIEVAL_SHARE * term_weights.sum(),
            np.convolve(term_weights, window, "valid").min(),
        )

    def _passages(self, words: TokenizedTexts) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the text index and indexed terms of each passage that has a WAND pivot.

        WAND exits immediately if a query's score upper bound is below the threshold. That is true
        of nearly all passages, so this first check is vectorized over the whole batch.
        """
        offsets = words.shingle_offsets(_TERM_WORDS)
        terms = find_sorted(self._hashes, words.shingle_hashes(_TERM_WORDS))
        positions = np.flatnonzero(terms >= 0)
        terms = terms[positions]

        passage_offsets = lengths_to_offsets(
            np.maximum((np.diff(offsets) - 1) // _STRIDE, 1)
        )
        text_ids = offsets_to_segment_ids(passage_offsets)
        starts = (
            offsets[text_ids]
            + (np.arange(len(text_ids)) - passage_offsets[text_ids]) * _STRIDE
        )
        ends = np.minimum(starts + 2 * _STRIDE, offsets[text_ids + 1])
        first = np.searchsorted(positions, starts)
        last = np.searchsorted(positions, ends)
        cum_bounds = np.concatenate([[0], np.cumsum(self._index.term_maxima[terms])])
        for passage in np.flatnonzero(
            cum_bounds[last] - cum_bounds[first] >= _FULL_MATCH_THRESHOLD
        ):
            yield int(text_ids[passage]), sorted_unique(
                terms[first[passage] : last[passage]]
            )

    def _verified(self, item_idx: int, impact: float, terms: np.ndarray) -> dict | None:
        matched = np.isin(
            self._terms[self._offsets[item_idx] : self._offsets[item_idx + 1]], terms
        )
        covered = np.convolve(matched, np.ones(_TERM_WORDS, bool))[
            : self._all_words[item_idx]
        ]
        parts = np.split(covered, [self._question_words[item_idx]])
        question_overlap, answer_overlap = (
            part.mean() if len(part) else 1.0 for part in parts
        )
        gaps = np.flatnonzero(~np.pad(matched, 1))
        longest_run = min(np.diff(gaps).max() + _TERM_WORDS - 2, len(covered))
        if (
            min(question_overlap, answer_overlap) < self._min_overlap
            and longest_run < self._min_run
        ):
            return None
        return {
            "item_id": self._item_ids[item_idx],
            "score": impact * self._thresholds[item_idx],
            "question_overlap": question_overlap,
            "answer_overlap": answer_overlap,
            "longest_run": longest_run,
        }
