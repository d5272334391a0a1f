"""A document classifier for defects such as junk or toxicity, trained on a sample of labelled rows.

Each defect has a logistic regression model over text shape features (punctuation, capitalization
and repetition) and markers: words or stems that occur almost only in documents with the defect.
Stems also match inflected forms and compounds that are absent from the training data.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import (
    find_sorted,
    build_list_array,
    offsets_to_segment_ids,
    sum_segments,
    slice_bounds,
    split_batches,
    sorted_unique,
    flatten_text_bytes,
)
from ordermill.llm.words import TokenizedTexts, prefix_hashes
from ordermill.llm.workers import ship_package_to_executors
from ordermill.operators.keyed import keep_first
from ordermill.sources.scratch import materialize

_BATCH_BYTES = 4 << 20
# Training examples use smaller batches because each word expands into all of its terms.
_EXAMPLE_BATCH_BYTES = 1 << 19
# Character classes whose relative frequencies are used as features.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
# Pseudo-counts added to the denominators to smooth the ratios of short texts.
_PLAIN_BYTES, _PLAIN_WORDS = 40, 8
_SHAPE_FEATURES = len(_CHAR_CLASSES) + 3
# A marker's minimum precision and minimum surprisal relative to the base rate (in nats).
_MARKER_PRECISION, _MARKER_SURPRISE = 0.9, 9.0
_MARKERS_PER_EXAMPLE = 2
# A word's terms are the word itself and its prefixes (stems) in this range of byte lengths.
_SHORTEST_STEM, _LONGEST_STEM = 4, 12
_RIDGE_PENALTY = 0.01
_NEWTON_STEPS = 25
_EXAMPLE_SCHEMA = "doc_id long, flags array<boolean>, example long, shape array<double>, words array<string>"


@dataclass(frozen=True)
class Markers:
    """Marker hashes: ``whole`` holds only whole words, while ``wider`` also allows stems."""

    whole: np.ndarray
    wider: np.ndarray

    def count(self, words: TokenizedTexts, terms: np.ndarray) -> np.ndarray:
        """Count the marker words per text, ignoring a single stem match as it may be spurious."""
        whole_counts, wider_counts = (
            sum_segments(
                _isin(terms, markers).any(axis=1)[words.ids], words.offsets, np.int64
            )
            for markers in (self.whole, self.wider)
        )
        return np.where(wider_counts > 1, wider_counts, whole_counts)


@dataclass(frozen=True)
class DefectModel:
    """A defect's markers and the weights for its shape features, marker features and intercept."""

    markers: Markers
    weights: np.ndarray


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> dict[str, DefectModel]:
    """Train one model per boolean column of ``labels`` on at most ``max_examples`` documents.

    Null labels are ignored. Duplicate texts count once, and a document with conflicting labels is
    treated as positive. A model without training examples predicts a probability of 0.5.
    """
    ship_package_to_executors(docs.sparkSession)
    defects = [name for name, dtype in labels.dtypes if dtype == "boolean"]
    flags = F.array(*(F.bool_or(labels[name]) for name in defects)).alias("flags")
    labelled = (
        labels.groupBy("doc_id")
        .agg(flags)
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sample = labelled.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    featurized = (
        texts.join(F.broadcast(sample), "doc_id")
        .select("doc_id", "flags", F.xxhash64("text").alias("example"), "text")
        .mapInArrow(_featurize_batches, _EXAMPLE_SCHEMA)
    )
    examples = materialize(keep_first(featurized, ["example"], ["doc_id"]), "examples")
    return {
        name: _fit_defect_model(examples.withColumn("bad", F.col("flags")[i]))
        for i, name in enumerate(defects)
    }


def predict_defect_logits(text: Column, models: Mapping[str, DefectModel]) -> Column:
    """Return an array column with the logit of each defect, in the order of ``models``."""

    def predict_batch(texts: pa.Array) -> np.ndarray:
        shape, words = _extract_shape_and_words(texts)
        terms = _terms(words)
        logits = [
            _build_features(shape, model.markers.count(words, terms)) @ model.weights
            for model in models.values()
        ]
        return np.column_stack(logits).ravel()

    @F.arrow_udf("array<double>")
    def classify(texts: pa.Array) -> pa.Array:
        logits = [
            predict_batch(texts[bounds]) for bounds in slice_bounds(texts, _BATCH_BYTES)
        ]
        return build_list_array(
            np.concatenate([[], *logits]), np.arange(len(texts) + 1) * len(models)
        )

    return classify(F.make_valid_utf8(text))


def _extract_shape_and_words(texts: pa.Array) -> tuple[np.ndarray, TokenizedTexts]:
    """Return the shape features and distinct normalized words of each text."""
    data, offsets = flatten_text_bytes(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHAR_CLASSES, start=1):
        byte_to_class[list(chars.encode())] = class_id
    class_ids = byte_to_class[data]
    sizes = np.diff(offsets) + _PLAIN_BYTES
    ratios = [
        sum_segments(class_ids == k + 1, offsets, np.int32) / sizes
        for k in range(len(_CHAR_CLASSES))
    ]

    words = TokenizedTexts.of(texts).plain()
    lengths = np.diff(words.offsets)
    vocab_size = max(len(words.vocabulary), 1)
    text_word_keys = offsets_to_segment_ids(words.offsets) * vocab_size + words.ids
    text_ids, word_ids = np.divmod(sorted_unique(text_word_keys), vocab_size)
    distinct = TokenizedTexts(
        words.vocabulary, word_ids, np.searchsorted(text_ids, np.arange(len(texts) + 1))
    )
    adjacent_repeats = sum_segments(
        np.diff(text_word_keys, prepend=-1) == 0, words.offsets
    )
    repeats = lengths - np.diff(distinct.offsets)
    ratios += [
        count / (lengths + _PLAIN_WORDS) for count in (adjacent_repeats, repeats)
    ]
    return np.column_stack([*ratios, np.log1p(lengths) / 10]), distinct


def _terms(words: TokenizedTexts) -> np.ndarray:
    """Return one row of hashes per vocabulary word: even for stems, odd for the whole word."""
    prefixes = list(prefix_hashes(words.vocabulary, _LONGEST_STEM))
    hashes = np.column_stack(prefixes[_SHORTEST_STEM - 1 :])
    return (hashes << np.uint64(1) | (hashes == hashes[:, -1:])).view(np.int64)


def _isin(terms: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    mask = pc.is_in(terms.ravel(), pa.array(value_set, pa.int64()))
    return mask.to_numpy(zero_copy_only=False).reshape(terms.shape)


def _build_features(shape: np.ndarray, marker_counts: np.ndarray) -> np.ndarray:
    """Build the feature matrix from shape features, marker indicators and an intercept.

    A single marker may be a false positive, especially in a long text, so it gets an interaction
    term with text length (the last column of ``shape``).
    """
    is_single = marker_counts == 1
    return np.column_stack(
        [
            shape,
            is_single,
            is_single * shape[:, -1],
            marker_counts > 1,
            np.ones(len(shape)),
        ]
    )


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        shape, words = _extract_shape_and_words(batch["text"])
        vocabulary = words.vocabulary.cast(pa.string())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "flags": batch["flags"],
                "example": batch["example"],
                "shape": build_list_array(
                    shape.ravel(), np.arange(len(shape) + 1) * _SHAPE_FEATURES
                ),
                "words": build_list_array(vocabulary.take(words.ids), words.offsets),
            }
        )


def _iter_example_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in batches:
        texts = pc.binary_join(
            batch["words"], pa.scalar(" ", batch["words"].type.value_type)
        )
        for bounds in slice_bounds(texts, _EXAMPLE_BATCH_BYTES):
            yield batch[bounds], TokenizedTexts.of(texts[bounds])


def _fit_defect_model(examples: DataFrame) -> DefectModel:
    examples = examples.filter("bad IS NOT NULL")
    markers = _select_markers(examples)

    def count_markers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _iter_example_words(batches):
            marker_counts = pa.array(markers.count(words, _terms(words)))
            yield batch.select(["example", "bad", "shape"]).append_column(
                "marked", marker_counts
            )

    schema = "example long, bad boolean, shape array<double>, marked long"
    table = examples.mapInArrow(count_markers, schema).toArrow().sort_by("example")
    shape = (
        table["shape"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _SHAPE_FEATURES)
    )
    features = _build_features(shape, table["marked"].to_numpy())
    return DefectModel(
        markers, _fit_logistic_regression(features, table["bad"].to_numpy())
    )


def _explode_terms(
    examples: DataFrame, allowed_terms: np.ndarray | None = None
) -> DataFrame:
    """Return distinct (``example``, ``term``) pairs, restricted to ``allowed_terms`` if given."""

    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _iter_example_words(batches):
            terms = _terms(words)
            mask = (
                np.ones(terms.shape, bool)
                if allowed_terms is None
                else _isin(terms, allowed_terms)
            )
            positions, term_cols = np.nonzero(mask[words.ids])
            example_ids = batch["example"].take(
                offsets_to_segment_ids(words.offsets)[positions]
            )
            pairs = pa.table(
                {"example": example_ids, "term": terms[words.ids[positions], term_cols]}
            )
            yield from pairs.group_by(pairs.column_names, False).aggregate(
                []
            ).to_batches()

    return examples.select("example", "words").mapInArrow(
        explode_batches, "example long, term long"
    )


def _select_markers(examples: DataFrame) -> Markers:
    """Select the terms that are predictive of the defect.

    Only terms with enough support in the positive examples are counted in the negative ones.
    """
    positives = examples.filter("bad")
    negatives = examples.filter("NOT bad")
    (base_rate,) = examples.agg((F.count_if("bad") + 1) / (F.count("*") + 2)).first()
    has_support = F.col("count") >= _MARKER_SURPRISE / -math.log(base_rate)
    frequent = (
        _explode_terms(positives)
        .groupBy("term")
        .count()
        .filter(has_support)
        .toArrow()
        .sort_by("term")
    )
    terms, pos_counts = (column.to_numpy() for column in frequent.columns)

    neg_terms, counts = (
        _explode_terms(negatives, terms).groupBy("term").count().toArrow().columns
    )
    neg_counts = np.bincount(
        find_sorted(terms, neg_terms.to_numpy()), counts.to_numpy(), len(terms)
    )
    precision = pos_counts / (pos_counts + neg_counts)
    surprisal = pos_counts * np.log(precision / base_rate)
    candidates = terms[
        (precision >= _MARKER_PRECISION) & (surprisal >= _MARKER_SURPRISE)
    ]

    example_ids, hits = (
        column.to_numpy()
        for column in _explode_terms(positives, candidates).toArrow().columns
    )
    example_ids = np.unique(example_ids, return_inverse=True)[1]
    hits = find_sorted(terms, hits)
    whole_word_ids = _select_covering_terms(
        example_ids, hits, costs=np.where(terms % 2 == 1, 0, np.inf)
    )
    # Penalize matches in negative examples so that stems are no shorter than necessary.
    return Markers(
        terms[whole_word_ids],
        terms[_select_covering_terms(example_ids, hits, costs=neg_counts + 1)],
    )


def _select_covering_terms(
    example_ids: np.ndarray, term_ids: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Select terms by greedy set multicover, ranking them by coverage gain minus ``costs``.

    This skips most rare words that only appear predictive because near-duplicates share them.
    """
    selected = []
    coverage = np.zeros(example_ids.max(initial=0) + 1, np.int64)
    while (gains := np.bincount(term_ids, minlength=len(costs)) - costs).max(
        initial=0
    ) > 0:
        selected.append(gains.argmax())
        coverage[example_ids[term_ids == selected[-1]]] += 1
        remaining = (term_ids != selected[-1]) & (
            coverage[example_ids] < _MARKERS_PER_EXAMPLE
        )
        example_ids = example_ids[remaining]
        term_ids = term_ids[remaining]
    return np.array(selected, np.int64)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, halving steps that increase the loss."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits).sum()
            - logits @ labels
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - _RIDGE_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return weights
