"""Score documents with a hidden Markov language model trained on the corpus.

Hidden states emit symbols. Each frequent word has its own symbol. Other training words are bucketed
into shared symbols by suffix, with a probability within the symbol proportional to their count. This
keeps the model matrices fixed in size while covering the full vocabulary, which stays distributed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import (
    find_sorted,
    group_by_key,
    build_list_array,
    flatten_list_array,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    split_batches,
)
from ordermill.llm.blocks import (
    generate_block_ids,
    pack_batch,
    store_blocks,
    unpack_batch,
    unpack_blocks,
    join_messages,
)
from ordermill.llm.corpus import KEY_FIELD, join_on_document_key, document_key
from ordermill.llm.hmm import HiddenMarkovModel
from ordermill.llm.words import TokenizedTexts, text_hashes
from ordermill.llm.workers import ship_package_to_executors
from ordermill.session import shuffle_partitions
from ordermill.sources.scratch import materialize

_BLOCK_BYTES = 8 << 20
# Approximate maximum number of words per bucket. Each task aggregates several buckets, one at a time.
_BUCKET_WORDS = 500_000
_BUCKETS_PER_TASK = 4
# Approximate number of tokens per chunk in the forward-backward recursions.
_CHUNK_TOKENS = 1 << 17
# Training restarts the Markov chain after this many tokens so that long texts are parallelized too.
_TRAINING_WINDOW = 512
# Symbol 0 represents out-of-vocabulary words. Suffix symbols come next, then frequent-word symbols.
_UNKNOWN_SYMBOL = 0
_SUFFIX_BUCKETS = 1024
_PSEUDOCOUNT = 0.1


@dataclass(frozen=True)
class EncodedCorpus:
    """Materialized ``chunks`` of symbol sequences, with per-symbol training counts."""

    chunks: DataFrame
    symbol_counts: np.ndarray
    unknown_probability: float


def score_documents(
    docs: DataFrame,
    held_out: Column,
    num_states: int = 8,
    passes: int = 5,
    common_words: int = 16_384,
) -> DataFrame:
    """Train on rows that are not ``held_out`` and add a log10 likelihood ``score`` to every row.

    Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token.
    Also adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and
    ``base_score``, the log10 probability under a unigram model with add-0.1 smoothing.

    Null or empty text has only the end-of-text token; long texts are not truncated. A null
    ``held_out`` is treated as true. Duplicate rows all count in training and get the same score.
    With no training rows, every token is unknown and all scores are 0. Empty input returns no rows.
    """
    corpus = encode_corpus(docs, held_out, common_words)
    return join_on_document_key(
        docs, score(corpus, train(corpus, num_states, passes)).dropDuplicates(["key"])
    )


def encode_corpus(
    docs: DataFrame, held_out: Column, common_words: int
) -> EncodedCorpus:
    """Count the training tokens and encode each text as a symbol sequence.

    Each block shuffles each of its distinct words only once, so frequent words do not cause skew.
    """
    ship_package_to_executors(docs.sparkSession)
    is_training = F.coalesce(~held_out, F.lit(False)).alias("trains")
    schema = "block long, size long, docs binary, words binary"
    tokenized = docs.select(document_key(), is_training, "text").mapInArrow(
        _tokenize, schema
    )
    blocks = store_blocks(tokenized, "tokens")
    (num_words,) = blocks.agg(F.zeroifnull(F.sum("size"))).first()
    buckets = max(
        _BUCKETS_PER_TASK * shuffle_partitions(docs.sparkSession),
        num_words // _BUCKET_WORDS,
    )

    counts_schema = "block long, ids array<int>, counts array<bigint>"
    bucketed_words = blocks.select("block", "words").mapInArrow(
        partial(_partition_words, buckets),
        f"{counts_schema}, words array<string>, bucket long",
    )
    entries_field = "entries array<struct<hash:bigint,ending:bigint,count:bigint>>"
    totals = bucketed_words.groupBy("bucket").applyInArrow(
        _aggregate_word_counts, f"{counts_schema}, {entries_field}"
    )
    totals = materialize(totals, "vocabulary")

    alphabet = _SymbolTable(totals.select(F.inline("entries")), common_words)
    chunks = join_messages(blocks, totals, "ids", "counts").mapInArrow(
        partial(_encode_symbols, alphabet), "docs binary"
    )
    unknown_probability = _PSEUDOCOUNT / alphabet.smoothed_total
    return EncodedCorpus(
        materialize(chunks, "symbols"), alphabet.counts, unknown_probability
    )


def train(
    corpus: EncodedCorpus, num_states: int, passes: int, seed: int = 0
) -> HiddenMarkovModel:
    """Run Baum-Welch on all training tokens, summing expected counts per task and then globally."""
    # With strong self-transitions and random emissions, states quickly converge on languages and topics.
    emission_noise = np.random.default_rng(seed).lognormal(
        size=(len(corpus.symbol_counts), num_states)
    )
    self_transitions = 30 * num_states * np.eye(num_states)
    initial_counts = np.vstack(
        [
            np.zeros(num_states),
            self_transitions,
            corpus.symbol_counts[:, None] * emission_noise,
        ]
    )
    model = _estimate_model(initial_counts, corpus)

    summed_counts = F.array(
        *(F.sum(F.col("counts")[state]) for state in range(num_states))
    )
    for _ in range(passes):
        task_counts = corpus.chunks.mapInArrow(
            partial(_compute_expected_counts, model), "row long, counts array<double>"
        )
        row_indices, values = (
            task_counts.groupBy("row").agg(summed_counts).toArrow().columns
        )
        counts = np.zeros_like(initial_counts)
        counts[row_indices.to_numpy()] = (
            values.combine_chunks().flatten().to_numpy().reshape(-1, num_states)
        )
        model = _estimate_model(counts, corpus)
    return model


def score(corpus: EncodedCorpus, model: HiddenMarkovModel) -> DataFrame:
    """Return the document ``key``, scores and token counts for each row."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in _unpack_chunks(batches):
            scores = (
                model.log10_likelihoods(*_flatten_sequences(docs))
                + docs["word_choice"].to_numpy()
            )
            doc_stats = docs.select(["key", "n_tokens", "n_known", "base_score"])
            yield doc_stats.append_column("score", pa.array(scores))

    schema = (
        f"{KEY_FIELD}, n_tokens long, n_known long, base_score double, score double"
    )
    train_tokens = F.lit(int(corpus.symbol_counts.sum())).cast("long")
    return corpus.chunks.mapInArrow(score_batches, schema).withColumn(
        "train_tokens", train_tokens
    )


def _tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_id, batch in zip(
        generate_block_ids(), split_batches(batches, _BLOCK_BYTES)
    ):
        tokenized = TokenizedTexts.of(batch["text"])
        # Words are never empty, so the empty string can serve as the end-of-text token.
        vocabulary = pa.concat_arrays(
            [tokenized.vocabulary.cast(pa.string()), pa.array([""])]
        )
        ids = np.insert(tokenized.ids, tokenized.offsets[1:], len(tokenized.vocabulary))
        offsets = tokenized.offsets + np.arange(len(tokenized.offsets))
        is_training = np.repeat(
            batch["trains"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        counts = np.bincount(ids[is_training], minlength=len(vocabulary))

        docs = batch.select(["key", "trains"]).append_column(
            "ids", build_list_array(ids, offsets)
        )
        word_counts = pa.record_batch({"word": vocabulary, "count": counts})
        row = {
            "block": block_id,
            "size": len(word_counts),
            "docs": pack_batch(docs),
            "words": pack_batch(word_counts),
        }
        yield pa.RecordBatch.from_pylist([row])


def _partition_words(
    buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, words in unpack_blocks(batches, "words"):
        order, bucket_ids, offsets = group_by_key(
            text_hashes(words["word"]).view(np.int64) % buckets
        )
        yield pa.record_batch(
            {
                "block": np.full(len(bucket_ids), block_id),
                "ids": build_list_array(order.astype(np.int32), offsets),
                "counts": build_list_array(words["count"].take(order), offsets),
                "words": build_list_array(words["word"].take(order), offsets),
                "bucket": bucket_ids,
            }
        )


def _aggregate_word_counts(bucket: pa.Table) -> pa.Table:
    """Return global counts for each block's words, with a vocabulary entry at each training word's first occurrence."""
    (words, offsets), (counts, _) = flatten_list_array(
        bucket["words"]
    ), flatten_list_array(bucket["counts"])
    word_ids = words.dictionary_encode().indices.to_numpy()
    totals = np.bincount(word_ids, counts).astype(np.int64)[word_ids]
    is_new_entry = (np.diff(np.maximum.accumulate(word_ids), prepend=-1) > 0) & (
        totals > 0
    )
    fields = [
        *_hash_words_and_suffixes(words.filter(is_new_entry)),
        totals[is_new_entry],
    ]
    entries = pa.StructArray.from_arrays(fields, ["hash", "ending", "count"])
    result = bucket.select(["block", "ids"]).append_column(
        "counts", build_list_array(totals, offsets)
    )
    return result.append_column(
        "entries", build_list_array(entries, lengths_to_offsets(is_new_entry)[offsets])
    )


def _hash_words_and_suffixes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and the symbol for its three-byte suffix."""
    suffixes = pc.binary_slice(
        pc.binary_reverse(words.cast(pa.binary())), 0, 3
    ).dictionary_encode()
    symbols = 1 + text_hashes(suffixes.dictionary).view(np.int64) % _SUFFIX_BUCKETS
    return text_hashes(words).view(np.int64), symbols[suffixes.indices]


def _get_count_at_rank(vocabulary: DataFrame, rank: int) -> int:
    """Return the count exceeded by at most ``rank`` words, using a histogram to avoid a full sort."""
    histogram = vocabulary.groupBy("count").agg(F.count("*").alias("words"))
    for count, num_words in histogram.orderBy(F.desc("count")).take(rank + 1):
        rank -= num_words
        if rank < 0:
            return count
    return 0


class _SymbolTable:
    """Word-to-symbol mapping, with the training ``counts`` of all symbols."""

    def __init__(self, vocabulary: DataFrame, common_words: int):
        suffix_stats = (
            vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*")).toArrow()
        )
        suffixes, token_counts, distinct_counts = (
            column.to_numpy() for column in suffix_stats.columns
        )
        frequent_words = vocabulary.filter(
            F.col("count") > _get_count_at_rank(vocabulary, common_words)
        ).toArrow()
        word_hashes, word_suffixes, word_counts = (
            column.to_numpy() for column in frequent_words.columns
        )

        self.smoothed_total = token_counts.sum() + _PSEUDOCOUNT * (
            distinct_counts.sum() + 1
        )
        self._common, word_indices = np.unique(word_hashes, return_inverse=True)
        self.counts = np.zeros(1 + _SUFFIX_BUCKETS + len(self._common), np.int64)
        self.counts[suffixes] = token_counts
        np.subtract.at(self.counts, word_suffixes, word_counts)
        np.add.at(self.counts, 1 + _SUFFIX_BUCKETS + word_indices, word_counts)

    def symbols(self, words: pa.Array, is_known: np.ndarray) -> np.ndarray:
        hashes, suffixes = _hash_words_and_suffixes(words)
        indices = find_sorted(self._common, hashes)
        symbols = np.select(
            [~is_known, indices < 0],
            [_UNKNOWN_SYMBOL, suffixes],
            1 + _SUFFIX_BUCKETS + indices,
        )
        return symbols.astype(np.min_scalar_type(len(self.counts)))


def _encode_symbols(
    alphabet: _SymbolTable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, docs, words, word_ids, totals in unpack_blocks(
        batches, "docs", "words", "ids", "counts"
    ):
        counts = totals[np.argsort(word_ids)]
        symbols = alphabet.symbols(words["word"], counts > 0)
        unigram_log_probs = np.log10((counts + _PSEUDOCOUNT) / alphabet.smoothed_total)
        within_symbol_log_probs = np.log10(
            np.maximum(counts, 1) / np.maximum(alphabet.counts[symbols], 1)
        )

        for chunk in _chunk_by_length(docs):
            ids = chunk["ids"].flatten().to_numpy()
            offsets = chunk["ids"].offsets.to_numpy()
            encoded = {
                "key": chunk["key"],
                "trains": chunk["trains"],
                "symbols": build_list_array(symbols[ids], offsets),
                "n_tokens": np.diff(offsets).astype(np.int64),
                "n_known": sum_segments((counts > 0)[ids], offsets, np.int64),
                "base_score": sum_segments(unigram_log_probs[ids], offsets),
                "word_choice": sum_segments(within_symbol_log_probs[ids], offsets),
            }
            yield pa.record_batch({"docs": [pack_batch(pa.record_batch(encoded))]})


def _chunk_by_length(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Sort texts by length and chunk them, since a chunk takes as many steps as its longest text."""
    lengths = docs["ids"].value_lengths().to_numpy()
    order = np.argsort(lengths, kind="stable")
    chunk_ids = np.cumsum(lengths[order]) // _CHUNK_TOKENS
    return map(docs.take, np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1))


def _unpack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (unpack_batch(packed) for batch in batches for packed in batch["docs"])


def _flatten_sequences(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return docs["symbols"].flatten().to_numpy(), docs[
        "symbols"
    ].offsets.to_numpy().astype(np.int64)


def _compute_expected_counts(
    model: HiddenMarkovModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_states = len(model.initial)
    counts = np.zeros((1 + num_states + len(model.emission), num_states))
    for docs in _unpack_chunks(batches):
        symbols, offsets = _flatten_sequences(docs.filter(docs["trains"]))
        if len(symbols):
            positions = concat_ranges(
                np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
            )
            window_offsets = np.append(
                np.flatnonzero(positions % _TRAINING_WINDOW == 0), len(symbols)
            )
            counts += model.expected_counts(symbols, window_offsets)
    row_indices = np.flatnonzero(counts.any(axis=1))
    count_lists = build_list_array(
        counts[row_indices].ravel(), np.arange(len(row_indices) + 1) * num_states
    )
    yield pa.record_batch({"row": row_indices, "counts": count_lists})


def _estimate_model(counts: np.ndarray, corpus: EncodedCorpus) -> HiddenMarkovModel:
    """Return the MAP estimate of the model from counts, using a weak prior shared by all states."""
    num_states = counts.shape[1]
    transitions = counts[: 1 + num_states] + 1
    transitions /= transitions.sum(axis=1, keepdims=True)

    unigram_probs = corpus.symbol_counts / max(corpus.symbol_counts.sum(), 1)
    emission = (
        counts[1 + num_states :]
        + np.count_nonzero(unigram_probs) * unigram_probs[:, None] / num_states
    )
    emission *= (1 - corpus.unknown_probability) / np.maximum(
        emission.sum(axis=0), 1e-9
    )
    emission[_UNKNOWN_SYMBOL] = corpus.unknown_probability
    return HiddenMarkovModel(transitions[0], transitions[1:], emission)
