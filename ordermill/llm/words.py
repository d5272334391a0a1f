"""Word tokenization and shingling for batches of texts, encoded as integer arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ordermill.llm.batches import lengths_to_offsets, concat_ranges, flatten_text_bytes

# An odd number with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_hashes(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def prefix_hashes(texts: pa.Array, max_length: int) -> Iterator[np.ndarray]:
    """Yield 64-bit hashes of each string's prefixes, from 1 to ``max_length`` bytes.

    Strings shorter than the prefix length use their full hash from :func:`text_hashes`. A final
    array holds the full hashes of all strings.
    """
    (data, offsets), full_hashes = flatten_text_bytes(texts), text_hashes(texts)
    padded = np.append(data, np.uint8(0))
    hashes = np.zeros(len(texts), np.uint64)
    for step in range(max_length):
        positions = offsets[:-1] + step
        hashes = (hashes + padded.take(positions, mode="clip")) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        yield np.where(positions < offsets[1:], hashes, full_hashes)
    yield full_hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts.

    The tokens of text *i* are ``ids[offsets[i]:offsets[i + 1]]``, as indices into ``vocabulary``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase ASCII letters and split on ASCII whitespace. Null texts have no tokens."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        encoded = token_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty()

    def plain(self) -> TokenizedTexts:
        """Return the tokens lowercased and stripped of non-alphanumeric characters."""
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), r"[^\pL\pM\pN]+", ""
        )
        encoded = normalised.dictionary_encode()
        ids = encoded.indices.to_numpy()[self.ids]
        return TokenizedTexts(encoded.dictionary, ids, self.offsets)._without_empty()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary token, stable across batches."""
        return text_hashes(self.vocabulary)

    def shingle_offsets(self, size: int) -> np.ndarray:
        """Return per-text shingle offsets. A non-empty text under ``size`` tokens is one shingle."""
        lengths = np.diff(self.offsets)
        return lengths_to_offsets(np.maximum(lengths - size + 1, lengths > 0))

    def shingle_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of each shingle, stable across batches."""
        token_hashes = np.append(self.hashes(), np.uint64(0))
        hashes = np.uint64(0)
        for token_ids in self._shingle_words(size):
            hashes = (hashes + token_hashes[token_ids]) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return hashes

    def shingle_ids(self, size: int) -> np.ndarray:
        """Dictionary-encode shingles as dense IDs, collision-free within this batch."""
        codes = np.int64(0)
        for token_ids in self._shingle_words(size):
            prefix_keys = pa.array(codes * (len(self.vocabulary) + 1) + token_ids)
            codes = prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        return codes

    def _shingle_words(self, size: int) -> Iterator[np.ndarray]:
        """Yield all shingles' token IDs by position, padding with an out-of-vocabulary ID."""
        counts = np.diff(self.shingle_offsets(size))
        starts = concat_ranges(self.offsets[:-1], counts)
        ends = np.repeat(self.offsets[1:], counts)
        padded = np.append(self.ids, len(self.vocabulary))
        for step in range(size):
            yield padded[np.where(starts + step < ends, starts + step, -1)]

    def _without_empty(self) -> TokenizedTexts:
        is_nonempty = (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.ids]
        return TokenizedTexts(
            self.vocabulary,
            self.ids[is_nonempty],
            lengths_to_offsets(is_nonempty)[self.offsets],
        )
