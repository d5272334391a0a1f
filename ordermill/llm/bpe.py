"""Byte-level BPE encoding and decoding with the vocabulary of a ``tokenizers`` JSON file.

Texts are pre-tokenized into pieces, roughly words. Each distinct piece in a batch starts as one
token per byte, and :mod:`.pair_merging` then applies the BPE merges using a segment tree.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from ordermill.llm.batches import (
    build_binary_array,
    build_list_array,
    lengths_to_offsets,
    split_batches,
    flatten_text_bytes,
)
from ordermill.llm.corpus import text_or_empty
from ordermill.llm.pair_merging import MergeRules
from ordermill.llm.workers import ship_package_to_executors

# Byte-level BPE pre-tokenizer: English contractions, letters, numbers, other symbols, whitespace.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_BATCH_BYTES = 4 << 20


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer with no normalizer or prefix space."""

    def __init__(self, path: str | None = None):
        """``path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if spec["normalizer"] or not is_supported:
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer.")

        vocab, alphabet = model["vocab"], _byte_alphabet()
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._byte_ids = np.array([vocab[char] for char in alphabet])
        self._merges = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, t))
            for t, i in vocab.items()
            if t not in self._added
        }
        id_to_bytes |= {i: token.encode() for token, i in self._added.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)], pa.binary()
        )
        self._piece = _compile_pretokenizer_pattern()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs. Added tokens are matched where they appear verbatim."""
        pieces = [
            pa.array(self._pieces(text), pa.string()) for text in texts.to_pylist()
        ]
        dict_encoded = (
            pa.chunked_array(pieces, pa.string()).combine_chunks().dictionary_encode()
        )
        data, offsets = flatten_text_bytes(dict_encoded.dictionary)
        tokens, offsets = self._merges.apply(self._byte_ids[data], offsets)
        added_ids = pa.array([[i] for i in self._added.values()], pa.list_(pa.int32()))
        matched_added_ids = added_ids.take(
            pc.index_in(dict_encoded.dictionary, pa.array(self._added, pa.string()))
        )
        ids_by_piece = pc.coalesce(
            matched_added_ids, build_list_array(tokens.astype(np.int32), offsets)
        )
        ordered_ids = ids_by_piece.take(dict_encoded.indices)
        piece_offsets = lengths_to_offsets(
            np.array([len(text_pieces) for text_pieces in pieces])
        )
        return build_list_array(
            ordered_ids.values, ordered_ids.offsets.to_numpy()[piece_offsets]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, skipping null and unknown IDs."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings))
        )
        data, offsets = flatten_text_bytes(self._spellings.take(valid_ids))
        return build_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )

    def _pieces(self, text: str) -> list[str]:
        pieces = []
        for part in self._added_token.split(text):
            pieces += [part] if part in self._added else self._piece.findall(part)
        return pieces


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per row, plus the ``decoded`` text if ``decode`` is set.

    There is no shuffle, truncation or padding, and no special tokens are added. Null or empty text
    produces no tokens. Rows are encoded independently, so null document IDs and duplicate rows are
    preserved. Other columns are dropped. Empty input returns an empty DataFrame.
    """
    ship_package_to_executors(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": broadcast_vocab.value.encode(batch["text"]),
            }
            if decode:
                columns["decoded"] = broadcast_vocab.value.decode(
                    columns["token_ids"]
                ).cast(pa.string())
            yield pa.record_batch(columns)

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if decode else ""
    )
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(
        encode_batches, schema
    )


def token_digests() -> list[Column]:
    """Return columns for ``n_tokens`` and the SHA-256 digests of ``token_ids`` and ``decoded``."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def decode_tokens(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to text; empty for a null list. Invalid UTF-8 is replaced with U+FFFD."""
    ship_package_to_executors(SparkSession.active())

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return F.make_valid_utf8(decode_ids(token_ids).cast("string"))


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, else the next code point from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


@cache
def _compile_pretokenizer_pattern() -> re.Pattern:
    """Compile the pre-tokenizer regex with character classes from the ``tokenizers`` library.

    The library's Unicode version can differ from Python's.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))

    def invert_class(char_class: str) -> str:
        remaining_chars = normalizers.Replace(
            Regex(f"{char_class}+"), ""
        ).normalize_str(all_chars)
        code_points = np.array([ord(char) for char in remaining_chars])
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    return re.compile(
        _PRETOKENIZER_TEMPLATE.format(
            L=invert_class(r"\P{L}"), N=invert_class(r"\P{N}"), S=invert_class(r"\S")
        )
    )
