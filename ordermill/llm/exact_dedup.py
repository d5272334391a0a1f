"""Exact deduplication with composable polynomial fingerprints (Karp and Rabin, 1987).

A text is a polynomial in its bytes, so ``hash(a + b) = hash(a) * base ** len(b) + hash(b)``. The
chunks of a large document are therefore hashed by different tasks and combined afterwards. Texts
with equal fingerprints are then compared chunk by chunk, so a collision never drops a document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import build_list_array, flatten_text_bytes
from ordermill.llm.corpus import join_on_document_key, document_key, text_or_empty
from ordermill.llm.expressions import let
from ordermill.llm.workers import ship_package_to_executors
from ordermill.operators.skew import salted_join_groups
from ordermill.sources.scratch import materialize

# The two largest primes below 2 ** 31, so that the product of two residues fits in a long.
MODULI = (2_147_483_647, 2_147_483_629)
_BASE = 1_000_000_007
# Up to this size, the dot product of a chunk's bytes and the modular powers fits in a long.
_MAX_CHUNK_BYTES = 1 << 24


def mark_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1 << 16, moduli: Sequence[int] = MODULI
) -> DataFrame:
    """Add ``keep_id`` (the largest id among identical texts), ``group_size`` and ``kept``.

    Null texts are treated as empty, and long texts are compared in full. Rows that share an id are
    grouped by their own texts; duplicate rows each count and get the same result. A row with a null
    id is kept only if all ids in its group are null. Empty input produces empty output.
    """
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"A chunk must have 1 to {_MAX_CHUNK_BYTES} bytes.")
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("content"))
    fingerprints_df = materialize(
        fingerprints(texts, chunk_bytes, moduli), "fingerprints"
    )
    members = _join_duplicate_groups(fingerprints_df)

    candidates = texts.join(
        members.filter("group_size > copies").select("key", "fingerprint"), "key"
    )
    collisions = materialize(
        _find_hash_collisions(candidates, chunk_bytes), "collisions"
    )
    if not collisions.isEmpty():
        # Resolve the few hash collisions by adding the full content to the grouping key.
        contents = candidates.join(collisions, "fingerprint").select("key", "content")
        group_key = F.struct("fingerprint", "content").alias("fingerprint")
        fingerprints_df = fingerprints_df.join(contents, "key", "left").select(
            "key", "copies", group_key
        )
        members = _join_duplicate_groups(materialize(fingerprints_df, "fingerprints"))

    is_kept = F.col("key.doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return join_on_document_key(
        docs, members.select("key", "keep_id", "group_size", is_kept)
    )


def fingerprints(
    texts: DataFrame, chunk_bytes: int, moduli: Sequence[int] = MODULI
) -> DataFrame:
    """Return each ``key`` with its row count (``copies``) and its binary content's ``fingerprint``.

    A fingerprint is the length plus one residue per modulus. It does not depend on ``chunk_bytes``.
    """
    ship_package_to_executors(texts.sparkSession)
    is_large = F.length("content") > chunk_bytes
    repartitioned = _split_into_chunks(
        texts.filter(is_large), "key", chunk_bytes
    ).repartition("key", "chunk_no")
    chunks = _split_into_chunks(texts.filter(~is_large), "key", chunk_bytes).union(
        repartitioned
    )

    def combine_hashes(acc: Column, chunk: Column) -> Column:
        residues = chunk.hashed.residues
        shifts = chunk.hashed.shifts
        return F.array(
            *((acc[i] * shifts[i] + residues[i]) % m for i, m in enumerate(moduli))
        )

    initial_residues = F.array_repeat(F.lit(0).cast("long"), len(moduli))
    fingerprint = F.struct(
        F.aggregate(
            "chunks", F.lit(0), lambda total, chunk: total + chunk.length
        ).alias("length"),
        F.aggregate("chunks", initial_residues, combine_hashes).alias("residues"),
    )
    hashed = _chunk_hash(F.col("chunk"), chunk_bytes, moduli).alias("hashed")
    return (
        chunks.select("key", "chunk_no", F.length("chunk").alias("length"), hashed)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("chunk_no", "length", "hashed"))).alias(
                "chunks"
            ),
            F.count_if(F.col("chunk_no") == 0).alias("copies"),
        )
        .select("key", "copies", fingerprint.alias("fingerprint"))
    )


def _split_into_chunks(texts: DataFrame, key_col: str, chunk_bytes: int) -> DataFrame:
    """Explode ``content`` into one row per ``chunk``. Empty content yields one empty chunk."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("content"), F.lit(1)), F.lit(chunk_bytes)
    )

    def split(content: Column) -> Column:
        return F.transform(
            starts, lambda start: F.substring(content, start, F.lit(chunk_bytes))
        )

    return texts.select(
        key_col, F.posexplode(let(F.col("content"), split)).alias("chunk_no", "chunk")
    )


def _chunk_hash(chunk: Column, chunk_bytes: int, moduli: Sequence[int]) -> Column:
    """Return a chunk's ``residues`` and the ``shifts`` (``base ** length``) for combining hashes."""

    @F.arrow_udf("struct<residues:array<bigint>,shifts:array<bigint>>")
    def hash_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        powers = np.stack([_modular_powers(chunk_bytes, modulus) for modulus in moduli])
        reversed_powers = np.ascontiguousarray(powers[:, ::-1])
        for chunks in batches:
            data, offsets = flatten_text_bytes(chunks)
            sums = [
                reversed_powers[:, chunk_bytes + 1 - (end - start) :] @ data[start:end]
                for start, end in zip(offsets, offsets[1:])
            ]
            fields = (
                np.reshape(sums, (-1, len(moduli))) % moduli,
                powers[:, np.diff(offsets)].T,
            )
            list_offsets = np.arange(len(offsets)) * len(moduli)
            list_arrays = [
                build_list_array(field.ravel(), list_offsets) for field in fields
            ]
            yield pa.StructArray.from_arrays(list_arrays, ["residues", "shifts"])

    return hash_chunks(chunk)


def _modular_powers(max_exponent: int, modulus: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) <= max_exponent:
        powers = np.concatenate(
            [powers, powers * pow(_BASE, len(powers), modulus) % modulus]
        )
    return powers[: max_exponent + 1]


def _join_duplicate_groups(fingerprints_df: DataFrame) -> DataFrame:
    groups = fingerprints_df.groupBy("fingerprint").agg(
        F.max("key.doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    return salted_join_groups(
        fingerprints_df,
        materialize(groups, "groups"),
        ["fingerprint"],
        "group_size",
        "key",
    )


def _find_hash_collisions(candidates: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the fingerprints shared by different texts.

    The chunks at a position are all identical only if their minimum equals their maximum. With
    partial aggregation, each task shuffles just those two values, however many duplicates it reads.
    """
    return (
        _split_into_chunks(candidates, "fingerprint", chunk_bytes)
        .groupBy("fingerprint", "chunk_no")
        .agg((F.min("chunk") != F.max("chunk")).alias("differs"))
        .filter("differs")
        .select("fingerprint")
        .distinct()
    )
