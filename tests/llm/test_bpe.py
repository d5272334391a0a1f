"""Check that BPE encoding and decoding match the reference ``tokenizers`` library."""

from __future__ import annotations

import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermill.llm import queries
from ordermill.llm.bpe import Vocabulary, decode_tokens, encode_documents
from ordermill.llm.pair_merging import MergeRules
from tests.llm import support
from tests.llm.support import index_by_doc_id, corpus, records


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.permutations(range(25)))
def test_merges_leftmost_lowest_rank_pair_first(tokens, pair_order):
    ranks = {divmod(pair, 5): rank for rank, pair in enumerate(pair_order[:12])}
    merged_ids = [rank % 5 for rank in range(12)]
    expected = list(tokens)
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(expected, expected[1:])) if p in ranks
    ]:
        rank, i = min(candidates)
        expected[i : i + 2] = [merged_ids[rank]]
    merge_rules = MergeRules(
        [(*pair, merged_ids[rank]) for pair, rank in ranks.items()]
    )
    for num_copies in (1, 50):
        offsets = np.arange(num_copies + 1) * len(tokens)
        result, offsets = merge_rules.apply(
            np.array(tokens * num_copies, np.int64), offsets
        )
        assert [part.tolist() for part in np.split(result, offsets[1:-1])] == [
            expected
        ] * num_copies


def test_unicode_pretokenization_matches_reference(library, vocabulary):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    # Whether "'s" is tokenized as a contraction distinguishes letters, digits and spaces from symbols.
    texts = [
        "".join(f"{chr(p)}'s" for p in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        text[0]
        for text, ids in zip(texts, encoded)
        if ids != encode_token_ids(library, text)
    ] == []


def test_round_trip_query_matches_reference(spark, sample_data, library):
    rows_by_id = index_by_doc_id(queries.bpe_round_trip(spark, sample_data))
    for doc_id, text in support.read_documents(sample_data):
        ids = encode_token_ids(library, text)
        digests = map(
            support.sha256, (",".join(map(str, ids)), library.decode(ids, False))
        )
        assert list(rows_by_id[doc_id].values()) == [doc_id, len(ids), *digests]


def test_encode_documents_handles_edge_cases(spark, library, vocabulary):
    rng = random.Random(9)
    fragments = [
        "<|endoftext|>",
        "<|end",
        "'s",
        "'LL",
        " ",
        " ",
        "\n",
        "\t",
        "\x1f",
        "12",
        "ab",
        "…",
        "😀",
    ]
    texts = [
        *support.EDGE_CASE_TEXTS,
        "a" * 100_000,
        " " * 5000,
        support.generate_text(rng, 200_000),
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(200)]
    docs = [*enumerate(texts), (5, "x"), (None, "x")]
    input_df = support.with_conflicting_columns(corpus(spark, docs), "token_ids")
    rows = records(encode_documents(input_df, vocabulary, decode=True))
    assert len(rows) == len(docs)
    for row in rows:
        text = dict(docs)[row["doc_id"]]
        assert (row["token_ids"], row["decoded"]) == (
            encode_token_ids(library, text),
            text or "",
        )
    assert encode_documents(corpus(spark, []), vocabulary).collect() == []


def test_decoding_arbitrary_ids_matches_reference(spark, library, vocabulary):
    rng = random.Random(10)
    id_lists = [
        rng.choices([*range(300), 50_256, 60_000], k=12) for _ in range(200)
    ] + [[], None]
    table = pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    decoded_df = spark.createDataFrame(table).withColumn(
        "text", decode_tokens(F.col("ids"), vocabulary)
    )
    assert all(
        row.text == library.decode(row.ids or [], False) for row in decoded_df.collect()
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
