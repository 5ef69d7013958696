"""Tests for byte-level BPE: parity with tiktoken and naive merging, and round-trip decoding."""

from __future__ import annotations

import random
import struct
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockflow.llm import bpe
from stockflow.llm.merging import MergeTable, merge
from stockflow.llm.queries import token_round_trip
from stockflow.llm.rank_queue import RankQueue
from tests.comparison import bag
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_query_plan,
    read_texts,
    create_documents_df,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def reference_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in piece]
    while True:
        pairs = [left + right for left, right in zip(parts, parts[1:])]
        candidates = [
            (ranks[pair], pos) for pos, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            return [ranks[part] for part in parts]
        _, pos = min(candidates)
        parts[pos : pos + 2] = [pairs[pos]]


def test_queue_pops_buckets_in_rank_order_across_all_levels():
    ranks = np.array([299_999, 64, 0, 4096, 63, 64, 262_144])
    queue = RankQueue(300_000)
    queue.push(ranks, np.arange(len(ranks)))
    assert queue.pop()[0] == 0
    queue.push(np.array([64, 1]), np.array([3, 9]))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, *positions))
    assert popped == [
        (1, 9),
        (63, 4),
        (64, 1, 3, 5),
        (4096, 3),
        (262_144, 6),
        (299_999, 0),
    ]


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abc"])
def test_merge_matches_reference_with_shuffled_ranks(letters):
    rng = random.Random(len(letters))
    for _ in range(40):
        tokens = sorted(
            {bytes(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(40)}
        )
        shuffled = rng.sample(tokens, len(tokens))
        ranks = BYTE_RANKS | {token: 256 + n for n, token in enumerate(shuffled)}
        pieces = [bytes(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(20)]
        ids, sizes = merge(MergeTable.of(ranks), pieces)
        actual = [
            piece_ids.tolist() for piece_ids in np.split(ids, np.cumsum(sizes)[:-1])
        ]
        assert actual == [reference_bpe_merge(piece, ranks) for piece in pieces]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from("aet'srvlmd 1\n\t\x1c\x85\xa0.é٣²漢🙂́")), max_size=8
    )
)
def test_encode_matches_tiktoken_on_arbitrary_text(tokenizer, expected_ids, texts):
    actual = tokenizer.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == [expected_ids(text) for text in texts]


def test_encode_matches_tiktoken_on_first_two_unicode_planes(tokenizer, expected_ids):
    codepoints = [
        codepoint for codepoint in range(0x20000) if not 0xD800 <= codepoint <= 0xDFFF
    ]
    texts = [
        "".join(f"{chr(p)}'s1{chr(p)}\n\n" for p in codepoints[n::500])
        for n in range(500)
    ]
    actual = tokenizer.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == [expected_ids(text) for text in texts]


def test_encodes_very_long_pre_tokens(tokenizer, expected_ids):
    mixed_text = "".join(random.Random(1).choices("etaoinshr", k=30_000))
    repeated_ids, mixed_ids = tokenizer.encode([b"a" * 2_000_000, mixed_text.encode()])
    assert mixed_ids.tolist() == expected_ids(mixed_text)
    assert repeated_ids.tolist() == expected_ids("a" * 400) * 5_000


def test_sample_document_digests_match_tiktoken(spark, small_dir, expected_ids):
    expected = Counter()
    for doc_id, text in read_texts(small_dir):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = sha256(packed).hexdigest(), sha256(text.encode()).hexdigest()
        expected[doc_id, len(ids), *digests] += 1
    result_df = token_round_trip(spark, small_dir)
    assert bag(result_df) == expected
    assert get_query_plan(result_df).count("over_texts") == 1


def test_edge_case_rows_round_trip(spark, tokenizer, expected_ids):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "token_ids", F.lit("old")
    )
    rows = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.token_ids == expected_ids(row.text)
        assert row.decoded == (row.text or "").encode()


def test_unknown_ids_decode_to_null(spark, tokenizer):
    rows = [
        ([64, 65],),
        (None,),
        ([64, None],),
        ([-1],),
        ([50_256],),
        ([2**40],),
        ([],),
    ]
    result_df = bpe.decode(
        spark.createDataFrame(rows, "token_ids array<long>"), tokenizer
    )
    assert [row.decoded for row in result_df.collect()] == [
        b"ab",
        None,
        None,
        None,
        None,
        None,
        b"",
    ]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 7}, BYTE_RANKS | {b"ab": 2**40}]
)
def test_rejects_invalid_vocabularies(spark, ranks):
    with pytest.raises(ValueError):
        bpe.Tokenizer(spark, ranks)
