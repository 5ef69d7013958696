"""Byte-level BPE encoding and decoding with a published rank file."""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from itertools import compress, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.arrays import offsets, concat_ranges
from stockflow.llm.blocks import split_into_blocks, map_blocks, with_struct_fields
from stockflow.llm.merging import MergeTable, merge

# The published pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
MAX_RANKS = 1 << 20
# Each distinct pre-token is merged once per block, so larger blocks repeat less work.
BLOCK_BYTES = 4 << 20

_ID_BATCH_SIZE = 1 << 20
# Letters and numbers added after Unicode 16, the version tiktoken uses for pre-tokenization.
_POST_UNICODE_16_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DF1 1246F 12475-1247F 12550-12686 16EA0-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF
    1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-3FFFF
"""
_POST_UNICODE_16_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_CODE_POINTS
)
# The leading range is a cheap prefilter that lets most text skip the full list of ranges.
_POST_UNICODE_16_PATTERN = re.compile(
    f"[{_POST_UNICODE_16_RANGES[0]}-{_POST_UNICODE_16_RANGES[-1]}](?<=[{_POST_UNICODE_16_RANGES}])"
)


def mask_post_unicode_16_chars(text: str) -> str:
    """Replace post-Unicode 16 characters with U+FFFD so they split like unassigned code points."""
    return (
        text
        if text.isascii()
        else _POST_UNICODE_16_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
    )


def index_pretokens(
    texts: Iterable[Sequence[str]],
) -> tuple[list[str], list[np.ndarray]]:
    """Return the distinct pre-tokens, and each pre-tokenized text as indices into that list."""
    vocab = defaultdict(count().__next__)
    indices = [
        np.fromiter(map(vocab.__getitem__, text), np.int32, len(text)) for text in texts
    ]
    return list(vocab), indices


class Tokenizer:
    """A byte-level BPE tokenizer that uses merge ranks as token ids."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if len(set(ranks.values()).intersection(range(MAX_RANKS))) != len(ranks):
            raise ValueError(
                f"ranks must be different numbers from 0 to {MAX_RANKS - 1}"
            )
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.pattern = regex.compile(pattern)
        self._ranks = spark.sparkContext.broadcast(dict(ranks))
        self._table = spark.sparkContext.broadcast(tuple(MergeTable.of(ranks)))

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a local file of base64 tokens and their ranks. Only the driver needs the file."""
        with open(path, "rb") as rank_file:
            entries = filter(None, map(bytes.split, rank_file))
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return cls(spark, ranks, pattern)

    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens."""
        if (masked := mask_post_unicode_16_chars(text)) == text:
            return self.pattern.findall(text, concurrent=False)
        return [text[slice(*match.span())] for match in self.pattern.finditer(masked)]

    def encode_pieces(
        self, pretokens: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each pre-token's start offset and length in it."""
        encoded = list(map(str.encode, pretokens))
        vocab_ids = np.fromiter(
            map(self._ranks.value.get, encoded, repeat(-1)), np.int32, len(pretokens)
        )
        needs_merge = vocab_ids < 0
        starts = np.arange(len(pretokens))
        lengths = np.ones(len(pretokens), np.int64)
        table = MergeTable(*self._table.value)
        merged_ids, lengths[needs_merge] = merge(
            table, list(compress(encoded, needs_merge.tolist()))
        )
        starts[needs_merge] = len(vocab_ids) + offsets(lengths[needs_merge])[:-1]
        return np.concatenate([vocab_ids, merged_ids]), starts, lengths

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode each text as an array of token ids."""
        pretokens, indices = index_pretokens(
            self.split(text.decode(errors="replace")) for text in texts
        )
        ids, starts, lengths = self.encode_pieces(pretokens)
        return [
            ids.take(concat_ranges(starts.take(idx), lengths.take(idx)))
            for idx in indices
        ]

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.value.items()}
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self._tokens) - 1
        decoded = [pa.array([], pa.binary())]
        for block in split_into_blocks(
            ids.value_lengths().fill_null(0).to_pylist(), _ID_BATCH_SIZE
        ):
            batch = ids[block]
            flat_ids = np.minimum(
                batch.flatten().fill_null(-1).to_numpy().view(np.uint32), unknown_id
            )
            row_offsets = offsets(batch.value_lengths().fill_null(0))
            tokens = pa.ListArray.from_arrays(
                row_offsets, self._tokens.take(flat_ids), mask=batch.is_null()
            )
            decoded.append(pc.binary_join(tokens, b""))
        return pa.concat_arrays(decoded)


def encode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a `token_ids` column in one scan without a shuffle. Null and empty texts have no tokens.

    There are no special tokens: a marker such as `<|endoftext|>` is encoded as ordinary text. Rank
    ties are broken by merging the leftmost pair first. Texts and pre-tokens have no length limit.
    Each input row produces one output row, including duplicates. Other columns pass through,
    including nulls; an existing `token_ids` column is overwritten.
    """
    ids = map_blocks(tokenizer.encode, "array<int>", block_bytes=BLOCK_BYTES)
    return df.withColumn("token_ids", ids)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. A partial sequence may end mid-character.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    An empty list decodes to empty bytes. Rows and other columns are handled as in `encode`.
    """

    def to_bytes(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    decoded = F.arrow_udf(to_bytes, "binary")(F.col("token_ids").try_cast("array<int>"))
    return df.withColumn("decoded", decoded)


def encode_and_decode(
    df: DataFrame, tokenizer: Tokenizer, packed: bool = False
) -> DataFrame:
    """Equivalent to `encode` followed by `decode`, with one Python worker per task instead of two.

    If `packed` is set, `token_ids` is binary: concatenated little-endian unsigned 32-bit integers.
    """

    def round_trip(texts: Sequence[bytes]) -> pa.Array:
        encoded = tokenizer.encode(texts)
        id_lists = pa.array(encoded, pa.list_(pa.int32()))
        ids = (
            pa.array(row_ids.astype("<u4").tobytes() for row_ids in encoded)
            if packed
            else id_lists
        )
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(id_lists)], ["token_ids", "decoded"]
        )

    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    struct_col = map_blocks(round_trip, schema, block_bytes=BLOCK_BYTES)
    return with_struct_fields(df, struct_col, schema)
