"""Token counts that are updated incrementally after edits, without re-encoding the whole document.

A document's pre-tokens are tracked in a segment tree whose nodes sum characters and tokens. The
character sums locate the leaves affected by an edit. The text is re-split from just before the edit
until the pre-token boundaries realign with the old ones, and only those leaves are re-encoded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.blocks import map_blocks, with_struct_fields
from stockflow.llm.bpe import (
    BLOCK_BYTES,
    SPLIT_PATTERN,
    Tokenizer,
    mask_post_unicode_16_chars,
    index_pretokens,
)

PRETOKENS_PER_LEAF = 16
EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"

# A pre-token boundary can depend on the two characters after it, as in "'re" or "  x".
_LOOKAHEAD = 2
_TOKEN_COUNT_SCHEMA = "n_tokens long, token_tree binary"
_EDIT_RESULT_SCHEMA = f"text string, {_TOKEN_COUNT_SCHEMA}, n_reencoded long"


class TokenTree:
    """Character and token sums in heap order: node 1 is the root and the leaves come last."""

    def __init__(self, sums: np.ndarray):
        self._sums = sums
        self.characters, self.tokens = sums
        self.first_leaf = sums.shape[1] // 2

    @classmethod
    def from_leaves(cls, leaves: np.ndarray) -> TokenTree:
        """Build a tree over a row of character counts and a row of token counts."""
        width = 1 << max(0, leaves.shape[1] - 1).bit_length()
        sums = np.zeros((2, 2 * width), "<i4")
        sums[:, width : width + leaves.shape[1]] = leaves
        while width := width // 2:
            children = sums[:, 2 * width : 4 * width]
            sums[:, width : 2 * width] = children[:, ::2] + children[:, 1::2]
        return cls(sums)

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenTree:
        """Deserialise a tree from bytes."""
        return cls(np.frombuffer(bytearray(data), "<i4").reshape(2, -1))

    def to_bytes(self) -> bytes:
        """Serialise the tree to bytes."""
        return self._sums.tobytes()

    def find(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the character at `position`, and that leaf's start offset."""
        node, start = 1, 0
        while node < self.first_leaf:
            node *= 2
            if position >= start + (left_chars := self.characters.item(node)):
                node, start = node + 1, start + left_chars
        return node, start

    def set_leaves(self, row: np.ndarray, values: dict[int, int]) -> None:
        """Update leaves in `characters` or `tokens`, and recompute their ancestors' sums."""
        while values:
            for node, value in values.items():
                row[node] = value
            parents = {node // 2 for node in values} - {0}
            values = {
                node: row.item(2 * node) + row.item(2 * node + 1) for node in parents
            }

    def with_leaves_split(self, replacements: dict[int, np.ndarray]) -> TokenTree:
        """Return a new tree with the given leaves split and empty leaves dropped."""
        parts, cursor = [], self.first_leaf
        for leaf in sorted(replacements):
            parts += self._sums[:, cursor:leaf], replacements[leaf]
            cursor = leaf + 1
        leaves = np.hstack([*parts, self._sums[:, cursor:]])
        return TokenTree.from_leaves(leaves[:, leaves[0] > 0])


def _compute_leaf_counts(
    tokenizer: Tokenizer, texts: Iterable[Sequence[str]]
) -> Iterator[np.ndarray]:
    """Yield the per-leaf character and token counts of each pre-tokenized text."""
    pretokens, ids_by_text = index_pretokens(texts)
    counts = np.stack(
        [
            np.fromiter(map(len, pretokens), np.int64),
            tokenizer.encode_pieces(pretokens)[2],
        ]
    )
    for ids in ids_by_text:
        yield np.add.reduceat(
            counts.take(ids, axis=1), np.arange(0, len(ids), PRETOKENS_PER_LEAF), axis=1
        )


class _EditBuffer:
    """A document being edited. Character sums are always current; `finish` updates token sums."""

    def __init__(self, text: str, stored_tree: bytes | None, pattern: regex.Pattern):
        self.text = text
        self._masked = mask_post_unicode_16_chars(text)
        self._pattern = pattern
        self.touched: dict[int, list[str]] = {}
        self.tree = TokenTree.from_bytes(stored_tree) if stored_tree else None
        if self.tree is None or self.tree.characters[1] != len(text):
            self.text = ""
            self._masked = ""
            self.tree = TokenTree.from_leaves(np.zeros((2, 0)))
            self.edit(0, 0, text)

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Replace a character range and re-split the affected leaves."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        start_leaf, position = self.tree.find(max(0, start - _LOOKAHEAD))
        self.text = self.text[:start] + replacement + self.text[end:]
        self._masked = (
            self._masked[:start]
            + mask_post_unicode_16_chars(replacement)
            + self._masked[end:]
        )
        length_delta = len(replacement) - (end - start)

        # The pattern has no lookbehind, so stop once a pre-token ends on an old leaf boundary.
        scanner = self._pattern.finditer(self._masked, position, concurrent=False)
        pretokens, leaves, old_end = [], [], position
        while not leaves or old_end < end or position != old_end + length_delta:
            leaves.append(start_leaf + len(leaves))
            old_end += self.tree.characters.item(leaves[-1])
            while old_end >= end and position < old_end + length_delta:
                pretokens.append(self.text[position : next(scanner).end()])
                position += len(pretokens[-1])

        chunk_size = -(-len(pretokens) // len(leaves))
        chunks = {
            leaf: pretokens[n * chunk_size : (n + 1) * chunk_size]
            for n, leaf in enumerate(leaves)
        }
        self.touched |= chunks
        lengths = {leaf: sum(map(len, chunk)) for leaf, chunk in chunks.items()}
        self.tree.set_leaves(self.tree.characters, lengths)

    def finish(self, leaf_counts: Iterator[np.ndarray]) -> tuple[str, int, bytes, int]:
        """Apply the new counts of the modified leaves, and split any that insertions overfilled."""
        counts_by_leaf = dict(zip(self.touched, leaf_counts))
        tree = self.tree
        n_reencoded = sum(map(tree.characters.item, counts_by_leaf))
        if any(counts.shape[1] > 4 for counts in counts_by_leaf.values()):
            tree = tree.with_leaves_split(counts_by_leaf)
        else:
            tokens = {
                leaf: sum(counts[1].tolist()) for leaf, counts in counts_by_leaf.items()
            }
            tree.set_leaves(tree.tokens, tokens)
        return self.text, tree.tokens.item(1), tree.to_bytes(), n_reencoded


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `n_tokens` and the `token_tree` that `apply_edits` needs, without a shuffle.

    Null and empty texts have no tokens, and long texts are counted in full. Each input row produces
    one output row, including duplicates. Other columns pass through, nulls included, unless a
    result column of the same name replaces them.
    """

    def count_block(texts: Sequence[bytes]) -> Iterator[tuple[int, bytes]]:
        pretokenized = (
            tokenizer.split(text.decode(errors="replace")) for text in texts
        )
        for tree in map(
            TokenTree.from_leaves, _compute_leaf_counts(tokenizer, pretokenized)
        ):
            yield tree.tokens.item(1), tree.to_bytes()

    result = map_blocks(count_block, _TOKEN_COUNT_SCHEMA, block_bytes=BLOCK_BYTES)
    return with_struct_fields(documents, result, _TOKEN_COUNT_SCHEMA)


def apply_edits(
    documents: DataFrame, tokenizer: Tokenizer, edits_column: str = "edits"
) -> DataFrame:
    """Apply an `EDITS_TYPE` column; update `text`, `n_tokens` and `token_tree`; add `n_reencoded`.

    Edits apply in order, each to the result of the previous one. `start` (zero-based) and `length`
    are in code points and are clamped to the text. A null list, edit or start is a no-op, and a
    null text, length or replacement counts as empty. `n_reencoded` is the number of re-encoded
    characters. A text is recounted from scratch if its tree is missing or differs in length. Rows
    and other columns are handled as in `count_tokens`.
    """
    if tokenizer.pattern.pattern != SPLIT_PATTERN:
        raise ValueError(
            "the context that an edit can affect is known only for SPLIT_PATTERN"
        )

    def edit_block(
        texts: Sequence[bytes], trees: pa.Array, edit_lists: pa.Array
    ) -> list[tuple]:
        buffers = []
        for text, tree, edits in zip(texts, trees.to_pylist(), edit_lists.to_pylist()):
            buffers.append(
                buf := _EditBuffer(
                    text.decode(errors="replace"), tree, tokenizer.pattern
                )
            )
            for edit in edits or []:
                if edit and edit["start"] is not None:
                    buf.edit(
                        edit["start"], edit["length"] or 0, edit["replacement"] or ""
                    )
        leaf_counts = _compute_leaf_counts(
            tokenizer, (chunk for buf in buffers for chunk in buf.touched.values())
        )
        return [buf.finish(leaf_counts) for buf in buffers]

    input_columns = F.col("token_tree"), F.col(edits_column)
    result = map_blocks(
        edit_block, _EDIT_RESULT_SCHEMA, *input_columns, block_bytes=BLOCK_BYTES
    )
    return with_struct_fields(documents, result, _EDIT_RESULT_SCHEMA)
