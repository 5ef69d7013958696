"""Substring deduplication: remove passages that already occur in an earlier document.

The corpus is partitioned into small shards once; all later steps reuse that shuffle.

1. Equal windows have equal anchors, and neighbouring windows mostly share theirs. Counting anchors
   therefore rules out most of the text at a fraction of the cost of counting windows.
2. The remaining windows are counted by hash to find the first document containing each duplicate.
3. Duplicate windows are merged into passages, whose text is read from that first document.
4. Each shard compiles its candidate passages into Aho-Corasick automata and streams all its
   documents through them. Only these exact word matches cause text to be removed.

Steps 1 and 2 emit each hash once per shard, so even a very common passage creates no hot key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stockflow.functions.columns import total
from stockflow.llm import phrases
from stockflow.llm.shards import POSITION_BITS, Shard, utf8_texts
from stockflow.operators.joins import broadcast_if_small
from stockflow.workspace import materialize

WINDOW_WORDS = 13
SHARD_BYTES = 2 << 20

_SHARD_PREFIX_LENGTH = 32
_BYTES_PER_ROW = 64
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def _remove_matched_spans(
    text: bytes, spaced: str, matches: Sequence[tuple[int, int]]
) -> tuple:
    """Remove matches from one document and return its result row, with null text if unchanged."""
    n_words = spaced.count(" ") - 1
    if not matches:
        return None, n_words, 0, []
    word_ranges = phrases.matches_to_word_ranges(spaced, matches)
    byte_ranges = phrases.word_to_byte_ranges(
        text.translate(_WHITESPACE_TABLE), word_ranges
    )
    boundaries = [0, *byte_ranges.ravel().tolist(), len(text)]
    first, *rest = (
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    segments = [first]
    for segment in rest:
        before = segments[-1].rstrip()
        after = segment.lstrip()
        gaps = segments[-1][len(before) :], segment[: len(segment) - len(after)]
        separator = (
            max(gaps, key=lambda gap: gap.count(b"\n")) if before and after else b""
        )
        segments[-1:] = before, separator, after
    n_removed = int((word_ranges[:, 1] - word_ranges[:, 0]).sum())
    spans = phrases.byte_ranges_to_char_spans(text, byte_ranges)
    return b"".join(segments).decode(errors="replace"), n_words, n_removed, spans


def _scan_documents(
    documents: pa.Table, passages: pa.Table, automaton_states: int
) -> Iterator[tuple]:
    texts = utf8_texts(documents)
    ids = documents["doc_id"].to_pylist()
    normalised = [phrases.join_and_pad_words(text.split()) for text in texts]
    matches_by_doc = [[] for _ in texts]
    patterns = (
        phrases.join_and_pad_words([passage])
        for passage in passages["passage"].to_pylist()
    )
    tagged_patterns = zip(patterns, passages["holder"].to_pylist())
    for automaton in phrases.compile_automata(tagged_patterns, automaton_states):
        for doc_id, text, matches in zip(ids, normalised, matches_by_doc):
            if doc_id is not None:
                hits = automaton.iter(text)
                matches += (
                    (last, size)
                    for last, (size, source_ids) in hits
                    if min(source_ids) < doc_id
                )
    return map(_remove_matched_spans, texts, normalised, matches_by_doc)


@dataclass(frozen=True)
class _ShardedCorpus:
    """Documents grouped by shard, with the steps that find each shard's candidate passages."""

    shards: GroupedData
    window_words: int
    anchor_bits: int

    def shared_anchors(self) -> DataFrame:
        """Return each shard's anchors that occur in more than one document of the corpus."""
        window_words = self.window_words
        bits = self.anchor_bits

        def list_anchors(key, documents):
            anchors = Shard(key[0].as_py(), documents, window_words).anchors(bits)
            return pa.table(
                {**anchors, "shard": pa.repeat(key[0], len(anchors["anchor"]))}
            )

        anchors = self.shards.applyInArrow(
            list_anchors, "anchor long, several boolean, shard int"
        )
        is_shared = F.col("several") | (
            F.count("*").over(Window.partitionBy("anchor")) > 1
        )
        return (
            anchors.withColumn("shared", is_shared)
            .where("shared")
            .select("anchor", "shard")
        )

    def wanted_passages(self, anchors: DataFrame) -> DataFrame:
        """Return the source position (`place`) and window `mask` of each shard's duplicates."""
        window_words = self.window_words
        bits = self.anchor_bits

        def list_windows(key, documents, shared_anchors):
            shard = Shard(key[0].as_py(), documents, window_words)
            return pa.table(shard.windows(shared_anchors["anchor"].to_numpy(), bits))

        windows = self.shards.cogroup(anchors.groupBy("shard")).applyInArrow(
            list_windows,
            "window long, step int, doc_id long, run long, several boolean",
        )
        window_spec = Window.partitionBy("window").orderBy("doc_id", "run")
        window_spec = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        duplicates = windows.withColumns(
            {
                "holder": F.first("doc_id").over(window_spec),
                "source": F.first(F.col("run") + F.col("step")).over(window_spec)
                - F.col("step"),
            }
        ).where(F.col("several") | (F.col("holder") < F.col("doc_id")))
        # Windows with the same run and source have the same relative offsets in the source document.
        runs = duplicates.groupBy("run", "source").agg(
            F.bit_or(F.expr("shiftleft(1L, step)")).alias("mask")
        )
        trailing_zeros = "bit_count((mask & -mask) - 1)"
        return runs.select(
            (F.col("source") + F.expr(trailing_zeros)).alias("place"),
            F.expr(f"shiftright(mask, {trailing_zeros})").alias("mask"),
            F.shiftright("run", POSITION_BITS).cast("int").alias("shard"),
        )

    def passage_texts(self, candidates: DataFrame) -> DataFrame:
        """Fetch each candidate `passage` with its source document id (`holder`).

        Requests are deduplicated, so a passage is read once however many shards need it.
        """
        window_words = self.window_words

        def read_passages(key, documents, requests):
            shard = Shard(key[0].as_py(), documents, window_words)
            rows = []
            for position, mask in zip(
                requests["place"].to_pylist(), requests["mask"].to_pylist()
            ):
                for bit_run in re.finditer("1+", f"{mask:b}"[::-1]):
                    source_id, words = shard.passage(
                        position + bit_run.start(), len(bit_run[0])
                    )
                    rows.append((position, mask, source_id, b" ".join(words)))
            return pa.Table.from_struct_array(pa.array(rows, row_type))

        schema = StructType.fromDDL(
            "place long, mask long, holder long, passage binary"
        )
        row_type = to_arrow_type(schema)
        source_shard = F.shiftright("place", POSITION_BITS).cast("int")
        requests = (
            candidates.select("place", "mask")
            .distinct()
            .withColumn("shard", source_shard)
        )
        texts = self.shards.cogroup(requests.groupBy("shard")).applyInArrow(
            read_passages, schema
        )
        return candidates.join(texts, ["place", "mask"]).select(
            "shard", "holder", "passage"
        )


def assign_shards(documents: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Assign each row a `shard`, and also return the corpus size. Sharding never affects results.

    Texts with the same prefix are often duplicates. They go to the same shard, which then emits
    their windows only once. Oversized prefix groups are salted into buckets of an eighth of a shard.
    """
    text = F.col("text").cast("string")
    rows = documents.select(
        F.xxhash64(F.substring(text, 1, _SHARD_PREFIX_LENGTH)).alias("family"),
        F.col("doc_id").cast("long"),
        text,
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row"),
    )
    group_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_ROW)
    n_buckets = F.least(F.ceil(8 * group_bytes / shard_bytes), F.count("*"))
    groups = rows.groupBy("family").agg(
        group_bytes.alias("bytes"), n_buckets.alias("parts")
    )
    groups = materialize(groups, "text-families")
    is_large = F.col("parts") > 1
    corpus_bytes, n_large = groups.agg(total("bytes"), F.count_if(is_large)).first()
    large_groups = broadcast_if_small(groups.where(is_large).drop("bytes"), n_large)

    n_shards = max(
        corpus_bytes // shard_bytes + 1,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    salt = F.pmod(F.xxhash64("doc_id", "text"), F.col("parts"))
    shard = F.pmod(F.xxhash64("family", salt), n_shards).cast("int").alias("shard")
    sharded = rows.join(large_groups, "family", "left").select(
        shard, "doc_id", "text", "row"
    )
    return sharded.repartition("shard"), corpus_bytes


def _deduplicate_passages(
    documents: DataFrame, window_words: int, shard_bytes: int, automaton_states: int
) -> DataFrame:
    """Return each input `row` and its `result` as separate structs to avoid name collisions."""
    if window_words < 1:
        raise ValueError("a window has at least one word")
    sharded, corpus_bytes = assign_shards(documents, shard_bytes)
    # With this many bits, under 1% of anchors appear shared through collisions, which is harmless.
    corpus = _ShardedCorpus(
        sharded.groupBy("shard"), window_words, min(63, corpus_bytes.bit_length() + 2)
    )
    candidates = corpus.wanted_passages(corpus.shared_anchors())
    passages = corpus.passage_texts(candidates)

    result_type = to_arrow_type(StructType.fromDDL(_RESULT_SCHEMA))

    def scan_shard(shard, shard_passages):
        results = pa.array(
            _scan_documents(shard, shard_passages, automaton_states), result_type
        )
        return shard.select(["row", "text"]).append_column("result", results)

    schema = sharded.select("row", "text").schema.add(
        "result", StructType.fromDDL(_RESULT_SCHEMA)
    )
    scanned = corpus.shards.cogroup(passages.groupBy("shard")).applyInArrow(
        scan_shard, schema
    )
    return scanned.select(
        F.col("row").withField("text", F.coalesce("result.text", "text")).alias("row"),
        F.col("result").dropFields("text").alias("result"),
    )


def strip_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    automaton_states: int = phrases.MAX_AUTOMATON_STATES,
) -> DataFrame:
    """Remove duplicate passages from `text`, and add `n_words`, `n_removed` and `removed_spans`.

    A word is removed if it lies in a window of `window_words` that also occurs in a document with a
    smaller `doc_id`. Windows are compared on the original input, and repeats within a document are
    kept. Rows with equal ids are not deduplicated against each other, and a row with a null id is
    neither modified nor used as a source.

    Spans are zero-based, half-open ranges of code points in the original text. The remaining text
    keeps its layout; of the whitespace around a removed span, the side with more line breaks is
    kept. Null texts stay null, long texts are searched in full, and empty input gives empty output.
    Other columns pass through unless a result column of the same name replaces them. `shard_bytes`
    and `automaton_states` limit task memory and do not affect the result.
    """
    deduplicated = _deduplicate_passages(
        documents, window_words, shard_bytes, automaton_states
    )
    row = F.col("row")
    for name in deduplicated.schema["result"].dataType.names:
        row = row.withField(name, F.col("result")[name])
    return deduplicated.select(row.alias("row")).select("row.*")


def drop_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    length_column: str | None = None,
) -> DataFrame:
    """Like `strip_repeated_passages`, but add no columns and drop documents that lose all words.

    If `length_column` exists, it is set to the new length of each modified text.
    """
    deduplicated = _deduplicate_passages(
        documents, window_words, SHARD_BYTES, phrases.MAX_AUTOMATON_STATES
    )
    row = F.col("row")
    n_removed = F.col("result.n_removed")
    if length_column in documents.columns:
        length = F.when(n_removed > 0, F.length(row["text"])).otherwise(
            row[length_column]
        )
        row = row.withField(length_column, length)
    retained = deduplicated.where(
        (n_removed == 0) | (n_removed < F.col("result.n_words"))
    )
    return retained.select(row.alias("row")).select("row.*")
