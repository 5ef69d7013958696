"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Each fingerprint is indexed by each of its segments. If two fingerprints differ in only a few bits,
at least one segment differs in far fewer, so probing a small Hamming ball per segment finds every
neighbour (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.blocks import map_texts
from stockflow.llm.components import connected_components
from stockflow.llm.expressions import nested_literal
from stockflow.operators.joins import broadcast_if_small
from stockflow.workspace import materialize

FINGERPRINT_BITS = 64

_SHINGLE_BATCH_SIZE = 60_000
_BUCKET_KEYS = ["segment", "key"]


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for fingerprinting and near-duplicate matching.

    `segments` and `bucket_limit` affect only the query plan, not which fingerprints are connected.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    segments: int = 2
    bucket_limit: int = 256

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 1 <= self.segments <= FINGERPRINT_BITS
        ):
            raise ValueError(f"impossible settings: {self}")

    def fingerprint(self, text: bytes) -> int:
        """Compute a text's SimHash, the bitwise majority of its shingle hashes, as a signed integer."""
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), ">u8"
        )
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
        )


def _bitmask(bits) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return int.from_bytes(
        sum(1 << bit for bit in bits).to_bytes(FINGERPRINT_BITS // 8), signed=True
    )


def _hamming_ball_masks(bits: range, radius: int) -> list[int]:
    """Return all XOR masks that flip at most `radius` of the given bits."""
    return [
        _bitmask(flipped)
        for size in range(radius + 1)
        for flipped in combinations(bits, size)
    ]


def _generate_probes(
    fingerprints: DataFrame, config: SimHashConfig, radii: list[int]
) -> DataFrame:
    """For each fingerprint, generate the bucket keys within each segment's search radius."""
    probe_masks = [
        {"segment": segment, "mask": _bitmask(bits), "flips": flips}
        for segment, radius in enumerate(radii)
        for bits in [range(segment, FINGERPRINT_BITS, config.segments)]
        for flips in _hamming_ball_masks(bits, radius)
    ]
    segment_key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    probe_key = segment_key.bitwiseXOR(F.col("flips"))
    schema = "array<struct<segment: int, mask: long, flips: long>>"
    exploded = fingerprints.select(
        "fingerprint", F.inline(nested_literal(probe_masks, schema))
    )
    # Matching is symmetric, so only the neighbour with the larger key needs to probe for the other.
    return exploded.filter(probe_key <= segment_key).select(
        "segment", probe_key.alias("key"), "fingerprint"
    )


def _edges_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges that connect all neighbours, at a fixed cost per fingerprint regardless of density.

    Any two neighbours share a midpoint within half the distance of both. All fingerprints around a
    midpoint are neighbours of one hub fingerprint, so edges to that hub replace the pairwise edges.
    """
    flips = F.explode(
        nested_literal(
            _hamming_ball_masks(range(FINGERPRINT_BITS), (max_distance + 1) // 2),
            "array<long>",
        )
    )
    exploded = fingerprints.select("fingerprint", flips.alias("flips"))
    midpoint_window = Window.partitionBy(
        F.col("fingerprint").bitwiseXOR(F.col("flips"))
    )
    hub = F.min(
        F.when(F.bit_count("flips") <= max_distance // 2, F.col("fingerprint"))
    ).over(midpoint_window)
    return (
        exploded.select("fingerprint", hub).toDF("one", "other").filter("one <> other")
    )


def _find_verified_matches(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    """Join probes to the index by bucket and keep pairs whose full fingerprints are within `max_distance`."""
    candidates = probes.toDF(*_BUCKET_KEYS, "one").join(
        index.toDF(*_BUCKET_KEYS, "other"), _BUCKET_KEYS
    )
    hamming_distance = F.bit_count(F.col("one").bitwiseXOR(F.col("other")))
    return candidates.filter(hamming_distance.between(1, max_distance)).select(
        "one", "other"
    )


def find_hamming_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (`one`, `other`) that connect all distinct fingerprints within `max_distance`.

    Each probe is compared with every entry in its bucket. To avoid quadratic cost on skewed buckets
    (more than `bucket_limit` entries), fingerprints that probe them are connected via midpoints.
    """
    radius, remainder = divmod(config.max_distance, config.segments)
    radii = [
        radius if segment <= remainder else radius - 1
        for segment in range(config.segments)
    ]
    index = _generate_probes(fingerprints, config, [min(radius, 0) for radius in radii])
    probes = _generate_probes(fingerprints, config, radii)

    bucket_sizes = index.groupBy(_BUCKET_KEYS).count()
    skewed_buckets = materialize(
        bucket_sizes.filter(F.col("count") > config.bucket_limit), "crowded"
    )
    if not (n_skewed_buckets := skewed_buckets.count()):
        return _find_verified_matches(probes, index, config.max_distance)
    skewed_buckets = broadcast_if_small(skewed_buckets, n_skewed_buckets)
    unskewed_sides = (
        side.join(skewed_buckets, _BUCKET_KEYS, "anti") for side in (probes, index)
    )
    skewed_fingerprints = (
        probes.join(skewed_buckets, _BUCKET_KEYS, "semi")
        .select("fingerprint")
        .distinct()
    )
    edges = _find_verified_matches(*unskewed_sides, config.max_distance)
    return edges.union(_edges_via_midpoints(skewed_fingerprints, config.max_distance))


def _assign_representatives(documents: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, with its group's representative in `leader`.

    Exact duplicates share a fingerprint, so they are searched only once. Both sides of the joins
    are materialized, which lets Spark split the skewed partition of a very large group.
    """
    fingerprint = map_texts(config.fingerprint, "long").alias("fingerprint")
    fingerprints = materialize(documents.select("doc_id", fingerprint), "fingerprints")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-fingerprints")
    roots = connected_components(
        find_hamming_edges(distinct_fingerprints, config)
    ).toDF("fingerprint", "root")

    def with_group(df: DataFrame) -> DataFrame:
        group = F.coalesce("root", "fingerprint").alias("group")
        return df.join(roots, "fingerprint", "left").select(
            "doc_id", "fingerprint", group
        )

    representative = F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint")
    )
    representatives = (
        with_group(distinct_fingerprints)
        .groupBy("group")
        .agg(representative.alias("leader"))
    )
    return with_group(fingerprints).join(
        materialize(representatives, "leaders"), "group"
    )


def find_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return only `doc_id`, the hex-encoded `fingerprint` and `component_id` for each row.

    Lower-casing is ASCII-only. A text shorter than the shingle size is treated as one shingle. Null
    texts and texts with no words have fingerprint zero and are matched like any other.
    `component_id` is the smallest id in the connected component. Rows with a null id are matched
    too; a group with only null ids has a null `component_id`. A bit set in exactly half the hashes
    resolves to 0, and long texts are not truncated. Duplicate rows each produce an output row, other
    input columns are ignored, and empty input returns no rows.
    """
    return _assign_representatives(documents, config).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping the row with the smallest `doc_id` unchanged.

    Groups are the same as in `find_near_duplicates`, so all null and empty texts form one group.
    Ties on `doc_id` are broken by fingerprint, then by text. All columns pass through, regardless of
    their names. Texts are shuffled only if there are too many ids to drop to broadcast them.
    """
    assignments = _assign_representatives(documents, config)
    is_representative = F.col("doc_id").eqNullSafe(F.col("leader.doc_id")) & (
        F.col("fingerprint") == F.col("leader.fingerprint")
    )
    id_stats = assignments.groupBy("doc_id").agg(
        F.bool_or(is_representative).alias("leads"), F.count("*").alias("rows")
    )
    duplicate_ids = materialize(
        id_stats.filter(~F.col("leads") | (F.col("rows") > 1)), "duplicate-ids"
    )
    n_duplicate_ids, n_ambiguous_ids = duplicate_ids.agg(
        F.count("*"), F.count_if("leads")
    ).first()
    join_condition = documents["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    unique_docs = documents.join(
        broadcast_if_small(duplicate_ids, n_duplicate_ids), join_condition, "anti"
    )
    if not n_ambiguous_ids:
        return unique_docs

    # When several rows share an id, the fingerprint is needed to identify the representative.
    ambiguous_ids = broadcast_if_small(duplicate_ids.filter("leads"), n_ambiguous_ids)
    ambiguous_docs = documents.join(ambiguous_ids, join_condition, "semi")
    key = F.struct("doc_id", map_texts(config.fingerprint, "long").alias("fingerprint"))
    keyed_docs = ambiguous_docs.select(key.alias("key"), F.struct("*").alias("row"))
    deduplicated = keyed_docs.groupBy("key").agg(
        F.min_by("row", F.struct("row.text")).alias("row")
    )
    representative_keys = (
        assignments.filter(is_representative)
        .select(F.struct("doc_id", "fingerprint").alias("key"))
        .distinct()
    )
    return unique_docs.union(
        deduplicated.join(representative_keys, "key", "semi").select("row.*")
    )
