"""Test SimHash groups and connected components against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.llm.queries import simhash_groups
from stockflow.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicates,
)
from tests.comparison import bag
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    prose,
    read_texts,
    create_documents_df,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def pairs_within_hamming_distance(fingerprints, max_distance: int):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows) -> Counter:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    roots = components(fingerprints, pairs_within_hamming_distance(fingerprints, 2))
    min_doc_ids = {}
    for doc_id, fp in sorted(pair for pair in doc_fingerprints if pair[0] is not None):
        min_doc_ids.setdefault(roots[fp], doc_id)
    return Counter(
        (doc_id, f"{fp:016x}", min_doc_ids.get(roots[fp]))
        for doc_id, fp in doc_fingerprints
    )


def test_sample_documents_match_brute_force(spark, small_dir):
    assert bag(simhash_groups(spark, small_dir)) == reference_groups(
        read_texts(small_dir)
    )


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    long_text = prose(1, 3000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, long_text.upper() + " more"),
        (3, "two words"),
        (None, "no id"),
    ]
    expected = reference_groups(rows)
    assert {row[2] for row in expected if row[0] in (1, 2)} == {1}
    assert bag(find_near_duplicates(create_documents_df(spark, rows))) == expected


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(bucket_limit=3),
        SimHashConfig(max_distance=3, bucket_limit=12),
        SimHashConfig(max_distance=4, segments=3),
        SimHashConfig(max_distance=1, segments=4, bucket_limit=5),
    ],
)
def test_hamming_edges_yield_exact_components_even_with_oversized_buckets(
    spark, settings
):
    rng, fingerprints = random.Random(3), set()
    for _ in range(8):
        centre, flippable_bits = rng.getrandbits(64), [63, *rng.sample(range(63), 13)]
        for _ in range(40):
            flip_mask = sum(
                1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 6))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    ).coalesce(1)
    edges = {tuple(sorted(edge)) for edge in find_hamming_edges(df, settings).collect()}
    expected = pairs_within_hamming_distance(
        sorted(fingerprints), settings.max_distance
    )
    assert edges and edges <= set(expected)
    assert components(fingerprints, edges) == components(fingerprints, expected)


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path = random.Random(5).sample(range(1000), 60)
    edges = [*zip(path, path[1:]), *((-7, n) for n in range(2000, 2100)), (3000, 3001)]
    result_df = connected_components(
        spark.createDataFrame(edges, "one long, other long"), 60
    )
    expected = components({node for edge in edges for node in edge}, edges)
    assert dict(result_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [*EDGE_CASE_ROWS, (None, prose(1)), (None, prose(1))]
    conflicting_columns = dict.fromkeys(
        ("fingerprint", "leads", "rows", "key", "row"), F.lit("mine")
    )
    deduped_df = drop_near_duplicates(
        create_documents_df(spark, rows).withColumns(conflicting_columns)
    )
    assert deduped_df.columns == ["doc_id", "text", *conflicting_columns]
    expected = [900, 903, 904, 905, 906, 907, 908, 909, 909, -(2**63), None]
    assert bag(deduped_df.select("doc_id", "key")) == Counter(
        (doc_id, "mine") for doc_id in expected
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="impossible"):
        SimHashConfig(shingle_words=0)
