"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gatecast.llm import near_duplicates, queries
from gatecast.llm.components import connected_components
from gatecast.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from gatecast.llm.shingles import Similarity
from gatecast.operators import bounded
from gatecast.operators.bounded import create_small_dataframe
from tests.llm.corpus import replace_random_words, generate_text, make_dataframe
from tests.support import assert_same_rows, read_pandas


def make_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def find_connected_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_deduplicate(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {doc_id: make_shingles(text, shingle_size) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
    ]
    component_ids = find_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


@pytest.mark.parametrize(
    "broadcast_limit", [bounded.BROADCAST_LIMIT_BYTES, -1], ids=["broadcast", "salted"]
)
def test_skewed_buckets_near_threshold_match_brute_force(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(bounded, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(6)
    base = generate_text(rng, 100)
    chain = [generate_text(rng, 100)]
    variant = replace_random_words(rng, base, 9)
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 4))
    texts = [
        *chain,
        *[base] * 100,
        *(replace_random_words(rng, base, rng.randint(1, 8)) for _ in range(150)),
    ]
    texts += [replace_random_words(rng, variant, 1) for _ in range(40)]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    expected = brute_force_deduplicate(rows, 2)
    assert 10 < sum(row[3] for row in expected) < 100
    assert_same_rows(
        group_near_duplicates(
            make_dataframe(spark, rows), Similarity(2), block_bytes=60_000
        ),
        expected,
    )


def test_shared_boilerplate_does_not_create_candidate_pairs(spark, monkeypatch):
    candidate_nodes = set()
    original_pairs_of_blocks = near_duplicates._pairs_of_blocks

    def spy_pairs_of_blocks(blocks_df):
        candidate_nodes.update(row.node for row in blocks_df.collect())
        return original_pairs_of_blocks(blocks_df)

    monkeypatch.setattr(near_duplicates, "_pairs_of_blocks", spy_pairs_of_blocks)
    boilerplate = generate_text(random.Random(23), 60)
    rows = [
        (doc_id, boilerplate + "".join(f" {doc_id}.{word}" for word in range(9)))
        for doc_id in range(3000)
    ]
    groups_df = group_near_duplicates(
        make_dataframe(spark, [*rows, (3000, rows[2000][1] + " more")]), Similarity(2)
    )
    assert_same_rows(
        groups_df.where("NOT kept").select("doc_id", "component_id"), [(3000, 2000)]
    )
    assert candidate_nodes == {2000, 3000}


def test_handles_edge_case_texts_and_exact_threshold(spark):
    rng = random.Random(7)
    long_text = generate_text(rng, 200_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        " oNE\t",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a b a b",
        "b a b",
    ]
    texts += [
        "p q r s t",
        "p q r s t u",
        "h i j k",
        "h i j k l",
        long_text,
        replace_random_words(rng, long_text, 99),
        long_text[:600_000],
    ]
    rows = [*enumerate(texts), (4, "One")]
    expected = [*brute_force_deduplicate(rows, 2), (None, 1, None, True)]
    assert_same_rows(
        group_near_duplicates(
            make_dataframe(spark, [*rows, (None, "one")]), Similarity(2)
        ),
        expected,
    )
    assert group_near_duplicates(make_dataframe(spark, [])).count() == 0


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(random.Random(8), 200)
    expected = [(1, text), (4, "short"), (6, None), (7, None), (None, text)]
    docs_df = make_dataframe(
        spark,
        [*expected, (1, text), (2, text + " more"), (3, text.upper()), (5, "short")],
    )
    assert_same_rows(drop_near_duplicates(docs_df), make_dataframe(spark, expected))


def test_half_key_collision_rate_matches_theory():
    texts = [
        " ".join(f"{pair}-{word}" for word in range(offset, offset + 90))
        for pair in range(500)
        for offset in (0, 10)
    ]
    keys = np.array(
        Similarity(1).sketch(pa.array(texts)).field("half_keys").to_pylist()
    )
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(20 * 0.8**3, rel=0.03)
    assert collisions.var() == pytest.approx(20 * 0.8**3 * (1 - 0.8**3), rel=0.2)
    assert Similarity().miss_chance(0.8) == pytest.approx(1 / 78_000, rel=0.02)


def test_connected_components_handles_long_paths_and_large_stars_across_tasks(spark):
    nodes = random.Random(9).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((nodes[60], node) for node in nodes[61:300]),
        (nodes[0], nodes[0]),
    ]
    edges += list(zip(nodes[300::2], nodes[301::2])) * 2
    expected = [
        (node, root)
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    ]
    assert_same_rows(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long"), links_per_task=100
        ),
        expected,
    )


def test_near_duplicate_groups_query_matches_brute_force(spark, small_dir):
    docs_pdf = read_pandas(small_dir, "documents")
    assert_same_rows(
        queries.near_duplicate_groups(spark, small_dir),
        brute_force_deduplicate(list(zip(docs_pdf.doc_id, docs_pdf.text)), 2),
    )
