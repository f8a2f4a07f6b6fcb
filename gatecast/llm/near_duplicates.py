"""Near-duplicate clustering using MinHash LSH with tensored banding, verified on full shingle sets.

Texts with identical sets are first collapsed into one *node*. Near duplicates collide in many hash tables, so all
buckets with the same minimum node, their *pivot*, are merged into one *neighbourhood*. Candidate pairs are never
materialised. Tasks compare nodes one bounded-size tile at a time and emit only edges that merge two components:

1. Each neighbourhood is split into blocks, and each block plus the pivot forms a tile. This fully resolves small
   neighbourhoods and connects most of a very large near-duplicate cluster in linear time.
2. In large neighbourhoods, nodes with too many unshared shingles to match any other are pruned. This removes
   buckets of texts that only share boilerplate, also in linear time.
3. If several components remain, each pair of blocks forms a tile. Pairs within the largest component are skipped.

Every pair that shares a bucket is thus compared, already connected or pruned by a bound, with no bucket size cap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.llm.arrays import to_list_array, reduce_segments, iter_sorted_groups
from gatecast.llm.components import connected_components
from gatecast.llm.shingles import SKETCH_SCHEMA, Similarity
from gatecast.llm.tables import select_id_and_text
from gatecast.llm.words import make_text_udf
from gatecast.operators.joins import lookup_join
from gatecast.session import checkpoint

# Per-node overhead added to the text size, which also bounds the number of nodes in a block.
_NODE_BYTES = 2048


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_bytes: int = 2**21
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the minimum id in the connected component, and that document is marked ``kept``. There are
    no false positives; a match is missed with probability ``similarity.miss_chance``, by default 1 in 78,000
    exactly at the threshold. A tile holds two blocks of about ``block_bytes`` each.

    Rows with a null id, a null text or no words match nothing and are kept. Duplicate rows get identical
    results, and an id with several texts can match through any of them. Empty input gives empty output.
    """
    texts = select_id_and_text(docs)
    sketch = make_text_udf(similarity.sketch, SKETCH_SCHEMA)("text").alias("sketch")
    sketches = checkpoint(texts.select("doc_id", sketch).select("doc_id", "sketch.*"))
    is_matchable = (F.col("size") > 0) & F.col("doc_id").isNotNull()
    half_keys = F.first("half_keys").alias("half_keys")
    by_fingerprint = sketches.filter(is_matchable).groupBy("fingerprint")
    nodes = checkpoint(
        by_fingerprint.agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies"), half_keys
        )
    )

    components = _find_duplicate_components(
        checkpoint(_find_candidate_neighbourhoods(nodes)),
        texts,
        similarity,
        block_bytes,
    )

    clusters = lookup_join(nodes, components, "node", how="left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    clusters = checkpoint(
        clusters.select(
            "fingerprint", F.coalesce("component", "node").alias("component")
        )
    )
    component_id = F.coalesce(F.when(is_matchable, F.col("component")), "doc_id")
    return lookup_join(
        sketches.select("doc_id", "size", "fingerprint"),
        clusters,
        "fingerprint",
        how="left",
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows of ``docs`` whose id is kept by ``group_near_duplicates``, deduplicated on id and text."""
    clusters = group_near_duplicates(docs, similarity).dropna(subset="doc_id")
    id_stats = clusters.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids = checkpoint(id_stats.filter("NOT kept OR rows > 1").drop("rows"))
    packed = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    retained = lookup_join(packed, affected_ids, "doc_id", how="left_anti")
    if not affected_ids.filter("kept").isEmpty():
        duplicate_id_rows = lookup_join(
            packed, affected_ids.filter("kept"), "doc_id", how="left_semi"
        )
        deduplicated = duplicate_id_rows.withColumn(
            "text", F.col("row.text")
        ).dropDuplicates(["doc_id", "text"])
        retained = retained.union(deduplicated.drop("text"))
    return retained.select("row.*")


def _find_candidate_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of every LSH bucket it shares with another node.

    A half key unique to one node cannot be part of a shared bucket key, so only shared half keys are combined.
    Buckets with identical members are deduplicated.
    """
    halves = nodes.select("node", F.explode("half_keys").alias("half"))
    shared = checkpoint(
        halves.groupBy("half").count().filter("count > 1").select("half")
    )
    by_node = (
        lookup_join(halves, shared, "half")
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("half")).alias("halves"))
    )
    exploded = checkpoint(by_node.filter(F.size("halves") > 1)).select(
        "*", F.posexplode("halves").alias("place", "first")
    )
    tail = F.slice("halves", F.col("place") + 2, F.size("halves"))
    keys = exploded.withColumn("second", F.explode(tail)).select(
        F.xxhash64("first", "second").alias("bucket"), "node"
    )
    buckets = keys.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min("node").alias("pivot"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    distinct = (
        buckets.filter("members > 1")
        .groupBy("members", "pivot", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    return (
        lookup_join(keys, checkpoint(distinct.select("bucket", "pivot")), "bucket")
        .drop("bucket")
        .distinct()
    )


def _find_duplicate_components(
    members: DataFrame, texts: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Compute connected components over the verified matches in all neighbourhoods."""
    node_texts = checkpoint(
        _lookup_member_texts(
            members, texts.withColumnRenamed("doc_id", "node").dropna()
        ).distinct()
    )
    weights = node_texts.select(
        "node", ((F.octet_length("text") + _NODE_BYTES) / block_bytes).alias("blocks")
    )
    members = checkpoint(members.join(weights, "node"))

    def find_edges(tiles: DataFrame, tile_texts: DataFrame) -> DataFrame:
        sorted_tiles = (
            tiles.join(tile_texts, "node")
            .repartition("tile")
            .sortWithinPartitions("tile", "node")
        )
        return sorted_tiles.mapInArrow(
            lambda batches: _link_tiles(batches, similarity),
            "node long, component long",
        )

    oversized = checkpoint(
        members.groupBy("pivot")
        .agg(F.ceil(F.sum("blocks")).alias("parts"))
        .filter("parts > 1")
    )
    pivot_tiles = _build_pivot_tiles(lookup_join(members, oversized, "pivot", "left"))
    components = connected_components(find_edges(pivot_tiles, node_texts))
    if oversized.isEmpty():
        return components

    candidates = lookup_join(members, oversized, "pivot")
    node_texts = checkpoint(_lookup_member_texts(candidates, node_texts))
    labelled = lookup_join(
        _prune_unmatchable_members(candidates, node_texts, similarity),
        components,
        "node",
        "left",
    )
    labelled = checkpoint(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    return connected_components(
        components.union(find_edges(_pairs_of_blocks(labelled), node_texts))
    )


def _lookup_member_texts(members: DataFrame, node_texts: DataFrame) -> DataFrame:
    return lookup_join(
        node_texts, checkpoint(members.select("node").distinct()), "node"
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    num_blocks = F.coalesce("parts", F.lit(1))
    blocks = F.when(
        F.col("node") == F.col("pivot"), F.sequence(F.lit(0), num_blocks - 1)
    ).otherwise(F.array(_hash_block_id(num_blocks)))
    tiled = members.withColumn("block", F.explode(blocks))
    return tiled.select(
        F.xxhash64("pivot", "block").alias("tile"),
        "node",
        F.col("node").alias("component"),
    )


def _prune_unmatchable_members(
    members: DataFrame, node_texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep only members whose similarity upper bound meets the threshold.

    The bound assumes the smallest possible neighbour that contains every shingle the member shares with any text.
    """

    def to_shingle_sets(texts: pa.Array) -> pa.Array:
        hashes, offsets = similarity.hashed_sets(texts)
        return to_list_array(hashes.view(np.int64), offsets)

    shingles = make_text_udf(to_shingle_sets, "array<long>")("text").alias("shingles")
    shingle_sets = checkpoint(
        node_texts.select(
            "node", shingles, F.monotonically_increasing_id().alias("text_no")
        )
    )
    doc_freqs = shingle_sets.select(
        "text_no", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    doc_freqs = doc_freqs.agg(
        F.count("*").alias("texts"), F.min("text_no").alias("text_no")
    )
    unshared_counts = (
        doc_freqs.filter("texts = 1")
        .groupBy("text_no")
        .agg(F.count("*").alias("private"))
    )
    sizes = shingle_sets.select(
        "node", "text_no", F.size("shingles").cast("long").alias("size")
    )
    sizes = sizes.join(unshared_counts, "text_no", "left").fillna(0).groupBy("node")
    sizes = sizes.agg(
        F.min("size").alias("size"),
        F.max(F.col("size") - F.col("private")).alias("shared"),
    )

    member_sizes = checkpoint(members.join(sizes, "node"))
    min_sizes = checkpoint(
        member_sizes.groupBy("pivot").agg(F.min("size").alias("smallest"))
    )
    can_match = similarity.is_enough(
        F.col("shared"), F.col("size") + F.greatest("shared", "smallest")
    )
    return (
        lookup_join(member_sizes, min_sizes, "pivot")
        .filter(can_match)
        .select(*members.columns)
    )


def _pairs_of_blocks(placed: DataFrame) -> DataFrame:
    """Build one tile per block pair, skipping pairs within a neighbourhood's largest component (its ``core``).

    Non-core blocks are numbered first, followed by the core blocks.
    """
    sizes = (
        placed.groupBy("pivot", "component")
        .agg(F.sum("blocks").alias("blocks"))
        .groupBy("pivot")
    )
    sizes = sizes.agg(
        F.max(F.struct("blocks", "component")).alias("largest"),
        F.sum("blocks").alias("total"),
    )
    layout = sizes.filter("total > largest.blocks").select(
        "pivot",
        F.col("largest.component").alias("core"),
        F.ceil("largest.blocks").alias("core_blocks"),
        F.ceil(F.col("total") - F.col("largest.blocks")).alias("rest_blocks"),
    )
    in_core = F.col("component") == F.col("core")
    rest_blocks = F.col("rest_blocks")
    core_blocks = F.col("core_blocks")
    block_id = F.when(in_core, rest_blocks + _hash_block_id(core_blocks)).otherwise(
        _hash_block_id(rest_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_core, rest_blocks).otherwise(rest_blocks + core_blocks) - 1
    )
    tiled = lookup_join(placed, checkpoint(layout), "pivot").withColumn(
        "met", F.explode(paired_blocks)
    )
    tile_id = F.xxhash64(
        "pivot", F.least(block_id, F.col("met")), F.greatest(block_id, F.col("met"))
    )
    return tiled.select(tile_id.alias("tile"), "node", "component")


def _hash_block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _link_tiles(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for tile in iter_sorted_groups(batches, "tile"):
        if edges := list(
            _find_spanning_edges(tile["text"], tile["component"], similarity)
        ):
            yield pa.record_batch(
                list(tile["node"][np.array(edges).T]), names=["node", "component"]
            )


def _find_spanning_edges(
    texts: np.ndarray, components: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of matching texts that merge two components, until no cross-component match remains.

    Each text is compared with all others on hashed shingle sets, and matches are then verified on the unhashed
    sets. Smaller components are processed first, since the last component needs no internal comparisons.
    """
    hashes, offsets = similarity.hashed_sets(pa.array(texts, pa.large_string()))
    sizes = np.diff(offsets)
    encoded = pc.dictionary_encode(hashes)
    shingle_ids = encoded.indices.to_numpy().astype(np.intp)
    labels = np.unique(components, return_inverse=True)[1]
    pending = np.arange(len(texts))
    while np.ptp(labels[pending]):
        probe = pending[np.bincount(labels)[labels[pending]].argmin()]
        pending = pending[pending != probe]
        in_probe = np.zeros(len(encoded.dictionary), np.int32)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = 1
        is_similar = similarity.is_enough(
            reduce_segments(np.add, in_probe[shingle_ids], offsets),
            sizes + sizes[probe],
        )
        probe_set = None
        for other in pending[is_similar[pending]]:
            if labels[other] != labels[probe]:
                probe_set = probe_set or similarity.full_set(texts[probe])
                other_set = similarity.full_set(texts[other])
                if similarity.is_enough(
                    len(probe_set & other_set), len(probe_set) + len(other_set)
                ):
                    labels[labels == labels[other]] = labels[probe]
                    yield probe, other
