"""Near-duplicate document detection by Jaccard similarity of word shingles.

Exact duplicates are first collapsed into one node. Nodes that match on a band of their HyperMinHash
registers share an LSH bucket, and text is fetched only for those nodes. Candidates are generated in
two passes, without expanding buckets into all pairs:

1. Compare each node with the bucket leader it shares the most buckets with, weighting small buckets
   higher. This can connect a group of any size with one comparison per member.
2. In buckets that still span several clusters, compare the nodes outside the largest cluster with
   all members. A cluster (`camp`) is a set of nodes that need no comparison with each other: one
   connected component, or several that provably have no edges between them.

Each candidate block (`meeting`) compares query nodes (`seekers`) with candidates (`partners`) in
tiles of bounded size. Within a tile, sketches filter out unlikely pairs, the rest are verified on
the full shingle sets, and only edges that merge two components are emitted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from batledger.llm import hyperminhash
from batledger.llm.blocks import TextBlock, iter_text_blocks, per_text
from batledger.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    materialize,
    materialize_with_cleanup,
    text_or_empty,
)
from batledger.operators.components import find_connected_components

# Skip verification if a pair's estimate is more than this many standard errors below the threshold.
_SIMILARITY_MARGIN = 5

# Sentinel cluster id for components that cannot match each other. Never collides with a node id.
_DISTANT_MARKER = -1

_MAX_CACHED_SHINGLES = 500_000
_TILE_KEY = ["meeting", "tile_row", "tile_column"]
_MEMBER_COLUMNS = ["is_seeker", "node", "component", "n_shingles", "registers", "bytes"]


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Shingle size in words (`width`) and minimum Jaccard similarity (`percent`) for a match.

    The LSH bands are tuned for thresholds of 75 percent or more. `tile_size` bounds the number of
    texts on each side of a tile and does not affect the result.
    """

    width: int = 5
    percent: int = 75
    tile_size: int = 128


def find_near_duplicate_groups(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Text is split on ASCII whitespace and ASCII letters are lowercased; a text with fewer than
    `width` words is one shingle. `component_id` is the smallest id in the connected component, and
    `kept` is true if it equals the row's id. Every edge is verified on the full shingle sets.

    Null, empty or whitespace-only text has no shingles and never matches. Duplicate rows are
    preserved, and rows that share an id are each evaluated on their own text. A null id is kept
    only if its group has no non-null id. Other columns are ignored, and empty input returns an
    empty result.
    """
    columns = "doc_id", "n_shingles", "component_id", "kept"
    return materialize_with_cleanup(
        lambda: _build_groups(docs, config).select(*columns)
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one full row, with the smallest id, per group from `find_near_duplicate_groups`."""

    def select_representative_keys() -> DataFrame:
        retained_rows = _build_groups(docs, config).filter("kept")
        singleton_key = when(col("component").isNull(), struct(*DOCUMENT_KEY_COLUMNS))
        min_keys = retained_rows.groupBy("component", singleton_key).agg(
            F.min(struct(*DOCUMENT_KEY_COLUMNS)).alias("key")
        )
        return min_keys.select("key.*")

    return (
        docs.select(*document_key(), struct("*").alias("row"))
        .join(
            materialize_with_cleanup(select_representative_keys),
            DOCUMENT_KEY_COLUMNS,
            "left_semi",
        )
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .select("row.*")
    )


def _build_groups(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    text_bytes = text_or_empty().cast("binary")
    digest = unhex(sha2(text_bytes, 224)).alias("digest")
    doc_sketches = materialize(
        docs.select(
            "doc_id",
            *document_key(),
            digest,
            _sketch_column(text_bytes, config.width).alias("sketch"),
        )
    ).rows
    # Node ids are nondeterministic, so materialize them to keep them stable.
    nodes = materialize(
        doc_sketches.filter(col("sketch.n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min(struct(*DOCUMENT_KEY_COLUMNS, "sketch.*")).alias("one"),
        )
        .select(
            monotonically_increasing_id().alias("node"), "digest", "doc_id", "one.*"
        )
    ).rows
    roots = _find_connected_components(
        nodes, docs.select(*document_key(), text_bytes.alias("bytes")), config
    )

    node_components = _with_component(nodes.select("node", "digest", "doc_id"), roots)
    min_doc_ids = materialize(
        node_components.groupBy("component").agg(F.min("doc_id").alias("least_id"))
    ).rows
    labeled_nodes = node_components.drop("doc_id").join(min_doc_ids, "component")
    component_id = coalesce("least_id", "doc_id")
    return doc_sketches.join(labeled_nodes, "digest", "left").select(
        "doc_id",
        *DOCUMENT_KEY_COLUMNS,
        "sketch.n_shingles",
        "component",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return the component `root` of every `node` with at least one edge."""
    bands = nodes.select(
        "node", explode(_band_keys_column(col("registers"))).alias("bucket")
    )
    with materialize(bands) as materialized_bands:
        bucket_stats = materialized_bands.rows.groupBy("bucket").agg(
            F.min("node").alias("leader"), count("*").alias("size")
        )
        with materialize(bucket_stats.filter(col("size") > 1)) as shared_buckets:
            members = materialize(
                materialized_bands.rows.join(shared_buckets.rows, "bucket")
            ).rows
    candidate_nodes = nodes.join(members.select("node").distinct(), "node")
    candidate_texts = texts.join(candidate_nodes, DOCUMENT_KEY_COLUMNS).dropDuplicates(
        DOCUMENT_KEY_COLUMNS
    )
    with materialize(
        candidate_texts.select("node", "n_shingles", "registers", "bytes")
    ) as candidate_docs:
        leader_edges = _meet(
            *_get_leader_candidates(members), candidate_docs.rows, config
        )
        member_components = _with_component(
            members.select("bucket", "node"), find_connected_components(leader_edges)
        )
        members = materialize(member_components).rows.withColumn(
            "camp", col("component")
        )
        members = _prune_hot_buckets(members, candidate_docs.rows, config)
        cross_edges = _meet(
            *_get_cross_component_candidates(members, config),
            candidate_docs.rows,
            config,
        )
    return find_connected_components(leader_edges.union(cross_edges))


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots, "node", "left")
    return joined.withColumn("component", coalesce("root", "node")).drop("root")


def _get_leader_candidates(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each node to its highest-affinity bucket leader and return (leaders, candidates)."""
    assignments = materialize(
        members.filter(col("node") != col("leader"))
        .repartition("node")
        .groupBy("node", "leader")
        .agg(F.sum(1 / col("size")).alias("affinity"))
        .groupBy("node")
        .agg(max_by("leader", struct("affinity", "leader")).alias("meeting"))
    ).rows
    block_sizes = materialize(
        assignments.groupBy("meeting").agg(
            lit(1).alias("seekers"), count("*").alias("partners")
        )
    ).rows
    leaders = block_sizes.withColumns(
        {"node": col("meeting"), "component": col("meeting")}
    )
    return leaders, assignments.join(block_sizes, "meeting").withColumn(
        "component", col("node")
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple clusters.

    `main` is the largest cluster, `partners` counts all members, and `seekers` counts the members
    outside `main`.
    """
    cluster_sizes = members.groupBy("bucket", "camp").agg(count("*").alias("size"))
    buckets = cluster_sizes.groupBy("bucket").agg(
        max_by("camp", struct("size", "camp")).alias("main"),
        F.sum("size").alias("partners"),
        (F.sum("size") - F.max("size")).alias("seekers"),
    )
    return buckets.filter(col("seekers") > 0)


def _get_cross_component_candidates(
    members: DataFrame, config: NearDuplicateConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the query nodes and candidates for buckets that span multiple clusters.

    A large group produces a nearly identical bucket in every band, so buckets with the same largest
    cluster are merged into one candidate block whenever that shuffles fewer texts into tiles.
    """
    n_rows, n_columns = _tile_counts(config)
    cost = col("seekers") * n_columns + col("partners") * n_rows
    is_query = col("camp") != col("main")
    buckets = materialize(_find_multi_component_buckets(members)).rows
    bucket_members = materialize(members.join(buckets, "bucket")).rows
    distinct_members = materialize(
        bucket_members.select("main", "node", "component", "camp").distinct()
    ).rows
    merged_blocks = materialize(
        distinct_members.groupBy("main")
        .agg(count("*").alias("partners"), count_if(is_query).alias("seekers"))
        .join(buckets.groupBy("main").agg(F.sum(cost).alias("cost_apart")), "main")
        .filter(cost < col("cost_apart"))
        .drop("cost_apart")
    ).rows
    merged_members = distinct_members.join(merged_blocks, "main").withColumn(
        "meeting", col("main")
    )
    unmerged_members = bucket_members.join(
        merged_blocks, "main", "left_anti"
    ).withColumnRenamed("bucket", "meeting")
    candidates = merged_members.unionByName(unmerged_members)
    return candidates.filter(is_query), candidates


def _tile_counts(config: NearDuplicateConfig) -> list[Column]:
    """Return the number of tile rows and columns for a block's `seekers` and `partners` counts."""
    return [ceil(col(side) / config.tile_size) for side in ("seekers", "partners")]


def _prune_hot_buckets(
    members: DataFrame, candidate_docs: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Prune buckets skewed by shared boilerplate or templates, without losing any edges.

    Suppose s of a text's n shingles also occur in another component in the hot buckets. Its
    similarity to any text in those components is at most s / n, so it is dropped from the hot
    buckets if that is below the threshold. If the other text has at least as many unshared
    shingles, the bound tightens to s / (2n - s). Every edge therefore has an endpoint whose tighter
    bound meets the threshold. Components that have no such text, and whose nodes are all in hot
    buckets, are assigned to a single cluster.
    """
    hot_buckets = materialize(
        _find_multi_component_buckets(members)
        .filter(col("seekers") > config.tile_size)
        .select("bucket"),
        size=count("*"),
    )
    if not hot_buckets.measured["size"]:
        return members

    hot_flags = hot_buckets.rows.withColumn("in_crowd", lit(True))
    flagged_members = (
        members.drop("camp")
        .join(hot_flags, "bucket", "left")
        .fillna(False, ["in_crowd"])
    )
    nodes = materialize(
        flagged_members.groupBy("node", "component").agg(
            bool_or("in_crowd").alias("in_crowd")
        )
    ).rows
    shared_counts = _count_shared_shingles(
        candidate_docs.join(nodes.filter("in_crowd"), "node"), config.width
    )
    n_shared = col("shared")
    n_shingles = col("n_shingles")
    eligible_nodes = materialize(
        shared_counts.filter(100 * n_shared >= config.percent * n_shingles).select(
            "node",
            (100 * n_shared >= config.percent * (2 * n_shingles - n_shared)).alias(
                "is_close"
            ),
        )
    ).rows
    may_match = bool_or(~col("in_crowd") | col("is_close"))
    clusters = materialize(
        nodes.join(eligible_nodes, "node", "left")
        .groupBy("component")
        .agg(when(may_match, col("component")).otherwise(_DISTANT_MARKER).alias("camp"))
    ).rows
    return materialize(
        flagged_members.join(eligible_nodes, "node", "left")
        .filter(~col("in_crowd") | col("is_close").isNotNull())
        .join(clusters, "component")
        .select(*members.columns)
    ).rows


def _count_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Count the shingles each node shares with other components, omitting nodes with none."""
    node_columns = ["node", "component", "n_shingles"]

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, block in iter_text_blocks(batch["bytes"]):
                text_indices, hashes = hyperminhash.hash_shingles(block, width)
                node_batch = batch.select(node_columns).take(
                    row_slice.start + text_indices
                )
                yield node_batch.append_column(
                    "shingle", pa.array(hashes.view(np.int64))
                )

    node_shingles = texts.select(*node_columns, "bytes").mapInArrow(
        explode_shingles, "node long, component long, n_shingles long, shingle long"
    )
    is_shared = (F.min("component") != F.max("component")).alias("is_common")
    shared_shingles = materialize(
        node_shingles.groupBy("shingle").agg(is_shared).filter("is_common")
    ).rows
    shared_node_shingles = node_shingles.join(shared_shingles, "shingle", "left_semi")
    return shared_node_shingles.groupBy(*node_columns).agg(count("*").alias("shared"))


def _meet(
    seekers: DataFrame,
    partners: DataFrame,
    candidate_docs: DataFrame,
    config: NearDuplicateConfig,
) -> DataFrame:
    """Compare each block's query nodes and candidates, returning edges (`a`, `b`) spanning all matches."""

    def assign_tiles(side: DataFrame, is_query: bool) -> DataFrame:
        n_rows, n_columns = _tile_counts(config)
        salt_axis, replica_axis = (
            ("tile_row", "tile_column") if is_query else ("tile_column", "tile_row")
        )
        n_salts, n_replicas = (n_rows, n_columns) if is_query else (n_columns, n_rows)
        return side.join(candidate_docs, "node").select(
            "meeting",
            pmod(xxhash64("node"), n_salts).alias(salt_axis),
            explode(sequence(lit(0), n_replicas - 1)).alias(replica_axis),
            lit(is_query).alias("is_seeker"),
            *_MEMBER_COLUMNS[1:],
        )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice, _ in iter_text_blocks(batch["bytes"])
        )
        rows = (
            row
            for sub_batch in sub_batches
            for row in zip(*sub_batch.to_pydict().values())
        )
        edges = []
        for _, tile in groupby(rows, itemgetter(*range(len(_TILE_KEY)))):
            edges += _find_tile_edges([row[len(_TILE_KEY) :] for row in tile], config)
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    tiles = (
        assign_tiles(seekers, True)
        .unionByName(assign_tiles(partners, False))
        .select(*_TILE_KEY, *_MEMBER_COLUMNS)
    )
    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
    return materialize(
        sorted_tiles.mapInArrow(find_partition_edges, "a long, b long")
    ).rows


def _find_tile_edges(
    members: list[tuple], config: NearDuplicateConfig
) -> Iterator[tuple[int, int]]:
    is_query, nodes, components, sizes, registers, texts = zip(*members)
    is_query, components, sizes = map(np.array, (is_query, components, sizes))
    registers = np.frombuffer(b"".join(registers), "<u2").reshape(len(members), -1)
    memoize = lru_cache(max(2, _MAX_CACHED_SHINGLES // int(sizes.max())))
    get_shingles = memoize(
        lambda index: hyperminhash.shingle_set(texts[index], config.width)
    )
    threshold = config.percent / 100
    for query in np.flatnonzero(is_query):
        min_sizes = np.minimum(sizes, sizes[query])
        max_sizes = np.maximum(sizes, sizes[query])
        size_mask = 100 * min_sizes >= config.percent * max_sizes
        candidates = np.flatnonzero(
            ~is_query & (components != components[query]) & size_mask
        )
        estimates, n_buckets = hyperminhash.estimate_similarity(
            registers[query], sizes[query], registers[candidates], sizes[candidates]
        )
        sketch_mask = (
            estimates
            >= threshold
            - _SIMILARITY_MARGIN * np.sqrt(threshold * (1 - threshold) / n_buckets)
            - 0.01
        )
        for candidate in candidates[sketch_mask][np.argsort(-estimates[sketch_mask])]:
            if components[candidate] == components[query]:
                continue
            intersection_size = len(get_shingles(query) & get_shingles(candidate))
            union_size = (
                len(get_shingles(query))
                + len(get_shingles(candidate))
                - intersection_size
            )
            if 100 * intersection_size >= config.percent * union_size:
                components[components == components[candidate]] = components[query]
                yield nodes[query], nodes[candidate]


def _sketch_column(text_bytes: Column, width: int) -> Column:
    def compute_sketches(block: TextBlock) -> dict:
        text_indices, hashes = hyperminhash.hash_shingles(block, width)
        return {
            "n_shingles": np.bincount(text_indices, minlength=len(block)),
            "registers": [
                row.tobytes()
                for row in hyperminhash.build_sketches(text_indices, hashes, len(block))
            ],
        }

    return per_text(
        compute_sketches,
        {"n_shingles": pa.int64(), "registers": pa.binary()},
        text_bytes,
    )


def _band_keys_column(registers: Column) -> Column:
    def compute_band_keys(block: TextBlock) -> dict:
        keys = hyperminhash.lsh_band_keys(
            block.data.view("<u2").reshape(len(block), -1)
        )
        return {"keys": list(keys)}

    return per_text(compute_band_keys, {"keys": pa.list_(pa.int64())}, registers)[
        "keys"
    ]
