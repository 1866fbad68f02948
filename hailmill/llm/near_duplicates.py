"""Jaccard similarity self-join on word n-grams, using MinHash LSH with exact verification.

1. Exact duplicates are collapsed into one node, and nodes are shuffled on their band hashes.
2. Each bucket is identified by its minimum node id, its leader. Buckets with the same leader form a
   group, so a node's n-gram set is shuffled once or twice rather than once per band.
3. In a group larger than one block, the nodes near its centre are proven to be a clique. Their links
   are counted without pairwise comparison, so a large set of near-duplicates has linear cost.
   When only clusters are needed, the larger star around the centre is used instead of the clique.
4. Each group is split into bounded-size blocks, and each pair of blocks not within a clique is
   verified in one task on the full sets. A node pair counts only in the first band where it collides.
5. Each task returns link counts and a spanning forest rather than the pairs. The forests are then
   merged into clusters.

Words are lowercased and split on whitespace. A text with fewer than n words is a single n-gram, so
all texts without words, including nulls, match each other. Duplicate rows are treated like any other
exact duplicates. Null ids sort last. Other columns do not affect matching.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from hailmill.llm import arrays, minhash
from hailmill.llm.cliques import proven_cliques, proven_stars
from hailmill.llm.components import find_connected_components
from hailmill.llm.frames import (
    DOC_ID,
    RANK,
    SALT_BITMASK,
    TEXT,
    aggregate,
    explode_salts,
    prefilter_by_bitmap,
    add_salt,
    unwrap_rows,
    with_group_aggregates,
    wrap_rows,
)
from hailmill.llm.minhash import SimilarityConfig
from hailmill.sources.scratch import materialise

_ROW_KEY = (RANK, f"unhex(md5({TEXT})) AS digest")
_KEY = ["rank", "digest"]

_CliqueFinder = Callable[[DataFrame, SimilarityConfig], DataFrame]


@dataclass(frozen=True)
class BlockSize:
    """Approximate limits on the text count and bytes in one side of a verification task."""

    texts: int = 256
    text_bytes: int = 4 << 20

    @property
    def weight(self) -> str:
        """SQL expression for the block capacity a text uses, based on its ``bytes`` column."""
        return f"greatest(bytes, {self.text_bytes // self.texts}, 1)"

    def blocks(self, weight: str) -> str:
        """Return SQL for the number of blocks needed to hold the given total weight."""
        return f"int(ceil(({weight}) / {self.text_bytes}))"


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @arrow_udf("array<bigint>")
    def compute_band_hashes(texts: pa.Array) -> pa.Array:
        hashes = np.concatenate(
            [
                minhash.band_hashes(chunk, similarity)
                for chunk in arrays.iter_slices(texts)
            ]
        )
        offsets = np.arange(len(hashes) + 1, dtype=np.int32) * hashes.shape[1]
        return pa.ListArray.from_arrays(offsets, hashes.ravel())

    texts = docs.selectExpr(DOC_ID, *_ROW_KEY, f"{TEXT} AS text")
    return texts.select(
        "doc_id",
        *_KEY,
        octet_length("text").alias("bytes"),
        compute_band_hashes("text").alias("bands"),
    )


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Collapse exact duplicates into one node per distinct text."""
    distinct_texts = aggregate(
        signatures,
        ["digest"],
        "min(rank) AS rank",
        "min(doc_id) AS doc_id",
        "count(*) AS copies",
        "first(bytes) AS bytes",
        "first(bands) AS bands",
        SALT_BITMASK,
    )
    return distinct_texts.selectExpr("*", "monotonically_increasing_id() AS node")


def _get_group_memberships(nodes: DataFrame, size: BlockSize) -> DataFrame:
    """Return ``node, weight, leader, bands`` per node and group, excluding singleton buckets."""
    collisions = with_group_aggregates(
        nodes.selectExpr(
            "node", f"{size.weight} AS weight", "posexplode(bands) AS (band, bucket)"
        ),
        ["bucket"],
        "min(node) AS leader",
        "count(*) AS members",
        spread_by="node",
        having="members > 1",
    )
    return aggregate(
        collisions, ["node", "weight", "leader"], "collect_list(band) AS bands"
    )


def _assign_group_leaders(memberships: DataFrame, size: BlockSize) -> DataFrame:
    """Choose one group per node for clique detection, and return ``node, crowd, blocks``.

    ``crowd`` is the chosen group's leader and ``blocks`` is its size. Each node votes for its
    largest group, then adopts the most common vote among that group's members. Less similar
    duplicates fall into several overlapping groups and would otherwise be evaluated separately.
    """
    with_totals = with_group_aggregates(
        memberships.drop("bands"), ["leader"], "sum(weight) AS total", spread_by="node"
    )
    large_groups_sql = (
        f"collect_list(leader) FILTER (WHERE {size.blocks('total')} > 1) AS leaders"
    )
    largest_group_sql = "max(struct(total, leader)) AS largest"
    node_groups = add_salt(
        materialise(
            aggregate(with_totals, ["node"], largest_group_sql, large_groups_sql)
        ),
        "node",
    )
    votes = node_groups.selectExpr("salt", "largest", "explode(leaders) AS leader")
    top_groups = aggregate(
        aggregate(votes, ["leader", "largest"], "count(*) AS votes", SALT_BITMASK),
        ["leader"],
        "max(struct(votes, largest)).largest AS winner",
        "bit_or(salts) AS salts",
    )
    return (
        node_groups.selectExpr("node", "salt", "largest", "largest.leader")
        .join(explode_salts(top_groups), ["leader", "salt"], "left")
        .selectExpr("node", "coalesce(winner, largest) AS chosen")
        .selectExpr(
            "node", "chosen.leader AS crowd", f"{size.blocks('chosen.total')} AS blocks"
        )
    )


def _assign_blocks(
    memberships: DataFrame, cliques: DataFrame, size: BlockSize
) -> DataFrame:
    """Assign each node that still needs comparison to a block in each of its groups.

    A group's unverified blocks (``open_blocks``) are numbered first and compared with all blocks.
    If its largest clique exceeds one block, that clique gets dedicated blocks, which are compared
    only with the unverified ones.
    """
    joined = memberships.join(cliques.select("node", "root"), "node", "left")
    members = add_salt(joined.selectExpr("*", "coalesce(root, node) AS clique"), "node")
    clique_weights = aggregate(
        members, ["leader", "root"], "sum(weight) AS weight", SALT_BITMASK
    )
    is_large_clique = f"root IS NOT NULL AND {size.blocks('weight')} > 1"
    groups = aggregate(
        clique_weights,
        ["leader"],
        "sum(weight) AS total",
        f"max(struct(weight, root)) FILTER (WHERE {is_large_clique}) AS largest",
        "bit_or(salts) AS salts",
    ).selectExpr(
        "leader",
        "salts",
        "largest.root AS proven",
        f"{size.blocks('coalesce(largest.weight, 0)')} AS proven_blocks",
        f"{size.blocks('total - coalesce(largest.weight, 0)')} AS open_blocks",
    )
    hash_sql = "xxhash64(node, leader)"
    block_sql = f"if(clique = proven, open_blocks + pmod({hash_sql}, proven_blocks), pmod({hash_sql}, open_blocks))"
    assignments = members.join(explode_salts(groups), ["leader", "salt"]).selectExpr(
        "*",
        f"int({block_sql}) AS block",
        "open_blocks + if(clique = proven, 0, proven_blocks) AS partners",
    )
    return aggregate(
        assignments,
        ["node", "clique"],
        "collect_list(struct(leader, block, partners)) FILTER (WHERE partners > 0) AS places",
        "flatten(collect_list(bands)) AS shared_bands",
        "flatten(collect_list(array_repeat(leader, size(bands)))) AS leaders",
    ).filter("size(places) > 0")


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with its connected component's minimum index."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]


def _verify_candidates(
    block_pair: pa.Table, num_bands: int, threshold: float
) -> pa.Table:
    """Verify pairs within a block or between two, returning each linked node's root and link count."""
    (rows,) = block_pair.sort_by("node").combine_chunks().to_batches()
    leader, low, high = (rows[name][0].as_py() for name in ("leader", "low", "high"))
    node, block, copies = (
        rows[name].to_numpy() for name in ("node", "block", "copies")
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    buckets = np.tile(node, (num_bands, 1))
    row_indices = arrays.owners(rows["leaders"].offsets.to_numpy())
    shared_bands, leaders = (
        rows[name].flatten().to_numpy() for name in ("shared_bands", "leaders")
    )
    buckets[shared_bands, row_indices] = leaders
    collisions = buckets[:, left, None] == buckets[:, None, right]
    first_bucket = buckets[collisions.argmax(axis=0), left[:, None]]
    clique = rows["clique"].to_numpy()
    is_candidate = (
        collisions.any(axis=0)
        & (first_bucket == leader)
        & (clique[left, None] != clique[right])
    )

    adjacency = np.zeros((len(node), len(node)), bool)
    if is_candidate.any():
        is_similar = minhash.jaccard_matrix(rows["shingles"], left, right) >= threshold
        adjacency[np.ix_(left, right)] = is_candidate & is_similar
    adjacency |= adjacency.T
    columns = {
        "node": node,
        "root": node[_label_components(adjacency)],
        "links": adjacency @ copies,
    }
    return pa.table(
        {name: values[columns["links"] > 0] for name, values in columns.items()}
    )


def _compare(placed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify every block pair that needs comparison and return ``node, root, links``."""

    @arrow_udf("binary")
    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        return minhash.shingle_sets(texts, similarity.words)

    num_bands, _ = similarity.banding()

    def verify(block_pair: pa.Table) -> pa.Table:
        return _verify_candidates(block_pair, num_bands, similarity.threshold)

    node_columns = ("node", "clique", "copies", "shared_bands", "leaders", "shingles")
    return (
        placed.withColumn("shingles", compute_shingle_sets("text"))
        .selectExpr(*node_columns, "inline(places)")
        .selectExpr("*", "explode(sequence(0, partners - 1)) AS other")
        .selectExpr(
            *node_columns,
            "leader",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .groupBy("leader", "low", "high")
        .applyInArrow(verify, "node bigint, root bigint, links bigint")
    )


def _find_links(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    size: BlockSize,
    find_cliques: _CliqueFinder,
) -> DataFrame:
    """Return ``node, root, links`` from clique detection and verification of the remaining pairs."""
    memberships = materialise(_get_group_memberships(nodes, size))
    keys = nodes.select("node", "copies", *_KEY)
    candidates = materialise(
        _assign_group_leaders(memberships, size).join(keys, "node")
    )
    rows = prefilter_by_bitmap(
        docs.selectExpr(*_ROW_KEY, f"{TEXT} AS text"), candidates, "rank"
    )
    texts = materialise(_drop_duplicate_rows(rows.join(candidates, _KEY)).drop(*_KEY))
    cliques = materialise(find_cliques(texts.filter("blocks > 1"), similarity))
    block_assignments = materialise(_assign_blocks(memberships, cliques, size))
    return cliques.unionByName(
        _compare(texts.join(block_assignments, "node"), similarity)
    )


def _drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate rows by id and text."""
    numbered = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY rank, digest ORDER BY rank) n"
    )
    return numbered.filter("n = 1").drop("n")


def _cluster_nodes(
    docs: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    size: BlockSize,
    find_cliques: _CliqueFinder,
) -> DataFrame:
    """Return each node with its link count and the first row of its cluster."""
    nodes = materialise(_build_nodes(signatures))
    links = materialise(_find_links(docs, nodes, similarity, size, find_cliques))
    edges = links.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    roots = find_connected_components(edges.filter("root < node"))
    clustered = (
        nodes.join(aggregate(links, ["node"], "sum(links) AS links"), "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "doc_id",
            *_KEY,
            "salts AS row_salts",
            "coalesce(root, node) AS root",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    first_row_sql = "min(struct(rank, digest, doc_id)) AS first"
    return with_group_aggregates(
        materialise(clustered), ["root"], first_row_sql, spread_by="digest"
    )


def find_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    size: BlockSize = BlockSize(),
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, class_id, n_links`` for each row.

    ``n_links`` counts the other rows at or above the threshold, including exact duplicates. A
    cluster is a connected component of these links, and ``class_id`` is its minimum ``doc_id``.
    """
    signatures = add_salt(materialise(_compute_signatures(docs, similarity)), "rank")
    clusters = _cluster_nodes(
        docs, signatures, similarity, size, proven_cliques
    ).selectExpr("digest", "row_salts AS salts", "first.doc_id AS class_id", "n_links")
    return signatures.join(explode_salts(clusters), ["digest", "salt"]).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    size: BlockSize = BlockSize(),
) -> DataFrame:
    """Keep exactly one unmodified row per cluster: the one with the minimum ``doc_id``."""
    signatures = add_salt(_compute_signatures(docs, similarity), "rank")
    clusters = _cluster_nodes(docs, signatures, similarity, size, proven_stars)
    canonical_keys = clusters.filter("digest = first.digest").select(_KEY)
    return unwrap_rows(
        _drop_duplicate_rows(
            wrap_rows(docs, *_ROW_KEY).join(canonical_keys, _KEY, "left_semi")
        )
    )
