"""Find sets of provably connected near-duplicates without pairwise comparisons.

Given a centre of c n-grams, suppose a text is missing m of them and has e extra ones. Two texts
then have an intersection of at least c - m1 - m2 and a union of at most c + e1 + e2. Define a
text's slack as (1 - t) * c / 2 - m - t * e, computed independently from its full shingle set. Two
texts have a Jaccard similarity of at least t whenever their slacks sum to zero or more. Texts with
non-negative slack therefore form a clique, and the text with the largest slack is the hub of a star
with up to twice the radius.

The bound holds for any centre. A better centre only makes the sets larger, so it is enough to use
the n-grams found in the majority of one block's texts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hailmill.llm import arrays, minhash
from hailmill.llm.frames import with_group_aggregates
from hailmill.llm.minhash import SimilarityConfig
from hailmill.sources.scratch import materialise

# Leave borderline texts to the exact comparison so that rounding errors cannot add a false edge.
_MARGIN = 1e-6


def get_majority_shingles(shingle_sets: pa.Array) -> np.ndarray:
    """Return the n-gram hashes present in more than half of the ``shingle_sets``."""
    hashes, counts = np.unique(
        arrays.to_byte_buffer(shingle_sets)[0].view(np.uint64), return_counts=True
    )
    return hashes[2 * counts > len(shingle_sets)]


def compute_slacks(
    shingle_sets: pa.Array, centre: np.ndarray, threshold: float
) -> np.ndarray:
    """Return each shingle set's slack. Any pair with a non-negative sum meets ``threshold``."""
    data, offsets = arrays.to_byte_buffer(shingle_sets)
    bounds = offsets // 8
    overlap = np.diff(
        arrays.lengths_to_offsets(np.isin(data.view(np.uint64), centre))[bounds]
    )
    distance = len(centre) - overlap + threshold * (np.diff(bounds) - overlap)
    return (1 - threshold) * len(centre) / 2 - distance - _MARGIN


def proven_cliques(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node, root, links`` for each text in its candidate group's clique.

    ``texts`` has ``node, copies, text``, the candidate group id ``crowd`` and the number of
    ``blocks`` to split that group into. ``root`` is the clique's minimum node, and ``links`` is the
    total ``copies`` of its other nodes.
    """
    return with_group_aggregates(
        _compute_group_slacks(texts, similarity).filter("slack >= 0"),
        ["crowd"],
        "min(node) AS root",
        "sum(copies) AS all_copies",
        spread_by="node",
    ).selectExpr("node", "root", "all_copies - copies AS links")


def proven_stars(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Like ``proven_cliques``, but return the texts linked to their group's hub, the ``root``.

    A star lies within one connected component, but its members need not be pairwise similar, so
    ``links`` is null.
    """
    hub_expr = "max(struct(slack, node)) AS hub"
    with_hub_df = with_group_aggregates(
        _compute_group_slacks(texts, similarity), ["crowd"], hub_expr, spread_by="node"
    )
    members_df = with_hub_df.filter("slack + hub.slack >= 0")
    return members_df.selectExpr("node", "hub.node AS root", "bigint(NULL) AS links")


def _compute_group_slacks(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node, copies, crowd, slack`` for each text, relative to its group's centre."""

    def build_shingle_sets(block: pa.Table) -> pa.Array:
        return minhash.shingle_sets(block["text"].combine_chunks(), similarity.words)

    def compute_centre(block: pa.Table) -> pa.Table:
        centre = pa.array([get_majority_shingles(build_shingle_sets(block)).tobytes()])
        return block.select(["crowd", "blocks"])[:1].append_column("centre", centre)

    def compute_block_slacks(block: pa.Table, centres: pa.Table) -> pa.Table:
        members = block.select(["node", "copies", "crowd"])
        if not (block.num_rows and centres.num_rows):
            return members[:0].append_column("slack", pa.array([], pa.float64()))
        centre = np.frombuffer(centres["centre"][0].as_py(), np.uint64)
        slack = compute_slacks(build_shingle_sets(block), centre, similarity.threshold)
        return members.append_column("slack", pa.array(slack))

    blocks_df = texts.selectExpr("*", "int(pmod(xxhash64(node), blocks)) AS block")
    first_blocks = blocks_df.filter("block = 0").groupBy("crowd")
    centres_df = materialise(
        first_blocks.applyInArrow(
            compute_centre, "crowd bigint, blocks int, centre binary"
        )
    ).selectExpr("crowd", "centre", "explode(sequence(0, blocks - 1)) AS block")
    cogrouped = blocks_df.groupBy("crowd", "block").cogroup(
        centres_df.groupBy("crowd", "block")
    )
    output_schema = "node bigint, copies bigint, crowd bigint, slack double"
    return materialise(cogrouped.applyInArrow(compute_block_slacks, output_schema))
