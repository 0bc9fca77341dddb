"""Near-duplicate embedding detection by collision counting on sorted 1-D random projections.

Under a random projection, similar vectors usually fall within a window centred on either of them,
and dissimilar ones usually don't (Huang et al., "Query-aware locality-sensitive hashing", VLDB
2015). A pair becomes a candidate for exact verification if it reaches the collision count that a
pair at the similarity threshold reaches with high probability.

Collision counting alone still examines a fixed fraction of all pairs. Large label groups are
therefore first partitioned into cells by random hyperplanes, using enough independent hash tables
to preserve recall, and each pair is counted only in the first cell it shares. This makes the cost
strongly subquadratic in the group size.
"""

import math
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.llm.links import (
    Pairs,
    Tile,
    compare_in_tiles,
    deduplicate_by_digest,
    assign_clusters,
    with_block_counts,
)
from headcount.operators.skew import broadcast_or_salted_join
from headcount.sources.scratch import materialize
from headcount.sources.tasks import Batches, map_batches

# Window half-width, in units of the distance between two vectors at the similarity threshold.
_WINDOW = 1.5
_CACHED_VALUES = 1 << 17


@dataclass(frozen=True)
class CollisionSearch:
    """Finds each pair with cosine similarity >= ``threshold`` with probability >= ``recall``."""

    threshold: float = 0.93
    recall: float = 0.9999
    projections: int = 48
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    @cached_property
    def required_collisions(self) -> int:
        """The highest cutoff whose miss rate at the threshold is at most ``(1 - recall) / 2``."""
        trials = self.projections
        p = math.erf(_WINDOW / math.sqrt(2))
        pmf = (
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials)
        )
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(pmf))

    def cell_plan(self, num_rows: int) -> tuple[int, int]:
        """Return the cheapest (hyperplanes per table, table count) for searching ``num_rows``."""
        p_same_side = 1 - math.acos(self.threshold) / math.pi
        plans = [(0, 1)] + [
            (
                bits,
                math.ceil(
                    math.log((1 - self.recall) / 2) / math.log1p(-(p_same_side**bits))
                ),
            )
            for bits in range(1, num_rows.bit_length())
        ]
        # Shuffling a row costs about as much as comparing it with a block.
        return min(
            plans,
            key=lambda plan: plan[1] * (num_rows / 2 ** plan[0] + self.block_rows),
        )

    def cells(self, vectors: np.ndarray, group_size: int) -> np.ndarray:
        """Return each vector's cell id in each hash table."""
        bits, num_tables = self.cell_plan(group_size)
        signs = (
            vectors
            @ _random_projections(
                vectors.shape[1], num_tables * bits, self.seed, "cells"
            )
            > 0
        )
        return signs.reshape(len(vectors), num_tables, bits) @ (1 << np.arange(bits))

    def links(self, tile: Tile) -> Pairs:
        """Return the tile's verified candidate pairs that share no cell in an earlier table."""
        vectors = _rescale_vectors(_to_matrix(tile.rows["embedding"].combine_chunks()))
        norms = np.linalg.norm(vectors, axis=1)
        counts = self._collisions(vectors / norms[:, None], tile)
        rows, columns = np.nonzero(
            (counts >= self.required_collisions) & tile.open_pairs()
        )
        left_idx = tile.left[rows]
        right_idx = tile.right[columns]
        earlier_cells = _to_matrix(tile.rows["earlier_cells"].combine_chunks())
        is_match = np.zeros(len(left_idx), bool)
        step = max(1, _CACHED_VALUES // vectors.shape[1])
        for start in range(0, len(left_idx), step):
            left = left_idx[start : start + step]
            right = right_idx[start : start + step]
            is_new = (earlier_cells[left] != earlier_cells[right]).all(axis=1)
            cosine = np.vecdot(vectors[left], vectors[right]) / (
                norms[left] * norms[right]
            )
            is_match[start : start + step] = is_new & (cosine >= self.threshold)
        return left_idx[is_match], right_idx[is_match]

    def _collisions(self, unit_vectors: np.ndarray, tile: Tile) -> np.ndarray:
        """Count, per pair, the projections where the right vector is in the left one's window."""
        radius = _WINDOW * math.sqrt(2 - 2 * self.threshold)
        counts = np.zeros(
            (len(tile.left), len(tile.right)), np.min_scalar_type(self.projections)
        )
        rank_type = np.min_scalar_type(len(tile.right))
        for projection in (
            unit_vectors
            @ _random_projections(
                unit_vectors.shape[1], self.projections, self.seed, "lines"
            )
        ).T:
            queries = projection[tile.left, None]
            order = projection[tile.right].argsort()
            sorted_values = projection[tile.right][order]
            ranks = order.argsort().astype(rank_type)
            starts = np.searchsorted(sorted_values, queries - radius, "left").astype(
                rank_type
            )
            ends = np.searchsorted(sorted_values, queries + radius, "right").astype(
                rank_type
            )
            counts += (starts <= ranks) & (ranks < ends)
        return counts


def find_similar_vectors(
    embeddings: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Return each ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    Vectors with the same ``label`` and dimension are linked if their double-precision cosine
    similarity is at or above the threshold. Each connected component is identified by its smallest
    id, which is the one kept.

    A vector has no links if it has no label, is null, empty or zero, or contains a null or
    non-finite value. Rows with the same id are deduplicated to one of their valid vectors. Rows
    with a null id are dropped, other columns are ignored, and empty input yields empty output.
    """
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < math.inf)
        & F.exists("embedding", lambda value: value != 0)
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    members, representatives = deduplicate_by_digest(
        embeddings.dropna(subset="vec_id").select(
            F.col("vec_id").cast("long").alias("id"),
            F.when(is_valid, digest).alias("digest"),
            F.concat_ws(":", F.size("embedding"), F.col("label").cast("string")).alias(
                "group"
            ),
            "embedding",
        )
    )
    bucketed = with_block_counts(
        _assign_cells(representatives, search), F.lit(1 / search.block_rows)
    )
    paired = bucketed.withColumns(
        {"partner": F.col("home"), "partner_blocks": F.col("blocks")}
    )
    link_summaries = compare_in_tiles(paired, search.links, apart_by=("group", "table"))
    return assign_clusters(members, representatives, link_summaries).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def _assign_cells(representatives: DataFrame, search: CollisionSearch) -> DataFrame:
    """Return one row per vector and hash ``table``, with the cell's bucket key in ``home``."""
    group_sizes = representatives.groupBy("group").agg(
        F.ceil(F.log2(F.count("*"))).alias("size_class")
    )
    large_groups = materialize(
        group_sizes.filter(F.pow(F.lit(2), "size_class") > search.block_rows)
    )
    with_sizes = broadcast_or_salted_join(
        representatives.drop("digest"),
        large_groups,
        ["group"],
        deal_by="id",
        how="left",
    )
    with_sizes = with_sizes.fillna(0, "size_class")
    schema = f"{with_sizes.schema.toNullable().toDDL()}, cells array<long>"
    return (
        materialize(
            map_batches(with_sizes, partial(_assign_cells_in_batches, search), schema),
            "cells",
        )
        .select("*", F.posexplode("cells").alias("table", "cell"))
        .withColumn("home", F.xxhash64("group", "table", "cell"))
        .withColumn("earlier_cells", F.slice("cells", 1, F.col("table")))
        .drop("cells", "cell", "size_class")
    )


def _assign_cells_in_batches(search: CollisionSearch, batches: Batches) -> Batches:
    for batch in batches:
        keys = np.column_stack(
            [batch["embedding"].value_lengths(), batch["size_class"]]
        )
        for key in np.unique(keys, axis=0):
            subset = batch.filter((keys == key).all(axis=1))
            cells = search.cells(
                _rescale_vectors(_to_matrix(subset["embedding"])), 1 << int(key[1])
            )
            offsets = np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)
            yield subset.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
            )


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two so that squares can't overflow. Cosine similarity is unchanged."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@lru_cache(maxsize=16)
def _random_projections(
    dimensions: int, count: int, seed: int, purpose: str
) -> np.ndarray:
    return np.random.default_rng([seed, *purpose.encode()]).standard_normal(
        (dimensions, count)
    )
