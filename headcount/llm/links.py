"""Shared similarity join helpers: exact deduplication, tiled comparison and clustering.

These joins never materialize the full list of matching pairs. Exact duplicates are collapsed into
one weighted row. Candidate rows are split into blocks of bounded size, and each task compares a
pair of blocks, called a *tile*. It emits only each row's link count and one row it is connected to.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.operators.graphs import connected_components
from headcount.operators.skew import broadcast_or_salted_join, get_task_count
from headcount.sources.scratch import materialize
from headcount.sources.tasks import release_memory, ship_library

Pairs = tuple[np.ndarray, np.ndarray]

_LARGE_TILE_BYTES = 1 << 18


@dataclass(frozen=True)
class Tile:
    """Two blocks to compare, given as indices into ``rows``. They can be the same block."""

    rows: pa.Table
    left: np.ndarray
    right: np.ndarray

    def open_pairs(self) -> np.ndarray:
        """Return a left-by-right mask that selects each pair of distinct rows once."""
        mask = np.ones((len(self.left), len(self.right)), bool)
        return np.triu(mask, 1) if self.left is self.right else mask


def deduplicate_by_digest(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by ``id``, then by content ``digest``, and return (members, representatives).

    Members have one row per ``id``, with its ``rows`` count and smallest ``digest``.
    Representatives have one row per non-null digest, with its content, smallest id and ``copies``
    count.
    """
    content_columns = [name for name in rows.columns if name not in ("id", "digest")]
    min_digest_row = F.min_by(F.struct("digest", *content_columns), "digest").alias(
        "chosen"
    )
    by_id = rows.groupBy("id").agg(F.count("*").alias("rows"), min_digest_row)
    members = materialize(by_id.select("id", "rows", "chosen.*"), "members")
    representatives = (
        members.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            *(F.any_value(name).alias(name) for name in content_columns),
        )
    )
    return members.select("id", "rows", "digest"), materialize(
        representatives, "originals"
    )


def with_block_counts(rows: DataFrame, block_fraction: Column) -> DataFrame:
    """Add the number of ``blocks`` needed to hold each row's ``home`` bucket."""
    bucket_sizes = rows.groupBy("home").agg(
        F.ceil(F.sum(block_fraction)).alias("blocks")
    )
    large_buckets = materialize(bucket_sizes.filter(F.col("blocks") > 1))
    return broadcast_or_salted_join(
        rows, large_buckets, ["home"], deal_by="id", how="left"
    ).fillna(1, "blocks")


def compare_in_tiles(
    rows: DataFrame, find_links: Callable[[Tile], Pairs], apart_by: tuple[str, ...] = ()
) -> DataFrame:
    """Compare each block of a ``home`` bucket with all ``partner_blocks`` of its ``partner``.

    ``find_links`` returns the row indices of a tile's matching pairs. Rows that differ in any
    ``apart_by`` column are never compared.
    """

    def block_key(bucket_col: str, block_index: Column) -> Column:
        return F.xxhash64(bucket_col, block_index.cast("long"))

    def compare_tile(rows: pa.Table) -> pa.Table:
        blocks = rows["block"].to_numpy()
        low = rows["low"][0]
        high = rows["high"][0]
        left = np.flatnonzero(blocks == low.as_py())
        right = left if low == high else np.flatnonzero(blocks == high.as_py())
        has_pairs = len(left) and len(right) and len(rows) > 1
        pairs = (
            find_links(Tile(rows, left, right)) if has_pairs else (left[:0], right[:0])
        )
        if rows.nbytes > _LARGE_TILE_BYTES:
            release_memory()
        return _summarize_links(
            rows["id"].to_numpy(), rows["copies"].to_numpy(), *pairs
        )

    ship_library(rows.sparkSession)
    partner_block = block_key("partner", F.col("number"))
    tile_keys = [*apart_by, "low", "high"]
    return (
        rows.withColumn(
            "block", block_key("home", F.pmod(F.xxhash64("id", "home"), "blocks"))
        )
        .withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("partner_blocks") - 1))
        )
        .withColumns(
            {
                "low": F.least("block", partner_block),
                "high": F.greatest("block", partner_block),
            }
        )
        .drop("home", "blocks", "partner", "partner_blocks", "number")
        # A tile's cost is quadratic in its byte size, so Spark can't size these partitions itself.
        .repartition(get_task_count(rows.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(compare_tile, "id long, links long, root long")
    )


def assign_clusters(
    members: DataFrame, representatives: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Return each member's ``id``, ``rows``, ``n_links`` and ``class_id``.

    ``class_id`` is the smallest id in the member's connected component.
    """
    link_summaries = materialize(
        link_summaries.groupBy("id", "root").agg(F.sum("links").alias("links")), "links"
    )
    components = connected_components(link_summaries.select("id", "root")).toDF(
        "id", "component"
    )
    degrees = link_summaries.groupBy("id").agg(F.sum("links").alias("links"))
    linked = materialize(
        representatives.select("id", "digest", "copies")
        .join(degrees, "id", "left")
        .join(components, "id", "left")
        .select(
            "id",
            "digest",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
        .filter(F.col("n_links") > 0)
    )
    cluster_ids = linked.groupBy("component").agg(F.min("id").alias("class_id"))
    clusters = broadcast_or_salted_join(
        linked, cluster_ids, ["component"], deal_by="id"
    ).drop("id", "component")
    return broadcast_or_salted_join(
        members, materialize(clusters), ["digest"], deal_by="id", how="left"
    ).select(
        "id",
        "rows",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
    )


def _summarize_links(
    ids: np.ndarray, copies: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.Table:
    degrees = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    roots = np.arange(len(ids))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    linked = degrees > 0
    return pa.table(
        {
            "id": ids[linked],
            "links": degrees[linked].astype(np.int64),
            "root": ids[roots[linked]],
        }
    )
