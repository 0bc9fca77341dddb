"""Detect benchmark items embedded in much longer documents.

The Jaccard similarity of a short item and a long document is near zero even if the item is copied
in full, so this searches by containment: the fraction of the item's shingles found in the document.

Only items are sketched, using their bottom-k shingle hashes, and every shingle hash of a document
is checked against the sketches (Koslicki and Zabeti, "Improving MinHash via the containment index",
2019), so recall is independent of document length. Items are partitioned by size, and each
partition's sketch length and required hit count are tuned for its maximum size (Zhu et al.,
"LSH Ensemble", 2016).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.llm.joins import exclude_ids
from headcount.llm.shingles import hash_of, explode_shingle_hashes, extract_shingles
from headcount.llm.tables import select_document_texts
from headcount.operators.skew import broadcast_or_salted_join
from headcount.sources.scratch import materialize

_DEFAULT_SKETCH_LENGTH = 32


@dataclass(frozen=True)
class Partition:
    """Search parameters for items with ``smallest`` to ``largest`` shingles."""

    smallest: int
    largest: int
    sketch_length: int
    required_hits: int

    @classmethod
    def tuned(cls, index: int, threshold: float, recall: float) -> "Partition":
        """Build a partition with the highest hit count that achieves ``recall`` at ``threshold``."""
        min_size = (1 << index) // 2 + 1
        max_size = 1 << index
        length = min(min_size, _DEFAULT_SKETCH_LENGTH)
        # Check only the top sizes: recall barely varies among large items and is lowest for the largest.
        sizes = range(max(min_size, max_size - 63), max_size + 1)

        def meets_recall(length: int, hits: int) -> bool:
            return all(
                hit_probability(size, threshold, length, hits) >= recall
                for size in sizes
            )

        while not meets_recall(length, 1):
            length += 1
        hits = 1
        while hits < length and meets_recall(length, hits + 1):
            hits += 1
        return cls(min_size, max_size, length, hits)


def hit_probability(
    size: int, containment: float, sketch_length: int, min_hits: int
) -> float:
    """Return the probability of at least ``min_hits`` sketch matches at the given containment."""
    num_shared = math.ceil(round(containment * size, 9))
    sample_size = min(sketch_length, size)
    insufficient_hits = range(min(min_hits, sample_size + 1))
    misses = sum(
        math.comb(num_shared, n) * math.comb(size - num_shared, sample_size - n)
        for n in insufficient_hits
    )
    return 1 - misses / math.comb(size, sample_size)


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999_999,
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) pair whose containment is at least ``threshold``.

    Each row has the exact ``shared_shingles``, ``item_shingles`` and their ratio, ``containment``.
    A leak at the threshold is detected with probability ``recall``, and an item copied in full is
    always detected. Case and punctuation are ignored, and texts are not truncated.

    Rows with a null id, a null text or fewer than ``width`` words never match. If ids are
    duplicated, each pair is reported once, with its best match. Extra columns are ignored, and the
    result is empty if either input is empty.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    texts_df = select_document_texts(documents)
    item_shingles_df = materialize(
        items.dropna(subset="item_id")
        .select(
            "item_id", F.array_distinct(extract_shingles("text", width)).alias("item")
        )
        .distinct()
        .select(F.xxhash64("item_id", "item").alias("item_key"), "item_id", "item")
    )
    sketches_df = materialize(_build_sketches(item_shingles_df, threshold, recall))
    candidates_df = materialize(
        broadcast_or_salted_join(
            explode_shingle_hashes(texts_df, width),
            sketches_df,
            ["hash"],
            deal_by="doc_id",
        )
        .groupBy("doc_id", "item_key", "required_hits")
        .agg(F.size(F.collect_set("hash")).alias("hits"))
        .filter(F.col("hits") >= F.col("required_hits"))
        .groupBy("doc_id")
        .agg(F.collect_list("item_key").alias("item_keys"))
    )
    return _verify_candidates(
        broadcast_or_salted_join(texts_df, candidates_df, ["doc_id"], "text"),
        item_shingles_df,
        width,
        threshold,
    )


def decontaminate(documents: DataFrame, items: DataFrame, **kwargs) -> DataFrame:
    """Drop every row of ``documents`` whose id is reported by ``find_leaks``, keeping all columns."""
    contaminated_ids_df = materialize(
        find_leaks(documents, items, **kwargs).select("doc_id").distinct()
    )
    return exclude_ids(documents, contaminated_ids_df)


def _build_sketches(
    item_shingles_df: DataFrame, threshold: float, recall: float
) -> DataFrame:
    max_size = item_shingles_df.agg(F.max(F.size("item"))).first()[0] or 1
    indices = range((max_size - 1).bit_length() + 1)
    partitions = [Partition.tuned(index, threshold, recall) for index in indices]
    partition_index = sum(
        (F.size("item") > partition.largest).cast("int") for partition in partitions
    )

    def get_partition_param(name: str) -> Column:
        return F.array(*(F.lit(getattr(partition, name)) for partition in partitions))[
            partition_index
        ]

    hashes = F.sort_array(F.transform("item", hash_of))
    return item_shingles_df.select(
        "item_key",
        get_partition_param("required_hits").alias("required_hits"),
        F.explode(F.slice(hashes, 1, get_partition_param("sketch_length"))).alias(
            "hash"
        ),
    )


def _verify_candidates(
    candidates_df: DataFrame, item_shingles_df: DataFrame, width: int, threshold: float
) -> DataFrame:
    pairs_df = candidates_df.select(
        "doc_id", "item_keys", extract_shingles("text", width).alias("document")
    )
    pairs_df = pairs_df.select(
        "doc_id", "document", F.explode("item_keys").alias("item_key")
    )
    num_shared = F.size(F.array_intersect("document", "item"))
    match = F.struct(
        (F.col("shared") / F.size("item")).alias("containment"),
        F.col("shared").alias("shared_shingles"),
        F.size("item").alias("item_shingles"),
    )
    return (
        broadcast_or_salted_join(
            pairs_df, item_shingles_df, ["item_key"], deal_by="doc_id"
        )
        .withColumn("shared", num_shared)
        .groupBy("doc_id", "item_id")
        .agg(F.max(match).alias("best"))
        .select("doc_id", "item_id", "best.*")
        .filter(F.col("containment") >= threshold)
    )
