"""Self-join documents on the Jaccard similarity of their word n-grams, using an LSH forest.

Texts that share a subtree of the forest are candidate pairs. Near-duplicates share most of their
subtrees, so partitioning by subtree would shuffle each text dozens of times. Instead, each text is
assigned one bucket (``home``), keyed by the minimum id hash among the texts it shares a subtree
with, and is shuffled once to each bucket containing its candidates. A group of near-duplicates
usually falls into a single bucket.

Self-joining a hot bucket is quadratic in its size, so two exact, linear-cost steps run first. An
overlap filter prunes texts that share only boilerplate, because too many of their shingles occur
nowhere else. The rest are compared with the bucket's most central text, and those close enough
form the bucket's *core*, within which pairwise comparison is skipped.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.llm.joins import filter_by_ids, exclude_ids
from headcount.llm.links import (
    compare_in_tiles,
    deduplicate_by_digest,
    assign_clusters,
    with_block_counts,
)
from headcount.llm.lsh_forest import LSHForest
from headcount.llm.tables import select_document_texts, sanitize_text
from headcount.llm.workers import slice_batches
from headcount.operators.skew import broadcast_or_salted_join
from headcount.sources.scratch import materialize
from headcount.sources.tasks import Batches, map_batches

_SKETCH_SCHEMA = "id long, digest binary, shingles long, subtrees array<long>"
_SHINGLES_PER_BLOCK_ROW = 768
_HOT_BUCKET_BLOCKS = 4


def find_similar_documents(
    documents: DataFrame, forest: LSHForest = LSHForest(), block_rows: int = 1024
) -> DataFrame:
    """Return each ``doc_id`` with its cluster's ``class_id``, its ``n_links`` and a ``kept`` flag.

    Two documents are linked if their similarity, verified on the full shingle sets, is at or above
    the forest's threshold. Text is lower-cased and split on whitespace. A cluster is a connected
    component, identified by its smallest id, which is the one kept. Each task compares two blocks
    of about ``block_rows`` texts (fewer for long texts), regardless of cluster size.

    A text shorter than one shingle only matches texts with the same words, so all null, empty and
    blank texts form one cluster. Rows with the same id count as one document, using the text with
    the smallest SHA-256. Rows with a null id are dropped, other columns are ignored, and empty
    input yields empty output.
    """
    clusters = _cluster_documents(documents, forest, block_rows, count_links=True)
    return clusters.select("doc_id", "class_id", "n_links", "kept")


def drop_near_duplicates(
    documents: DataFrame, forest: LSHForest = LSHForest(), block_rows: int = 1024
) -> DataFrame:
    """Keep one row per ``find_similar_documents`` cluster, preserving all columns.

    If a kept id has several rows, one containing the compared text is retained. All rows with a
    null id are retained.
    """
    clusters = _cluster_documents(documents, forest, block_rows, count_links=False)
    duplicates = materialize(clusters.filter(~F.col("kept") | (F.col("rows") > 1)))
    unique_docs = exclude_ids(documents, duplicates)
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    min_digest_row = F.min_by(F.struct("*"), _digest(sanitize_text("text"))).alias(
        "row"
    )
    deduplicated = (
        filter_by_ids(documents, repeated_ids).groupBy("doc_id").agg(min_digest_row)
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _cluster_documents(
    documents: DataFrame, forest: LSHForest, block_rows: int, count_links: bool
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    If ``count_links`` is false, cores only need to be connected and ``n_links`` is not meaningful.
    """
    texts = select_document_texts(documents).toDF("id", "text")
    sketch = partial(_compute_sketches, forest)
    members, representatives = deduplicate_by_digest(
        map_batches(texts.withColumn("digest", _digest()), sketch, _SKETCH_SCHEMA)
    )
    block_fraction = (
        F.greatest(F.lit(1), F.col("shingles") / _SHINGLES_PER_BLOCK_ROW) / block_rows
    )
    is_hot = F.col("blocks") >= _HOT_BUCKET_BLOCKS
    link_summaries = []
    bucketed = _assign_buckets(representatives).withColumn("in_core", F.lit(False))
    with_blocks = with_block_counts(bucketed, block_fraction)
    if has_hot_buckets := not with_blocks.filter(is_hot).isEmpty():
        bucketed = materialize(_filter_by_overlap(bucketed, texts, forest))
        with_blocks = with_block_counts(bucketed, block_fraction)
    if has_hot_buckets and not with_blocks.filter(is_hot).isEmpty():
        hot_rows = _join_texts(with_blocks.filter(is_hot).drop("subtrees"), texts)
        link_summaries.append(
            cores := _find_cores(hot_rows, partial(forest.core, all_linked=count_links))
        )
        in_core = F.col("root").isNotNull()
        core_columns = {"in_core": in_core, "home": F.xxhash64("home", in_core)}
        with_blocks = with_block_counts(
            materialize(bucketed.join(cores, "id", "left").withColumns(core_columns)),
            block_fraction,
        )

    candidates = _join_texts(_find_partner_buckets(with_blocks), texts)
    candidates = candidates.select(
        "id", "copies", "text", "home", "blocks", F.inline("partners")
    )
    link_summaries.append(compare_in_tiles(candidates, forest.links))
    clusters = assign_clusters(
        members, representatives, reduce(DataFrame.unionByName, link_summaries)
    )
    clusters = clusters.withColumn("kept", F.col("id") == F.col("class_id"))
    return clusters.withColumnRenamed("id", "doc_id")


def _assign_buckets(representatives: DataFrame) -> DataFrame:
    """Return the texts with shared ``subtrees``, adding their ``home`` bucket and ``centrality``.

    Centrality is the total size of a text's shared subtrees, which grows with the number and
    similarity of its neighbours.
    """
    entries = representatives.withColumn("subtree", F.explode("subtrees")).drop(
        "subtrees"
    )
    shared_subtrees = materialize(
        entries.groupBy("subtree")
        .agg(F.count("*").alias("texts"), F.min(F.xxhash64("id")).alias("home"))
        .filter(F.col("texts") > 1)
    )
    return materialize(
        broadcast_or_salted_join(entries, shared_subtrees, ["subtree"], deal_by="id")
        .groupBy("id", "digest", "copies", "shingles")
        .agg(
            F.min("home").alias("home"),
            F.collect_list("subtree").alias("subtrees"),
            F.sum("texts").alias("centrality"),
        )
    )


def _filter_by_overlap(
    bucketed: DataFrame, texts: DataFrame, forest: LSHForest
) -> DataFrame:
    """Keep texts whose shingle overlap with all the others combined reaches the threshold."""
    candidate_texts = _join_texts(bucketed.select("id", "digest"), texts).select(
        "id", "text"
    )
    unshared_counts = (
        map_batches(
            candidate_texts, partial(_shingle_owners, forest), "shingle long, id long"
        )
        .groupBy("shingle")
        .agg(F.when(F.count("*") == 1, F.max("id")).alias("id"))
        .groupBy("id")
        .agg(F.count("*").alias("unshared"))
    )
    overlap = F.col("shingles") - F.coalesce("unshared", F.lit(0))
    with_counts = bucketed.join(unshared_counts, "id", "left")
    return with_counts.filter(overlap / F.col("shingles") >= forest.threshold).drop(
        "unshared"
    )


def _find_cores(
    hot_rows: DataFrame, find_core: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Return each core member's ``id``, its in-core ``links`` count and the central ``root`` id."""

    def select_core_members(block: pa.Table) -> pa.Table:
        block = block.sort_by("is_member")
        core = block.filter(find_core(block) & block["is_member"].to_numpy())
        root = pa.repeat(block["id"][0], len(core))
        return core.select(["id", "copies"]).append_column("root", root)

    hot_rows = materialize(
        hot_rows.select("home", "blocks", "centrality", "id", "copies", "text")
    )
    most_central = F.max_by(
        F.struct("id", "copies", "text"), F.struct("centrality", "id")
    )
    roots = (
        hot_rows.groupBy("home", "blocks")
        .agg(most_central.alias("root"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("home", "root.*", "block", F.lit(False).alias("is_member"))
    )
    block_columns = {
        "block": F.pmod(F.xxhash64("id", "home"), "blocks"),
        "is_member": F.lit(True),
    }
    candidates = hot_rows.withColumns(block_columns).drop("blocks", "centrality")
    blocks = candidates.unionByName(roots).groupBy("home", "block")
    cores = materialize(
        blocks.applyInArrow(select_core_members, "id long, copies long, root long")
    )
    sizes = cores.groupBy("root").agg(F.sum("copies").alias("size"))
    links = (F.col("size") - F.col("copies")).alias("links")
    return broadcast_or_salted_join(cores, sizes, ["root"], deal_by="id").select(
        "id", links, "root"
    )


def _find_partner_buckets(bucketed: DataFrame) -> DataFrame:
    """Collect each text's ``partners``: the buckets of the texts it shares a subtree with."""
    entries = bucketed.withColumn("subtree", F.explode("subtrees"))
    partner = F.struct(
        F.col("home").alias("partner"), F.col("blocks").alias("partner_blocks")
    )
    subtree_buckets = materialize(
        entries.select("subtree", partner.alias("partner")).distinct()
    )
    return materialize(
        broadcast_or_salted_join(entries, subtree_buckets, ["subtree"], deal_by="id")
        .filter(~F.col("in_core") | (F.col("partner.partner") != F.col("home")))
        .groupBy("id", "digest", "copies", "home", "blocks")
        .agg(F.collect_set("partner").alias("partners"))
    )


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    joined = broadcast_or_salted_join(texts, df, ["id"], deal_by="text")
    return joined.filter(F.col("digest") == _digest()).dropDuplicates(["id"])


def _digest(text: Column | str = "text") -> Column:
    return F.unhex(F.sha2(text, 256))


def _compute_sketches(forest: LSHForest, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        shingles = forest.shingles(batch["text"])
        keys = forest.subtrees(forest.labels(shingles))
        offsets = np.arange(0, keys.size + 1, forest.trees, dtype=np.int32)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "digest": batch["digest"],
                "shingles": shingles.lengths,
                "subtrees": pa.ListArray.from_arrays(offsets, keys.ravel()),
            }
        )


def _shingle_owners(forest: LSHForest, batches: Batches) -> Batches:
    """Yield each slice's distinct shingles with their text's ``id``, or a null id if shared."""
    for batch in slice_batches(batches, "text"):
        shingles = forest.shingles(batch["text"])
        order = shingles.values.argsort(kind="stable")
        values = shingles.values[order].view(np.int64)
        row_indices = shingles.owners()[order]
        is_last = np.append(values[1:] != values[:-1], True)
        first_row = row_indices[np.roll(is_last, 1)]
        last_row = row_indices[is_last]
        ids = batch["id"].take(pa.array(first_row, mask=first_row != last_row))
        yield pa.record_batch({"shingle": values[is_last], "id": ids})
