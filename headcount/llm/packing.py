"""Bucket sequences by length to minimise padding, then batch them within a token budget."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headcount.llm.subwords import Vocabulary
from headcount.llm.tables import select_document_texts
from headcount.llm.words import Ragged, lengths_to_offsets, concat_ranges
from headcount.llm.workers import slice_batches
from headcount.operators.skew import get_task_count
from headcount.sources.scratch import materialize
from headcount.sources.tasks import Batches, map_batches

_SEQUENCE_SCHEMA = "doc_id long, piece int, n_tokens int, token_ids binary"


def build_bucketed_batches(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 4096,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Tokenise ``documents`` and assign each sequence to a batch using ``assign_batches``.

    Each document becomes one sequence terminated by the vocabulary's end id. Sequences longer than
    ``max_length`` are split into consecutive pieces rather than truncated. Returns ``doc_id``,
    ``piece``, ``n_tokens``, ``token_ids`` (packed as ``vocabulary.dtype``) and the batch columns.

    A null or empty text yields only the end id. Duplicate rows are preserved, rows with a null id
    are dropped, and other columns are ignored.
    """
    split_fn = partial(_split_into_sequences, vocabulary, max_length)
    sequences = materialize(
        map_batches(select_document_texts(documents), split_fn, _SEQUENCE_SCHEMA),
        "sequences",
    )
    return assign_batches(sequences, buckets, token_budget, seed)


def assign_batches(
    sequences: DataFrame, buckets: int, token_budget: int, seed: int = 0
) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` to materialized ``sequences``.

    A sequence's padded length is its bucket's upper boundary, and each batch holds as many padded
    sequences as fit in ``token_budget``. Only a bucket's last batch can be partial. Rows within a
    bucket are ordered randomly by ``seed``, which also breaks length ties and is independent of the
    partitioning. Empty input produces empty output.
    """
    histogram = sorted(sequences.groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    boundaries = np.array(find_optimal_boundaries(lengths, counts, buckets) or [1])
    if boundaries[-1] > token_budget:
        raise ValueError(
            f"a sequence of {boundaries[-1]} tokens exceeds the token budget"
        )
    batch_sizes = token_budget // boundaries
    bucket_counts = np.bincount(
        np.searchsorted(boundaries, lengths), counts, len(boundaries)
    )
    batch_offsets = lengths_to_offsets(
        -(-bucket_counts.astype(np.int64) // batch_sizes)
    )

    def get_by_bucket(values: np.ndarray):
        return F.array(*map(F.lit, values.tolist()))[F.col("bucket")]

    bucket = sum(
        (F.col("n_tokens") > int(boundary)).cast("int") for boundary in boundaries
    )
    ranked = _with_shuffled_rank(sequences.withColumn("bucket", bucket), seed)
    rank = F.col("rank")
    batch_size = get_by_bucket(batch_sizes)
    return ranked.select(
        *sequences.columns,
        "bucket",
        get_by_bucket(boundaries).alias("padded_length"),
        (get_by_bucket(batch_offsets) + F.call_function("div", rank, batch_size)).alias(
            "batch_id"
        ),
        (rank % batch_size).cast("int").alias("slot"),
    )


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Choose at most ``buckets`` boundaries from the ascending ``lengths`` to minimise padding.

    Uses dynamic programming: ``cost[k, j]`` is the minimum token count, including padding, when
    ``k`` buckets cover the first ``j`` lengths.
    """
    if buckets < 1:
        raise ValueError("there must be at least one bucket")
    buckets = min(buckets, len(lengths))
    cumulative_counts = lengths_to_offsets(counts)
    cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    best_split = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        split_costs = (
            cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * length
        )
        best_split[1:, end], cost[1:, end] = split_costs.argmin(
            axis=1
        ), split_costs.min(axis=1)
    boundaries, end = [], len(lengths)
    for k in range(buckets, 0, -1):
        boundaries.append(int(lengths[end - 1]))
        end = best_split[k, end]
    return boundaries[::-1]


def _with_shuffled_rank(sequences: DataFrame, seed: int) -> DataFrame:
    """Add a random zero-based rank per bucket. Tasks rank hash ranges, never a whole bucket."""
    slice_bits = max(1, (get_task_count(sequences.sparkSession) - 1).bit_length())
    hashed = sequences.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "piece"))
    sliced = hashed.withColumn("slice", F.shiftright("draw", 64 - slice_bits))
    # This window processes one row per bucket and slice, regardless of the number of sequences.
    bucket_window = Window.partitionBy("bucket").orderBy("slice")
    offsets = sliced.groupBy("bucket", "slice").count()
    offsets = offsets.withColumn(
        "start", F.sum("count").over(bucket_window) - F.col("count")
    )
    slice_window = Window.partitionBy("bucket", "slice").orderBy(
        "draw", *sequences.columns
    )
    return (
        sliced.withColumn("number", F.row_number().over(slice_window))
        .join(F.broadcast(offsets), ["bucket", "slice"])
        .withColumn("rank", F.col("start") + F.col("number") - 1)
    )


def _split_into_sequences(
    vocabulary: Vocabulary, max_length: int, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "text"):
        token_ids = vocabulary.encode(batch["text"])
        piece_counts = -(-token_ids.lengths // max_length)
        row_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
        piece_ids = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            max_length, token_ids.lengths[row_indices] - piece_ids * max_length
        )
        packed = Ragged(token_ids.values, lengths_to_offsets(lengths)).packed()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_ids.astype(np.int32),
                "n_tokens": lengths.astype(np.int32),
                "token_ids": pa.array(packed, pa.binary()),
            }
        )
