"""Tests that length bucket boundaries are optimal and that batching preserves every token."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headcount.llm import packing
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, vocabulary


def count_padded_tokens(histogram: dict[int, int], boundaries) -> int:
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), max_size=9),
    st.integers(1, 5),
)
def test_boundaries_minimize_padding(histogram, num_buckets):
    lengths = sorted(histogram)
    counts = np.array([histogram[length] for length in lengths], np.int64)
    boundaries = packing.find_optimal_boundaries(
        np.array(lengths, np.int64), counts, num_buckets
    )
    candidates = itertools.combinations(lengths, min(num_buckets, len(lengths)))
    min_tokens = min(
        count_padded_tokens(histogram, bounds)
        for bounds in candidates
        if bounds[-1:] == (*lengths[-1:],)
    )
    assert len(boundaries) <= num_buckets
    assert count_padded_tokens(histogram, boundaries) == min_tokens


def test_packs_every_token_once_within_budget(spark, configure):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, n)) for n in [20_000, *range(1, 40), *[7] * 100]),
    ]
    rows = [*enumerate(texts), (4, texts[4])]
    input_df = documents(spark, [*rows, (None, "no id")])
    packed = packing.build_bucketed_batches(
        input_df, vocabulary(), 128, 4, 512
    ).collect()

    encoded_docs = vocabulary().encode(pa.array([text for _, text in rows])).packed()
    assert Counter(
        (row.doc_id, row.piece, bytes(row.token_ids)) for row in packed
    ) == Counter(
        (doc_id, start // 256, ids[start : start + 256])
        for (doc_id, _), ids in zip(rows, encoded_docs)
        for start in range(0, len(ids), 256)
    )

    boundaries = sorted({row.padded_length for row in packed})
    batches = defaultdict(list)
    for row in packed:
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert len(boundaries) == 4
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(len(slots) * length <= 512 for (_, length), slots in batches.items())
    partial_batch_buckets = [
        length for (_, length), slots in batches.items() if len(slots) < 512 // length
    ]
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))

    configure("spark.sql.shuffle.partitions", 19)
    repacked_df = packing.build_bucketed_batches(
        input_df.repartition(3), vocabulary(), 128, 4, 512
    )
    assert sorted(repacked_df.collect()) == sorted(packed)


def test_empty_input_returns_no_batches(spark):
    assert (
        packing.build_bucketed_batches(documents(spark, []), vocabulary()).collect()
        == []
    )


def test_rejects_token_budget_below_sequence_length(spark):
    with pytest.raises(ValueError, match="token budget"):
        packing.assign_batches(
            spark.sql("SELECT 9 AS n_tokens"), buckets=2, token_budget=8
        )
