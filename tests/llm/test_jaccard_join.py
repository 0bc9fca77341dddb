"""Tests for the LSH forest Jaccard join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from headcount.llm import jaccard_join, lsh_forest
from headcount.llm.links import Tile
from headcount.llm.lsh_forest import LSHForest
from tests.builders import to_multiset, collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    mutate_words,
    random_words,
)


def shingle_set(text: str | None) -> set:
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def make_near_duplicate_texts() -> list[str | None]:
    rng = random.Random(2)
    base, passage, long_doc, chain, borderline = (
        random_words(rng, n) for n in (120, 60, 20_000, 400, 54)
    )
    word_lists = [
        *(mutate_words(rng, base, rng.choice([1, 1, 2, 3, 8])) for _ in range(60)),
        *[random_words(rng, 30)] * 70,
        *(
            chain[::-2] + random_words(rng, rng.choice([1, 2, 9, 20, 30, 45]))
            for _ in range(70)
        ),
        *(passage + random_words(rng, rng.randrange(3, 40)) for _ in range(40)),
        *(chain[start : start + 100] for start in range(0, 300, 8)),
        *(random_words(rng, rng.randrange(1, 80)) for _ in range(40)),
        *(
            long_doc,
            mutate_words(rng, long_doc, 100),
            long_doc[:10_000] + random_words(rng, 10_000),
        ),
        *(borderline, borderline[:44], borderline[11:]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\nWords ",
        "ha " * 50,
        "ha " * 9,
        *map(" ".join, word_lists),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("large", [False, True])
def test_clusters_and_links_match_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = list(enumerate(make_near_duplicate_texts(), -20))
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}

    def is_similar(left_id: int, right_id: int) -> bool:
        overlap = len(shingles[left_id] & shingles[right_id])
        return 5 * overlap >= 4 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        )

    input_df = documents(spark, [*rows, *rows[:30], (None, "one")])
    result_df = jaccard_join.find_similar_documents(
        input_df, block_rows=16 if large else 1024
    )
    expected = brute_force_components(shingles, is_similar)
    assert collect_multiset(result_df) == to_multiset(
        *((key, *vals, key == vals[0]) for key, vals in expected.items())
    )


def test_dense_clusters_and_shared_passages_skip_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(6)
    row_counts = []
    original_compare = jaccard_join.compare_in_tiles

    def compare_spy(df, find_links):
        row_counts.append(df.count())
        return original_compare(df, find_links)

    monkeypatch.setattr(jaccard_join, "compare_in_tiles", compare_spy)
    base = random_words(rng, 200)
    passage = random_words(rng, 100)
    passage_docs = [passage + random_words(rng, 40) for _ in range(1500)]
    word_lists = [
        *passage_docs,
        passage_docs[7][:-1],
        *(mutate_words(rng, base, 2) for _ in range(2000)),
    ]
    input_df = documents(spark, enumerate(map(" ".join, word_lists)))
    deduped_df = jaccard_join.drop_near_duplicates(input_df, block_rows=100)
    assert sorted(row.doc_id for row in deduped_df.select("doc_id").collect()) == [
        *range(1500),
        1501,
    ]
    assert row_counts == [2]


@pytest.mark.parametrize("all_linked", [False, True])
def test_outlier_text_forms_singleton_core(all_linked):
    rng = random.Random(7)
    base = random_words(rng, 200)
    word_lists = [
        base + random_words(rng, 60),
        *(mutate_words(rng, base, 1) for _ in range(5)),
    ]
    core_mask = LSHForest().core(
        pa.table({"text": list(map(" ".join, word_lists))}), all_linked
    )
    assert core_mask.tolist() == [True, *[False] * 5]


def test_cluster_with_outlier_representative_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(8)
    partner_block_totals = []
    original_compare = jaccard_join.compare_in_tiles

    def compare_spy(df, find_links):
        partner_block_totals.append(df.agg(F.sum("partner_blocks")).first()[0])
        return original_compare(df, find_links)

    monkeypatch.setattr(jaccard_join, "compare_in_tiles", compare_spy)
    base = random_words(rng, 200)
    outlier = base + random_words(rng, 60)
    word_lists = [
        outlier,
        outlier[:-1],
        *(mutate_words(rng, base, 1) for _ in range(400)),
    ]
    ids = [
        row.id
        for row in spark.range(len(word_lists)).orderBy(F.xxhash64("id")).collect()
    ]
    input_df = documents(spark, zip(ids, map(" ".join, word_lists)))
    deduped_df = jaccard_join.drop_near_duplicates(input_df, block_rows=20)
    assert collect_multiset(deduped_df.select("doc_id")) == to_multiset(
        (min(ids[:2]),), (min(ids[2:]),)
    )
    assert partner_block_totals[0] < 2 * len(word_lists)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = " ".join(random_words(random.Random(3), 80))
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, "b"),
        (9, "a"),
        (None, text),
    ]
    input_df = documents(spark, [*rows, (7, None), (8, "")])
    deduped_df = jaccard_join.drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_multiset(deduped_df.select("doc_id", "text", "kept")) == to_multiset(
        (3, f"{text} more", "clash"),
        (9, "b", "clash"),
        (7, None, "clash"),
        (None, text, "clash"),
    )


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # Synthetic texts, each with one invalid UTF-8 byte.
    df = spark.sql("VALUES (1, string(X'61FF')), (2, string(X'41FE'))").toDF(
        "doc_id", "text"
    )
    assert collect_multiset(jaccard_join.find_similar_documents(df)) == to_multiset(
        (1, 1, 1, True), (2, 1, 1, False)
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.drop_near_duplicates(documents(spark, [])).collect() == []


def test_prefix_collision_rates_match_recall_assumption():
    rng, forest = random.Random(4), LSHForest()
    word_lists = [random_words(rng, 104) for _ in range(500)]
    full, truncated = (
        pa.array([" ".join(words[:end]) for words in word_lists]) for end in (104, 84)
    )
    matches = forest.labels(forest.shingles(full)) == forest.labels(
        forest.shingles(truncated)
    )
    collision_rates = matches.cumprod(axis=2).mean(axis=(0, 1))
    assert collision_rates == pytest.approx(
        0.8 ** np.arange(1, forest.depth + 1), abs=0.015
    )
    assert matches[:, :, : forest.routing_prefix].all(axis=2).any(axis=1).all()


def test_tile_with_more_links_searches_shorter_prefixes(monkeypatch):
    rng = random.Random(5)
    prefix_lengths = []
    original_meet = lsh_forest._Tries.meet

    def meet_spy(tries, left, right, prefix: int):
        prefix_lengths.append(prefix)
        return original_meet(tries, left, right, prefix)

    monkeypatch.setattr(lsh_forest._Tries, "meet", meet_spy)

    def get_shortest_prefix(num_near_duplicates: int) -> int:
        base = random_words(rng, 300)
        word_lists = [
            random_words(rng, 50),
            *(mutate_words(rng, base, 1) for _ in range(num_near_duplicates)),
        ]
        indices = np.arange(len(word_lists))
        LSHForest().links(
            Tile(pa.table({"text": list(map(" ".join, word_lists))}), indices, indices)
        )
        return prefix_lengths[-1]

    assert (
        LSHForest().routing_prefix
        == get_shortest_prefix(1)
        > get_shortest_prefix(3)
        > get_shortest_prefix(200)
    )


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="can't reach"):
        LSHForest(threshold=0.1, trees=4)
