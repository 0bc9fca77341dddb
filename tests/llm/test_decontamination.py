"""Test containment search against a brute-force comparison of all item-document pairs."""

import random
import re

import pytest

from headcount.llm import decontamination
from headcount.llm.decontamination import Partition, hit_probability
from tests.builders import to_multiset, collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    make_df,
    random_words,
)


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def benchmark(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


@pytest.mark.parametrize("large", [False, True])
def test_finds_leaks_across_item_and_document_sizes(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    questions = [
        random_words(rng, length) for length in (5, 6, 9, 14, 21, 37, 70, 150, 900)
    ]
    word_lists = [[*random_words(rng, 20_000), *questions[3]], *[questions[4]] * 40]
    for words in questions:
        truncated = [
            words[: len(words) - num_dropped]
            for num_dropped in (0, 1, 2, 3, len(words) // 5)
        ]
        mutated = [
            mutate_words(rng, words, 1 + len(words) // divisor)
            for divisor in (20, 25, 30, 100)
        ]
        word_lists += [
            [*random_words(rng, rng.randrange(300)), *variant]
            for variant in truncated + mutated
        ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                ",\n".join(questions[5]).upper(),
                *map(" ".join, word_lists),
            ]
        )
    )
    items = list(
        enumerate([*EDGE_CASE_TEXTS, *map(" ".join, [*questions, questions[3]])])
    )

    shingles_by_doc = {doc_id: shingle_set(text) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            item_id,
            len(item_set & doc_set) / len(item_set),
            len(item_set & doc_set),
            len(item_set),
        )
        for item_id, text in items
        if (item_set := shingle_set(text))
        for doc_id, doc_set in shingles_by_doc.items()
        if 5 * len(item_set & doc_set) >= 4 * len(item_set)
    ]
    docs_df = documents(spark, [*rows, *rows[5:12], (None, rows[-1][1])])
    leaks_df = decontamination.find_leaks(
        docs_df, benchmark(spark, [*items * 2, (None, items[-1][1])])
    )
    assert collect_multiset(leaks_df) == to_multiset(*expected)
    assert {0.8, 1.0} < {row[2] for row in expected}


def test_drops_only_contaminated_documents(spark):
    question = "which of these five words comes last"
    clean_rows = [
        (1, None),
        (2, "which of these five words"),
        (2, "again"),
        (None, "no id"),
    ]
    docs_df = documents(spark, [*clean_rows, (3, f"Quiz: {question}?")])
    result_df = decontamination.decontaminate(
        docs_df, benchmark(spark, [(1, question)])
    )
    assert result_df.columns == docs_df.columns
    assert collect_multiset(result_df.select("doc_id", "text")) == to_multiset(
        *clean_rows
    )


def test_empty_input_returns_no_leaks(spark):
    rows = [(1, "one two three four five")]
    for doc_rows, item_rows in ((rows, []), ([], rows)):
        leaks_df = decontamination.find_leaks(
            documents(spark, doc_rows), benchmark(spark, item_rows)
        )
        assert leaks_df.collect() == []


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_partition_meets_target_recall_for_all_sizes(threshold):
    for index in range(10):
        partition = Partition.tuned(index, threshold, 0.999_999)
        for size in range(partition.smallest, partition.largest + 1):
            assert (
                hit_probability(
                    size, threshold, partition.sketch_length, partition.required_hits
                )
                >= 0.999_999
            )
