"""Tests for the license scan against brute-force matching of every template on every window."""

import math
import random
import re

import pytest

from headcount.llm import licenses, queries
from headcount.llm.license_notices import NOTICES
from tests.builders import to_multiset, collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    connect_duckdb,
    mutate_words,
    make_df,
    random_words,
)


def shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def brute_force_matches(rows) -> list[tuple]:
    best_matches = {}
    for doc_id, text in rows:
        indexed_shingles = list(enumerate(shingles(text)))
        for name, template in NOTICES:
            template_shingles = set(shingles(template))
            stride = 2 ** math.ceil(math.log2(len(shingles(template)) / 0.8))
            hits = [
                (position, shingle)
                for position, shingle in indexed_shingles
                if shingle in template_shingles
            ]
            for start in range(-stride, len(indexed_shingles), stride) if hits else ():
                window = [hit for hit in hits if start <= hit[0] < start + 2 * stride]
                containment = len({shingle for _, shingle in window}) / len(
                    template_shingles
                )
                if containment >= 0.8:
                    match = (-containment, window[0][0], template)
                    best_matches[doc_id, name] = min(
                        match, best_matches.get((doc_id, name), match)
                    )
    return [
        (*key, -neg_score, offset, template)
        for key, (neg_score, offset, template) in best_matches.items()
    ]


@pytest.mark.parametrize("large", [False, True])
def test_finds_exact_edited_and_partial_notices_at_any_offset(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *["ALL RIGHTS\n * RESERVED"] * 30]
    for _, notice in NOTICES * 2:
        words = notice.split()
        for variant in (
            words,
            mutate_words(rng, words, 1),
            mutate_words(rng, words, 3),
            words[1:],
        ):
            texts.append(
                " ".join(
                    [
                        *random_words(rng, rng.randrange(150)),
                        *variant,
                        *random_words(rng, 9),
                    ]
                )
            )
    texts.append(
        " ".join([*random_words(rng, 20_000), "Released under the MIT License."])
    )
    rows = [*enumerate(texts), (8, texts[8]), (8, "CC BY 4.0")]

    input_df = documents(spark, [*rows, (None, "All rights reserved")])
    edge_case_templates = [
        (None, "ba de ki"),
        ("Short", "two words"),
        ("Null", None),
        NOTICES[1],
    ]
    templates_df = make_df(
        spark, [*NOTICES, *edge_case_templates], "license string, text string"
    )
    expected = brute_force_matches(rows)
    assert collect_multiset(
        licenses.find_licenses(input_df, templates_df)
    ) == to_multiset(*expected)
    assert (len(texts) - 1, "MIT", 1.0, 20_001, "under the MIT License") in expected
    assert sum(row[2] < 1 for row in expected) > 15


def test_sample_data_notices_match_brute_force(spark, sample_tables):
    rows = (
        connect_duckdb(sample_tables)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    assert collect_multiset(
        queries.license_notices(spark, sample_tables)
    ) == to_multiset(*brute_force_matches(rows))


def test_builtin_notices_match_only_their_own_license():
    matches = brute_force_matches([(name, notice) for name, notice in NOTICES])
    assert {row[:2] for row in matches} == {(name, name) for name, _ in NOTICES}


def test_empty_input_returns_no_matches(spark):
    templates_df = licenses.load_standard_templates(spark)
    assert licenses.find_licenses(documents(spark, []), templates_df).collect() == []
    notice_df = documents(spark, [(1, "All rights reserved")])
    assert licenses.find_licenses(notice_df, templates_df.limit(0)).collect() == []


@pytest.mark.parametrize("similarity", [0.15, 0.5, 0.9])
def test_band_count_is_minimal_for_collision_probability(similarity):
    bands = licenses.min_bands_required(similarity, 0.9999)
    assert (1 - similarity**2) ** bands <= 1e-4 < (1 - similarity**2) ** (bands - 1)
