"""Tests for toxicity classification on held-out texts. The insults and all texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from headcount.llm import queries, toxicity
from headcount.llm.compression_classifier import Classifier
from tests.builders import to_multiset, collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    connect_duckdb,
    mutate_words,
    make_df,
    random_words,
)

INSULTS = ["grobnik", "Snarf!", "dullwit,", "MUCKWORM", "blargh"]


def make_labeled_texts(seed: int, count: int) -> tuple[list[str], np.ndarray]:
    rng = random.Random(seed)
    texts = []
    is_toxic = np.arange(count) % 5 == 0
    for toxic in is_toxic:
        words = random_words(rng, rng.randrange(40, 400))
        words += rng.choices(INSULTS, k=max(3, len(words) // 40) * toxic)
        rng.shuffle(words)
        texts.append(" ".join(words))
    return texts, is_toxic


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def classifier(spark):
    texts, is_toxic = make_labeled_texts(1, 800)
    noisy_labels = [
        (n, int(toxic != (n % 61 == 1))) for n, toxic in enumerate(is_toxic)
    ]
    train_df = documents(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, "x")]
    )
    return toxicity.train(
        train_df,
        labels(spark, [*noisy_labels, (0, 0), (800, 0), (801, None), (None, 1)]),
    )


def test_classifies_held_out_texts_despite_label_noise(classifier):
    texts, is_toxic = make_labeled_texts(2, 500)
    assert np.mean((classifier.score(pa.array(texts)) >= 0.5) == is_toxic) >= 0.99


def test_detects_toxic_span_at_end_of_long_text(classifier):
    clean_text = " ".join(random_words(random.Random(3), 50_000))
    scores = classifier.score(
        pa.array([clean_text, f"{clean_text} {' and '.join(INSULTS)}"])
    )
    assert scores[0] < 0.5 <= scores[1]


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, classifier):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "one")]
    input_df = documents(spark, [*clean_rows, *[(99, " you ".join(INSULTS))] * 2])
    scored = toxicity.score_documents(input_df, classifier).collect()
    assert to_multiset(*((row.doc_id, row.predicted) for row in scored)) == to_multiset(
        *((doc_id, 0) for doc_id, _ in clean_rows), (99, 1), (99, 1)
    )
    assert all(0 <= row.score <= 1 for row in scored)
    filtered_df = toxicity.drop_toxic(input_df, classifier)
    assert filtered_df.columns == input_df.columns
    assert collect_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        *clean_rows
    )


def test_empty_training_set_predicts_non_toxic(spark):
    untrained = toxicity.train(documents(spark, []), labels(spark, []))
    assert untrained.score(pa.array(INSULTS)).max() < 0.5
    assert toxicity.score_documents(documents(spark, []), untrained).collect() == []


def test_fit_on_empty_texts_predicts_prior():
    model = Classifier.fit(pa.array(["", None]), np.array([True, False]), 0.1)
    assert model.score(pa.array(["any"])) == pytest.approx([0.1])


def test_toxic_near_duplicates_do_not_cause_false_positive_on_shared_words():
    rng, (texts, is_toxic) = random.Random(4), make_labeled_texts(4, 400)
    clean_words = random_words(rng, 200)
    near_duplicates = [
        " ".join([*mutate_words(rng, clean_words, 1), *INSULTS]) for _ in range(300)
    ]
    model = Classifier.fit(
        pa.array(texts + near_duplicates), np.append(is_toxic, [True] * 300), 0.2
    )
    assert model.score(pa.array([" ".join(clean_words)]))[0] < 0.5


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(Classifier, "fit", lambda texts, is_toxic, _: is_toxic.tolist())
    input_df = documents(spark, [(n, "x" * (40 if n % 2 else 1)) for n in range(40)])
    labels_df = labels(spark, [(n, n % 2) for n in range(40)])
    sampled_labels = toxicity.train(
        input_df, labels_df, sample_rows=5, sample_bytes=100
    )
    assert sorted(sampled_labels) == [False] * 5 + [True] * 2


def test_sample_data_meets_auc_threshold_without_label_leakage(
    spark, sample_tables, tmp_path
):
    conn = connect_duckdb(sample_tables)
    scored = sorted(queries.toxicity_scores(spark, sample_tables).collect())
    held_out_ids = {
        row.doc_id for row in scored if zlib.crc32(b"%d" % row.doc_id) % 5 == 0
    }
    assert {row.doc_id for row in scored if row.held_out} == held_out_ids

    labels_by_id = dict(conn.sql("SELECT doc_id, toxic FROM labels").fetchall())
    clean_scores, toxic_scores = (
        np.array(
            [
                row.score
                for row in scored
                if row.held_out and labels_by_id.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert (np.sign(toxic_scores[:, None] - clean_scores).mean() + 1) / 2 > 0.7

    flip_labels_sql = f"SELECT doc_id, if(doc_id IN {tuple(held_out_ids)}, 1 - toxic, toxic) AS toxic FROM labels"
    conn.sql(flip_labels_sql).to_parquet(f"{tmp_path}/labels.parquet")
    conn.sql("FROM documents").to_parquet(f"{tmp_path}/documents.parquet")
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == scored
