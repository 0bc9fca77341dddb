"""End-to-end tests for the four pipeline stages on a synthetic corpus with known rows to drop."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from headcount.llm.tables import SCHEMAS
from headcount.sources.scratch import materialize
from tests.llm.corpus import documents, mutate_words, random_words
from tests.llm.test_toxicity import make_labeled_texts


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng, (texts, is_toxic) = random.Random(1), make_labeled_texts(1, 400)
    original = random_words(rng, 3000)
    question = " ".join(random_words(rng, 30))
    duplicates = [
        " ".join(words)
        for words in (original, original, mutate_words(rng, original, 9))
    ]
    texts += [*duplicates, f"{' '.join(random_words(rng, 900))} {question}", None, ""]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "labels": {"doc_id": range(400), "toxic": is_toxic.astype("int32")},
        "benchmark": {"item_id": [1], "text": [question]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    docs_df = input_df = documents(spark, [*enumerate(texts), (1, texts[1])])
    remaining_ids = set(range(len(texts)))
    dropped_ids_by_stage = [range(0, 400, 5), [401, 402, 405], [403]]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        remaining_ids -= set(dropped_ids)
        assert docs_df.columns == input_df.columns
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids

    packed = corpus_pipeline.pack(spark, docs_df, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in packed if row.piece == 0) == sorted(
        remaining_ids
    )
    assert {row.doc_id for row in packed if row.piece > 0} == {400}


def test_empty_corpus_returns_no_batches(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
