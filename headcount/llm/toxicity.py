"""Score documents for toxicity by compression distance, and drop the toxic ones."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.llm.compression_classifier import Classifier
from headcount.llm.tables import spread, sanitize_text
from headcount.sources.scratch import materialize
from headcount.sources.tasks import release_memory, ship_library

TOXICITY_THRESHOLD = 0.5


def train(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_bytes: int = 10 << 20,
    seed: int = 0,
) -> Classifier:
    """Train a classifier on the documents that have a ``toxic`` label (1 or 0) in ``labels``.

    Training uses a random sample of untruncated texts, capped at ``sample_rows`` and
    ``sample_bytes`` per class. The class prior is estimated from all labelled documents. Null
    labels are ignored, and an id with conflicting labels counts as toxic. If a class has no
    examples, every text gets the same score; with no labels at all, it is below the threshold.
    """
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")).dropna()
    )
    sizes = texts.groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("size"))
    labelled = materialize(sizes.join(doc_labels, "doc_id"), "labelled")
    n_toxic, n_total = labelled.agg(F.count_if("toxic"), F.count("*")).first()

    label_by_id = {}
    for label in (True, False):
        eligible = labelled.filter(
            (F.col("toxic") == label) & (F.col("size") <= sample_bytes)
        )
        sampled = eligible.orderBy(F.xxhash64(F.lit(seed), "doc_id")).take(sample_rows)
        cumulative_sizes = accumulate(row.size for row in sampled)
        label_by_id |= {
            row.doc_id: label
            for row, size in zip(sampled, cumulative_sizes)
            if size <= sample_bytes
        }

    # Build the filter as SQL, because passing thousands of literals to the JVM one by one is slow.
    sample_filter = (
        f"doc_id IN ({', '.join(f'{doc_id}L' for doc_id in label_by_id) or 'NULL'})"
    )
    sample = (
        texts.filter(sample_filter).groupBy("doc_id").agg(F.min("text").alias("text"))
    )
    sample = sample.toArrow().sort_by("doc_id")
    targets = np.array(
        [label_by_id[doc_id] for doc_id in sample["doc_id"].to_pylist()], bool
    )
    classifier = Classifier.fit(
        sample["text"].combine_chunks(), targets, (n_toxic + 1) / (n_total + 3)
    )
    release_memory()
    return classifier


def toxicity(
    spark: SparkSession, classifier: Classifier, text: Column | str = "text"
) -> Column:
    """Return the probability that the full ``text`` is toxic. Null or empty text scores lowest."""
    ship_library(spark)

    @F.arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(classifier.score(texts))
            release_memory()

    return score_batches(sanitize_text(text))


def score_documents(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 at or above the threshold) for each row.

    Scores depend only on the text. Duplicate rows and rows with a null id are scored normally, and
    other columns are ignored. Empty input produces empty output.
    """
    texts = spread(documents.select("doc_id", "text"), "doc_id")
    scored = texts.select(
        "doc_id", toxicity(texts.sparkSession, classifier).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """Keep the rows that score below the toxicity threshold, preserving all columns."""
    return spread(documents, "doc_id").filter(
        toxicity(documents.sparkSession, classifier) < TOXICITY_THRESHOLD
    )
