"""Score documents with a self-attention model that is trained on the corpus itself.

Training runs for one epoch, split into a few stages. In each stage, every task updates the current
weights on its own partition of that stage's documents, and the resulting weights are averaged
(McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron", 2010).
"""

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.llm import word_baseline
from headcount.llm.attention import Model, ModelShape, Trainer
from headcount.llm.subwords import Vocabulary
from headcount.llm.tables import select_document_texts
from headcount.llm.words import Ragged
from headcount.llm.workers import slice_batches
from headcount.operators.skew import get_task_count
from headcount.sources.scratch import materialize
from headcount.sources.tasks import Batches, map_batches

# Each stage's range of document hash buckets (out of 64) and its learning rate. Parameter averaging
# only works once the tasks share a common representation, so the first stages are short.
_TRAINING_STAGES = ((0, 1, 0.02), (1, 6, 0.02), (6, 24, 0.01), (24, 64, 0.004))
# Averaging many tasks that each took few steps converges slowly, so small stages use few tasks.
_MIN_TOKENS_PER_TASK = 500_000


def score_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    shape: ModelShape = ModelShape(),
    seed: int = 0,
) -> DataFrame:
    """Score every text in full, training on those not ``held_out`` (a predicate on ``doc_id``).

    Returns ``doc_id``, ``held_out``, the columns of ``word_baseline.score``, the model's log10
    probability of the text as ``score``, its ``n_subwords`` and the ``perplexity`` per subword.

    A null or empty text is encoded as just the end token. Duplicate rows are all used for training
    but returned once; distinct texts with the same id each get a row. Rows with a null id are
    dropped, other columns are ignored, and empty input yields empty output. With no training data,
    the distribution over subwords is uniform.
    """
    texts = select_document_texts(documents)
    texts = texts.withColumns({"held_out": held_out, "text_key": F.xxhash64("text")})
    join_keys = ["doc_id", "held_out", "text_key"]
    tokenised = tokenise(texts, vocabulary)
    model = train(tokenised.filter(~F.col("held_out")), vocabulary, shape, seed)
    scores = compute_log_probabilities(tokenised, vocabulary, model).dropDuplicates(
        join_keys
    )
    perplexity = F.pow(F.lit(10), -F.col("score") / F.col("n_subwords"))
    joined = word_baseline.score(texts, join_keys).join(scores, join_keys)
    return joined.drop("text_key").withColumn("perplexity", perplexity)


def tokenise(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and materialize the result."""

    def encode(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            ids = pa.array(vocabulary.encode(batch["text"]).packed(), pa.binary())
            yield batch.drop_columns("text").append_column("token_ids", ids)

    return materialize(
        map_batches(
            texts, encode, _build_output_schema(texts, "text", "token_ids binary")
        ),
        "tokens",
    )


def train(
    tokenised: DataFrame, vocabulary: Vocabulary, shape: ModelShape, seed: int = 0
) -> Model:
    """Initialize a model from token counts and train it for one epoch on ``tokenised``."""
    count_tokens = partial(_count_token_ids, vocabulary.dtype, vocabulary.size)
    counts_by_id = map_batches(
        tokenised.select("token_ids"), count_tokens, "id long, tokens long"
    )
    counts_by_id = (
        counts_by_id.groupBy("id").agg(F.sum("tokens").alias("tokens")).toArrow()
    )
    counts = np.zeros(vocabulary.size, np.int64)
    counts[counts_by_id["id"].to_numpy()] = counts_by_id["tokens"].to_numpy()

    model = Model.untrained(counts, vocabulary.end_id, shape, seed)
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_TRAINING_STAGES[-1][1]))
    for start, end, rate in _TRAINING_STAGES:
        num_tokens = int(counts.sum()) * (end - start) // _TRAINING_STAGES[-1][1]
        stage_df = tokenised.filter(bucket.between(start, end - 1)).select("token_ids")
        stage_df = stage_df.coalesce(
            min(max(1, num_tokens // _MIN_TOKENS_PER_TASK), 2**31 - 1)
        )
        train_partition = partial(_learn, model, vocabulary.dtype, rate)
        if (
            sums := _tree_sum_vectors(
                map_batches(stage_df, train_partition, "vector binary")
            )
        ) is not None:
            model = replace(model, flat=(sums[1:] / sums[0]).astype(np.float32))
    return model


def compute_log_probabilities(
    tokenised: DataFrame, vocabulary: Vocabulary, model: Model
) -> DataFrame:
    """Replace ``token_ids`` with their log10 probability (``score``) and count (``n_subwords``)."""
    schema = _build_output_schema(
        tokenised, "token_ids", "score double, n_subwords long"
    )
    return map_batches(
        tokenised, partial(_score_batches, model, vocabulary.dtype), schema
    )


def _build_output_schema(df: DataFrame, dropped_col: str, added_ddl: str) -> str:
    return f"{df.drop(dropped_col).schema.toNullable().toDDL()}, {added_ddl}"


def _tree_sum_vectors(vectors: DataFrame) -> np.ndarray | None:
    """Sum per-task vectors with a two-level tree reduce, so no single process receives them all."""
    num_reducers = math.isqrt(get_task_count(vectors.sparkSession))
    partial_sums = map_batches(
        vectors.repartition(num_reducers), _sum_vector_batches, "vector binary"
    ).collect()
    return (
        sum(np.frombuffer(row.vector) for row in partial_sums) if partial_sums else None
    )


def _sum_vector_batches(batches: Batches) -> Batches:
    vectors = (
        np.frombuffer(raw.as_buffer()) for batch in batches for raw in batch["vector"]
    )
    if (first := next(vectors, None)) is not None:
        yield pa.record_batch({"vector": [sum(vectors, first).tobytes()]})


def _ids(batch: pa.RecordBatch, dtype: np.dtype) -> Ragged:
    return Ragged.unpacked(batch["token_ids"].to_pylist(), dtype)


def _count_token_ids(dtype: np.dtype, size: int, batches: Batches) -> Batches:
    counts = np.zeros(size, np.int64)
    for batch in slice_batches(batches, "token_ids"):
        counts += np.bincount(_ids(batch, dtype).values, minlength=size)
    yield pa.record_batch({"id": np.flatnonzero(counts), "tokens": counts[counts > 0]})


def _learn(model: Model, dtype: np.dtype, rate: float, batches: Batches) -> Batches:
    """Train on one partition and yield its token count followed by the weights times that count."""
    trainer = Trainer(replace(model, flat=model.flat.copy()), rate)
    num_tokens = 0
    for batch in slice_batches(batches, "token_ids"):
        ids = _ids(batch, dtype)
        trainer.learn(ids)
        num_tokens += len(ids.values)
    if num_tokens:
        weighted = num_tokens * np.concatenate([np.ones(1), trainer.model.flat])
        yield pa.record_batch({"vector": [weighted.tobytes()]})


def _score_batches(model: Model, dtype: np.dtype, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "token_ids"):
        ids = _ids(batch, dtype)
        scores = np.add.reduceat(model.log_chances(ids), ids.offsets[:-1]) / math.log(
            10
        )
        scored = batch.drop_columns("token_ids").append_column(
            "score", pa.array(scores)
        )
        yield scored.append_column("n_subwords", pa.array(ids.lengths))
