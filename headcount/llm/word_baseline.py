"""A word unigram model with add-one smoothing: an exact baseline for a learned language model.

The vocabulary grows with the corpus, so it is kept in a DataFrame. The most frequent words would be
hot join keys, so they are broadcast and looked up within each task. Only the rest are joined.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.llm.words import Ragged, split_words
from headcount.llm.workers import slice_batches
from headcount.operators.skew import salted_join
from headcount.sources.scratch import materialize
from headcount.sources.tasks import Batches, map_batches

# End-of-text token. Words are never empty, so the empty string is a safe sentinel.
_END_TOKEN = ""
_MAX_COMMON_WORD_LENGTH = 32
_LEVELS_PER_DOUBLING = 4


def score(
    texts: DataFrame, keys: list[str], max_common_words: int = 500_000
) -> DataFrame:
    """Compute ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` grouped by ``keys``.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
    The score sums log10((c + 1) / (N + V + 1)) over the tokens, where c is the token's count, N the
    total token count and V the vocabulary size in the texts that aren't ``held_out``. Rows with the
    same keys must have the same text. At most ``max_common_words`` short words are broadcast; this
    limit doesn't affect the result.
    """
    partial_counts = map_batches(
        texts.filter(~F.col("held_out")).select("text"),
        _count_words,
        "word string, uses long",
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")), "words"
    )
    freq_bucket = F.floor(_LEVELS_PER_DOUBLING * F.log2("uses"))
    histogram = word_counts.groupBy(freq_bucket).agg(
        F.count("*").alias("words"), F.sum("uses").alias("tokens")
    )
    histogram = sorted(histogram.collect(), reverse=True)
    vocab_size = sum(row.words for row in histogram)
    total_tokens = sum(row.tokens for row in histogram)
    cumulative_words = accumulate(row.words for row in histogram)
    cutoff = next(
        (
            row[0]
            for row, size in zip(histogram, cumulative_words)
            if size > max_common_words
        ),
        -1,
    )
    common = word_counts.filter(
        (freq_bucket > cutoff) & (F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    )
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        common.toArrow().combine_chunks()
    )

    keyed_texts = texts.select(*keys, "text")
    schema = keyed_texts.drop("text").schema.toNullable().toDDL()
    schema += ", n_tokens long, n_known long, logs double, rare array<string>"
    partial_scores = map_batches(
        keyed_texts, partial(_score_common_words, common_broadcast), schema
    )
    partial_scores = materialize(partial_scores.dropDuplicates(keys), "common-words")
    rare_df = partial_scores.select(*keys, F.explode("rare").alias("word"))
    rare_df = salted_join(
        rare_df, word_counts.hint("shuffle_hash"), ["word"], deal_by=keys[0]
    ).select(*keys, F.lit(1).alias("n_known"), F.log10(F.col("uses") + 1).alias("logs"))
    log_denominator = F.log10(F.lit(total_tokens + vocab_size + 1))
    return (
        partial_scores.drop("rare")
        .unionByName(rare_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            F.lit(total_tokens).cast("long").alias("train_tokens"),
            (F.sum("logs") - F.sum("n_tokens") * log_denominator).alias("base_score"),
        )
    )


def _tokenise(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    vocab, word_ids = split_words(pc.ascii_lower(texts))
    vocab_with_end = pa.concat_arrays([vocab, pa.array([_END_TOKEN], vocab.type)])
    return vocab_with_end, word_ids.ended_with(len(vocab))


def _count_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        vocab, tokens = _tokenise(batch["text"])
        yield pa.record_batch({"word": vocab, "uses": np.bincount(tokens.values)})


def _score_common_words(common: Broadcast, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        vocab, tokens = _tokenise(batch["text"])
        # Arrow rehashes the second argument on every call, so pass the smaller array there.
        vocab_indices = pc.index_in(common.value["word"], vocab)
        counts = np.zeros(len(vocab), np.int64)
        counts[vocab_indices.drop_null()] = common.value["uses"].filter(
            vocab_indices.is_valid()
        )
        log_counts = np.log10(counts + 1)[tokens.values]
        starts = tokens.offsets[:-1]
        rare_indices = np.flatnonzero(log_counts == 0)
        rare_offsets = np.searchsorted(rare_indices, tokens.offsets)
        rare_words = vocab.take(tokens.values[rare_indices])
        columns = {name: batch[name] for name in batch.schema.names if name != "text"}
        columns |= {
            "n_tokens": tokens.lengths,
            "n_known": tokens.lengths - np.diff(rare_offsets),
            "logs": np.add.reduceat(log_counts, starts),
            "rare": pa.ListArray.from_arrays(rare_offsets.astype(np.int32), rare_words),
        }
        yield pa.record_batch(columns)
