"""Column expressions for word shingles (n-grams)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_SHINGLES_PER_CHUNK = 128


def extract_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric words, ignoring punctuation and whitespace."""
    return F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), _WORD_SEPARATOR_PATTERN), ""
    )


def extract_shingles(text: Column | str, width: int) -> Column:
    """Return the space-joined ``width``-word shingles in order. Shorter texts produce none."""

    def build_shingles(words: Column) -> Column:
        return F.transform(
            F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)),
            lambda start: F.concat_ws(" ", *(words[start + i] for i in range(width))),
        )

    # Bind words as a lambda argument so the split runs once, wherever the optimizer moves it.
    return F.coalesce(
        F.transform(F.array(extract_words(text)), build_shingles)[0], F.array()
    )


def hash_of(shingle: Column | str) -> Column:
    """Hash a shingle string the same way as ``explode_shingle_hashes``."""
    return F.xxhash64(F.split(shingle, " "))


def explode_shingle_hashes(texts: DataFrame, width: int) -> DataFrame:
    """Explode ``text`` into one row per shingle, with its ``position`` and 64-bit ``hash``.

    This runs over the full corpus, so it avoids building shingle strings and uses no lambdas,
    letting whole-stage codegen fuse it with the downstream join. Words are chunked so that each
    shingle row references only a bounded slice of the text.
    """
    other_cols = texts.drop("text").columns

    def explode_offsets(step: int) -> Column:
        last_offset = F.size("words") - width
        return F.explode(
            F.when(last_offset >= 0, F.sequence(F.lit(0), last_offset, F.lit(step)))
        )

    chunk = F.slice("words", F.col("start") + 1, _SHINGLES_PER_CHUNK + width - 1)
    hashed = F.xxhash64(*(F.col("words")[F.col("offset") + i] for i in range(width)))
    return (
        texts.select(*other_cols, extract_words("text").alias("words"))
        .withColumn("start", explode_offsets(_SHINGLES_PER_CHUNK))
        .withColumn("words", chunk)
        .withColumn("offset", explode_offsets(1))
        .select(
            *other_cols,
            (F.col("start") + F.col("offset")).alias("position"),
            hashed.alias("hash")
        )
    )
