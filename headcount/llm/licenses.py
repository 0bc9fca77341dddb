"""Detect license notices anywhere in a text using MinHash banding over sliding windows.

Templates range from three words to whole pages, so each is matched against windows of about twice
its size. Windows overlap by 50%, so every occurrence is fully contained in one of them, which gives
a lower bound on its Jaccard similarity to that window. The band count is derived from that bound.

Shingles that appear in no template can't contribute to containment, so they are filtered out of the
windows. This can only increase similarity, and leaves nothing to sketch in most of a corpus.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.llm.license_notices import NOTICES
from headcount.llm.shingles import hash_of, explode_shingle_hashes, extract_shingles
from headcount.llm.tables import select_document_texts
from headcount.operators.skew import broadcast_or_salted_join
from headcount.sources.scratch import materialize

_ROWS_PER_BAND = 2


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in notices as a DataFrame with ``license`` and ``text`` columns."""
    rows = F.array(*(F.struct(F.lit(name), F.lit(text)) for name, text in NOTICES))
    return (
        spark.range(1, numPartitions=1).select(F.inline(rows)).toDF("license", "text")
    )


def min_bands_required(similarity: float, collision_chance: float) -> int:
    """Return the minimum band count that meets the collision probability at ``similarity``."""
    return math.ceil(
        math.log1p(-collision_chance) / math.log1p(-(similarity**_ROWS_PER_BAND))
    )


def find_licenses(
    documents: DataFrame,
    templates: DataFrame,
    width: int = 3,
    threshold: float = 0.8,
    collision_chance: float = 0.9999,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``license`` for which a window matches a template.

    ``containment`` is the exact fraction of the template's shingles found in the window, at least
    ``threshold``, and ``first_word`` is the zero-based word offset of the first of them. Multiple
    matches are resolved by highest containment, then earliest offset, then smallest ``template``.
    A matching window is retrieved with probability at least ``collision_chance``. Case and
    punctuation are ignored, and texts are searched in full.

    Texts and templates that are null or have fewer than ``width`` words never match, nor do rows
    with a null id or license. Duplicate rows count once, other columns are ignored, and the result
    is empty if either input is empty.
    """
    if not (0 < threshold <= 1 and 0 < collision_chance < 1):
        raise ValueError("threshold must lie in (0, 1] and collision_chance in (0, 1)")
    shingled_templates = materialize(_shingle_templates(templates, width, threshold))
    bands = _bands_by_stride(shingled_templates, threshold, collision_chance)
    windows = materialize(
        _windows(select_document_texts(documents), shingled_templates, width)
    )

    # The same notice appears in many windows, so deduplicate before sketching and verification.
    distinct_windows = windows.select("stride", "window").distinct()
    index = materialize(
        shingled_templates.select(
            "template_key", F.explode(_band_keys("wanted", bands)).alias("band")
        )
    )
    probes = distinct_windows.withColumn("band", F.explode(_band_keys("window", bands)))
    candidates = (
        broadcast_or_salted_join(probes, index, ["band"], deal_by="window")
        .drop("band")
        .distinct()
    )
    matches = materialize(
        broadcast_or_salted_join(
            candidates, shingled_templates, ["template_key", "stride"], deal_by="window"
        )
        .withColumn("shared", F.array_intersect("window", "wanted"))
        .withColumn("containment", F.size("shared") / F.size("wanted"))
        .filter(F.col("containment") >= threshold)
        .select("stride", "window", "license", "template", "containment", "shared")
    )

    matched_hits = F.filter(
        "hits", lambda hit: F.array_contains("shared", hit["shingle"])
    )
    details = F.struct("containment", "first_word", "template")
    sort_key = F.struct(-F.col("containment"), "first_word", "template")
    return (
        broadcast_or_salted_join(
            windows, matches, ["stride", "window"], deal_by="doc_id"
        )
        .withColumn("first_word", F.array_min(matched_hits["position"]))
        .groupBy("doc_id", "license")
        .agg(F.min_by(details, sort_key).alias("best"))
        .select("doc_id", "license", "best.*")
    )


def _shingle_templates(templates: DataFrame, width: int, threshold: float) -> DataFrame:
    """Compute each template's distinct shingles and window ``stride``.

    The stride is a power of two large enough for the template plus any inserted words.
    """
    log2_stride = F.ceil(F.log2(F.size("shingles") / threshold)).cast("int")
    return (
        templates.select("license", F.col("text").alias("template"))
        .dropna()
        .distinct()
        .withColumn("shingles", extract_shingles("template", width))
        .filter(F.size("shingles") > 0)
        .select(
            F.xxhash64("license", "template").alias("template_key"),
            "license",
            "template",
            F.pow(F.lit(2), log2_stride).cast("int").alias("stride"),
            F.array_distinct("shingles").alias("wanted"),
        )
    )


def _bands_by_stride(
    shingled_templates: DataFrame, threshold: float, collision_chance: float
) -> dict[int, int]:
    """Return the number of bands each stride needs in the worst case.

    That is a window that just meets the containment threshold and is full of other shingles.
    """
    size = F.size("wanted")
    min_similarity = threshold * size / (2 * F.col("stride") + (1 - threshold) * size)
    lower_bounds = (
        shingled_templates.groupBy("stride").agg(F.min(min_similarity)).collect()
    )
    return {
        stride: min_bands_required(bound, collision_chance)
        for stride, bound in lower_bounds
    } or {1: 1}


def _windows(texts: DataFrame, shingled_templates: DataFrame, width: int) -> DataFrame:
    """Build sliding windows, keeping only shingles found in a template of the same stride.

    ``window`` holds the distinct shingles and ``hits`` holds each occurrence with its position.
    """
    vocabulary = shingled_templates.select(
        F.explode("wanted").alias("shingle"), "stride"
    ).distinct()
    vocabulary = materialize(vocabulary.withColumn("hash", hash_of("shingle")))
    shingles = explode_shingle_hashes(
        texts.withColumn("text_key", F.xxhash64("text")), width
    )
    stride_index = F.floor(F.col("position") / F.col("stride"))
    return (
        broadcast_or_salted_join(shingles, vocabulary, ["hash"], deal_by="doc_id")
        .withColumn("number", F.explode(F.array(stride_index, stride_index - 1)))
        .groupBy("doc_id", "text_key", "stride", "number")
        .agg(F.collect_set(F.struct("position", "shingle")).alias("hits"))
        .withColumn("window", F.sort_array(F.array_distinct("hits.shingle")))
        .select("doc_id", "stride", "window", "hits")
    )


def _band_keys(shingles_col: str, bands_by_stride: dict[int, int]) -> Column:
    """Return one join key per band, hashed from the stride, band index and MinHash values."""

    def band_key(band: Column) -> Column:
        def minhash(row: int) -> Column:
            return F.array_min(
                F.transform(shingles_col, lambda s: F.xxhash64(band, F.lit(row), s))
            )

        return F.xxhash64("stride", band, *map(minhash, range(_ROWS_PER_BAND)))

    band_counts = F.create_map(
        *(F.lit(value) for pair in bands_by_stride.items() for value in pair)
    )
    return F.transform(F.sequence(F.lit(1), band_counts[F.col("stride")]), band_key)
