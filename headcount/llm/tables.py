"""The corpus tables and their declared schemas."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.sources import files
from headcount.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_SMALL_BYTES_PER_CORE = 32 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from ``folder`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text`` (null becomes empty), dropping null-id rows."""
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return spread(texts.dropna(subset="doc_id"), "doc_id")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 (which Arrow rejects) with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the input is a few small files that would leave cores idle."""
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(paths) < cores:
        return df
    total_bytes = sum(files.size(spark, unquote(path)) for path in paths)
    return (
        df.repartition(cores, key)
        if total_bytes < cores * _SMALL_BYTES_PER_CORE
        else df
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` is in ``fold``. CRC-32 keeps the split reproducible in any tool."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold
