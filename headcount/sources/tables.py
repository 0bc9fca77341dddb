"""Readers and explicit schemas for the input tables. Schemas are never inferred."""

from pyspark.sql import DataFrame, SparkSession

from headcount.sources import files

_BATCH_BYTES_PER_CORE = 128 << 20
_MIN_CORE_UTILIZATION = 0.8
_EVENT_DETAILS_SCHEMA = (
    "event_name string, time bigint, group_name string, group_country string, "
    "group_city string, group_topics array<string>"
)
SCHEMAS = {
    "feed_lines": "line_id bigint, received_at timestamp, line string",
    "rsvp_log": "offset bigint, partition int, timestamp timestamp, value binary",
    "rsvp_archive": (
        "msg_id bigint, arrived_at timestamp, mtime bigint, event_id string, event_name string, "
        "time bigint, group_id bigint, group_name string, group_city string, group_state string, "
        "group_country string, group_topics array<struct<topic_name:string>>"
    ),
    "stored_cities": "group_country string, group_city string",
    "stored_city_groups": "group_city string, group_id bigint, group_name string",
    "stored_events": f"event_id bigint, {_EVENT_DETAILS_SCHEMA}",
    "stored_group_events": f"group_id bigint, event_id bigint, {_EVENT_DETAILS_SCHEMA}",
    "api_requests": "request_id bigint, requested_at timestamp, route string, argument string",
    "place_names": "place_code string, place_name string",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from ``folder``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from ``folder`` as a stream."""
    return stream_files(spark, table_path(folder, name), SCHEMAS[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    deal_by: list[str] | None = None,
) -> DataFrame:
    """Read a Parquet file, or a growing folder of Parquet files, as a stream.

    By default, micro-batches are limited to about one split per core. If ``deal_by`` is set and the
    estimated split count is too low, repartition by those columns, as in ``ensure_parallelism``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
    # The file source accepts only folders and globs, so express a single file as a glob.
    is_single_file = files.is_file(spark, path)
    stream = reader.parquet(f"{path[:-1]}[{path[-1]}]" if is_single_file else path)
    if not deal_by:
        return stream
    existing_df = spark.read.schema(schema).parquet(path)
    batch_fraction = (
        min(1, files_per_batch / max(1, len(existing_df.inputFiles())))
        if files_per_batch
        else 1
    )
    return _repartition_if_few_splits(
        stream, deal_by, batch_fraction * existing_df.rdd.getNumPartitions()
    )


def ensure_parallelism(df: DataFrame, deal_by: list[str]) -> DataFrame:
    """Repartition a scan by ``deal_by`` only if it has too few splits to keep the cores busy.

    The shuffle is worthwhile when per-row work, such as JSON encoding or decoding, costs far more.
    """
    return _repartition_if_few_splits(df, deal_by, df.rdd.getNumPartitions())


def _repartition_if_few_splits(
    df: DataFrame, columns: list[str], num_splits: float
) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *columns)
        if num_splits < _MIN_CORE_UTILIZATION * cores
        else df
    )
