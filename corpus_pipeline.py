"""From raw documents to training batches: drop toxic, duplicate and leaking texts, then pack."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from headcount.llm import decontamination, jaccard_join, packing, toxicity
from headcount.llm.subwords import Vocabulary
from headcount.llm.tables import in_fold, read_table
from headcount.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. A fifth of the labels are held out for audits."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~in_fold(0, 5))
    classifier = toxicity.train(read_table(spark, sf_dir, "documents"), train_labels)
    return toxicity.drop_toxic(docs, classifier)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and group them into length-bucketed batches."""
    return packing.build_bucketed_batches(docs, Vocabulary.load())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the batches, in Parquet")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
