"""Queries that run the corpus operators on a folder of tables, some with equivalent SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    licenses,
    lm_scoring,
    packing,
    token_records,
    toxicity,
)
from headcount.llm.subwords import Vocabulary
from headcount.llm.tables import in_fold, read_table
from headcount.sources.scratch import new_folder


def length_bucket_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise the documents and assign the sequences to length-bucketed batches."""
    return packing.build_bucketed_batches(
        read_table(spark, folder, "documents"), Vocabulary.load()
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return jaccard_join.find_similar_documents(read_table(spark, folder, "documents"))


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)),
        lambda n: coalesce(array_to_string(words[n + 1:n + 5], ' '), ''))) AS shingle
    FROM words
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING count(*) / (one.size + other.size - count(*)) >= 0.8
),
reach AS (
    FROM links
    UNION SELECT reach.doc_id, links.partner FROM reach JOIN links ON reach.partner = links.doc_id
)
SELECT doc_id, class_id, n_links, doc_id = class_id AS kept
FROM (SELECT doc_id, min(partner) AS class_id FROM reach GROUP BY ALL)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY ALL) USING (doc_id)
"""


def token_record_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, read the files back, and describe each record."""
    output_folder = new_folder(spark, "token-records")
    documents = read_table(spark, folder, "documents")
    token_records.write_records(documents, output_folder, Vocabulary.load(end_id=1))
    return token_records.read_records(spark, output_folder).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Detect standard license notices in the documents."""
    documents = read_table(spark, folder, "documents")
    return licenses.find_licenses(documents, licenses.load_standard_templates(spark))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out one of five label folds for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    classifier = toxicity.train(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = toxicity.score_documents(documents, classifier)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's connected component of near duplicates and its link count."""
    return embedding_dedup.find_similar_vectors(read_table(spark, folder, "embeddings"))


EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT vec_id, vec_id AS partner FROM embeddings
    UNION
    SELECT one.vec_id, other.vec_id
    FROM usable one
    JOIN usable other ON one.label = other.label AND len(one.vector) = len(other.vector)
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.93
),
reach AS (
    FROM links
    UNION SELECT reach.vec_id, links.partner FROM reach JOIN links ON reach.partner = links.vec_id
)
SELECT vec_id, n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(partner) AS component_id FROM reach GROUP BY ALL)
JOIN (SELECT vec_id, count(*) - 1 AS n_links FROM links GROUP BY ALL) USING (vec_id)
"""


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    documents = read_table(spark, folder, "documents")
    return decontamination.find_leaks(documents, read_table(spark, folder, "benchmark"))


BENCHMARK_LEAKS_SQL = r"""
WITH
words AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
shingles AS (
    SELECT DISTINCT doc_id, item_id, unnest(list_transform(
        range(len(words) - 4), lambda n: array_to_string(words[n + 1:n + 5], ' '))) AS shingle
    FROM words
),
items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS size
    FROM shingles WHERE item_id IS NOT NULL
)
SELECT doc_id, items.item_id, count(*) / size AS containment,
       count(*)::INT AS shared_shingles, size::INT AS item_shingles
FROM shingles JOIN items USING (shingle)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, items.item_id, size
HAVING containment >= 0.8
"""


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood, holding out one of seven folds for evaluation."""
    documents = read_table(spark, folder, "documents")
    return lm_scoring.score_documents(
        documents, Vocabulary.load(), held_out=in_fold(2, 7)
    )
