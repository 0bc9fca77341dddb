"""Helpers for building small test corpora. All text is synthetic."""

import random
from functools import cache
from itertools import product

import duckdb
import pyarrow as pa

from headcount.llm.subwords import Vocabulary
from headcount.llm.tables import SCHEMAS

WORDS = list(
    map("".join, product("ba de ki lo mu ne po ra si tu vé zo".split(), repeat=3))
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row rows digest score predicted held_out kept class_id n_links salt slice rank bucket "
    "piece n_tokens token_ids shingle shingles position hash item item_id license stride window "
    "home group table start status part loss record_type word uses count"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "two words",
    "😀 Ünï\x00code İ ß",
    "<|endoftext|>",
]


@cache
def vocabulary() -> Vocabulary:
    return Vocabulary.load(end_id=1)


def random_words(rng: random.Random, length: int) -> list[str]:
    return rng.choices(WORDS, k=length)


def mutate_words(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return [
        rng.choice(WORDS) + "x" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def make_df(spark, rows, schema: str):
    """Build a DataFrame from ``rows``, adding columns that collide with operator-internal names."""
    empty_df = spark.createDataFrame([], schema)
    arrow_schema = empty_df.limit(0).toArrow().schema
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_cols = [
        f"'clash' AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    ]
    return spark.createDataFrame(table).selectExpr("*", *extra_cols)


def documents(spark, rows):
    return make_df(spark, rows, "doc_id long, text string")


def brute_force_components(ids, are_linked) -> dict[int, tuple[int, int]]:
    """Map each ID to (minimum ID in its connected component, degree) by brute force."""
    neighbors = {a: [b for b in ids if a != b and are_linked(a, b)] for a in ids}
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {node: (component_ids[node], len(neighbors[node])) for node in ids}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
