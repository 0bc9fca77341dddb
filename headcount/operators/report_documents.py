"""Serialize reports to the JSON documents served to clients.

    {"time_start":"22:00","time_end":"4:00","statistics":[{"fr":3},{"us":42}]}
    {"time_start":"1:00","time_end":"4:00","statistics":[{"NV":["Chess Club","Chess Club"]}]}
    {"time_start":"22:00","time_end":"4:00","statistics":[{"us":{"Hiking":9}}]}

The state report lists one name per message, so it grows with traffic. A document is therefore
never collected into a single row. Each row is rendered independently as fragments of bounded size.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.functions.json_text import string_literal
from headcount.operators.reports import STATES, TOPICS, window_labels

FRAGMENT_ORDER = ["section", "place", "step", "item"]
NAMES_PER_FRAGMENT = 1000

_OPENING, _CONTENT, _CLOSING = range(3)


def build_fragments(report_rows: DataFrame, report_keys: DataFrame) -> DataFrame:
    """Build the JSON ``text`` fragments of each report, to be sorted by ``FRAGMENT_ORDER``.

    ``report_keys`` holds ``(question, run_ms)`` pairs, and ``report_rows`` their long-format data.
    """
    header = F.format_string(
        '{"time_start":"%s","time_end":"%s","statistics":[', *window_labels()
    )
    key_prefix = F.concat(F.lit("{"), string_literal(F.col("place")), F.lit(":"))
    is_list = F.col("question") == STATES.question
    total = F.col("total")
    list_keys = (
        report_rows.filter(is_list).select("question", "run_ms", "place").distinct()
    )

    last_index = F.when(is_list, total - 1).otherwise(0)
    start_offsets = F.sequence(F.lit(0), last_index, F.lit(NAMES_PER_FRAGMENT))
    top_topic = F.format_string("%s{%s:%s}}", "key", "quoted", total)
    repeat_count = F.least(total - F.col("first"), F.lit(NAMES_PER_FRAGMENT)).cast(
        "int"
    )
    text = (
        F.when(is_list, F.concat_ws(",", F.array_repeat("quoted", repeat_count)))
        .when(F.col("question") == TOPICS.question, top_topic)
        .otherwise(F.format_string("%s%s}", "key", total))
    )
    contents = (
        report_rows.dropna(subset="item")
        .withColumns(
            {
                "key": F.when(~is_list, key_prefix),
                "quoted": string_literal(F.col("item")),
            }
        )
        .withColumn("first", F.explode(start_offsets))
        .withColumns(
            {"section": F.lit(_CONTENT), "step": F.lit(_CONTENT), "text": text}
        )
    )
    list_brackets = _bracket_fragments(
        list_keys, "step", F.concat(key_prefix, F.lit("["))
    )
    return (
        contents.unionByName(list_brackets.withColumn("section", F.lit(_CONTENT)), True)
        .unionByName(
            _bracket_fragments(report_keys, "section", header), allowMissingColumns=True
        )
        .select("question", "run_ms", *FRAGMENT_ORDER, "text")
    )


def insert_commas(fragments: Iterable[str]) -> Iterator[str]:
    """Yield one document's sorted fragments, inserting commas between array elements."""
    previous = "["
    for text in fragments:
        yield text if previous.endswith("[") or text.startswith("]") else f",{text}"
        previous = text


def _bracket_fragments(df: DataFrame, order_column: str, opening: Column) -> DataFrame:
    brackets = df.withColumn(order_column, F.explode(F.lit([_OPENING, _CLOSING])))
    return brackets.withColumn(
        "text", F.when(F.col(order_column) == _OPENING, opening).otherwise("]}")
    )
