"""Parse formatted conversations and compute checksums of their content and training targets."""

import hashlib
from collections.abc import Iterable
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.llm.chat_template import ChatTemplate
from headcount.llm.workers import slice_batches
from headcount.sources.tasks import Batches, map_batches

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, status string"
)


def digest_conversations(segments_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one digest row per conversation, for reconciliation with the source data.

    Roles and texts are parsed from the formatted text alone; ``turns_sha256`` hashes role, newline,
    text and newline for each of the ``n_turns``. ``loss_chars`` and ``loss_sha256`` cover the
    unescaped text of segments flagged with ``loss``. SHA-256 can't be parallelized, so each
    conversation streams through a single task, which holds one turn at a time.
    """
    sorted_df = (
        segments_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position", "part")
        .select(F.col("conv_id").cast("long"), "status", "position", "text", "loss")
    )
    return map_batches(sorted_df, partial(_digest_batches, template), _DIGEST_SCHEMA)


def _digest_batches(template: ChatTemplate, batches: Batches) -> Batches:
    rows = (
        row
        for batch in slice_batches(batches, "text")
        for row in zip(*batch.to_pydict().values())
    )
    digests = (
        _digest_conversation(template, *key, group)
        for key, group in groupby(rows, itemgetter(0, 1))
    )
    for chunk in batched(digests, 4096):
        yield pa.RecordBatch.from_pylist(chunk)


def _digest_conversation(
    template: ChatTemplate, conv_id: int, status: str, rows: Iterable[tuple]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    num_turns = loss_chars = formatted_chars = 0
    for _, turn_rows in groupby(rows, itemgetter(2)):
        segments = [row[3:] for row in turn_rows]
        formatted = "".join(text for text, _ in segments)
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            num_turns += 1
        loss_text = template.unescape("".join(text for text, loss in segments if loss))
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
    return {
        "conv_id": conv_id,
        "n_turns": num_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "status": status,
    }
