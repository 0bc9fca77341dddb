"""Format conversations as text segments with a loss mask, and validate their turn order.

A whole conversation is never collected in one place. Turns are numbered in slices, and the state
machine runs on each chunk of turns from every possible start state, so only the small per-chunk
results have to be combined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.llm.chat_template import ROLE_PLACEHOLDER, RoleMarkers, ChatTemplate
from headcount.operators.skew import HotKeys

_TURNS_PER_STRETCH = 4096


def format_conversations(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Explode each row of ``conv_id``, ``turn``, ``role`` and ``text`` into three segments.

    Each segment has its turn's 1-based ``position`` and ``role``, a ``part`` (0 prefix, 1 escaped
    text, 2 suffix), its ``text`` and a ``loss`` flag. Concatenating segments by position and part
    gives the formatted conversation. ``in_order`` is false from the first turn the template rejects
    onwards, and the conversation's ``status`` is ``complete``, ``unfinished`` or ``out_of_order``.
    Rows that fail validation are retained so the caller can choose what to train on.

    Null texts and roles become empty strings. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` are
    dropped, extra columns are ignored, and empty input produces empty output.
    """
    cleaned_df = turns_df.dropna(subset="conv_id").select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    hot_keys = HotKeys.of(cleaned_df, ["conv_id"])
    numbered_df = hot_keys.with_row_numbers(
        cleaned_df, ["unnumbered", "turn", "role", "text"], "position"
    )
    validated_df = hot_keys.join(
        numbered_df, _validate_conversations(numbered_df, template), deal_by="position"
    )
    escaped_df = validated_df.withColumn("text", template.escape(F.col("text")))
    segments = _build_segments(template.other, template)
    for role, markers in template.roles.items():
        segments = F.when(
            F.col("role") == role, _build_segments(markers, template)
        ).otherwise(segments)
    return escaped_df.select(
        "*", F.posexplode(segments).alias("part", "segment")
    ).select(
        "conv_id",
        "position",
        "role",
        "part",
        "segment.*",
        (F.col("position") <= F.col("allowed_turns")).alias("in_order"),
        "status",
    )


def _build_segments(markers: RoleMarkers, template: ChatTemplate) -> Column:
    prefix = F.lit(markers.prefix)
    if markers is template.other:
        prefix = F.replace(
            prefix, F.lit(ROLE_PLACEHOLDER), template.escape(F.col("role"))
        )
    parts = [
        (prefix, False),
        (F.col("text"), markers.loss_on_text),
        (F.lit(markers.suffix), markers.loss_on_suffix),
    ]
    segments = [
        F.struct(text.alias("text"), F.lit(loss).alias("loss")) for text, loss in parts
    ]
    return F.array(*segments)


def _validate_conversations(
    numbered_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Return each conversation's ``status`` and ``allowed_turns``, its count of leading valid turns."""
    state_ids = {state: index for index, state in enumerate(template.transitions)}
    reject_state = len(state_ids)

    def build_transitions(role: str | None) -> Column:
        targets = [
            state_ids.get(edges.get(role), reject_state)
            for edges in template.transitions.values()
        ]
        return F.array(*map(F.lit, [*targets, reject_state]))

    def make_accumulator(state: Column, allowed_turns: Column) -> Column:
        return F.struct(
            state.alias("state"), allowed_turns.cast("long").alias("allowed")
        )

    def apply_turn(acc: Column, turn: Column) -> Column:
        state = turn["moves"][acc["state"]]
        return make_accumulator(
            state, acc["allowed"] + (state != reject_state).cast("long")
        )

    def apply_chunk(acc: Column, chunk: Column) -> Column:
        outcome = chunk["outcomes"][acc["state"]]
        return make_accumulator(outcome["state"], acc["allowed"] + outcome["allowed"])

    transitions = build_transitions(None)
    for role in sorted(
        {role for edges in template.transitions.values() for role in edges}
    ):
        transitions = F.when(F.col("role") == role, build_transitions(role)).otherwise(
            transitions
        )
    outcomes = F.transform(
        F.sequence(F.lit(0), F.lit(reject_state)),
        lambda state: F.aggregate(
            "turns", make_accumulator(state, F.lit(0)), apply_turn
        ),
    )
    chunks = F.sort_array(
        F.collect_list(F.struct("stretch", outcomes.alias("outcomes")))
    )
    status = (
        F.when(F.col("end.state") == reject_state, "out_of_order")
        .when(
            F.col("end.state").isin([state_ids[state] for state in template.accepting]),
            "complete",
        )
        .otherwise("unfinished")
    )
    initial_acc = make_accumulator(F.lit(state_ids[template.start]), F.lit(0))
    return (
        numbered_df.withColumn("moves", transitions)
        .groupBy(
            "conv_id", F.floor(F.col("position") / _TURNS_PER_STRETCH).alias("stretch")
        )
        .agg(F.sort_array(F.collect_list(F.struct("position", "moves"))).alias("turns"))
        .groupBy("conv_id")
        .agg(F.aggregate(chunks, initial_acc, apply_chunk).alias("end"))
        .select(
            "conv_id",
            F.col("end.allowed").alias("allowed_turns"),
            status.alias("status"),
        )
    )
