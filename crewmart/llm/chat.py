"""Format conversations with any chat template and compute the loss spans for training.

The template is treated as a black-box function from messages to text. It is rendered on each
prefix of the conversation, and a turn's span is whatever it appends to the previous output. The
text within the span is located by rendering the turn with two placeholders and diffing the
results. If an output does not start with the previous one, the template *rewrites history*. This
is flagged in the result, and the texts are located in the final output instead.

Rendering all prefixes takes quadratic time, so long conversations are formatted in parts, each
preceded by a few turns of context. Very long ones are also split into segments across tasks.
"""

from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import count, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewmart.llm.frames import (
    arrow_schema,
    checkpoint_to_scratch,
    shuffle_partitions,
    use_small_batches,
)
from crewmart.operators.joins import (
    join_summary,
    null_safe_semi_join,
    null_safe_anti_join,
)

Message = Mapping[str, str]
Template = Callable[[Sequence[Message]], str]

_PART_SCHEMA = (
    "conv_id long, segment long, part int, formatted string, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>, "
    "loss_spans array<struct<start: int, end: int>>, rewrites_history boolean"
)
_SORT_COLUMNS = ["turn", "role", "text"]
_PARTS_PER_BATCH = 128


class TurnSpan(NamedTuple):
    """Code point offsets of a turn and its text in the output. End offsets are exclusive."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    formatted: str
    turns: list[TurnSpan]
    rewrites_history: bool


def locate_turns(
    template: Template, messages: Sequence[Message], context: Sequence[Message] = ()
) -> Rendering:
    """Render ``messages`` after ``context`` and locate each turn in the output.

    ``messages`` must not be empty. The rendered context is excluded from the result.
    """
    history = [*context, *messages]
    indices = range(len(context), len(history))
    context_output = output = template(context) if context else ""
    turn_ends, text_spans, rewrites_history = [], [], False
    for index in indices:
        previous, output = output, template(history[: index + 1])
        if rewrites_history := not output.startswith(previous):
            break
        turn_ends.append(len(output))
        text_spans.append(
            _find_text_span(template, history[: index + 1], index, output)
        )

    offset = len(context_output)
    if rewrites_history:
        # Offsets from earlier outputs are invalid in the final one, so end each turn at its text.
        output = template(history)
        text_spans = [
            _find_text_span(template, history, index, output) for index in indices
        ]
        text_starts = [span[0] for span in text_spans if span]
        offset = min([len(_common_prefix(context_output, output)), *text_starts])
        turn_ends = []
        for span in text_spans:
            turn_ends.append(max([offset, *turn_ends[-1:], *(span or ())]))
        turn_ends[-1] = len(output)

    turns = [
        TurnSpan(
            message["role"],
            *(pos - offset for pos in (start, end, *(span or (end, end)))),
        )
        for message, (start, end), span in zip(
            messages, pairwise([offset, *turn_ends]), text_spans
        )
    ]
    return Rendering(output[offset:], turns, rewrites_history)


def format_conversations(
    turns: DataFrame,
    template: Template,
    trained_roles: Collection[str] = ("assistant",),
    part_turns: int = 64,
    context_turns: int = 2,
    segment_turns: int = 1024,
) -> DataFrame:
    """Format the rows (``conv_id``, ``turn``, ``role``, ``text``) of each conversation in order.

    ``template`` takes a list of messages with ``role`` and ``content``. The result has one row per
    conversation of up to ``part_turns`` turns, with the ``formatted`` text, the spans of its
    ``turns``, the ``loss_spans`` (text spans of ``trained_roles``) and ``rewrites_history``. Longer
    conversations produce multiple rows. Concatenating them by ``segment`` and ``part`` gives the
    full output if the template is append-only and looks back at most ``context_turns`` turns.
    A segment holds at most ``segment_turns`` rows, regardless of how the turns are numbered.

    Null roles and texts are treated as empty strings. Null turns sort last, and ties are broken by
    role and text. Duplicate rows are kept as repeated turns, and rows with a null ID form one
    conversation. Texts are never split, other columns are ignored, and empty input returns no rows.
    """
    if min(part_turns, context_turns, segment_turns) < 1:
        raise ValueError(
            "part_turns, context_turns and segment_turns must be at least 1"
        )
    use_small_batches(turns.sparkSession)
    schema = arrow_schema(_PART_SCHEMA)

    def format_parts(key: tuple, rows: Iterable[dict]) -> Iterator[dict]:
        context: list[Message] = []
        for is_context, group in groupby(rows, itemgetter("is_context")):
            messages = ({"role": row["role"], "content": row["text"]} for row in group)
            if is_context:
                context = list(messages)[-context_turns:]
                continue
            for part, chunk in zip(
                count(), iter(lambda: list(islice(messages, part_turns)), [])
            ):
                text, spans, rewrites_history = locate_turns(template, chunk, context)
                loss_spans = [
                    (s.text_start, s.text_end) for s in spans if s.role in trained_roles
                ]
                yield dict(
                    zip(
                        schema.names,
                        (*key, part, text, spans, loss_spans, rewrites_history),
                    )
                )
                context = [*context, *chunk][-context_turns:]

    def format_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        segments = groupby(rows, itemgetter("conv_id", "segment"))
        parts = (
            part for key, segment in segments for part in format_parts(key, segment)
        )
        while batch := list(islice(parts, _PARTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, schema)

    normalized_turns = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    return (
        _split_into_segments(normalized_turns, segment_turns, context_turns)
        .repartition(shuffle_partitions(turns.sparkSession), "conv_id", "segment")
        .sortWithinPartitions(
            "conv_id",
            "segment",
            F.desc("is_context"),
            *map(F.asc_nulls_last, _SORT_COLUMNS),
        )
        .mapInArrow(format_segments, _PART_SCHEMA)
    )


def _find_text_span(
    template: Template, messages: Sequence[Message], index: int, output: str
) -> tuple[int, int] | None:
    """Return the span of a message's text in ``output``, or None if the template omits it."""
    preceding = messages[:index]
    following = messages[index + 1 :]
    placeholders = ({**messages[index], "content": text} for text in "01")
    output_a, output_b = (
        template([*preceding, message, *following]) for message in placeholders
    )
    if output_a == output_b:
        return None
    prefix = _common_prefix(_common_prefix(output_a, output_b), output)
    reversed_suffixes = [
        text[len(prefix) :][::-1] for text in (output_a, output_b, output)
    ]
    return len(prefix), len(output) - len(reduce(_common_prefix, reversed_suffixes))


def _common_prefix(one: str, other: str) -> str:
    sizes = range(1, len(one) + 1)
    return one[
        : bisect_left(sizes, True, key=lambda size: not other.startswith(one[:size]))
    ]


def _split_into_segments(
    turns: DataFrame, segment_turns: int, context_turns: int
) -> DataFrame:
    """Split long conversations into segments of ``segment_turns`` rows plus their context rows."""
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = checkpoint_to_scratch(
        turn_counts.filter(F.col("count") > segment_turns).select("conv_id"), "long"
    )
    default_columns = {"segment": F.lit(0).cast("long"), "is_context": F.lit(False)}
    if long_conv_ids.isEmpty():
        return turns.withColumns(default_columns)

    first_segment, last_segment = (
        F.floor((F.col("place") + offset) / segment_turns)
        for offset in (0, context_turns)
    )
    segmented = (
        _with_turn_positions(null_safe_semi_join(turns, long_conv_ids))
        .withColumn("segment", F.explode(F.sequence(first_segment, last_segment)))
        .withColumn("is_context", F.col("segment") > first_segment)
        .drop("place")
    )
    return (
        null_safe_anti_join(turns, long_conv_ids)
        .withColumns(default_columns)
        .unionByName(segmented)
    )


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Add a ``place`` column with each row's zero-based position in its conversation.

    A range-partitioned sort distributes a conversation across tasks, even if its rows are all
    identical. The sorted rows are checkpointed, and positions within each partition are then offset
    by the conversation's row count in the preceding partitions.
    """
    position_columns = [
        F.spark_partition_id().alias("range"),
        F.monotonically_increasing_id().alias("row"),
    ]
    sorted_turns = (
        turns.withColumn("origin", F.spark_partition_id())
        .orderBy("conv_id", *map(F.asc_nulls_last, _SORT_COLUMNS), "origin")
        .select(*turns.columns, *position_columns)
    )
    checkpointed = checkpoint_to_scratch(sorted_turns, "sorted")
    running_total = F.sum("size").over(Window.partitionBy("conv_id").orderBy("range"))
    offsets = (
        checkpointed.groupBy("conv_id", "range")
        .agg(F.count("*").alias("size"), F.max("row").alias("last_row"))
        .select(
            "conv_id", "range", (running_total - 1 - F.col("last_row")).alias("shift")
        )
    )
    position = (F.col("row") + F.col("shift")).alias("place")
    return join_summary(checkpointed, offsets, ["conv_id", "range"]).select(
        *turns.columns, position
    )
