"""Round-trip validation: parse formatted conversations to verify that nothing was lost or added."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from crewmart.llm.chat import format_conversations
from crewmart.llm.chat_template import parse, render, unescape
from crewmart.llm.frames import arrow_schema, shuffle_partitions

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, rewrites_history boolean"
)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` with the escaping template and return digests and counts per conversation.

    ``turns_sha256`` covers the role and text of each turn parsed from the output, each followed by
    a newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask.
    Hashing is sequential, so all parts of a conversation are streamed in order through one task.
    """
    schema = arrow_schema(_DIGEST_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            (key, *_compute_digests(group))
            for key, group in groupby(parts, itemgetter("conv_id"))
        )
        while batch := list(islice(rows, 4096)):
            yield pa.record_batch(list(map(list, zip(*batch))), schema=schema)

    return (
        format_conversations(turns, render)
        .drop("turns")
        .repartition(shuffle_partitions(turns.sparkSession), "conv_id")
        .sortWithinPartitions("conv_id", "segment", "part")
        .mapInArrow(digest_partition, _DIGEST_SCHEMA)
    )


def _compute_digests(parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for part in parts:
        for role, text in parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(part["formatted"])
        rewrites_history |= part["rewrites_history"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )
