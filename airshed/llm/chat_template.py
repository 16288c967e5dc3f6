"""Format canonical chat turns as training text with a loss mask, and parse them back."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    replace,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.llm.batches import rebatch_by_bytes
from airshed.llm.frames import range_partition, sanitize_text
from airshed.sources.scratch import stored

FORMATTED_SCHEMA = "conv_id BIGINT, part BIGINT, text STRING, loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
AUDIT_SCHEMA = (
    "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
    "formatted_chars BIGINT"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing``, newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each control string. This prevents message content from injecting a fake turn.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if not all(re.fullmatch(r"<[^<>\\]+>", control) for control in self._controls):
            raise ValueError(
                "Control strings must be tags like <turn>, so that none can overlap."
            )

    @property
    def _controls(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        text = replace(text, lit("\\"), lit("\\\\"))
        for control in self._controls:
            text = replace(text, lit(control), lit(f"{control[0]}\\{control[1:]}"))
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse the escaping applied by :meth:`escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Yield (role, text) for each turn in ``formatted_text``."""
        pattern = "(?s){}(.*?){}(.*?){}\n".format(*map(re.escape, self._controls))
        for match in re.finditer(pattern, formatted_text):
            yield self.unescape(match[1]), self.unescape(match[2])


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render conversations as ``text``, with ``loss_spans`` covering the trained roles' texts.

    ``turns_df`` must have ``conv_id``, ``position``, ``step``, ``role`` and ``text``. Turns are
    range-partitioned, so a very large conversation is spread across tasks. A conversation that
    spans batches or tasks is returned as multiple rows of complete turns, sequenced by ``part``.
    Span offsets are in code points.

    Turns are ordered by ``position`` (nulls last), then ``step``, role and text; duplicates are
    kept. Null roles and texts are treated as empty, and turns with a null ID form one conversation.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    conv_id = col("conv_id").cast("long")
    role = sanitize_text("role").alias("role")
    text = sanitize_text().alias("text")
    turns_df = stored(turns_df.select(conv_id, "position", "step", role, text))
    sort_keys = "conv_id", asc_nulls_last("position"), "step", "role", "text"
    sorted_df = range_partition(turns_df, *sort_keys).sortWithinPartitions(*sort_keys)
    prefix = concat(
        lit(template.opening), template.escape(role), lit(template.separator)
    )
    rendered_df = sorted_df.select(
        "conv_id",
        monotonically_increasing_id().alias("part"),
        prefix.alias("head"),
        template.escape(text).alias("body"),
        col("role").isin(*template.trained_roles).alias("trained"),
    )
    schema = to_arrow_schema(StructType.fromDDL(FORMATTED_SCHEMA))

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "body"):
            conversations = groupby(batch.to_pylist(), itemgetter("conv_id"))
            parts = [
                _concat_turns(list(group), f"{template.closing}\n")
                for _, group in conversations
            ]
            yield pa.RecordBatch.from_pylist(parts, schema)

    return rendered_df.mapInArrow(format_batches, FORMATTED_SCHEMA)


def audit_formatted(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute sizes and digests of each conversation's turns and loss-span text.

    ``turns_sha256`` hashes each role and text followed by a newline, and ``loss_sha256`` hashes the
    unescaped text within the loss spans. Hashing is order-dependent, so all parts of a conversation
    stream through a single task, which holds one batch in memory at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(AUDIT_SCHEMA))

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in rebatch_by_bytes(batches, "text")
            for part in batch.to_pylist()
        )
        conversations = groupby(parts, itemgetter("conv_id"))
        audits = (
            {"conv_id": conv_id} | _audit_conversation(group, template)
            for conv_id, group in conversations
        )
        for chunk in batched(audits, 10_000):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(audit_batches, AUDIT_SCHEMA)


def _concat_turns(turns: list[dict], suffix: str) -> dict:
    spans, length = [], 0
    for turn in turns:
        start = length + len(turn["head"])
        if turn["trained"]:
            spans.append((start, start + len(turn["body"])))
        length = start + len(turn["body"]) + len(suffix)
    text = "".join(turn["head"] + turn["body"] + suffix for turn in turns)
    return turns[0] | {"text": text, "loss_spans": spans}


def _audit_conversation(parts: Iterator[dict], template: ChatTemplate) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
