"""Format conversations for training with a compiled chat template, and audit the output by parsing it back."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.llm.arrays import slice_text_batches
from touchline.llm.tables import broadcast_if_small, materialize, text_or_empty
from touchline.llm.template_compiler import ChatTemplate

TURNS_PER_PART = 256

INSTRUCTION_MARKERS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[ANSWER]",
    "[ROLE]",
    "[/ROLE]",
)
INSTRUCTION_SOURCE = """
{{- bos_token -}}
{%- for message in messages -%}
    {%- if message.role == 'user' -%}
        [INST]{{ message.content }}[/INST]
    {%- elif message.role == 'assistant' -%}
        [ANSWER]{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
    {%- else -%}
        [ROLE]{{ message.role }}[/ROLE]{{ message.content }}{{ eos_token }}
    {%- endif -%}
{%- endfor -%}
{%- if add_generation_prompt %}[ANSWER]{% endif -%}
"""

_INSTRUCTION_TURN = re.compile(
    r"\[INST](.*?)\[/INST]|\[ANSWER](.*?)</s>|\[ROLE](.*?)\[/ROLE](.*?)</s>", re.DOTALL
)
_PARTS_SCHEMA = "conv_id long, part long, n_parts long, text string, loss_spans array<struct<start:long,end:long>>"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_PART_KEY = ["stretch", "piece"]
_BATCH_ROWS = 256


def instruction_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Return the default template, whose loss mask covers exactly the content of the assistant's messages."""
    constants = {
        "bos_token": "<s>",
        "eos_token": "</s>",
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatTemplate(INSTRUCTION_SOURCE, INSTRUCTION_MARKERS, constants)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, by default with :func:`instruction_template`.

    Returns ``conv_id``, ``part`` (zero-based), ``n_parts``, ``text`` and ``loss_spans``, the code point ranges of
    the text to train on. Each conversation is split into one part per ``part_turns`` turn numbers, so that long
    conversations are distributed across tasks. Concatenating the parts in order gives the full text. A part is
    split further if tied or null turn numbers would give it more than ``2 * part_turns`` rows.

    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows are kept as separate turns. Null
    roles and texts become empty strings, long texts are never split, and rows with a null id form one conversation.
    Other columns are ignored, and empty input gives an empty result.
    """
    turn = col("turn").cast("long")
    role = coalesce(col("role").cast("string"), lit(""))
    turn_bucket = coalesce(floor(turn / part_turns), lit(2**63 - 1))
    messages = turns.select(
        struct(
            col("conv_id").cast("long").alias("conv_id"), turn_bucket.alias("number")
        ).alias("stretch"),
        struct(
            turn.isNull(), turn, role.alias("role"), text_or_empty().alias("content")
        ).alias("message"),
    )
    sizes = materialize(
        messages.groupBy("stretch", lit(0).alias("piece")).count(), "stretches"
    )
    is_skewed = col("count") > 2 * part_turns
    skewed_keys = sizes.where(is_skewed)
    chunks = messages.withColumns({"piece": lit(0), "copies": lit(1)})
    if n_skewed := skewed_keys.count():
        skewed_keys = broadcast_if_small(skewed_keys.select("stretch"), n_skewed)
        split_chunks = _split_by_rank(
            messages.join(skewed_keys, "stretch", "left_semi"), part_turns
        )
        chunks = chunks.join(skewed_keys, "stretch", "left_anti").unionByName(
            split_chunks
        )
        sizes = sizes.where(~is_skewed).union(
            split_chunks.groupBy(_PART_KEY).sum("copies")
        )

    conv_window = Window.partitionBy("stretch.conv_id")
    running_window = conv_window.orderBy("stretch.number", "piece")
    part_positions = sizes.select(
        *_PART_KEY,
        (count("*").over(running_window) - 1).alias("part"),
        count("*").over(conv_window).alias("n_parts"),
        (F.sum("count").over(running_window) - col("count")).alias("skipped"),
        F.sum("count").over(conv_window).alias("total"),
    )
    sorted_messages = sort_array(collect_list(struct("message.*", "copies"))).alias(
        "messages"
    )
    parts = (
        chunks.groupBy(_PART_KEY).agg(sorted_messages).join(part_positions, _PART_KEY)
    )
    message_cols = (f"messages.{name}" for name in ("role", "content", "copies"))
    parts = parts.select(
        "stretch.conv_id", "part", "n_parts", "skipped", "total", *message_cols
    )
    schema = StructType.fromDDL(_PARTS_SCHEMA)
    return parts.mapInArrow(
        partial(_render, template or instruction_template(), to_arrow_schema(schema)),
        schema,
    )


def _split_by_rank(messages: DataFrame, part_turns: int) -> DataFrame:
    """Split the sorted messages of each turn bucket (``stretch``) into chunks (``piece``) of ``part_turns`` rows.

    ``copies`` counts a message's occurrences within a chunk. Distinct messages are range-partitioned for a
    distributed sort and ranked within each partition. Only the partition counts are combined to compute offsets.
    """
    partitioned = (
        messages.groupBy("stretch", "message")
        .count()
        .repartitionByRange("stretch", "message")
    )
    partitioned = materialize(
        partitioned.withColumn("run", spark_partition_id()), "tied-turns"
    )

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("count").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("count")

    partition_counts = partitioned.groupBy("stretch", "run").agg(
        F.sum("count").alias("count")
    )
    offsets = partition_counts.select(
        "stretch",
        "run",
        count_preceding(Window.partitionBy("stretch").orderBy("run")).alias("offset"),
    )
    first_rank = col("offset") + count_preceding(
        Window.partitionBy("stretch", "run").orderBy("message")
    )
    ranked = partitioned.join(offsets, ["stretch", "run"]).withColumn(
        "first", first_rank
    )
    chunk_ids = expr(
        f"explode(sequence(first DIV {part_turns}, (first + count - 1) DIV {part_turns}))"
    )
    chunk_start = col("piece") * part_turns
    copies = least(col("first") + col("count"), chunk_start + part_turns) - greatest(
        "first", chunk_start
    )
    return ranked.withColumn("piece", chunk_ids).select(
        "stretch", "message", "piece", copies.alias("copies")
    )


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each turn in a text rendered with :func:`instruction_template`."""
    for turn in _INSTRUCTION_TURN.finditer(text):
        role = {1: "user", 2: "assistant"}.get(turn.lastindex, turn[3])
        yield ChatTemplate.unescape(role), ChatTemplate.unescape(turn[turn.lastindex])


def audit_formatted(parts: DataFrame) -> DataFrame:
    """Compute per-conversation digests by parsing the parts rendered with :func:`instruction_template`.

    ``turns_sha256`` hashes the newline-terminated role and text of all ``n_turns`` turns. ``loss_sha256`` hashes
    the ``loss_chars`` unescaped characters in the loss mask. ``formatted_chars`` is the length of the full text.

    Single-part conversations are hashed before the shuffle. Hashing is sequential, so the parts of a multi-part
    conversation are shuffled to one task and streamed in order, one at a time.
    """
    partial_schema = StructType.fromDDL(f"{_PARTS_SCHEMA}, {_DIGEST_SCHEMA}")
    output_schema = StructType.fromDDL(f"conv_id long, {_DIGEST_SCHEMA}")
    partial_df = parts.mapInArrow(
        partial(_digest_single_part, to_arrow_schema(partial_schema)), partial_schema
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(
        partial(_digest_multi_part, to_arrow_schema(output_schema)), output_schema
    )


def _render(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            rows = batch.slice(start, _BATCH_ROWS).to_pylist()
            for row in rows:
                message_counts = zip(
                    row["role"], row["content"], row["copies"], strict=True
                )
                messages = [
                    (role, content)
                    for role, content, copies in message_counts
                    for _ in range(copies)
                ]
                row["text"], row["loss_spans"] = template.render(
                    messages, row["skipped"], row["total"]
                )
            yield pa.RecordBatch.from_pylist(rows, schema)


def _digest_single_part(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        rows = [
            _digest(row["conv_id"], [row]) if row["n_parts"] == 1 else row
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _digest_multi_part(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in slice_text_batches(batches) for row in batch.to_pylist())
    conversations = groupby(rows, lambda row: (row["conv_id"], row["text"] is None))
    digests = (
        next(group) if has_digest else _digest(conv_id, group)
        for (conv_id, has_digest), group in conversations
    )
    for digest_batch in batched(digests, _BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(digest_batch, schema)


def _digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, content in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = ChatTemplate.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    counts = {
        "n_turns": n_turns,
        "loss_chars": loss_chars,
        "formatted_chars": formatted_chars,
    }
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
