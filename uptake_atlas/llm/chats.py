"""Convert chat logs into training texts.

A service that logs the full conversation on every request produces one snapshot per turn. Training on all of them
would duplicate the early turns many times, so conversations that are a prefix of another are dropped before rendering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake_atlas.llm.corpus import text_or_empty
from uptake_atlas.operators.joins import skew_join
from uptake_atlas.operators.ordering import with_position
from uptake_atlas.workspace import materialise

TURNS_PER_PART = 1024

_HASH_COLUMNS = ("hash", "rehash")
_TURN_KEY = ["chat", "order"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as conversations, dropping any that are a prefix of another.

    The result has ``conv_id``, ``part``, the conversation's ``n_turns`` and ``n_copies``, the rendered ``text``, and
    ``trained_spans``: the ``[start, end)`` code point offsets of each reply, including its closing marker. Each
    conversation yields one row (``part``) per ``turns_per_part`` turns, so no task collects an unbounded conversation.

    Duplicate conversations are reduced to the one with the smallest id. Turn numbers are used only for ordering;
    nulls sort last and ties are broken by a digest of the turn. Duplicate rows count once. A null role becomes
    ``unknown``, null text becomes empty, and rows with a null id form one conversation. Template markers inside a
    turn are escaped by inserting a space after their first character.

    Text is never truncated, other columns are ignored, and empty input produces no rows.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    text = text_or_empty()
    sort_key = _nulls_last_key("turn").withField(
        "digest", F.unhex(F.md5(F.concat(F.md5(role), text)))
    )
    keyed_df = turns_df.select(_nulls_last_key("conv_id"), sort_key, role, text).toDF(
        *_TURN_KEY, "role", "text"
    )
    positions_df = with_position(
        keyed_df.select(*_TURN_KEY).distinct(), ["order"], ["chat"]
    )
    prefixes_df = materialise(
        _with_prefix_hashes(
            positions_df.withColumn("part", F.expr(f"position div {turns_per_part}"))
        )
    )
    retained_df = skew_join(
        prefixes_df.select(*_TURN_KEY, "part"), _drop_prefix_chats(prefixes_df), "chat"
    )
    return _render_chats(keyed_df.distinct().join(retained_df, _TURN_KEY), template)


def _nulls_last_key(name: str) -> Column:
    return F.struct(F.col(name).isNull().alias("is_null"), F.col(name).alias(name))


def _with_prefix_hashes(positions_df: DataFrame) -> DataFrame:
    """Add two hashes of the conversation prefix up to each turn, each a cumulative XOR of position-keyed turn hashes.

    The XOR accumulates within each part and then across parts, so a window partition holds either a single part or
    one row per part.
    """
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "position", "order.digest")
        for name in _HASH_COLUMNS
    }
    part_hashes_df = positions_df.groupBy("chat", "part").agg(
        *(F.bit_xor(turn_hashes[name]).alias(name) for name in _HASH_COLUMNS)
    )
    chat_window = Window.partitionBy("chat").orderBy("part")
    preceding_hashes = (
        F.bit_xor(name).over(chat_window).bitwiseXOR(F.col(name)).alias(name)
        for name in _HASH_COLUMNS
    )
    part_window = Window.partitionBy("chat", "part").orderBy("position")
    prefix_hashes = {
        name: F.bit_xor(turn_hashes[name]).over(part_window).bitwiseXOR(F.col(name))
        for name in _HASH_COLUMNS
    }
    return positions_df.join(
        part_hashes_df.select("chat", "part", *preceding_hashes), ["chat", "part"]
    ).withColumns(prefix_hashes)


def _drop_prefix_chats(prefixes_df: DataFrame) -> DataFrame:
    """Return ``(chat, n_turns, n_copies)`` for the first copy of each conversation that is not a prefix of another."""
    prefix_key = ["position", *_HASH_COLUMNS]
    last_turns_df = (
        prefixes_df.groupBy("chat")
        .agg(F.max(F.struct(*prefix_key)).alias("end"))
        .select("chat", "end.*")
    )
    last_positions_df = last_turns_df.selectExpr("chat", "position AS last")
    proper_prefixes_df = (
        skew_join(prefixes_df, last_positions_df, "chat")
        .filter("position < last")
        .select(*prefix_key)
        .distinct()
    )
    deduplicated_df = last_turns_df.groupBy(*prefix_key).agg(
        F.min("chat").alias("chat"), F.count("*").alias("n_copies")
    )
    return deduplicated_df.join(proper_prefixes_df, prefix_key, "left_anti").selectExpr(
        "chat", "position + 1 AS n_turns", "n_copies"
    )


def _render_chats(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def escape_markers(name: str) -> Column:
        value = F.col(name)
        for marker in filter(None, (template.opening, template.closing)):
            value = F.replace(value, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return value

    header = F.concat(F.lit(template.opening), escape_markers("role"), F.lit("\n"))
    rendered_df = turns_df.withColumn(
        "piece",
        F.concat(header, escape_markers("text"), F.lit(template.closing + "\n")),
    )
    end_offset = F.sum(F.length("piece")).over(
        Window.partitionBy("chat", "part").orderBy("order")
    )
    span = F.struct(
        (end_offset - F.length("piece") + F.length(header)).alias("start"),
        (end_offset - 1).alias("end"),
    )
    rendered_df = rendered_df.withColumn(
        "span", F.when(F.col("role") == template.trained_role, span)
    )
    parts_df = rendered_df.groupBy("chat", "part", "n_turns", "n_copies").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("order", "piece"))).piece, ""
        ).alias("text"),
        F.sort_array(F.collect_list("span")).alias("trained_spans"),
    )
    return parts_df.select(
        "chat.conv_id", "part", "n_turns", "n_copies", "text", "trained_spans"
    )
