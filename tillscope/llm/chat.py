"""Convert conversation logs to training text, dropping redundant intermediate snapshots.

A service that logs the full history with every request stores each conversation once per turn.
A rolling hash over the turns fingerprints every prefix of a conversation. Any conversation whose
full hash matches a proper prefix of another is a snapshot and is removed with an anti-join.

Only ``conv_id``, ``turn``, ``role`` and ``text`` are read. Turn numbers are used only for ordering
and may have gaps. Null turn numbers sort last, and ties are broken by a hash of role and text. Rows
are deduplicated on all four columns. A null role becomes ``unknown``, a null text becomes empty,
and texts are never truncated. Rows with a null ``conv_id`` form a single conversation. Empty input
produces no rows.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_xor,
    coalesce,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    length,
    lit,
    md5,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillscope.llm.rows import broadcast_if_small, with_grouped_running_sum
from tillscope.operators.partitioning import allow_skew_split
from tillscope.scratch import materialize, stored_step

TURNS_PER_PART = 2048


class ChatTemplate(NamedTuple):
    """Delimiters around each turn's role and text. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"


CHATML = ChatTemplate()


def get_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, n_turns, n_copies`` for conversations that are not a prefix of longer ones.

    Identical conversations are deduplicated to the smallest ID and counted in ``n_copies``.
    """
    maximal = _select_maximal(_hash_prefixes(_normalize_turns(turns), TURNS_PER_PART))
    return maximal.select("conversation.conv_id", "n_turns", "n_copies")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template to the conversations selected by ``get_maximal_conversations``.

    Returns ``conv_id, part, n_turns, n_copies, text, loss_spans``. Each conversation is a single
    row (part 0) unless it exceeds ``turns_per_part`` turns, in which case it continues in parts
    1, 2 and so on. ``loss_spans`` are end-exclusive code point ranges in ``text`` that cover each
    ``trained_role`` message and its end-of-turn delimiter. Message text is not escaped, even if it
    contains the template's delimiters.
    """
    turns = _normalize_turns(turns)
    prefixes = _hash_prefixes(turns, turns_per_part)
    parts = sequence(lit(0), floor((F.col("n_turns") - 1) / turns_per_part))
    maximal = _select_maximal(prefixes).withColumn("part", explode(parts))
    overflow_turns = prefixes.where("part > 0").select("conversation", "place", "part")

    header = concat(lit(template.before_role), "role", lit(template.after_role))
    rendered = struct(
        "place",
        concat(header, "text", lit(template.after_text)).alias("text"),
        when(F.col("role") == trained_role, length(header)).alias("trained_from"),
    )
    return (
        turns.join(
            broadcast_if_small(overflow_turns), ["conversation", "place"], "left"
        )
        .groupBy("conversation", coalesce("part", lit(0)).alias("part"))
        .agg(sort_array(collect_set(rendered)).alias("turns"))
        .join(materialize(maximal), ["conversation", "part"])
        .select(
            "conversation.conv_id",
            "part",
            "n_turns",
            "n_copies",
            array_join("turns.text", "").alias("text"),
            _compute_loss_spans(F.col("turns")).alias("loss_spans"),
        )
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    """Return ``conversation, place, role, text``, where ``place`` is the sort and dedup key."""
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    content_hash = unhex(md5(concat_ws(":", length(role), role, text))).alias("content")
    return turns.select(
        struct(F.col("conv_id").isNull().alias("is_null"), "conv_id").alias(
            "conversation"
        ),
        struct(F.col("turn").isNull().alias("is_null"), "turn", content_hash).alias(
            "place"
        ),
        role.alias("role"),
        text.alias("text"),
    )


@stored_step
def _hash_prefixes(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return ``conversation, place, part, prefix`` with each prefix's length and 128-bit hash.

    The rolling hash is a cumulative XOR of the hashes of each turn and its position. It is computed
    within each part and then carried across parts, so no task holds all of a huge conversation.
    """
    turn_keys = turns.select("conversation", "place").distinct()
    numbered = with_grouped_running_sum(
        turn_keys, "conversation", ["place"], "n_turns", lit(1)
    )
    hash_cols = ("high", "low")
    numbered = materialize(
        numbered.withColumn(
            "part", floor((F.col("n_turns") - 1) / turns_per_part)
        ).withColumns(
            {col: xxhash64(lit(col), "n_turns", "place.content") for col in hash_cols}
        )
    )

    carry_window = Window.partitionBy("conversation").orderBy("part")
    carry_window = carry_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_hashes = (
        numbered.groupBy("conversation", "part")
        .agg(*(bit_xor(col).alias(col) for col in hash_cols))
        .withColumns(
            {f"{col}_before": bit_xor(col).over(carry_window) for col in hash_cols}
        )
        .drop(*hash_cols)
        .fillna(0)
    )
    running_window = Window.partitionBy("conversation", "part").orderBy("n_turns")
    rolling_hashes = (
        bit_xor(col).over(running_window).bitwiseXOR(F.col(f"{col}_before")).alias(col)
        for col in hash_cols
    )
    return numbered.join(
        allow_skew_split(carry_hashes), ["conversation", "part"]
    ).select(
        "conversation",
        "place",
        "part",
        struct("n_turns", *rolling_hashes).alias("prefix"),
    )


def _select_maximal(prefixes: DataFrame) -> DataFrame:
    """Return ``conversation, n_turns, n_copies`` for each distinct maximal conversation."""
    full_hashes = prefixes.groupBy("conversation").agg(F.max("prefix").alias("prefix"))
    proper_prefixes = prefixes.join(
        allow_skew_split(full_hashes), ["conversation", "prefix"], "anti"
    )
    return (
        full_hashes.groupBy("prefix")
        .agg(F.min("conversation").alias("conversation"), count("*").alias("n_copies"))
        .join(proper_prefixes.select("prefix").distinct(), "prefix", "anti")
        .select("conversation", "prefix.n_turns", "n_copies")
    )


def _compute_loss_spans(turns: Column) -> Column:
    def merge_turn(acc: Column, turn: Column) -> Column:
        end = acc.at + length(turn.text)
        span = struct((acc.at + turn.trained_from).alias("start"), end.alias("end"))
        spans = when(turn.trained_from.isNotNull(), concat(acc.spans, array(span)))
        return struct(end.alias("at"), spans.otherwise(acc.spans).alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_value = struct(lit(0).alias("at"), empty_spans.alias("spans"))
    return aggregate(turns, initial_value, merge_turn).spans
