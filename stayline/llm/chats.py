"""Deduplicate chat log snapshots and render them for training, using only DataFrame operations.

A service that logs every request stores a new snapshot each time a conversation grows. Each turn is
hashed with its position, so the running sum of those hashes identifies each prefix. A conversation
whose total matches a prefix hash of another is an earlier snapshot. Hashes are shuffled in place of
the text until the rendering step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    lag,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from stayline.llm.frames import range_partition, stored, with_prefix_sums
from stayline.llm.spans import span

# Two independent 64-bit hashes, summed as decimals to avoid overflow.
_HASH_COLUMNS = ("first_lane", "second_lane")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for a turn's role and text; ChatML by default. `trained` lists the roles to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_000,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render conversations, dropping any whose roles and texts are an exact prefix of a longer one.

    Returns the id, `part`, `n_turns`, `copies`, the rendered `text`, and `trained_spans`: the byte
    spans of the trained roles' messages, including the closing delimiter. Duplicate conversations are
    reduced to the one with the smallest id and counted in `copies`. Each row holds up to
    `turns_per_part` turns. Longer conversations are compared in full and continue in parts 1, 2 and so
    on, so a conversation never has to fit in a single task.

    Turn numbers are used only for ordering, with nulls last and ties broken by a digest of role and
    text. Duplicate rows count once. Null text is treated as empty, null roles default to
    `template.missing_role`, and rows with a null conversation id are dropped. Template delimiters in
    the text are not escaped. Other columns are ignored.
    """
    turn = col(turn_column)
    role = coalesce(role_column, lit(template.missing_role))
    text = coalesce(text_column, lit(""))
    digest = unhex(sha2(concat(octet_length(role), lit(":"), role, text), 256)).substr(
        1, 16
    )
    keyed_df = turns_df.where(col(id_column).isNotNull()).select(
        col(id_column).alias("id"),
        struct(
            turn.isNull().alias("unnumbered"),
            turn.alias("number"),
            digest.alias("digest"),
        ).alias("turn"),
        role.alias("role"),
        text.alias("text"),
    )

    partitioned_df = range_partition(
        keyed_df.select("id", "turn").distinct(), "id", "turn"
    )
    indexed_df = with_prefix_sums(partitioned_df, ["id"], ["turn"], position=lit(1))
    indexed_df = stored(
        indexed_df.withColumn("part", floor(col("position") / turns_per_part)), "turns"
    )
    parts_df = _drop_prefix_conversations(indexed_df).select(
        "id", "copies", explode(sequence(lit(0), "last_part")).alias("part")
    )

    later_parts_df = stored(
        indexed_df.where(col("part") > 0).select("id", "turn", "part"), "later-parts"
    )
    retained_df = (
        keyed_df.join(later_parts_df, ["id", "turn"], "left")
        .fillna({"part": 0})
        .join(parts_df, ["id", "part"])
    )
    return _render_turns(retained_df, template).withColumnRenamed("id", id_column)


def _drop_prefix_conversations(indexed_df: DataFrame) -> DataFrame:
    """Deduplicate conversations by hash and drop those that match a proper prefix of another."""
    turn_hashes = {
        name: xxhash64(lit(name), "position", "turn.digest").cast("decimal(20, 0)")
        for name in _HASH_COLUMNS
    }
    prefixes_df = with_prefix_sums(indexed_df, ["id"], ["turn"], **turn_hashes).where(
        col("position") > 0
    )
    return (
        indexed_df.groupBy("id")
        .agg(
            F.max("part").alias("last_part"),
            *(F.sum(expr).alias(name) for name, expr in turn_hashes.items()),
        )
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            F.max("last_part").alias("last_part"),
        )
        .join(
            prefixes_df.select(*_HASH_COLUMNS).distinct(),
            list(_HASH_COLUMNS),
            "left_anti",
        )
    )


def _render_turns(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render one row per conversation part. The windows and aggregation share one shuffle of the text."""
    turn_window = Window.partitionBy("id", "part").orderBy("turn")
    body = concat("text", lit(template.after_text))
    rendered_turn = concat(
        lit(template.before_role), "role", lit(template.after_role), body
    )
    end_offset = (
        F.sum(octet_length(rendered_turn))
        .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int")
    )
    trained_span = when(
        col("role").isin(*template.trained),
        span(col("end") - octet_length(body), col("end")),
    )
    return (
        turns_df.withColumn(
            "repeated", lag("turn").over(turn_window).eqNullSafe(col("turn"))
        )
        .where(~col("repeated"))
        .withColumn("end", end_offset)
        .groupBy("id", "part")
        .agg(
            count("*").alias("n_turns"),
            F.max("copies").alias("copies"),
            array_join(
                _collect_sorted(struct("end", rendered_turn.alias("piece")))["piece"],
                "",
            ).alias("text"),
            _collect_sorted(trained_span).alias("trained_spans"),
        )
    )


def _collect_sorted(value: Column) -> Column:
    return sort_array(collect_list(value))
