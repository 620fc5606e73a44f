"""Convert a dialogue with any number of speakers into one training example per speaker.

In each example, the target speaker is the assistant, all other speakers are named users, and system
turns are unchanged. The loss covers only the assistant's text and its end marker::

    <|im_start|>user name=ada
    Shall we?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

Examples are split into *segments* of ``segment_turns`` consecutive turns, so long conversations are
distributed across tasks. Every speaker in a conversation gets every segment, and concatenating a
speaker's segments in order reproduces the full dialogue, regardless of segment size. Later segments
are continuations, not standalone examples. Only built-in Spark functions are used.

Edge cases: null text is treated as empty, and texts are never truncated or modified. A turn with a
null role becomes an unnamed user and produces no example of its own. Rows with a null ``conv_id``
form one conversation. Turn numbers are used only for ordering, with nulls last. Ties are broken by
role and text, and duplicate rows are dropped. Other columns are ignored. Input with no speakers,
such as an empty table, returns no rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.documents import settle, sanitize_text
from martwright.operators.joins import lookup
from martwright.operators.keys import assign_keys

SEGMENT_TURNS = 256
SYSTEM_ROLE = "system"

_START, _END = "<|im_start|>", "<|im_end|>"
_TURN_ORDER = ("unnumbered", "turn", "role", "text")


def rotate_perspectives(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Render (``conv_id``, ``turn``, ``role``, ``text``) rows, where ``role`` names the speaker.

    Output columns: ``conv_id``, ``segment`` (zero-based), ``speaker`` (the assistant), ``text``,
    ``messages`` (each turn's number, role, name and ``trained`` flag), ``loss_spans`` (code point
    offsets into the text, ``start`` inclusive and ``end`` exclusive), ``n_loss_chars`` and
    ``text_start`` (the segment's offset in the full example; add it to spans for absolute offsets).
    """
    if segment_turns < 1:
        raise ValueError("segment_turns must be positive")
    clean_turns = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        "role",
        sanitize_text().alias("text"),
    )
    # Rank only long conversations. Short ones fit in one segment, so ranking would just add shuffles.
    turn_counts = clean_turns.groupBy("conv_id").count()
    long_conv_ids = settle(
        turn_counts.filter(F.col("count") > segment_turns).drop("count"),
        "long-conversations",
    )
    segments = _build_single_segments(
        lookup(clean_turns, long_conv_ids, "conv_id", how="left_anti", null_safe=True)
    )
    if not long_conv_ids.isEmpty():
        long_conv_turns = lookup(
            clean_turns, long_conv_ids, "conv_id", how="left_semi", null_safe=True
        )
        segments = segments.unionByName(
            _build_ranked_segments(long_conv_turns, segment_turns)
        )
    return (
        segments.withColumn("turns", F.transform("turns", _relabel_turn))
        .withColumns(
            {
                "text": _render_turns(F.col("turns")),
                "loss_spans": _loss_spans(F.col("turns")),
            }
        )
        .selectExpr(
            "conv_id",
            "segment",
            "speaker",
            "text",
            "arrays_zip(turns.turn, turns.role, turns.name, turns.trained) AS messages",
            "loss_spans",
            "aggregate(loss_spans, 0L, (n, span) -> n + span.end - span.start) AS n_loss_chars",
            "text_start",
        )
    )


def _build_single_segments(turns: DataFrame) -> DataFrame:
    """Return one row per speaker, with ordered ``turns``, for single-segment conversations."""
    return (
        turns.groupBy("conv_id")
        .agg(_collect_ordered_turns())
        .selectExpr("*", "0L AS segment", "0L AS text_start")
        .select("*", _explode_speakers())
    )


def _build_ranked_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Return one row per segment and speaker for conversations of any length."""
    ranked_turns = assign_keys(
        turns.distinct(), "place", ["conv_id", *_TURN_ORDER], after=0
    )
    min_ranks = ranked_turns.groupBy("conv_id").agg(F.expr("min(place) AS first_place"))
    segments = settle(
        lookup(ranked_turns, min_ranks, "conv_id", null_safe=True)
        .groupBy(
            "conv_id", F.expr(f"(place - first_place) div {segment_turns} AS segment")
        )
        .agg(_collect_ordered_turns()),
        "segments",
    )
    speakers = segments.select("conv_id", _explode_speakers()).distinct()
    length = F.length(_render_turns(F.transform("turns", _relabel_turn))).alias(
        "length"
    )
    # Window over segment lengths only, so no task has to hold an entire conversation.
    cumulative_window = Window.partitionBy("conv_id", "speaker").orderBy("segment")
    offsets = (
        lookup(segments, speakers, "conv_id", how="inner", null_safe=True)
        .select("conv_id", "segment", "speaker", length)
        .withColumn(
            "text_start", F.sum("length").over(cumulative_window) - F.col("length")
        )
        .drop("length")
    )
    return lookup(segments, offsets, "conv_id", "segment", how="inner", null_safe=True)


def _collect_ordered_turns() -> Column:
    return F.sort_array(F.collect_set(F.struct(*_TURN_ORDER))).alias("turns")


def _explode_speakers() -> Column:
    speakers = F.array_remove(
        F.array_compact(F.array_distinct("turns.role")), SYSTEM_ROLE
    )
    return F.explode(speakers).alias("speaker")


def _relabel_turn(turn: Column) -> Column:
    """Relabel and format a turn, treating the row's ``speaker`` as the assistant."""
    is_assistant = turn["role"].eqNullSafe(F.col("speaker"))
    role = (
        F.when(is_assistant, "assistant")
        .when(turn["role"] == SYSTEM_ROLE, SYSTEM_ROLE)
        .otherwise("user")
    )
    name = F.when(role == "user", turn["role"])
    # URL-encode the name so it cannot terminate the header line.
    header = F.concat(
        F.lit(_START), F.concat_ws(" name=", role, F.url_encode(name)), F.lit("\n")
    )
    return F.struct(
        turn["turn"].alias("turn"),
        role.alias("role"),
        name.alias("name"),
        is_assistant.alias("trained"),
        header.alias("header"),
        F.concat(turn["text"], F.lit(_END)).alias("body"),
    )


def _render_turns(turns: Column) -> Column:
    messages = F.transform(
        turns, lambda turn: F.concat(turn["header"], turn["body"], F.lit("\n"))
    )
    return F.array_join(messages, "")


def _loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["header"])
        end = start + F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    initial_value = F.expr(
        "struct(0L AS at, CAST(array() AS array<struct<start: long, end: long>>) AS spans)"
    )
    return F.aggregate(turns, initial_value, accumulate_spans, lambda acc: acc["spans"])
