"""Turning dialogues of any number of speakers into chat training examples, one for each speaker's point of view.

In a speaker's *perspective* that speaker is the assistant, everyone else is a user with a name, and the loss falls on
that speaker's turns alone. Everything here is built-in expressions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode_outer,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from marginbook.llm.arrays import bind_once, prefix_scan
from marginbook.llm.corpus import settled, sanitized_text
from marginbook.operators.joins import lookup_join, null_safe_join
from marginbook.operators.ranking import with_running_totals

SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"

# The markers of the ChatML format.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

CHUNK_CHARS = 2**20


def render_speaker_perspectives(
    turns: DataFrame, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Render each whole dialogue ``(conv_id, turn, role, text)`` once per speaker, that is, role other than ``system``.

    Returns ``conv_id``, ``perspective``, ``messages`` (``role``, ``name``, ``content``), the ChatML ``text``, and
    ``loss_spans``: the code points, ends exclusive, of the assistant's contents with their end markers.

    An example is one row, unless it has more than about ``chunk_chars`` code points. Then it is stored as ``n_chunks``
    rows of whole turns, whose columns give the example when they are concatenated by ``chunk``. A chunk's text starts
    at ``text_offset``, and its spans count from the start of the example. No row exceeds a chunk and a turn.

    Turns are ordered by number, nulls first, and ties by role and text. Repeated rows are all rendered. A null text is
    empty, a null role is ``unknown``, and the rows without a ``conv_id`` are one dialogue. A dialogue without speakers
    is rendered once, with a null perspective and no loss. ``<|`` in a turn becomes ``< |`` and white space in a name
    ``_``, so that nobody can forge a marker. Other columns are ignored, and no rows give no rows.
    """
    if chunk_chars < 1:
        raise ValueError("chunk_chars must be positive")
    speaker = coalesce(col("role").cast("string"), lit(UNKNOWN_SPEAKER))
    turns = turns.select(
        "conv_id", "turn", speaker.alias("speaker"), sanitized_text().alias("text")
    )
    sizes = turns.groupBy("conv_id").agg(F.sum(_estimate_turn_length()).alias("size"))
    long_ones = settled(sizes.where(col("size") > chunk_chars))
    if long_ones.isEmpty():
        views = _build_full_perspectives(turns)
    else:
        sized = lookup_join(turns, long_ones, ["conv_id"])
        is_long = col("size").isNotNull()
        views = _build_full_perspectives(sized.where(~is_long)).unionByName(
            _build_chunked_perspectives(sized.where(is_long), chunk_chars)
        )
    messages = transform("turns", lambda turn: _build_message(turn, col("perspective")))
    rendered = views.withColumn("rendered", bind_once(_render_messages, messages))
    return rendered.select(
        "conv_id", "perspective", "rendered.*", "chunk", "n_chunks", "text_offset"
    )


def _build_full_perspectives(turns: DataFrame) -> DataFrame:
    """Each dialogue's ``turns``, once for every ``perspective``."""
    speakers = array_remove(array_distinct("turns.speaker"), SYSTEM)
    alone = {"chunk": lit(0), "n_chunks": lit(1), "text_offset": lit(0).cast("bigint")}
    dialogues = turns.groupBy("conv_id").agg(_collect_sorted_turns().alias("turns"))
    return dialogues.withColumn("perspective", explode_outer(speakers)).withColumns(
        alone
    )


def _build_chunked_perspectives(turns: DataFrame, chunk_chars: int) -> DataFrame:
    """Like :func:`_whole_views`, by chunks. The turns are ranked in blocks, and only lengths are summed per example."""
    # Rows that tie are identical, so it does not matter which of them gets which ticket.
    ticketed = turns.withColumn("ticket", monotonically_increasing_id())
    ranked = with_running_totals(
        ticketed,
        ["conv_id"],
        ["turn", "speaker", "text", "ticket"],
        {"chars": _estimate_turn_length()},
    )
    placed = settled(
        ranked.withColumn(
            "slot",
            floor((col("running_chars") - _estimate_turn_length()) / chunk_chars),
        )
    )

    turn = struct("speaker", "text")
    slot = ["conv_id", "slot"]
    heard, spoken = (
        F.length(_block(_build_message(turn, listener)))
        for listener in (lit(None), col("speaker"))
    )
    chunks = placed.groupBy(*slot).agg(F.sum(heard).alias("heard"))
    saved = placed.groupBy(*slot, col("speaker").alias("perspective")).agg(
        F.sum(heard - spoken).alias("saved")
    )
    speakers = (
        saved.where(col("perspective") != SYSTEM)
        .select("conv_id", "perspective")
        .distinct()
    )
    measured = null_safe_join(
        lookup_join(chunks, speakers, ["conv_id"]),
        saved,
        [*slot, "perspective"],
        "left",
    )

    example = Window.partitionBy("conv_id", "perspective")
    length = col("heard") - coalesce("saved", lit(0))
    places = measured.select(
        *[*slot, "perspective"],
        (row_number().over(example.orderBy("slot")) - 1).alias("chunk"),
        count("*").over(example).cast("int").alias("n_chunks"),
        (F.sum(length).over(example.orderBy("slot")) - length).alias("text_offset"),
    )
    return null_safe_join(
        placed.groupBy(*slot).agg(_collect_sorted_turns().alias("turns")),
        places,
        slot,
        "inner",
    ).drop("slot")


def _estimate_turn_length() -> Column:
    return (
        F.length("text").cast("bigint")
        + F.length("speaker")
        + len(TURN_START + TURN_END)
    )


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct("turn", "speaker", "text")))


def _build_message(turn: Column, perspective: Column) -> Column:
    def defused(text: Column) -> Column:
        return replace(text, lit("<|"), lit("< |"))

    speaker = turn["speaker"]
    role = (
        when(speaker == SYSTEM, SYSTEM)
        .when(speaker == perspective, "assistant")
        .otherwise("user")
    )
    name = when(role == "user", regexp_replace(defused(speaker), r"\s", "_"))
    return struct(
        role.alias("role"), name.alias("name"), defused(turn["text"]).alias("content")
    )


def _block(message: Column) -> Column:
    header = concat_ws(" name=", message["role"], message["name"])
    return concat(
        lit(TURN_START), header, lit("\n"), message["content"], lit(TURN_END + "\n")
    )


def _render_messages(messages: Column) -> Column:
    def loss_span(message: Column, block_end: Column) -> Column:
        end = col("text_offset") + block_end - 1
        span = struct(
            (end - len(TURN_END) - F.length(message["content"])).alias("start"),
            end.alias("end"),
        )
        return when(message["role"] == "assistant", span)

    def assemble(blocks: Column) -> Column:
        ends = prefix_scan(
            transform(blocks, lambda text: F.length(text)), lambda a, b: a + b
        )
        return struct(
            messages.alias("messages"),
            concat_ws("", blocks).alias("text"),
            F.filter(
                zip_with(messages, ends, loss_span), lambda span: span.isNotNull()
            ).alias("loss_spans"),
        )

    return bind_once(assemble, transform(messages, _block))
