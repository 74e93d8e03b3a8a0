"""Format conversations as training text with a loss mask, using only built-in Spark expressions.

The message template is `<|im_start|>role\\ntext<|im_end|>\\n`. Consecutive turns with the same role
are merged into one message, delimited by `<|im_sep|>` so that they can be parsed back. To prevent
special token injection, a backslash is inserted into each `<|` in the text and into any sequence
that already looks escaped. All other characters are unchanged. Roles are URL-encoded.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    stack,
    struct,
    substring,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from factorloom.llm.tables import broadcast_if_small, materialize
from factorloom.llm.words import evaluate_once, text_or_empty
from factorloom.operators.joins import lookup_join
from factorloom.operators.ordering import with_row_number

START = "<|im_start|>"
END = "<|im_end|>\n"
SEPARATOR = "<|im_sep|>"

_MESSAGES_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_ADJACENT_ROLE_COLUMNS = ("role_before", "role_after")
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, n_parts, formatted, loss_spans).

    Loss spans are [start, end) code point offsets that cover exactly the texts of `trained_role`.
    Conversations are split every `turns_per_part` rows, regardless of turn numbering, so a very
    long one is spread over many rows and tasks, while a typical one has only part 0. Messages
    continue across part boundaries, so concatenating the parts gives the same text and mask for
    any part size. Span offsets are relative to the start of their part.

    A null role or text is treated as empty. Rows with duplicate turn numbers are all kept, ordered
    by role and text. Null turn numbers sort last, and rows with a null conv_id form one
    conversation. Other columns are ignored, regardless of name. Each task holds a few copies of one
    part in memory at a time. Empty input produces empty output.
    """
    turn = struct(
        col("turn").isNull().alias("is_unnumbered"),
        col("turn").alias("number"),
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    adjacent_roles = [F.max(name).alias(name) for name in _ADJACENT_ROLE_COLUMNS]
    parts_df = (
        _split_into_parts(turns.select("conv_id", turn.alias("turn")), turns_per_part)
        .groupBy("conv_id", "part", "n_parts")
        .agg(sort_array(collect_list("turn")).alias("turns"), *adjacent_roles)
    )
    messages = aggregate(
        "turns", array().cast(_MESSAGES_SCHEMA), _append_turn, _add_markers
    )
    return parts_df.withColumn("messages", evaluate_once(messages)).select(
        "conv_id",
        "part",
        "n_parts",
        concat_ws("", transform("messages", _render_message)).alias("formatted"),
        _compute_loss_spans(col("messages"), trained_role).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a complete formatted conversation back into its original (role, text) turns."""

    def parse_message(message: Column) -> Column:
        header_and_body = split(message, "\n", 2)
        role = url_decode(header_and_body[0])
        texts = transform(split(header_and_body[1], rf"\Q{SEPARATOR}\E"), _unescape)
        return transform(
            texts, lambda text: struct(role.alias("role"), text.alias("text"))
        )

    messages = regexp_extract_all(formatted, lit(rf"(?s)\Q{START}\E(.*?)\Q{END}\E"), 1)
    return flatten(transform(messages, parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated with no separator."""
    return concat_ws(
        "",
        transform(
            loss_spans,
            lambda span: _unescape(
                substring(formatted, span.start + 1, span.end - span.start)
            ),
        ),
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part` and `n_parts` columns. Only conversations that need splitting are sorted.

    Each part boundary emits two rows with a null turn, which pass `role_before` and `role_after`
    to the adjacent parts.
    """
    n_parts = ceil(count("*") / turns_per_part).alias("n_parts")
    long_convs_df = materialize(
        turns.groupBy("conv_id").agg(n_parts).where("n_parts > 1"), "long-conversations"
    )
    joined_df = lookup_join(
        turns, broadcast_if_small(long_convs_df), ["conv_id"], "left"
    )
    single_part_df = joined_df.where("n_parts is null").withColumns(
        {"n_parts": lit(1), "part": lit(0)}
    )

    # The tiebreaker lets duplicate rows spread across tasks. Their order doesn't affect the output.
    multi_part_df = joined_df.where("n_parts > 1").withColumn(
        "serial", monotonically_increasing_id()
    )
    numbered_df = with_row_number(
        multi_part_df, ["conv_id", "n_parts"], ["turn", "serial"], "place"
    )
    part = expr(f"(place - 1) div {turns_per_part}")
    role = col("turn.role")
    null = lit(None)
    next_part = when(col("place") % turns_per_part == 0, part + 1)
    previous_part = when((col("place") - 1) % turns_per_part == 0, part - 1)
    rows = (
        (part, "turn", null, null),
        (next_part, null, role, null),
        (previous_part, null, null, role),
    )
    stacked = stack(lit(len(rows)), *chain(*rows))
    split_df = numbered_df.select(
        "conv_id", "n_parts", stacked.alias("part", "turn", *_ADJACENT_ROLE_COLUMNS)
    )
    return single_part_df.unionByName(
        split_df.where("part between 0 and n_parts - 1"), allowMissingColumns=True
    )


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _append_turn(messages: Column, turn: Column) -> Column:
    last_message = try_element_at(messages, lit(-1))
    text = _escape(turn.text)
    merged_message = last_message.withField(
        "texts", array_append(last_message.texts, text)
    )
    new_message = struct(turn.role.alias("role"), array(text).alias("texts"))
    prior_messages = F.slice(messages, 1, size(messages) - 1)
    return when(
        last_message.role == turn.role, concat(prior_messages, array(merged_message))
    ).otherwise(concat(messages, array(new_message)))


def _add_markers(messages: Column) -> Column:
    """Add `opening` and `closing` markers, adjusted for messages that span a part boundary."""

    def mark_message(message: Column, index: Column) -> Column:
        continues_previous = (index == 0) & (message.role == col("role_before"))
        continues_in_next = (index == size(messages) - 1) & (
            message.role == col("role_after")
        )
        header = concat(lit(START), url_encode(message.role), lit("\n"))
        with_opening = message.withField(
            "opening", when(continues_previous, SEPARATOR).otherwise(header)
        )
        return with_opening.withField(
            "closing", when(continues_in_next, "").otherwise(END)
        )

    return transform(messages, mark_message)


def _render_message(message: Column) -> Column:
    return concat(
        message.opening, array_join(message.texts, SEPARATOR), message.closing
    )


def _compute_loss_spans(messages: Column, trained_role: str) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("at"), spans.alias("spans"))

    def scan_message(acc: Column, message: Column) -> Column:
        def scan_text(state: Column, text: Column) -> Column:
            end = state.at + length(text)
            span = array(struct(state.at.alias("start"), end.alias("end")))
            spans = when(message.role == trained_role, concat(state.spans, span))
            return make_state(end + len(SEPARATOR), spans.otherwise(state.spans))

        def finish_message(state: Column) -> Column:
            return make_state(
                state.at - len(SEPARATOR) + length(message.closing), state.spans
            )

        initial_state = make_state(acc.at + length(message.opening), acc.spans)
        return aggregate(message.texts, initial_state, scan_text, finish_message)

    return aggregate(
        messages, make_state(lit(0), array().cast(_SPANS_SCHEMA)), scan_message
    ).spans
