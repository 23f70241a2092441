"""Chat formatting with round-trip validation, using only built-in Spark SQL functions.

The grammar is ``(START role "\\n" content END "\\n")*``, where neither role nor content contains a control string.
A control string is escaped by a backslash after its ``<``, and the parser removes one such backslash.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.joins import with_keys, without_keys
from ordermill.operators.combine import stack
from ordermill.operators.ordered import add_preceding_aggregates
from ordermill.session import checkpoint

START, END = "<|im_start|>", "<|im_end|>"
CONTROL_STRINGS = (START, END, "<|endoftext|>")
TRAINED_ROLE = "assistant"
PART_BYTES = 16 << 20

_TURN_SUFFIX = END + "\n"
_PART_KEY = ["conv_id", "part", "is_whole"]
_CONTROL_TAIL = (
    "(?:" + "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS) + ")"
)


def format_conversations(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one training text per conversation.

    The output columns are ``conv_id``, ``part``, ``is_whole``, ``formatted``, ``loss_spans`` (the content of each
    assistant turn in ``formatted``, as end-exclusive code point offsets), ``n_escaped_turns`` and ``round_trip``
    (whether parsing ``formatted`` reproduces the source turns exactly).

    A conversation of up to ``part_bytes`` before escaping produces one row, with ``is_whole`` set. A larger one is
    split at turn boundaries into parts of at most that size plus one turn, which are rendered by separate tasks.
    Concatenating them in ``part`` order gives the full text. A turn is never split, regardless of its length.

    A null role or text is treated as an empty string. Turns with duplicate numbers are all kept, ordered by role
    and text, and null turn numbers sort last. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces empty output.
    """
    source = _turn_struct(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    return stack(
        map(
            _assemble_parts,
            _partition_turns(
                turns.select("conv_id", "turn", source.alias("source")), part_bytes
            ),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of structs with the unescaped ``role`` and ``text``.

    A malformed turn is null. The whole array is null if any text precedes the first turn.
    """

    def strip_suffix(segment: Column) -> Column:
        return F.when(
            segment.endswith(_TURN_SUFFIX),
            F.left(segment, F.length(segment) - len(_TURN_SUFFIX)),
        )

    def parse_turn(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        content = F.substr(body, F.instr(body, "\n") + 1)
        well_formed = body.contains("\n") & ~body.rlike(f"<{_CONTROL_TAIL}")
        return F.when(
            well_formed, _turn_struct(_unquote_role(unescape(role)), unescape(content))
        )

    segments = F.split(F.substr(formatted, F.lit(len(START) + 1)), re.escape(START))
    turns = F.transform(F.transform(segments, strip_suffix), parse_turn)
    return F.when(formatted.startswith(START), turns).when(formatted == "", F.array())


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_spans(utf32_bytes: Column) -> Column:
        # UTF-32 has four bytes per code point, so a span can be located without a scan. Including the preceding
        # line feed stops the decoder from treating a leading U+FEFF as a byte-order mark.
        def decode_span(span: Column) -> Column:
            with_line_feed = F.substr(
                utf32_bytes,
                4 * span["start"] - 3,
                4 * (span["end"] - span["start"] + 1),
            )
            return unescape(F.substr(F.decode(with_line_feed, "UTF-32"), F.lit(2)))

        return F.transform(loss_spans, decode_span)

    return F.flatten(F.transform(F.array(F.encode(formatted, "UTF-32")), extract_spans))


def unescape(content: Column) -> Column:
    return F.regexp_replace(content, rf"<\\(?=\\*{_CONTROL_TAIL})", "<")


def _partition_turns(turns: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Return the turns of unsplit conversations and, if any, of split ones, each DataFrame partitioned by part.

    Sizes are pre-aggregated before the shuffle, and the cumulative size of a large conversation is computed in
    ordered slices, so no single task processes all of it, even if all its turn numbers are equal.
    """
    turn_bytes = F.octet_length(
        _render_turn(F.col("source.role"), F.col("source.text"))
    )
    conv_key = F.struct("conv_id")
    conv_sizes = turns.groupBy("conv_id").agg(F.sum(turn_bytes).alias("size"))
    oversized_keys = checkpoint(
        conv_sizes.filter(F.col("size") > part_bytes).select(conv_key)
    )
    unsplit_columns = {"part": F.lit(0).cast("long"), "is_whole": F.lit(True)}
    if oversized_keys.isEmpty():
        return [turns.repartition("conv_id").withColumns(unsplit_columns)]
    with_offsets = add_preceding_aggregates(
        with_keys(turns, conv_key, oversized_keys),
        ["conv_id"],
        _turn_order(),
        {"offset": turn_bytes},
    )
    split_turns = with_offsets.withColumns(
        {"part": F.floor(F.col("offset") / part_bytes), "is_whole": F.lit(False)}
    )
    unsplit_turns = (
        without_keys(turns, conv_key, oversized_keys)
        .repartition("conv_id")
        .withColumns(unsplit_columns)
    )
    return [unsplit_turns, split_turns.repartition("conv_id", "part")]


def _assemble_parts(turns: DataFrame) -> DataFrame:
    """Aggregate turns into one row per part. Rendering follows the shuffle, so each text is shuffled only once."""
    rendered = turns.withColumn(
        "rendered", _render_with_minimal_escaping(F.col("source"))
    )
    part_window = Window.partitionBy(*_PART_KEY).orderBy(*_turn_order())
    length = F.length("rendered")
    turn_end = F.sum(length).over(part_window.rowsBetween(Window.unboundedPreceding, 0))
    content_span = F.struct(
        (turn_end - length + F.instr("rendered", "\n")).alias("start"),
        (turn_end - len(_TURN_SUFFIX)).alias("end"),
    )
    conversations = (
        rendered.withColumn("content", content_span)
        .groupBy(*_PART_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("content", "rendered", "source"))
            ).alias("turns")
        )
        .withColumn("formatted", F.array_join("turns.rendered", ""))
    )
    assistant_turns = F.filter("turns", lambda turn: turn.source.role == TRAINED_ROLE)
    escaped_turns = F.filter(
        "turns",
        lambda turn: turn.rendered != _render_turn(turn.source.role, turn.source.text),
    )
    return conversations.select(
        *_PART_KEY,
        "formatted",
        assistant_turns["content"].alias("loss_spans"),
        F.size(escaped_turns).cast("long").alias("n_escaped_turns"),
        parse_turns(F.col("formatted"))
        .eqNullSafe(F.col("turns.source"))
        .alias("round_trip"),
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.col("source")]


def _render_with_minimal_escaping(source: Column) -> Column:
    """Return the first rendering that round-trips: verbatim, with control strings escaped, or with
    everything escaped that the parser would otherwise change. The last candidate always round-trips.
    """
    role, text = source["role"], source["text"]
    control_pattern = rf"<(?={_CONTROL_TAIL})"
    full_escape_pattern = rf"<(?=\\*{_CONTROL_TAIL})"
    candidates = [
        _render_turn(role, text),
        _render_turn(_escape(role, control_pattern), _escape(text, control_pattern)),
        _render_turn(
            _escape(_quote_role(role), full_escape_pattern),
            _escape(text, full_escape_pattern),
        ),
    ]
    return F.coalesce(
        *[
            F.when(parse_turns(candidate) == F.array(source), candidate)
            for candidate in candidates
        ]
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _render_turn(role: Column, content: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), content, F.lit(_TURN_SUFFIX))


def _escape(content: Column, pattern: str) -> Column:
    return F.regexp_replace(content, pattern, r"<\\")


def _quote_role(role: Column) -> Column:
    return F.replace(
        F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")
    )


def _unquote_role(role: Column) -> Column:
    return F.replace(
        F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")
    )
