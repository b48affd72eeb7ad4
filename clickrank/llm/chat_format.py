"""Format conversations as training text with a loss mask, and parse them back, using only native Spark expressions.

    <turn role="user">Is 1 &lt; 2?<break/>Be brief.</turn>
    <turn role="assistant">Yes.</turn>

Consecutive turns with the same role are merged into one block, separated by break tags. Texts and roles are
XML-escaped, so they cannot contain control strings and the turns can always be recovered.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    ifnull,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from clickrank.core.joins import union_by_name
from clickrank.core.ordered import add_running_aggregates
from clickrank.core.scratch import materialize_with_metrics

OPEN = '<turn role="'
OPENED = '">'
BREAK = "<break/>"
CLOSE = "</turn>\n"
TURNS_PER_ROW = 512

_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_BLOCKS_TYPE = "array<struct<role: string, first: int, turns: int>>"


def escape(text: Column) -> Column:
    """Replace ampersands and angle brackets with XML entities. `unescape` restores the original text."""
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), _ESCAPES, text
    )


def unescape(text: Column) -> Column:
    """Restore the original text from the output of `escape`."""
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[1]), lit(pair[0])),
        reversed(_ESCAPES),
        text,
    )


def format_chats(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows as training text. Texts are shuffled once, or twice for long chats.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept as separate turns. Null
    texts and roles are treated as empty, and rows with a null `conv_id` form one conversation. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.

    Args:
        trained_role: the role whose texts contribute to the loss.
        turns_per_row: longer conversations are split into parts of this many turns and formatted in parallel.
            Concatenating the parts in order reproduces the full text exactly, so a block may span several parts.

    Returns:
        One row per conversation and part: `conv_id`, `part` (zero-based), `formatted`, `n_blocks` (blocks that start
        in this part), `loss_spans` (zero-based `start` and `length`, in code points, of each trained text in
        `formatted`), `open_role` (role of a block continued from the previous part), and `is_whole` (true if this
        is the only part).
    """
    turn = when(col("text").isNotNull(), struct(*_TURN_ORDER))
    ordered = sort_array(collect_list(turn))
    escaped = transform(
        ordered,
        lambda x: struct(*(escape(x[name]).alias(name) for name in ("role", "text"))),
    )
    part_metadata = (
        F.max(name).alias(name) for name in ("open_role", "stays_open", "is_whole")
    )
    grouped = (
        _split_into_parts(turns, turns_per_row)
        .groupBy("conv_id", "part")
        .agg(escaped.alias("turns"), *part_metadata)
    )
    with_blocks = grouped.withColumn("blocks", _merge_roles(col("turns.role")))
    is_continuation = col("open_role").isNotNull()
    stays_open = col("stays_open")
    with_pieces = with_blocks.withColumn(
        "pieces", _pieces(col("turns"), col("blocks"), is_continuation, stays_open)
    )
    return with_pieces.select(
        "conv_id",
        "part",
        array_join(transform("pieces", _render_piece), "").alias("formatted"),
        (size("blocks") - is_continuation.cast("int")).alias("n_blocks"),
        _loss_spans(col("pieces"), trained_role).alias("loss_spans"),
        "open_role",
        "is_whole",
    )


def _split_into_parts(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Assign each turn a `part` by rank. Marker rows with null text flag the parts whose last block `stays_open`."""
    fill_null_exprs = "ifnull(role, '') AS role", "ifnull(text, '') AS text"
    turns = turns.selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        *fill_null_exprs,
        "false AS stays_open",
    )
    turn_counts = turns.groupBy("conv_id").count().filter(f"count > {turns_per_row:d}")
    long_conv_ids, metrics = materialize_with_metrics(
        turn_counts.selectExpr("conv_id AS long_id"), conversations="count(*)"
    )
    single_part_exprs = (
        "*",
        "0L AS part",
        "string(NULL) AS open_role",
        "true AS is_whole",
    )
    if not metrics["conversations"]:
        return turns.selectExpr(*single_part_exprs)

    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    ranked = add_running_aggregates(
        turns.join(long_conv_ids, join_condition, "left_semi"),
        ["conv_id"],
        _TURN_ORDER,
        {"place": "1"},
        {"previous": "role"},
    )
    split_turns = ranked.selectExpr(
        *turns.columns,
        f"place div {turns_per_row:d} AS part",
        f"if(place % {turns_per_row:d} = 0 AND role = previous, role, NULL) AS open_role",
        "false AS is_whole",
    )
    marker_rows = split_turns.filter("open_role IS NOT NULL").selectExpr(
        "conv_id", "part - 1 AS part", "true AS stays_open"
    )
    return union_by_name(
        [
            turns.join(long_conv_ids, join_condition, "left_anti").selectExpr(
                *single_part_exprs
            ),
            split_turns,
            marker_rows,
        ]
    )


def _merge_roles(roles: Column) -> Column:
    """Run-length encode the roles into blocks, each with the index of its first turn and its turn count."""

    def make_block(role: Column, start: Column, n_turns: Column) -> Column:
        return struct(role.alias("role"), start.alias("first"), n_turns.alias("turns"))

    def add_turn(blocks: Column, role: Column) -> Column:
        last = try_element_at(blocks, lit(-1))
        extended = array_append(
            F.slice(blocks, 1, size(blocks) - 1),
            make_block(role, last["first"], last["turns"] + 1),
        )
        with_new_block = array_append(
            blocks,
            make_block(role, ifnull(last["first"] + last["turns"], lit(0)), lit(1)),
        )
        return when(last["role"] == role, extended).otherwise(with_new_block)

    return aggregate(roles, array().cast(_BLOCKS_TYPE), add_turn)


def _pieces(
    turns: Column, blocks: Column, is_continuation: Column, stays_open: Column
) -> Column:
    """Return each turn's role and text, with the markup that precedes and follows it in the full conversation."""

    def expand_block(block: Column) -> Column:
        def make_piece(position: Column) -> Column:
            header = concat(lit(OPEN), block["role"], lit(OPENED))
            turn_index = block["first"] + position
            opens_block = (position == 0) & ~(is_continuation & (turn_index == 0))
            closes_block = (position == block["turns"] - 1) & ~(
                stays_open & (turn_index == size(turns) - 1)
            )
            return struct(
                block["role"].alias("role"),
                when(opens_block, header).otherwise(BREAK).alias("before"),
                get(turns, turn_index)["text"].alias("text"),
                when(closes_block, CLOSE).otherwise("").alias("after"),
            )

        return transform(sequence(lit(0), block["turns"] - 1), make_piece)

    return flatten(transform(blocks, expand_block))


def _render_piece(piece: Column) -> Column:
    return concat(piece["before"], piece["text"], piece["after"])


def _loss_spans(pieces: Column, trained_role: str) -> Column:
    def append_offset(offsets: Column, piece: Column) -> Column:
        return array_append(
            offsets, element_at(offsets, -1) + F.length(_render_piece(piece))
        )

    def make_span(piece: Column, offset: Column) -> Column:
        start = (offset + F.length(piece["before"])).alias("start")
        length = F.length(piece["text"]).alias("length")
        return when(piece["role"] == escape(lit(trained_role)), struct(start, length))

    offsets = aggregate(pieces, array(lit(0)).cast("array<int>"), append_offset)
    return array_compact(zip_with(pieces, offsets, make_span))


def parse_turns(formatted: Column, open_role: Column | None = None) -> Column:
    """Parse formatted text into `(role, text)` structs, splitting merged blocks back into individual turns.

    A part that starts mid-block has no opening tag, so that block's role is `open_role`, or empty if not given.
    """
    header = concat(
        lit(OPEN), lit("") if open_role is None else escape(open_role), lit(OPENED)
    )
    with_header = concat(header, substr(formatted, lit(len(BREAK) + 1)))
    formatted = when(formatted.startswith(BREAK), with_header).otherwise(formatted)

    def parse_block(header_and_body: Column) -> Column:
        role = unescape(substr(header_and_body[0], lit(len(OPEN) + 1)))
        texts = split(header_and_body[1], BREAK)
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    blocks = transform(
        array_remove(split(formatted, CLOSE), ""), lambda block: split(block, OPENED, 2)
    )
    return flatten(transform(blocks, parse_block))


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    span_texts = transform(
        loss_spans, lambda span: substr(formatted, span["start"] + 1, span["length"])
    )
    return unescape(array_join(span_texts, ""))
