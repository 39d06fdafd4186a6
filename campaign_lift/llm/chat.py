"""Apply a chat template for supervised fine-tuning, using only native Spark expressions.

    <s>[SYS]Be brief.[/SYS][INST]Hello.[NEXT]Anyone there?[/INST][REPLY]Yes.</s>

Consecutive turns with the same role are merged into one message, separated by ``[NEXT]``. Custom
roles are rendered as ``[ROLE]name[TEXT]...[/ROLE]``. Control strings in the content are escaped by
adding a backslash after their first character, as in ``[\\INST]``, so content cannot open or close a
message. All other text is unchanged, and ``parse_turns`` restores every turn exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from campaign_lift.functions.columns import alias_columns
from campaign_lift.llm.expressions import let, prefix_scan, extract_substrings
from campaign_lift.llm.frames import empty_if_null

BEGIN, NEXT = "<s>", "[NEXT]"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_CLOSE = "[/ROLE]"
TRAINED_ROLE = "assistant"

_OPENING_MARKERS = {role: opener for role, (opener, _) in ROLE_MARKERS.items()}
_CLOSING_MARKERS = {role: closer for role, (_, closer) in ROLE_MARKERS.items()}
CONTROL_STRINGS = (
    BEGIN,
    NEXT,
    ROLE_OPEN,
    ROLE_TEXT,
    ROLE_CLOSE,
    *_OPENING_MARKERS.values(),
    *_CLOSING_MARKERS.values(),
)


def format_conversations(turns_df: DataFrame) -> DataFrame:
    """Return one row per ``conv_id`` with its ``formatted`` text, ``n_messages`` and ``loss_spans``.

    Loss spans are the (``start``, ``end``) code point offsets of each assistant turn's text. Each
    conversation is collected into a single value, so it must fit in a row. Runtime is near-linear in
    conversation size, regardless of turn length. Requires one shuffle.

    Null texts and roles are treated as empty. Turns are sorted by ``turn`` (nulls last), then by role
    and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Empty input produces empty output, and extra columns are ignored.
    """
    turn = struct(
        col("turn").isNull(),
        "turn",
        *alias_columns(role=empty_if_null("role"), text=empty_if_null("text")),
    )
    grouped_df = turns_df.groupBy("conv_id").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    merged_df = grouped_df.select(
        "conv_id", _merge_consecutive_turns(col("turns")).alias("messages")
    )
    parts = concat(
        array(_make_part(lit(BEGIN))), flatten(transform("messages", _message_parts))
    )
    rendered_df = merged_df.select(
        "conv_id", *alias_columns(n_messages=size("messages").cast("long"), parts=parts)
    )

    def build_loss_span(part: Column, end: Column) -> Column:
        return when(
            part["trained"],
            struct(*alias_columns(start=end - length(part["text"]), end=end)),
        )

    end_offsets = prefix_scan(transform("parts", lambda part: length(part["text"])))
    formatted = array_join("parts.text", "")
    loss_spans = array_compact(zip_with("parts", end_offsets, build_loss_span))
    return rendered_df.select(
        "conv_id",
        formatted.alias("formatted"),
        "n_messages",
        loss_spans.alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) turns."""
    closing_pattern = "|".join(map(re.escape, [*_CLOSING_MARKERS.values(), ROLE_CLOSE]))
    custom_role_pattern = f"{re.escape(ROLE_OPEN)}(.*?){re.escape(ROLE_TEXT)}"
    opening_pattern = f"(?s)^(?:{'|'.join([*map(re.escape, _OPENING_MARKERS.values()), custom_role_pattern])})"

    def parse_message(message: Column) -> Column:
        known_roles = [
            when(message.startswith(marker), role)
            for role, marker in _OPENING_MARKERS.items()
        ]
        texts = split(regexp_replace(message, opening_pattern, ""), re.escape(NEXT))
        return let(
            coalesce(
                *known_roles, unescape(regexp_extract(message, opening_pattern, 1))
            ),
            lambda role: transform(
                texts,
                lambda text: struct(*alias_columns(role=role, text=unescape(text))),
            ),
        )

    messages = array_remove(
        split(substr(formatted, lit(len(BEGIN) + 1)), closing_pattern), ""
    )
    return flatten(transform(messages, parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape the text in each loss span and concatenate it without separators."""
    return array_join(
        transform(extract_substrings(formatted, loss_spans), unescape), ""
    )


def audit_conversations(conversations_df: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests for reconciling formatted conversations with their source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    """
    formatted = col("formatted")
    parsed_df = conversations_df.select(
        "*",
        *alias_columns(
            turns=parse_turns(formatted),
            loss=extract_loss_text(formatted, col("loss_spans")),
        ),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed_df.select(
        "conv_id",
        *alias_columns(
            n_turns=size("turns").cast("long"),
            turns_sha256=sha2(array_join(lines, ""), 256),
            loss_chars=length("loss").cast("long"),
            loss_sha256=sha2("loss", 256),
            formatted_chars=length(formatted).cast("long"),
        ),
        "n_messages",
    )


def escape_control_strings(text: Column) -> Column:
    return regexp_replace(text, _control_start_pattern(r"\\*"), r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, "(" + _control_start_pattern(r"\\+") + r")\\", "$1")


def _control_start_pattern(backslash_pattern: str) -> str:
    """Build a regex matching the first character of a control string escaped with ``backslash_pattern``."""
    suffixes_by_prefix: dict[str, list[str]] = {}
    for control in CONTROL_STRINGS:
        suffixes_by_prefix.setdefault(re.escape(control[0]), []).append(
            re.escape(control[1:])
        )
    return "|".join(
        f"{prefix}(?={backslash_pattern}(?:{'|'.join(suffixes)}))"
        for prefix, suffixes in suffixes_by_prefix.items()
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into a (``role``, ``texts``) message."""
    indices = sequence(lit(0), size(turns))
    role_boundaries = F.filter(
        indices, lambda i: ~get(turns, i)["role"].eqNullSafe(get(turns, i - 1)["role"])
    )

    def build_message(start: Column, end: Column) -> Column:
        return struct(
            *alias_columns(
                role=get(turns, start)["role"],
                texts=F.slice(turns, start + 1, end - start)["text"],
            )
        )

    def split_at_boundaries(boundaries: Column) -> Column:
        num_messages = size(boundaries) - 1
        return zip_with(
            F.slice(boundaries, 1, num_messages),
            F.slice(boundaries, 2, num_messages),
            build_message,
        )

    return let(role_boundaries, split_at_boundaries)


def _make_part(text: Column, include_in_loss: Column | None = None) -> Column:
    return struct(
        *alias_columns(
            text=text,
            trained=lit(False) if include_in_loss is None else include_in_loss,
        )
    )


def _message_parts(message: Column) -> Column:
    """Render a message as markers and escaped texts, each flagged with whether it contributes to the loss."""
    role = message["role"]

    def get_marker(markers_by_role: dict[str, str], default: Column) -> Column:
        return coalesce(
            *[when(role == name, marker) for name, marker in markers_by_role.items()],
            default,
        )

    def render_turn(text: Column, index: Column) -> Column:
        opener = get_marker(
            _OPENING_MARKERS,
            concat(lit(ROLE_OPEN), escape_control_strings(role), lit(ROLE_TEXT)),
        )
        return array(
            _make_part(when(index == 0, opener).otherwise(NEXT)),
            _make_part(escape_control_strings(text), role == TRAINED_ROLE),
        )

    closer = _make_part(get_marker(_CLOSING_MARKERS, lit(ROLE_CLOSE)))
    return concat(flatten(transform(message["texts"], render_turn)), array(closer))
