"""Format conversations as loss-masked training segments, using a chat template and a role state machine.

The state is the previous turn's role, so each turn depends only on its predecessor. Conversations of any length
can therefore be partitioned into blocks of turns, with one summary row per block carrying state across boundaries.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.expressions import nested_literal, sanitize_text

# Size of the range of turn numbers covered by one window partition.
TURNS_PER_BLOCK = 1024


def _default_role_transitions() -> dict[str, Sequence[str]]:
    return {
        "system": ["user"],
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": ["assistant", "tool"],
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Configuration for turn formatting, loss masking and allowed role transitions. Defaults to ChatML.

    A turn consists of a header (``opening``, the role and a newline), a body (the text) and a footer (``closing``
    and a newline). After its first character, a control string must not contain a backslash or the first
    character of either control string.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    learned_roles: Sequence[str] = ("assistant",)
    learned_parts: Sequence[str] = ("body",)
    first_roles: Sequence[str] = ("system", "user")
    next_roles: Mapping[str, Sequence[str]] = field(
        default_factory=_default_role_transitions
    )
    last_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        reserved = {"\\", self.opening[:1], self.closing[:1]}
        for control in (self.opening, self.closing):
            if len(control) < 2 or control[0] == "\\" or reserved & set(control[1:]):
                raise ValueError(f"{control!r} can't be escaped reversibly")

    def _inside_controls(self, pattern: str) -> str:
        """Build a regex matching ``pattern`` right after the first character of a possibly escaped control string."""
        controls = (self.opening, self.closing)
        return "|".join(
            rf"(?<={re.escape(text[0])}){pattern}(?=\\*+{re.escape(text[1:])})"
            for text in controls
        )

    def escape(self, text: Column) -> Column:
        """Insert a backslash into each control string, even if already escaped. All other text is unchanged."""
        return F.regexp_replace(text, self._inside_controls(""), r"\\")

    def unescape(self, text: str) -> str:
        """Remove the backslashes added by ``escape``."""
        return re.sub(self._inside_controls(r"\\"), "", text) if "\\" in text else text

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """Parse a formatted turn into its original role and text."""
        role, _, rest = formatted.removeprefix(self.opening).partition("\n")
        body, _, suffix = rest.partition(self.closing)
        if (
            not formatted.startswith(self.opening)
            or self.opening in body
            or suffix != "\n"
        ):
            raise ValueError("this isn't exactly one formatted turn")
        return unquote_plus(role), self.unescape(body)


CHATML = ChatTemplate()


def _with_turn_order(turns: DataFrame, turns_per_block: int) -> DataFrame:
    """Return each turn with its zero-based ``position``, the ``previous`` turn's role and an ``is_last`` flag."""
    block_number = F.coalesce(F.expr(f"turn DIV {turns_per_block}"), F.lit(2**63 - 1))
    # A struct join key is null-safe and lets the join reuse the window's shuffle.
    block_key = F.struct("conv_id", block_number.alias("number")).alias("block")
    rows = turns.select(
        block_key,
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    summaries = rows.groupBy("block").agg(
        F.count("*").alias("turns"), F.max(F.struct("turn", "role")).alias("last")
    )
    conv_window = Window.partitionBy("block.conv_id")
    block_boundaries = summaries.select(
        "block",
        (
            F.sum("turns").over(conv_window.orderBy("block.number")) - F.col("turns")
        ).alias("turns_before"),
        F.lag("last.role")
        .over(conv_window.orderBy("block.number"))
        .alias("role_before"),
        F.sum("turns").over(conv_window).alias("all_turns"),
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    ranked = rows.withColumns(
        {
            "number": F.row_number().over(block_window),
            "previous": F.lag("role").over(block_window),
        }
    )
    return ranked.join(block_boundaries, "block").selectExpr(
        "block.conv_id",
        "role",
        "text",
        "turns_before + number - 1 AS position",
        "coalesce(previous, role_before) AS previous",
        "turns_before + number = all_turns AS is_last",
    )


def _turn_violation(template: ChatTemplate) -> Column:
    """Return a turn's state machine violation, or null. The state advances to the turn's role even on a violation."""
    transitions = nested_literal(
        dict(template.next_roles), "map<string, array<string>>"
    )
    role, prev_role = F.col("role"), F.col("previous")
    allowed_roles = F.when(
        prev_role.isNull(), F.lit(list(template.first_roles))
    ).otherwise(transitions[prev_role])
    return (
        F.when(~role.isin([*template.next_roles, *template.last_roles]), "unknown_role")
        .when(~F.array_contains(allowed_roles, role).eqNullSafe(True), "out_of_order")
        .when(F.col("is_last") & ~role.isin(list(template.last_roles)), "unfinished")
    )


def _build_turn_segments(template: ChatTemplate) -> Column:
    def build_segment(part: str, text: Column) -> Column:
        loss_mask = F.col("role").isin(list(template.learned_roles)) & F.lit(
            part in template.learned_parts
        )
        return F.struct(
            F.lit(part).alias("part"), text.alias("text"), loss_mask.alias("loss")
        )

    return F.array(
        build_segment(
            "header",
            F.concat(F.lit(template.opening), F.url_encode("role"), F.lit("\n")),
        ),
        build_segment("body", template.escape(F.col("text"))),
        build_segment("footer", F.lit(f"{template.closing}\n")),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Format each row of ``turns``, returning ``conv_id``, ``position``, ``segments`` and ``violation``.

    The segments are the turn's header, body and footer, each with its ``text`` and a ``loss`` mask flag.
    Concatenating them by position gives the formatted conversation. The violation is null, ``unknown_role``,
    ``out_of_order`` or ``unfinished``; invalid turns are still formatted.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and then text. Rows are not deduplicated.
    A null role or text is treated as empty, and text is never truncated. Roles are URL-encoded to prevent header
    injection. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    return _with_turn_order(turns, turns_per_block).select(
        "conv_id",
        "position",
        _build_turn_segments(template).alias("segments"),
        _turn_violation(template).alias("violation"),
    )


def valid_conversations(formatted: DataFrame) -> DataFrame:
    """Filter the output of ``format_conversations`` to conversations with no violations."""
    invalid_ids = (
        formatted.filter("violation IS NOT NULL")
        .select(F.col("conv_id").alias("invalid"))
        .distinct()
    )
    return formatted.join(invalid_ids, F.expr("conv_id <=> invalid"), "left_anti")
