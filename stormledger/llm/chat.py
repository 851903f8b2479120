"""Formatting conversations for training: a state machine over roles, a template, and a loss flag per segment.

The input has a row per turn: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. A null
role or text is empty. Turns without a number come last, equal numbers are ordered by role and then text, and
a repeated row is another turn. Rows without a conversation id form one conversation. Turns that break the
allowed order are flagged, never dropped, and any role and any text can be read back from the formatted text.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.llm.tasks import map_stream

# A long conversation is formatted in parallel, in stretches of this many turn numbers.
TURNS_PER_CHUNK = 1024

_MAX_TURN_INDEX = 2**63 - 1
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class TurnOrder(NamedTuple):
    """A state machine whose state is the role that spoke last.

    A turn out of order is flagged and still moves the machine to its role. So one slip flags one turn, and a
    stretch of turns can be checked knowing only the role before it.
    """

    openers: tuple[str, ...]
    successors: Mapping[str, tuple[str, ...]]
    closers: tuple[str, ...]

    def violation(self, state: Column, role: Column, is_last: Column) -> Column:
        """What is wrong with a turn, or null. ``state`` is null at the start of a conversation."""
        allowed = F.when(state.isNull(), role.isin(*self.openers))
        for previous, successors in self.successors.items():
            allowed = allowed.when(state == previous, role.isin(*successors))
        return (
            F.when(~role.isin(*self.successors), "unknown_role")
            .when(~allowed.otherwise(True), "out_of_order")
            .when(is_last & ~role.isin(*self.closers), "unfinished")
        )


class ChatTemplate(NamedTuple):
    """How turns are written.

    ``frames`` has the text before and after a turn of each role. Any other role gets ``other_frame``: the
    text before its name, between its name and its text, and after that. Each of these must hold one of the
    ``controls``, the strings that a model reads as structure. Inside names and texts, a backslash is put
    after the first character of a control string and after every backslash.
    """

    begin: str
    frames: Mapping[str, tuple[str, str]]
    other_frame: tuple[str, str, str]
    controls: tuple[str, ...]
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closers: bool = False

    def check(self) -> None:
        """Raise an error if formatted text could not be read back."""
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for mark in (
            *self.other_frame,
            *(mark for frame in self.frames.values() for mark in frame),
        ):
            if not any(control in mark for control in self.controls):
                raise ValueError(
                    f"{mark!r} holds no control string, so a text could imitate it"
                )

    def escape(self, text: Column) -> Column:
        """A text in which no control string is left."""
        openings = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *openings]), r"$0\\")

    def parser(self) -> re.Pattern:
        """A pattern for one turn. Its last group is the text; there is one per frame, then a name and a text."""
        frames = (
            "(.*?)".join(map(re.escape, frame))
            for frame in (*self.frames.values(), self.other_frame)
        )
        return re.compile(
            f"(?:{re.escape(self.begin)})?(?:{'|'.join(frames)})", re.DOTALL
        )


ALTERNATING_ORDER = TurnOrder(
    openers=("system", "user"),
    successors={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    closers=("assistant",),
)

INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    frames={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other_frame=("[ROLE]", "[SAYS]", "[/ROLE]"),
    controls=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[SAYS]",
        "[/ROLE]",
    ),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    order: TurnOrder = ALTERNATING_ORDER,
    turns_per_stretch: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Three segments per turn: its opening, its escaped text and its closing.

    A row has ``conv_id``, the turn's ``position`` from 0, its ``role`` and ``violation``, and the segment's
    ``part`` from 0, ``text`` and ``loss``. A conversation is its segments' texts by position and part.
    ``stretch`` names the turns that were formatted together, and ``is_split`` marks a conversation with several.
    """
    template.check()
    role = F.col("role")
    before_name, after_name, other_closing = template.other_frame
    opening = F.concat(F.lit(before_name), template.escape(role), F.lit(after_name))
    closing = F.lit(other_closing)
    for name, (own_opening, own_closing) in template.frames.items():
        opening = F.when(role == name, own_opening).otherwise(opening)
        closing = F.when(role == name, own_closing).otherwise(closing)

    trained = role.isin(*template.trained_roles)
    parts = [
        (
            F.concat(
                F.when(F.col("position") == 0, template.begin).otherwise(""), opening
            ),
            F.lit(False),
        ),
        (template.escape(F.col("text")), trained),
        (closing, trained & F.lit(template.train_on_closers)),
    ]
    segments = (
        F.struct(F.lit(part).alias("part"), text.alias("text"), loss.alias("loss"))
        for part, (text, loss) in enumerate(parts)
    )
    violation = order.violation(F.col("state"), role, F.col("is_last")).alias(
        "violation"
    )
    walked = _with_turn_state(turns, turns_per_stretch)
    return walked.select(
        "conv_id",
        "position",
        "role",
        violation,
        F.inline(F.array(*segments)),
        "stretch",
        "is_split",
    )


def filter_valid_conversations(segments: DataFrame) -> DataFrame:
    """The segments of the conversations that have no violation."""
    invalid = (
        segments.filter(F.col("violation").isNotNull())
        .select(F.col("conv_id").alias("invalid_id"))
        .distinct()
    )
    return segments.join(
        invalid, F.col("conv_id").eqNullSafe(F.col("invalid_id")), "left_anti"
    )


def parse_turns(
    formatted: str, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> list[tuple[str, str]]:
    """The role and the original text of each turn in formatted text."""
    return _parse_formatted_text(formatted, template.parser(), list(template.frames))


def summarize_formatted_conversations(
    segments: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what its formatted text really says.

    ``turns_sha256`` covers each parsed turn as role, newline, text, newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text under the loss mask. A digest can only be taken in order, so a conversation
    streams through one task, which holds a turn at a time.

    Segments that come straight from ``format_conversations`` are already partitioned by stretch, so only those
    of split conversations are shuffled again.
    """
    schema = """
        conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
        formatted_chars bigint, n_violations bigint
    """

    def digests(rows: DataFrame, key: str) -> DataFrame:
        ordered = rows.repartition(key).sortWithinPartitions(key, "position", "part")
        read = ordered.select("conv_id", "position", "violation", "text", "loss")
        return map_stream(
            read, partial(_digest_conversations, template=template), schema
        )

    return digests(segments.filter("NOT is_split"), "stretch").union(
        digests(segments.filter("is_split"), "conv_id")
    )


def _with_turn_state(turns: DataFrame, turns_per_stretch: int) -> DataFrame:
    """Each turn with its ``position``, the ``state`` in which the machine meets it, and whether it ``is_last``."""
    conv_id = F.col("conv_id").cast("bigint")
    number = F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_TURN_INDEX))
    rows = turns.select(
        conv_id.alias("conv_id"),
        F.concat_ws(
            ":", conv_id, F.call_function("div", number, F.lit(turns_per_stretch))
        ).alias("stretch"),
        number.alias("number"),
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    across = Window.partitionBy("conv_id").orderBy("last.number")
    n_turns = F.sum("size").over(Window.partitionBy("conv_id"))
    entries = (
        rows.groupBy("conv_id", "stretch")
        .agg(
            F.count("*").alias("size"), F.max(F.struct("number", "role")).alias("last")
        )
        .select(
            "stretch",
            F.lag("last.role").over(across).alias("entry_state"),
            (F.sum("size").over(across) - F.col("size")).alias("turns_before"),
            n_turns.alias("n_turns"),
            (n_turns > F.col("size")).alias("is_split"),
        )
    )
    # With ``is_split`` among the window's keys, a later filter on it runs before the window.
    within = Window.partitionBy("stretch", "is_split").orderBy("number", "role", "text")
    # The window needs the shuffle of a merge join anyway, so a broadcast could only add work.
    walked = rows.join(entries.hint("merge"), "stretch").withColumns(
        {
            "position": F.col("turns_before") + F.row_number().over(within) - 1,
            "state": F.coalesce(F.lag("role").over(within), "entry_state"),
        }
    )
    return walked.withColumn("is_last", F.col("position") == F.col("n_turns") - 1)


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def _parse_formatted_text(
    formatted: str, parser: re.Pattern, roles: list[str]
) -> list[tuple[str, str]]:
    turns, at = [], 0
    while at < len(formatted):
        if not (turn := parser.match(formatted, at)):
            raise ValueError(f"no turn starts at {formatted[at : at + 40]!r}")
        group, at = turn.lastindex, turn.end()
        role = roles[group - 1] if group <= len(roles) else _unescape(turn[group - 1])
        turns.append((role, _unescape(turn[group])))
    return turns


def _digest_conversations(
    segments: Iterator[tuple], template: ChatTemplate
) -> Iterator[tuple]:
    parser = template.parser()
    roles = list(template.frames)
    for conv_id, conversation in groupby(segments, itemgetter(0)):
        said, trained = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_violations = 0
        for (_, violation), turn in groupby(conversation, itemgetter(1, 2)):
            parts = [(text, loss) for *_, text, loss in turn]
            formatted = "".join(text for text, _ in parts)
            for role, text in _parse_formatted_text(formatted, parser, roles):
                said.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            under_loss = _unescape("".join(text for text, loss in parts if loss))
            trained.update(under_loss.encode())
            loss_chars += len(under_loss)
            formatted_chars += len(formatted)
            n_violations += violation is not None
        yield conv_id, n_turns, said.hexdigest(), loss_chars, trained.hexdigest(), formatted_chars, n_violations
