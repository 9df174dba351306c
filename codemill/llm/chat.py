"""Format conversations as training windows that fit a token budget, splitting only at turn boundaries."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codemill.llm.chat_template import TURN_SUFFIX, escape, turn_prefix
from codemill.llm.encoding import WORD_BPE, Encoder
from codemill.llm.tasks import map_rows, share, sanitize_text
from codemill.operators.joins import lookup
from codemill.operators.ranking import SortKey, number_rows
from codemill.operators.reshape import union_by_name
from codemill.session import checkpoint

SYSTEM, ASSISTANT = "system", "assistant"

_TURN_ORDER = (SortKey("turn"), SortKey("role"), SortKey("text"))
# How a section uses a turn: as the retained system prompt, as history, or as one of its own turns.
_RETAINED, _HISTORY, _OWN = range(3)
_WINDOW_SCHEMA = (
    "section long, window int, text string, n_tokens long, n_turns int, n_repeated int,"
    " loss_spans array<struct<start int, end int>>, over_budget boolean"
)


@dataclass(frozen=True)
class WindowLimits:
    """Limits on tokens per window, history repeated per window, and turns per section (processed by one task)."""

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    section_turns: int = 4096

    def __post_init__(self):
        if (
            self.tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.section_turns
        ):
            raise ValueError(
                "A window needs tokens, and its history must be shorter than a section"
            )


def format_conversations(
    turns: DataFrame, limits: WindowLimits = WindowLimits(), vocabulary: str = WORD_BPE
) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows. Each turn is new in exactly one.

    A window contains the conversation's initial system turn, if any, then as much recent history as ``limits``
    allows, then as many new turns as fit. Turns are never truncated: an oversized turn gets its own window,
    flagged ``over_budget``. The loss mask covers only the text of new assistant turns, so a response repeated
    as history is never trained on twice.

    Returns ``conv_id``; ``section`` and ``window``, which order the windows; ``text``; ``n_tokens``;
    ``n_turns``, of which the first ``n_repeated`` are repeated context; ``loss_spans``, as zero-based code point
    offsets; ``over_budget``; and ``divided``. Conversations longer than ``section_turns`` are flagged ``divided``
    and distributed across tasks in sections of that many turns, each starting a new window. A single task
    produces all windows of a section, in order.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    encoder = share(turns.sparkSession, Encoder(vocabulary))
    turns = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    long_conversations = checkpoint(
        turns.groupBy("conv_id").count().filter(F.col("count") > limits.section_turns)
    )
    if long_conversations.isEmpty():
        return _format_sections(
            _assign_single_section(turns), encoder, limits, divided=False
        )
    turns_with_count = lookup(turns, long_conversations, ["conv_id"], nulls_match=True)
    single_section_windows = _format_sections(
        _assign_single_section(turns_with_count.filter("count IS NULL")),
        encoder,
        limits,
        divided=False,
    )
    return single_section_windows.union(
        _format_sections(
            _split_into_sections(turns_with_count.filter("count IS NOT NULL"), limits),
            encoder,
            limits,
            divided=True,
        )
    )


def choose_spans(
    token_counts: Sequence[int],
    first_new: int,
    available_tokens: int,
    limits: WindowLimits,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, first_new, end)`` turn indices for windows covering all turns from ``first_new`` onward."""
    prefix_sums = list(accumulate(token_counts, initial=0))
    while first_new < len(token_counts):
        history_budget = max(
            0, min(limits.history_tokens, available_tokens - token_counts[first_new])
        )
        start = max(
            first_new - limits.history_turns,
            bisect_left(prefix_sums, prefix_sums[first_new] - history_budget),
        )
        end = max(
            first_new + 1,
            bisect_right(prefix_sums, prefix_sums[start] + available_tokens) - 1,
        )
        yield start, first_new, end
        first_new = end


def _assign_single_section(turns: DataFrame) -> DataFrame:
    return turns.withColumns({"section": F.lit(0), "use": F.lit(_OWN)})


def _split_into_sections(turns: DataFrame, limits: WindowLimits) -> DataFrame:
    """Assign turns to sections, copying the system turn to all later sections and trailing history to the next."""
    size = limits.section_turns
    numbered = number_rows(turns, ["conv_id"], _TURN_ORDER, "place").selectExpr(
        "*", f"(place - 1) DIV {size} AS home"
    )
    history = numbered.filter(
        f"(place - 1) % {size} >= {size - limits.history_turns} AND (home + 1) * {size} < count"
    )
    system_turns = numbered.filter((F.col("place") == 1) & (F.col("role") == SYSTEM))
    return union_by_name(
        [
            numbered.selectExpr("*", "home AS section", f"{_OWN} AS use"),
            history.selectExpr("*", "home + 1 AS section", f"{_HISTORY} AS use"),
            system_turns.selectExpr(
                "*",
                f"explode(sequence(1, (count - 1) DIV {size})) AS section",
                f"{_RETAINED} AS use",
            ),
        ]
    )


def _format_sections(
    turns: DataFrame, encoder: Broadcast, limits: WindowLimits, divided: bool
) -> DataFrame:
    def format_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, section), section_rows in groupby(rows, itemgetter(0, 1)):
            rendered_turns = [
                _Turn.render(*row[2:], encoder.value) for row in section_rows
            ]
            for window_index, window in enumerate(
                _generate_windows(rendered_turns, section == 0, limits)
            ):
                yield conv_id, section, window_index, *window

    sorted_turns = (
        turns.repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", "use", *(key.order() for key in _TURN_ORDER)
        )
        .select("conv_id", "section", "use", "role", "text")
    )
    windows = map_rows(
        sorted_turns,
        format_partition,
        f"conv_id {dict(turns.dtypes)['conv_id']}, {_WINDOW_SCHEMA}",
    )
    return windows.withColumn("divided", F.lit(divided))


@dataclass(frozen=True)
class _Turn:
    use: int
    role: str
    formatted: str
    n_tokens: int

    @classmethod
    def render(cls, use: int, role: str, text: str, encoder: Encoder) -> "_Turn":
        formatted = turn_prefix(role) + escape(text) + TURN_SUFFIX
        return cls(use, role, formatted, encoder.count(formatted))


def _generate_windows(
    turns: list[_Turn], is_first_section: bool, limits: WindowLimits
) -> Iterator[tuple]:
    system_turns = (
        turns[:1]
        if turns[0].use == _RETAINED or (is_first_section and turns[0].role == SYSTEM)
        else []
    )
    remaining_turns = turns[len(system_turns) :]
    if not remaining_turns:
        yield _build_window([], system_turns, limits)
    available_tokens = limits.tokens - sum(turn.n_tokens for turn in system_turns)
    n_history = sum(turn.use == _HISTORY for turn in remaining_turns)
    for start, first_new, end in choose_spans(
        [turn.n_tokens for turn in remaining_turns], n_history, available_tokens, limits
    ):
        if is_first_section and first_new == 0:
            yield _build_window([], system_turns + remaining_turns[:end], limits)
        else:
            yield _build_window(
                system_turns + remaining_turns[start:first_new],
                remaining_turns[first_new:end],
                limits,
            )


def _build_window(
    repeated_turns: list[_Turn], new_turns: list[_Turn], limits: WindowLimits
) -> tuple:
    turns = repeated_turns + new_turns
    offsets = list(accumulate((len(turn.formatted) for turn in turns), initial=0))
    loss_spans = [
        (
            offsets[index] + len(turn_prefix(ASSISTANT)),
            offsets[index + 1] - len(TURN_SUFFIX),
        )
        for index, turn in enumerate(new_turns, len(repeated_turns))
        if turn.role == ASSISTANT
    ]
    text = "".join(turn.formatted for turn in turns)
    n_tokens = sum(turn.n_tokens for turn in turns)
    return (
        text,
        n_tokens,
        len(turns),
        len(repeated_turns),
        loss_spans,
        n_tokens > limits.tokens,
    )
