"""Round-trip tests for chat windows. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from codemill.llm.chat import WindowLimits, choose_spans, format_conversations
from codemill.llm.chat_audit import digest_windows
from codemill.llm.chat_template import (
    TURN_SUFFIX,
    CONTROL_STRINGS,
    escape,
    turn_prefix,
    parse_turns,
)
from codemill.llm.queries import conversation_digests, read_corpus_table
from tests.llm.corpus import (
    odd_texts,
    reference_token_ids,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support.sessions import LARGE_JOB_SPARK_CONF, get_explain_output, settings
from tests.support.tables import to_multiset

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def reference_digests(rows: list[tuple]) -> list[tuple]:
    conversations, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        digests.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return digests


def make_conversation(conv_id: int, n_turns: int) -> list[tuple]:
    turns = [
        (turn, ("assistant", "user")[turn % 2], f"{turn} {make_text(turn, turn % 5)}")
        for turn in range(1, n_turns)
    ]
    return [(conv_id, *turn) for turn in [(0, "system", "Be brief."), *turns]]


def test_escaping_prevents_control_string_injection():
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        TURN_SUFFIX,
        "\\",
        "<",
        "<\\",
        "/turn>",
        "turn>",
        "|",
        "\n",
        "a",
    ]
    for _ in range(3000):
        role, text = (
            "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(2)
        )
        assert not any(control in escape(text) for control in CONTROL_STRINGS)
        assert (
            parse_turns((turn_prefix(role) + escape(text) + TURN_SUFFIX) * 2)
            == [(role, text)] * 2
        )


def test_spans_are_maximal_and_prioritize_new_turns_over_history():
    budget = WindowLimits(history_tokens=4, history_turns=2)
    token_counts = [5, 2, 1, 1, 1, 4, 4, 9, 30, 2, 3, 6]
    assert list(choose_spans(token_counts, 0, 10, budget)) == [
        (0, 0, 5),
        (3, 5, 7),
        (7, 7, 8),
        (8, 8, 9),
        (9, 9, 11),
        (10, 11, 12),
    ]


@pytest.mark.parametrize("section_turns", [4096, 10])
def test_windows_fit_budget_and_retain_system_turn_and_recent_history(
    spark, section_turns
):
    rows = make_conversation(1, 41)
    turns, n_seen = [row[2:] for row in rows], 0
    with settings(spark, LARGE_JOB_SPARK_CONF):
        windows = format_conversations(
            table(spark, rows[::-1], TURN_SCHEMA),
            WindowLimits(120, 50, 2, section_turns),
        ).collect()
    for window in sorted(windows):
        window_turns = parse_turns(window.text)
        history, new_turns = (
            window_turns[1 : window.n_repeated],
            window_turns[window.n_repeated :],
        )
        assert (
            window_turns[0] == turns[0]
            and history + new_turns
            == turns[n_seen - len(history) : n_seen + len(new_turns)]
        )
        assert (
            len(history) in ((1, 2) if n_seen else (0,))
            and len(reference_token_ids(window.text)) == window.n_tokens <= 120
        )
        assistant_texts = [text for role, text in new_turns if role == "assistant"]
        assert [
            window.text[start:end] for start, end in window.loss_spans
        ] == assistant_texts
        n_seen += len(new_turns)
    assert n_seen == 41 and len({window.section for window in windows}) == -(
        -41 // section_turns
    )


@pytest.mark.parametrize(
    "budget",
    [
        WindowLimits(),
        WindowLimits(40, 20, 1, section_turns=3),
        WindowLimits(1, 0, 0, section_turns=1),
    ],
)
def test_edge_case_conversations_round_trip(spark, budget):
    rows = [
        *make_conversation(1, 9),
        *((2, turn // 2, "assistant", text) for turn, text in enumerate(odd_texts())),
        *[(3, None, "assistant", "\\ </turn>\n<turn>")] * 5,
        *[(3, -4, None, None), (3, 7, "system", "late"), (3, 7, "a<text>\n", "tie")],
        *[
            (4, 0, "system", "alone"),
            (None, 1, "user", "no id"),
            (None, 0, "system", "no id"),
        ],
    ]
    windows_df = format_conversations(
        with_conflicting_columns(table(spark, rows, TURN_SCHEMA)), budget
    )
    assert to_multiset(
        digest_windows(windows_df).select(*DIGEST_COLUMNS)
    ) == to_multiset(reference_digests(rows))


def test_only_oversized_turn_is_flagged_over_budget(spark):
    rows = [
        (1, turn, "user", text)
        for turn, text in enumerate(["short", make_text(1, 200), "short"])
    ]
    windows_df = format_conversations(
        table(spark, rows, TURN_SCHEMA), WindowLimits(50)
    ).select("window", "n_turns", "over_budget")
    assert to_multiset(windows_df) == to_multiset(
        [(0, 1, False), (1, 1, True), (2, 1, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(table(spark, [], TURN_SCHEMA)).count() == 0


def test_sample_conversations_round_trip_with_one_shuffle(spark, sample_dir):
    turns_df = read_corpus_table(spark, sample_dir, "conversations")
    digests_df = conversation_digests(turns_df)
    assert get_explain_output(digests_df, "simple").count("Exchange") == 1
    assert to_multiset(digests_df.select(*DIGEST_COLUMNS)) == to_multiset(
        reference_digests(turns_df.collect())
    )
