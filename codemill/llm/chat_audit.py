"""Parse formatted windows to verify that they contain every turn and train on each response exactly once."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from codemill.llm.chat_template import parse_turns, unescape
from codemill.llm.tasks import map_rows

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"


def digest_windows(windows: DataFrame) -> DataFrame:
    """Compute one digest row per conversation from the unmodified output of ``format_conversations``.

    ``n_turns`` and ``turns_sha256`` cover each window's new turns, hashed as role, line feed, text, line feed.
    ``loss_chars`` and ``loss_sha256`` cover all text under the loss mask, unescaped. ``formatted_chars`` is
    the total length of all ``n_windows`` windows.

    Only windows of ``divided`` conversations are shuffled. Partial SHA-256 digests cannot be merged, so each
    of those conversations streams through a single task, one window at a time.
    """
    colocated = windows.filter("NOT divided").union(
        windows.filter("divided").repartition("conv_id")
    )
    sorted_windows = colocated.sortWithinPartitions("conv_id", "section", "window")
    digest_input = sorted_windows.select("conv_id", "text", "n_repeated", "loss_spans")
    return map_rows(
        digest_input,
        _compute_digests,
        f"conv_id {dict(windows.dtypes)['conv_id']}, {_DIGEST_SCHEMA}",
    )


def _compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, windows in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_windows = 0
        for _, formatted, n_repeated, loss_spans in windows:
            new_turns = parse_turns(formatted)[n_repeated:]
            loss_text = "".join(
                unescape(formatted[span["start"] : span["end"]]) for span in loss_spans
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(new_turns)
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
            n_windows += 1
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_windows
