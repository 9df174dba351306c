"""Tests for tokenization and best-fit sequence packing."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest

from codemill.llm import encoding
from codemill.llm.encoding import WORD_BPE, Encoder
from codemill.llm.packing import pack_best_fit, explode_pieces, pack_documents
from codemill.llm.queries import packed_pieces
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    odd_texts,
    reference_token_ids,
    make_text,
    table,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support.sessions import get_explain_output
from tests.support.tables import to_multiset, collect_records


def reference_best_fit(
    sizes: list[int], capacity: int, max_open_bins: int
) -> list[int]:
    """Return the best-fit load of every bin, using a linear scan of the open bins for each item."""
    open_loads, closed_loads = [], []
    for size in sizes:
        load = max((load for load in open_loads if load + size <= capacity), default=0)
        if load:
            open_loads.remove(load)
        open_loads.append(load + size)
        if max(open_loads) == capacity or len(open_loads) > max_open_bins:
            closed_loads.append(open_loads.pop(open_loads.index(max(open_loads))))
    return closed_loads + sorted(open_loads, reverse=True)


@pytest.mark.parametrize(
    ("vocabulary", "by_words"), [(WORD_BPE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(vocabulary, by_words):
    encoder = Encoder(vocabulary)
    rng = random.Random(1)
    alphabet = [*"aZé'st.,!1 \t\n\x1c\x85\xa0\u0301Σİßǅж", "<|endoftext|>"]
    texts = [
        *odd_texts()[1:],
        *("".join(rng.choices(alphabet, k=12)) for _ in range(2000)),
    ]
    assert encoder.drops_blanks == by_words
    assert all(
        unpack_token_ids(encoder.encode(text, 7))
        == [*reference_token_ids(text, vocabulary), 7]
        for text in texts
    )


def test_plain_words_bypass_full_tokenizer_pipeline(monkeypatch):
    encoder = Encoder()
    text = "Unseen Straße, ΟΔΟΣ."
    encoder.encode(", .")
    monkeypatch.delattr(encoding._WordCache, "encode")
    assert unpack_token_ids(encoder.encode(text)) == reference_token_ids(text)


def test_word_cache_overflow_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "CACHED_WORDS", 5)
    monkeypatch.setattr(encoding, "MISSES_BEFORE_RESTART", 50)
    assert unpack_token_ids(Encoder().encode(make_text(1, 500))) == reference_token_ids(
        make_text(1, 500)
    )


@pytest.mark.parametrize("open_bins", [1, 2, 7, 1000])
def test_best_fit_matches_linear_scan_reference(open_bins):
    sizes = random.Random(open_bins).choices(range(1, 101), k=800)
    bins = list(pack_best_fit(enumerate(sizes), 100, open_bins))
    assert [
        sum(sizes[item] for item in bin_items) for bin_items in bins
    ] == reference_best_fit(sizes, 100, open_bins)
    assert sorted(item for bin_items in bins for item in bin_items) == list(range(800))


def test_edge_case_documents_round_trip_through_contiguous_sequences(spark):
    rows = [
        *enumerate(odd_texts()),
        (4, "x"),
        (None, "no id"),
        (90, "a " * 63),
        (91, "a " * 64),
    ]
    sequences_df = pack_documents(
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)),
        capacity=64,
        open_bins=3,
    )
    encoded = [(doc_id, [*reference_token_ids(text), 1]) for doc_id, text in rows]
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    pieces = explode_pieces(sequences_df).collect()
    assert to_multiset(
        (piece.doc_id, piece.piece, piece.start, unpack_token_ids(piece.ids))
        for piece in pieces
    ) == to_multiset(expected)
    for sequence in collect_records(sequences_df):
        *offsets, end = accumulate(
            (piece["length"] for piece in sequence["pieces"]), initial=0
        )
        assert [piece["offset"] for piece in sequence["pieces"]] == offsets
        assert (
            end == sequence["n_tokens"] == len(unpack_token_ids(sequence["ids"])) <= 64
        )


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(doc_id, make_text(doc_id, doc_id % 17)) for doc_id in range(60)]
    input_dfs = (
        table(spark, ordered_rows, DOCUMENT_SCHEMA).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    forward, backward = (
        collect_records(pack_documents(df, capacity=50)) for df in input_dfs
    )
    assert forward == backward


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).count() == 0


def test_packs_sample_with_high_utilization_and_no_shuffle(
    spark, sample_dir, sample_documents
):
    pieces_df = packed_pieces(spark, sample_dir)
    sequence_lengths = defaultdict(int)
    token_ids_by_doc = {
        row["doc_id"]: [*reference_token_ids(row["text"]), 1]
        for row in sample_documents
    }
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        expected_ids = token_ids_by_doc[piece.doc_id][piece.start : piece.start + 4096]
        checksum = zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in expected_ids)
        )
        assert (piece.length, piece.ids_crc32, piece.offset) == (
            len(expected_ids),
            checksum,
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, token_ids_by_doc.values()))
        > 0.99 * 4096 * len(sequence_lengths)
    )
    assert max(
        sequence_lengths.values()
    ) <= 4096 and "Exchange" not in get_explain_output(pieces_df)
