"""Test trie-based token counts against brute-force segmentation and a reference unigram tokenizer."""

import math
from itertools import product

import pyarrow as pa
import pytest
from tokenizers.models import Unigram

from codemill.llm.queries import document_token_counts
from codemill.llm.token_counts import (
    WORD_START,
    PieceSuffixTrie,
    Trie,
    count_tokens,
    read_pieces,
    total_tokens,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    odd_texts,
    table,
    with_conflicting_columns,
)
from tests.support.sessions import get_explain_output
from tests.support.tables import to_multiset

# Integer-valued scores sum without rounding error, so "ab" ties with "a" + "b".
PIECES = {
    WORD_START: -1.0,
    "a": -2.0,
    "b": -2.0,
    "ab": -4.0,
    "bab": -3.0,
    WORD_START + "a": -5.0,
    "aé": -9.0,
}


def enumerate_segmentations(text: str) -> list[tuple[float, int]]:
    """Return the score and negated token count of every possible segmentation of ``text``."""
    if not text:
        return [(0.0, 0)]
    prefixes = [
        (len(piece), score, 1)
        for piece, score in PIECES.items()
        if text.startswith(piece)
    ]
    if text[0] not in PIECES:
        prefixes.append((1, -19.0, len(text[0].encode())))
    return [
        (score + suffix_score, neg_count - count)
        for length, score, count in prefixes
        for suffix_score, neg_count in enumerate_segmentations(text[length:])
    ]


@pytest.fixture(scope="module")
def count_plainly():
    fallback_pieces = [
        ("<unk>", -1.0),
        *((f"<0x{byte:02X}>", -1.0) for byte in range(256)),
    ]
    model = Unigram(
        [*fallback_pieces, *read_pieces().items()], unk_id=0, byte_fallback=True
    )

    def count_words_and_tokens(text: str | None) -> tuple[int, int]:
        words = [word.decode() for word in (text or "").encode().split()]
        return len(words), sum(len(model.tokenize(WORD_START + word)) for word in words)

    return count_words_and_tokens


@pytest.mark.parametrize("stride", [1, 7, 2000])
def test_count_uses_best_segmentation_and_prefers_fewer_tokens_on_ties(stride):
    words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("abé", repeat=length)
    ][::-stride]
    expected = [-max(enumerate_segmentations(WORD_START + word))[1] for word in words]
    assert (
        Trie(pa.array(words)).token_counts(PieceSuffixTrie(PIECES)).tolist() == expected
    )


def test_common_prefixes_share_trie_nodes():
    trie = Trie(pa.array(["abab", "abaa", "ab"]))
    assert (len(trie), trie.token_counts(PieceSuffixTrie(PIECES)).tolist()) == (
        7,
        [3, 4, 2],
    )


def test_piece_probabilities_sum_to_one():
    assert sum(map(math.exp, read_pieces().values())) == pytest.approx(1)


def test_edge_case_document_counts_match_reference(spark, count_plainly):
    rows = [*enumerate(odd_texts()), (4, "x"), (None, "no id")]
    counts_df = count_tokens(
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, *count_plainly(text)) for doc_id, text in rows
    )


def test_totals_per_group(spark):
    df = table(
        spark, [(1, "a b", "en"), (2, None, "en"), (3, "bab", None)], DOCUMENT_SCHEMA
    )
    assert to_multiset(total_tokens(df, ["lang"], PIECES)) == to_multiset(
        [("en", 2, 2, 4), (None, 1, 1, 2)]
    )
    assert to_multiset(
        count_tokens(documents(spark, [None, " "]), PIECES)
    ) == to_multiset([(0, 0, 0), (1, 0, 0)])
    assert total_tokens(documents(spark, []), ["lang"], PIECES).count() == 0


def test_sample_is_counted_in_one_pass_without_shuffle(
    spark, sample_dir, sample_documents, count_plainly
):
    counts_df = document_token_counts(spark, sample_dir)
    assert to_multiset(counts_df) == to_multiset(
        (row["doc_id"], *count_plainly(row["text"])) for row in sample_documents
    )
    plan = get_explain_output(counts_df, "simple")
    assert plan.count("in_slices(") == 1 and "Exchange" not in plan
