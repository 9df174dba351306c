"""Test the token store and its minimal perfect hash index."""

import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest

from codemill.llm.perfect_hash import PerfectHash
from codemill.llm.queries import stored_token_ids
from codemill.llm.token_files import TokenReader
from codemill.llm.token_store import read_token_store, write_token_store
from codemill.storage import StoragePath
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
from tests.support.sessions import LARGE_JOB_SPARK_CONF, settings
from tests.support.tables import to_multiset

TEXTS = {
    **dict(enumerate(odd_texts())),
    **{i * 37: make_text(i, 5) for i in range(1, 60)},
    **{-(2**63): "least", -1: "negative", 2**63 - 1: "greatest"},
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("tokens") / "odd name 100%")
    rows = [*TEXTS.items(), (None, "no key"), (-1, "negative"), (-1, "rival")]
    with settings(spark, LARGE_JOB_SPARK_CONF):
        write_token_store(
            with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)), location
        )
    return location


@pytest.fixture(scope="module")
def expected() -> dict[int, list[int]]:
    return {key: [*reference_token_ids(TEXTS[key]), 2] for key in sorted(TEXTS)}


@pytest.mark.parametrize("count", [0, 1, 2, 63, 50_000])
def test_hash_is_minimal_perfect_and_compact(count):
    keys = np.arange(count) * 1_000_003 - 99
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.read(io.BytesIO(serialized)).slots(keys)) == list(
        range(count)
    )
    assert len(serialized) <= count / 2 + 100


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([3, 3]))


def test_shards_contain_only_token_ids_in_key_order(store, expected):
    shards = [name for name in TokenReader(store).manifest.shards if name]
    token_ids = np.concatenate(
        [np.fromfile(Path(store, name), "<u2") for name in shards]
    )
    assert len(shards) > 1 and token_ids.tolist() == [
        token for ids in expected.values() for token in ids
    ]


def test_point_lookup_returns_document_or_raises_on_missing_key(store, expected):
    reader = TokenReader(store)
    assert {key: reader[key].tolist() for key in expected} == expected
    for missing_key in set(range(-300, 300)) - set(expected):
        with pytest.raises(KeyError):
            reader[missing_key]


def test_reads_all_or_selected_documents_with_offsets(spark, store, expected):
    offsets = accumulate(map(len, expected.values()), initial=0)
    actual = (
        (*row[:3], unpack_token_ids(row.ids))
        for row in read_token_store(spark, store).collect()
    )
    assert to_multiset(actual) == to_multiset(
        (key, offset, len(ids), ids)
        for (key, ids), offset in zip(expected.items(), offsets)
    )
    keys_df = table(spark, [(37,), (37,), (38,), (None,), (-1,)], "doc_id int")
    assert sorted(
        row.doc_id for row in read_token_store(spark, store, keys_df).collect()
    ) == [-1, 37, 37]


def test_write_can_be_retried_after_interruption_but_not_after_commit(
    spark, output, monkeypatch
):
    def interrupt(*_: object) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "publish_text", interrupt)
        write_token_store(documents(spark, ["abandoned", "rows"]), output)
    write_token_store(documents(spark, ["kept"]), output, end_id=70_000)
    assert [
        unpack_token_ids(row.ids) for row in read_token_store(spark, output).collect()
    ] == [[*reference_token_ids("kept"), 70_000]]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), output)


def test_empty_input_creates_empty_store(spark, output):
    write_token_store(documents(spark, []), output)
    assert read_token_store(spark, output).count() == 0
    with pytest.raises(KeyError):
        TokenReader(output)[0]


def test_sample_round_trips(spark, sample_dir, sample_documents):
    encoded = {
        row["doc_id"]: np.array([*reference_token_ids(row["text"]), 2], "<u4")
        for row in sample_documents
    }
    offsets = accumulate(map(len, encoded.values()), initial=0)
    expected_rows = (
        (key, offset, len(ids), zlib.crc32(ids))
        for (key, ids), offset in zip(encoded.items(), offsets)
    )
    assert to_multiset(stored_token_ids(spark, sample_dir)) == to_multiset(
        expected_rows
    )
