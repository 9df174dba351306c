"""Token store file format and constant-time document lookup. Does not require Spark.

::

    LOCATION/shards/00000-3f9c....bin    raw little-endian token ids of concatenated documents
    LOCATION/index/00000-71ab....idx     one index partition: a minimal perfect hash, then one entry per slot
    LOCATION/keys/00000-c04d....parquet  the list of keys, for full scans
    LOCATION/manifest.json               the token id dtype and the committed files; written last

Each task attempt writes to a unique file name, so orphaned files from a lost executor are never read.
"""

import json
import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem

from codemill.llm.arrays import mix
from codemill.llm.perfect_hash import NO_SLOT, PerfectHash

MANIFEST = "manifest.json"
# The seed of Spark's xxhash64, which assigns keys to index partitions.
PART_SEED = 42
# Offsets and lengths are in tokens. The fingerprint is as wide as the key, so lookups have no false positives.
ENTRY = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("n_tokens", "<u4"), ("shard", "<u4")]
)


@dataclass(frozen=True)
class Manifest:
    """Store metadata: the file of each shard and index partition (None if empty), and each shard's token offset."""

    id_type: str
    keys: str
    shards: list[str | None]
    shard_starts: list[int]
    index_parts: list[str | None]


class TokenReader:
    """Looks up documents by key: a hash selects the index partition, one read gets the entry and another the ids."""

    def __init__(self, location: str):
        self.location = location
        with open_file(location, MANIFEST) as file:
            self.manifest = Manifest(**json.loads(file.read()))
        self._hashes: dict[str, tuple[PerfectHash, int]] = {}

    def __getitem__(self, key: int) -> np.ndarray:
        """Return a document's token ids. Raises KeyError if the key is not in the store."""
        key_hash = xxhash.xxh64_intdigest(
            int(key).to_bytes(8, "little", signed=True), PART_SEED
        )
        _, entries = self.locate(
            (key_hash >> 1) % len(self.manifest.index_parts), np.array([key], np.int64)
        )
        if not len(entries):
            raise KeyError(key)
        _, offset, n_tokens, shard = entries[0].tolist()
        with self.open_shard(shard) as file:
            return self.read_ids(file, offset, n_tokens)

    def locate(self, part_id: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one index partition and return the matched keys and their entries."""
        file_name = self.manifest.index_parts[part_id]
        empty_result = (keys[:0], np.zeros(0, ENTRY))
        if file_name is None:
            return empty_result
        with open_file(self.location, file_name) as file:
            if file_name not in self._hashes:
                self._hashes[file_name] = PerfectHash.read(file), file.tell()
            perfect_hash, entries_start = self._hashes[file_name]
            slots = perfect_hash.slots(keys)
            keys, slots = keys[slots != NO_SLOT], slots[slots != NO_SLOT]
            if not len(keys):
                return empty_result
            first_slot = int(slots.min())
            n_slots = int(np.ptp(slots)) + 1
            buffer = file.read_at(
                n_slots * ENTRY.itemsize, entries_start + first_slot * ENTRY.itemsize
            )
        entries = np.frombuffer(buffer, ENTRY)[slots - first_slot]
        is_match = entries["fingerprint"] == mix(keys)
        return keys[is_match], entries[is_match]

    def forget_hashes(self) -> None:
        """Clear the cached perfect hashes, which use about one byte per key."""
        self._hashes.clear()

    def open_shard(self, shard: int) -> pa.NativeFile:
        return open_file(self.location, self.manifest.shards[shard])

    def read_ids(self, file: pa.NativeFile, offset: int, n_tokens: int) -> np.ndarray:
        id_type = np.dtype(self.manifest.id_type)
        return np.frombuffer(
            file.read_at(n_tokens * id_type.itemsize, offset * id_type.itemsize),
            id_type,
            n_tokens,
        )


def write_index_part(location: str, part_id: int, doc_offsets: pa.Table) -> str:
    """Write an index partition mapping ``doc_id`` to ``shard``, ``offset`` and ``n_tokens``; return its file name."""
    keys = doc_offsets["doc_id"].to_numpy()
    perfect_hash = PerfectHash.build(keys)
    slots = perfect_hash.slots(keys)
    entries = np.zeros(len(keys), ENTRY)
    entries["fingerprint"][slots] = mix(keys)
    for field in ("shard", "offset", "n_tokens"):
        entries[field][slots] = doc_offsets[field].to_numpy()
    file_name = attempt_file_name("index", part_id, "idx")
    with create_file(location, file_name) as file:
        file.write(perfect_hash.to_bytes() + entries.tobytes())
    return file_name


def attempt_file_name(directory: str, part_id: int, extension: str) -> str:
    return f"{directory}/{part_id:05d}-{uuid.uuid4().hex}.{extension}"


def create_file(location: str, file_name: str) -> pa.NativeFile:
    fs, path = _resolve_file_system(location, file_name)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(location: str, file_name: str) -> pa.NativeFile:
    fs, path = _resolve_file_system(location, file_name)
    return fs.open_input_file(path)


def _resolve_file_system(location: str, file_name: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path, handling Hadoop's unescaped URI paths and its ``s3a`` scheme."""
    uri = f"{location}/{file_name}"
    if re.match(r"[\w+.-]+:/", uri):
        uri = quote(re.sub(r"\As3a:", "s3:", uri), safe=":/@")
    return FileSystem.from_uri(uri)
