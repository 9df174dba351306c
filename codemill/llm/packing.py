"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes and packs its documents in a streaming pass, so tokens are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, chain
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codemill.llm.encoding import ID_BYTES, WORD_BPE, Encoder
from codemill.llm.tasks import map_rows, share, sanitize_text

SEQUENCE_TOKENS = 4096
END_ID = 1
OPEN_BINS = 1024
LOOKAHEAD = 1024

_SEQUENCES_PER_TASK = 2**33


def pack_documents(
    documents: DataFrame,
    vocabulary: str = WORD_BPE,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    open_bins: int = OPEN_BINS,
    lookahead: int = LOOKAHEAD,
) -> DataFrame:
    """Pack every ``text``, terminated by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into pieces of that size plus a remainder. Each task
    keeps at most ``open_bins`` unfinished sequences, and task retries produce the same sequences. Pieces are
    buffered in batches of ``lookahead`` and packed longest first, which leaves about a tenth as much unused
    space as packing them one at a time.

    Returns ``sequence_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and ``pieces``.
    Each piece has a ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, its ``length``
    and its ``offset`` in the sequence.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and rows
    with a null ``doc_id``. Other columns are ignored, and empty input produces no sequences.
    """
    if min(capacity, open_bins, lookahead) < 1:
        raise ValueError("capacity, open_bins and lookahead must be at least 1")
    broadcast_encoder = share(documents.sparkSession, Encoder(vocabulary))

    def tokenize_and_split(rows: Iterator[tuple]) -> Iterator[tuple[tuple, int]]:
        for doc_id, text in rows:
            ids = broadcast_encoder.value.encode(text, end_id)
            for piece_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, capacity)
            ):
                piece = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                yield (doc_id, piece_index, start, piece), len(piece) // ID_BYTES

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        sorted_batches = (
            sorted(batch, key=itemgetter(1), reverse=True)
            for batch in batched(tokenize_and_split(rows), lookahead)
        )
        sequences = pack_best_fit(
            chain.from_iterable(sorted_batches), capacity, open_bins
        )
        for sequence_id, pieces in enumerate(sequences, first_id):
            doc_ids, piece_indices, starts, ids = zip(*pieces)
            lengths = [len(piece) // ID_BYTES for piece in ids]
            piece_metadata = list(
                zip(
                    doc_ids,
                    piece_indices,
                    starts,
                    lengths,
                    accumulate(lengths, initial=0),
                )
            )
            yield sequence_id, sum(lengths), b"".join(ids), piece_metadata

    texts_df = documents.select(
        "doc_id", sanitize_text().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    piece_type = f"struct<doc_id {dict(texts_df.dtypes)['doc_id']}, piece int, start long, length long, offset long>"
    return map_rows(
        texts_df,
        pack_partition,
        f"sequence_id long, n_tokens long, ids binary, pieces array<{piece_type}>",
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with the piece's token ``ids`` and their checksum."""
    pieces_df = sequences.select("sequence_id", "ids", F.inline("pieces"))
    piece_token_ids = F.substring(
        "ids", F.col("offset") * ID_BYTES + 1, F.col("length") * ID_BYTES
    )
    return pieces_df.withColumn("ids", piece_token_ids).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


def pack_best_fit(
    items: Iterable[tuple[object, int]], capacity: int, open_bins: int
) -> Iterator[list]:
    """Assign each (item, size) to the best-fitting open bin, or a new one if none fits, and yield bins as they close.

    A bin closes when it is full. If more than ``open_bins`` are open, the fullest one is closed.
    """
    bins = _BinsBySpace()
    for item, size in items:
        bin_items, free_space = bins.take(size) or ([], capacity)
        bin_items.append(item)
        bins.put(bin_items, free_space - size)
        if free_space == size or len(bins) > open_bins:
            yield bins.take(0)[0]
    while bins:
        yield bins.take(0)[0]


class _BinsBySpace:
    """Open bins indexed by free space. Bit ``n`` of a bitmask is set if any bin has exactly ``n`` units free."""

    def __init__(self):
        self._bins = defaultdict(list)
        self._spaces = 0
        self._count = 0

    def __len__(self) -> int:
        return self._count

    def put(self, bin_items: list, free_space: int) -> None:
        self._bins[free_space].append(bin_items)
        self._spaces |= 1 << free_space
        self._count += 1

    def take(self, required_space: int) -> tuple[list, int] | None:
        """Remove the best-fitting bin and return its items and free space, or None if no bin fits."""
        candidate_mask = self._spaces >> required_space
        if not candidate_mask:
            return None
        free_space = (
            required_space + (candidate_mask & -candidate_mask).bit_length() - 1
        )
        bin_items = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._spaces ^= 1 << free_space
        self._count -= 1
        return bin_items, free_space
