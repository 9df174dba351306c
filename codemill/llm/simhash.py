"""SimHash near-duplicate detection using a meet-in-the-middle search.

Two fingerprints are within Hamming distance ``2r`` if and only if they share a variant within distance ``r`` of
both. All such variants are shuffled, and each collision yields an edge between fingerprints.

Variants are bucketed by their *XOR fold*, the XOR of their fixed-width chunks. Folding is linear, so the buckets
of a fingerprint's variants can be computed without materializing the variants. Each fingerprint is therefore
shuffled once per destination bucket and expanded afterwards: at a width of 16 bits, 137 copies represent
the 2,081 variants within distance 2. At a width of 64, each variant is shuffled separately.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codemill.llm.arrays import find_duplicate_indices, concat_ranges
from codemill.llm.tasks import (
    slice_by_weight,
    unique_column_name,
    make_text_udf,
    sanitize_text,
)
from codemill.llm.words import shingle_hashes
from codemill.operators.graph import symmetrize_edges, connected_components
from codemill.operators.joins import lookup
from codemill.session import checkpoint, checkpoint_with_metric

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# A destination bucket receives at most this many fingerprints per bit-flip mask: 2.1 million in total at radius 2.
FINGERPRINTS_PER_FOLD = 1024

_FOLD_WIDTHS = (16, 20, 24, 28, 32, 48)
_VOTE_BATCH_SIZE = 2**15
_VARIANT_BATCH_SIZE = 2**17
_MAX_CACHED_EDGES = 500_000


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash. Each bit is 1 if it is set in more than half of the shingle hashes."""
    hashes = shingle_hashes(text, shingle_words)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per document: ``doc_id``, ``fingerprint`` and ``component_id``, the minimum ``doc_id`` in its
    component. Null, empty and blank texts have fingerprint 0 and are matched like any other text. Duplicate rows
    are preserved. ``component_id`` is null only if every ``doc_id`` in the component is null. Other columns are
    ignored, and empty input produces empty output.
    """
    grouped = _group_near_duplicates(
        documents, F.col("doc_id"), shingle_words, max_distance
    )
    return grouped.selectExpr(
        "member AS doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each ``find_near_duplicates`` group, keeping the row with the minimum ``doc_id`` (nulls last).

    Exactly one row is kept even if ids or entire rows are duplicated; a row hash breaks ties. All columns are
    preserved regardless of name. Texts are shuffled only if there are too many duplicates to broadcast.
    """
    key_col = unique_column_name(documents, "_row")
    rank_col = unique_column_name(documents, "_copy")
    row_key = F.struct(
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    grouped = _group_near_duplicates(documents, row_key, shingle_words, max_distance)
    key_counts = grouped.groupBy(
        F.col("member").alias(key_col), F.expr("member = leader AS leads")
    ).count()
    duplicates, n_tied_groups = checkpoint_with_metric(
        key_counts.filter("NOT leads OR count > 1"), F.count_if("leads")
    )

    keyed = documents.withColumn(key_col, row_key)
    deduped = lookup(keyed, duplicates, [key_col], "left_anti")
    if n_tied_groups:
        non_text_cols = (
            F.col("`" + name.replace("`", "``") + "`")
            for name in documents.drop("text").columns
        )
        window = Window.partitionBy(key_col).orderBy(
            F.xxhash64(F.to_json(F.struct(*non_text_cols)))
        )
        ties = lookup(keyed, duplicates.filter("leads"), [key_col], "left_semi")
        deduped = deduped.union(
            ties.withColumn(rank_col, F.row_number().over(window))
            .filter(F.col(rank_col) == 1)
            .drop(rank_col)
        )
    return deduped.drop(key_col)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = FINGERPRINTS_PER_FOLD,
) -> DataFrame:
    """Build edges (``node``, ``neighbour``) connecting all distinct ``fingerprint`` values within ``max_distance``.

    Edges between already connected nodes may be omitted, so a dense group yields about one edge per member rather
    than one per pair. The fold width is chosen so that no bucket has more than ``max_bucket_size`` fingerprints,
    which bounds the size of every destination regardless of corpus size or skew.
    """
    width = next(
        (
            width
            for width in _FOLD_WIDTHS
            if not _has_oversized_bucket(fingerprints, width, max_bucket_size)
        ),
        64,
    )
    hamming_ball = _Ball.around_zero((max_distance + 1) // 2, width)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        union_find = _UnionFind()
        for table in _rebatch_by_destination(batches):
            for variants, sources in hamming_ball.spell_out(table):
                candidate_pairs = _colliding_pairs(variants, sources)
                matches = candidate_pairs[
                    _hamming_distances(*candidate_pairs.T) <= max_distance
                ]
                if edges := [
                    pair for pair in matches.tolist() if union_find.connect(*pair)
                ]:
                    yield pa.record_batch(
                        list(np.array(edges).T), ["node", "neighbour"]
                    )

    fold_deltas = F.explode(F.lit(np.unique(hamming_ball.steps))).alias("step")
    return (
        fingerprints.groupBy(_xor_fold(width).alias("fold"))
        .agg(F.collect_list("fingerprint").alias("fingerprints"))
        .select("fold", "fingerprints", fold_deltas)
        .selectExpr("fold ^ step AS destination", "step", "fingerprints")
        .repartition("destination")
        .sortWithinPartitions("destination")
        .mapInArrow(find_edges, "node long, neighbour long")
    )


def _group_near_duplicates(
    documents: DataFrame, row_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key as ``member``, its ``fingerprint``, and the minimum key of its group as ``leader``."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance at least 0"
        )
    fingerprint = make_text_udf(lambda text: simhash(text, shingle_words), "long")(
        sanitize_text()
    )
    members = checkpoint(
        documents.select(row_key.alias("member"), fingerprint.alias("fingerprint"))
    )
    # Deduplicate by fingerprint so that later stages process exact duplicates as a single row.
    distinct = checkpoint(
        members.groupBy("fingerprint").agg(F.min("member").alias("leader"))
    )
    edges = checkpoint(
        symmetrize_edges(build_fingerprint_edges(distinct, max_distance))
    )
    components = distinct.join(
        connected_components(edges).withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )
    min_keys = components.groupBy("component").agg(F.min("leader").alias("least"))
    merged = lookup(
        components.select("fingerprint", "component"), min_keys, ["component"]
    )
    leaders = distinct.join(merged, "fingerprint", "left").selectExpr(
        "fingerprint", "nvl(least, leader) AS leader"
    )
    return lookup(members, leaders, ["fingerprint"])


def _xor_fold(width: int) -> Column:
    chunks = (
        F.shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, width)
    )
    return reduce(lambda left, right: left.bitwiseXOR(right), chunks).bitwiseAND(
        2**width - 1 if width < 64 else -1
    )


def _has_oversized_bucket(
    fingerprints: DataFrame, width: int, max_bucket_size: int
) -> bool:
    return (
        not fingerprints.groupBy(_xor_fold(width))
        .count()
        .filter(F.col("count") > max_bucket_size)
        .isEmpty()
    )


@dataclass(frozen=True)
class _Ball:
    """A Hamming ball: all bit-flip ``masks`` within a radius, sorted by the XOR delta (``steps``) applied to a fold."""

    masks: np.ndarray
    steps: np.ndarray

    @classmethod
    def around_zero(cls, radius: int, width: int) -> "_Ball":
        bit_flips = (
            bits
            for count in range(radius + 1)
            for bits in combinations(range(64), count)
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
        )
        folds = np.bitwise_xor.reduce(
            [masks >> shift for shift in range(0, 64, width)]
        ) & np.uint64(2**width - 1)
        order = np.argsort(folds.view(np.int64))
        return cls(masks.view(np.int64)[order], folds.view(np.int64)[order])

    def spell_out(self, table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Expand shuffled rows into batches of (variants, source fingerprints) without splitting a destination."""
        fold_deltas = table["step"].to_numpy()
        mask_starts = np.searchsorted(self.steps, fold_deltas)
        mask_counts = np.searchsorted(self.steps, fold_deltas, "right") - mask_starts
        sizes = pc.list_value_length(table["fingerprints"]).to_numpy()
        bounds = np.append(
            np.unique(table["destination"].to_numpy(), return_index=True)[1],
            len(fold_deltas),
        )
        for bucket_slice in slice_by_weight(
            np.add.reduceat(sizes * mask_counts, bounds[:-1]), _VARIANT_BATCH_SIZE
        ):
            rows = slice(bounds[bucket_slice.start], bounds[bucket_slice.stop])
            starts = np.repeat(mask_starts[rows], sizes[rows])
            counts = np.repeat(mask_counts[rows], sizes[rows])
            sources = np.repeat(
                pc.list_flatten(table["fingerprints"][rows]).to_numpy(), counts
            )
            yield sources ^ self.masks[concat_ranges(starts, counts)], sources


def _rebatch_by_destination(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows so that no destination is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        destinations = table["destination"].to_numpy()
        if split_idx := int(np.searchsorted(destinations, destinations[-1])):
            yield table[:split_idx]
        pending = table[split_idx:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _colliding_pairs(variants: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Pair each variant's nearest source fingerprint (the smallest on ties) with its other sources, deduplicated.

    With an odd maximum distance, two fingerprints that are both a full radius from a variant may be one bit too
    far apart. Any pair within the maximum distance also collides at a variant closer to one of them, and the
    source nearest to that variant is within the maximum distance of all its other sources.
    """
    collision_indices = find_duplicate_indices(variants)
    variants = variants[collision_indices]
    sources = sources[collision_indices]
    order = np.lexsort((sources, _hamming_distances(sources, variants), variants))
    variants = variants[order]
    sources = sources[order]
    nearest = sources[np.searchsorted(variants, variants)]
    return np.unique(np.column_stack([nearest, sources])[nearest != sources], axis=0)


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


class _UnionFind:
    """Tracks connected nodes within a task. Resets at a size limit, which only results in redundant edges."""

    def __init__(self):
        self._parents: dict[int, int] = {}

    def connect(self, left: int, right: int) -> bool:
        """Merge the sets containing two nodes and return whether they were disjoint."""
        if len(self._parents) >= _MAX_CACHED_EDGES:
            self._parents.clear()
        left, right = self._root(left), self._root(right)
        if left != right:
            self._parents[right] = left
        return left != right

    def _root(self, node: int) -> int:
        parents = self._parents
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node
