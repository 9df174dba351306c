"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType
from tokenizers import Tokenizer

from codemill.llm.encoding import WORD_BPE, resolve_vocabulary_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo")
TOXIC_WORDS = ("blockhead", "blockheaded", "dimwit", "nincompoop", "numbskull")

# Names that collide with the operators' intermediate and output columns, or that require quoting.
CONFLICTING_COLUMNS = (
    "_host",
    "_Boilerplate",
    "_kept",
    "_row",
    "_copy",
    "_overlap",
    "_verdict",
    "_counts",
    "_thresholds",
    "count",
    "counts",
    "limits",
    "score",
    "host",
    "fingerprint",
    "member",
    "section",
    "place",
    "part",
    "a.b",
    "c`d",
)


def make_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    return " ".join(
        random.Random(seed).choices(_build_vocabulary(tuple(syllables)), k=n_words)
    )


def make_toxic_text(seed: int, n_words: int) -> str:
    """Generate text with three toxic words inserted at random positions."""
    words = make_text(seed, n_words).split()
    rng = random.Random(seed)
    for toxic_word in rng.sample(TOXIC_WORDS, 3):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


@cache
def odd_texts() -> tuple[str | None, ...]:
    return (
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "x",
        "Two Words",
        "12 34 !?",
        "no\xa0break space\x85line\x1fend",
        "ÉCOLE École İstanbul ΟΔΟΣ straße",
        "é ́ J̌",
        "日本語のテキスト 😀😀",
        "nul\0byte \\ back",
        "It's <|endoftext|> a<|startoftext|>b",
        "a a a a a a a a a a a a",
        "same\nsame\n same\n\n\nsame",
        "y" * 30_000,
        make_text(0, 25_000),
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most three partitions, filling missing trailing columns with nulls."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def reference_token_ids(text: str | None, vocabulary: str = WORD_BPE) -> list[int]:
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicates(fingerprints: dict, max_distance: int = 4) -> dict:
    def hamming_distance(left: object, right: object) -> int:
        return ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count()

    pairs = combinations(fingerprints, 2)
    return reference_connected_components(
        fingerprints,
        (pair for pair in pairs if hamming_distance(*pair) <= max_distance),
    )


@cache
def _build_vocabulary(syllables: tuple[str, ...]) -> list[str]:
    return [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(syllables, repeat=length)
    ]


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
