"""Small test corpora. All texts, names, keys and numbers are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from hashlib import sha256
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "node first copies digest document id_key text_key _slice _range size score spans n_words"
    " n_shingles n_lines lines staying label position draw target word numbers rare_ids pair"
    " occurrences tree subtree leaf proof level_0 odd.name"
).split()

WORDS = [
    prefix + suffix
    for prefix in "bdfgklmnprstvé漢"
    for suffix in ("a", "on", "ir", "Um", "elongated")
]


def generate_text(seed: int, n_words: int, vocabulary: Sequence[str] = WORDS) -> str:
    return " ".join(Random(seed).choices(vocabulary, k=n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def make_edge_case_rows() -> list[Row]:
    """Build nulls, blanks, duplicate rows and ids, unusual characters, and huge words and texts."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, generate_text(900, 60)),
        (9003, generate_text(901, 60)),
        (9003, generate_text(901, 60)),
        (9003, generate_text(902, 60)),
        (-(2**63), "one"),
        (9004, "ONE"),
        (2**63 - 1, "no break 🙂 nul\x00byte É é"),
        (9005, "x" * 700_000),
        (9006, generate_text(903, 120_000)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and any ``extra_columns``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **extra_columns})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS`` not already present."""
    return df.select(
        "*",
        *(
            F.lit("own").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def generate_edge_case_texts(seed: int, count: int) -> list[str]:
    """Generate tokenizer edge cases: mixed whitespace runs, special tokens and rare characters."""
    fragments = [
        *(" ", " ", " ", "  ", " " * 19, "\n", "\n\n", "\r\n", "\t", "\x00", "\x1c"),
        *map(
            chr,
            (0x85, 0xA0, 0x301, 0x180E, 0x2003, 0x2028, 0x200B, 0x3000, 0xFEFF, 0xFFFD),
        ),
        *(
            "the",
            "The",
            "a",
            "it's",
            "'ll",
            "café",
            "à",
            "naïve",
            "ﬁ",
            "Ａ",
            "漢字",
            "🙂",
        ),
        *("12345", "3.14", ");", "...", "!", ",", ".", ":", "?"),
        *("<s>", "</s>", "<unk>", "<0x41>", "<|endoftext|>"),
    ]
    rng = Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(count)]
