"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ren tu sha é vor ni ße do pa".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "nul\x00byte ÀB c 漢字 😀",
    "x" * 5000,
    "a\r\nb\r\n",
]
# Column names the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = """key document row count start end size length score kept n_tokens spans tokens lines numbers block position
              log_probability found quality text_hash set_id""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(rng: random.Random, n_words: int, words_per_line: int = 15) -> str:
    """Generate lines of synthetic words. Each line is capitalized and ends with a period."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3])))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]).capitalize() + "."
        for i in range(0, n_words, words_per_line)
    )


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign IDs from 0, then append edge-case texts, a duplicate row, a reused ID with different text, and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, texts[1]),
        (None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple], **columns: list) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with metadata and conflicting columns, in up to three partitions."""
    arrays = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "n_chars": pa.array([len(text or "") for _, text in rows], pa.int64()),
    }
    for name in ["lang", "source", *CONFLICTING_COLUMNS]:
        arrays[name] = pa.array(columns.get(name, [name] * len(rows)), pa.string())
    return spark.createDataFrame(pa.table(arrays)).coalesce(3)
