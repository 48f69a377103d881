"""Small test corpora. All texts, including the insults, are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key owner checksum size length prefix digest content spans start end bucket node group draw place fields "
    "found offset number quota block slot shard host path period score kept n_words target original _chunk a.b"
).split()

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}


def prose(seed: object, words: int) -> str:
    """Generate random text. Texts from different seeds share no sequence of several words."""
    rng = random.Random(str(seed))
    syllables = "ba de fi go hu ka le mi no pu ra sé ti vo wü ya".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(words)
    )


def insulting(seed: object, words: int, ending: str = "") -> str:
    """Generate random text containing three synthetic insults that share a stem."""
    rng = random.Random(str(seed))
    tokens = prose(seed, words).split()
    for _ in range(3):
        tokens.insert(
            rng.randrange(len(tokens)),
            "zorx" + (ending or rng.choice(["el", "ish", "ard", "oid", "um"])),
        )
    return " ".join(tokens)


def replace_words(text: str, positions: list[int], tag: object) -> str:
    """Replace the words at `positions` with new tokens derived from `tag` and the position."""
    return " ".join(
        f"edit{tag}x{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) rows with nulls, blanks, duplicate rows and ids, unusual whitespace, repetitive and long texts."""
    shared_text = prose("shared", 90)
    long_text = prose("long", 120_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "one"),
        (6, f"{prose(6, 50)} {shared_text}"),
        (7, f" {shared_text.replace(' ', '  ', 20)}\n{prose(7, 50)} "),
        (8, prose(8, 80)),
        (8, prose(8, 80)),
        (9, prose("first", 70)),
        (9, f"{prose('second', 70)} {shared_text}"),
        (None, prose("anonymous", 70)),
        (None, shared_text),
        (None, None),
        (0, prose("anonymous", 70).upper()),
        (10, "ha " * 3000),
        (11, "x" * 5000),
        (12, "\0" * 450 + " a b c \x1c 😀" * 60),
        (-13, f"{long_text} {shared_text} {long_text[:700]}"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of document ids and texts."""
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMN_NAMES` that is not already in `df`."""
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in `columns`."""
    return Counter(map(tuple, df.select(*columns).collect()))


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=False)) for row in tables.get(name, [])]
        schema = pa.schema(
            {column: pa.type_for_alias(dtype) for column, dtype in columns.items()}
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
