"""Helpers for building small test corpora. All text, including junk content and credentials, is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamline.llm.corpus import TABLE_SCHEMAS

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}
_SYLLABLES = "ba de fi go hu ja ke li mo nu pa qe ri so tu vä wé ñi".split()

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "doc version own row node root first start end size key count words draw line label score stratum rest range "
    "epochs copies kept removed secrets replaced similarity n_words _ __"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random synthetic words separated by single spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the operators' tokenization."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "\t\x0b\x0c\r",
        "one",
        "ONE",
        "Ünï Ünï",
        "ünï Ünï",
        "a\xa0b c\u2003d",
        "a\x00b \x00",
    ),
    *(
        "😀" * 300,
        "a" * 5000,
        "ab " * 400,
        "line one\nline one\n\nline one \nLINE ONE\r\n",
        "<|endoftext|>",
    ),
    *(
        generate_text(1, 4),
        generate_text(1, 5),
        generate_text(1, 6),
        generate_text(2, 60),
        generate_text(2, 60),
        generate_text(3, 30_000),
    ),
]


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing trailing fields are null."""
    columns = dict(column.split() for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def make_df(spark, rows: Iterable[tuple], name: str = "documents") -> DataFrame:
    """Like :func:`make_arrow_table`, but return a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write the given rows as Parquet tables in ``folder`` and return its path. Unspecified tables are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str = "documents") -> list[tuple]:
    """Read a corpus table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def read_texts(data_dir: str) -> dict[int, str | None]:
    """Return a mapping of document ID to text, sorted by ID."""
    return dict(sorted(row[:2] for row in read_rows(data_dir)))
