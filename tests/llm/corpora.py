"""Small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ren tu sha vek dor pil an es um bri zo fen gal".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "\0" * 70,
    "a" * 300,
    "12 345, 6789!",
    "Émile É é İ ΟΔΟΣ é ́",
    "no  break  　 spaces\u0085 \u001c here  too  \n\n end ",
    "日本語の文です。次の文！🙂🙂",
    "it's <|endoftext|> we'll<|startoftext|>, 'd. a.b,c ...",
    "same line\r\nsame line\r\n\nsame line\nsame line",
]


def generate_text(n_words: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate synthetic text with ten words per sentence and four sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Assign sparse ids to the given and edge-case texts, then add a duplicate row, a duplicate id and null ids."""
    rows = [
        ((i * 7_919) % 1_009 * 2**33 - 2**40, text)
        for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    return [
        *rows,
        rows[0],
        (rows[1][0], generate_text(70, seed=-1)),
        (None, rows[0][1]),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: Iterable[str] = ()
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame, plus a string column for each name in ``clashing``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        {name: lit("given") for name in clashing}
    )


def load_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(
                Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )
