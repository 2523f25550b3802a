"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """
    anchor bytes component copies digest ids kept key_hash key_id label length m node offset piece
    position rest row s score spans start
""".split()

_SYLLABLES = (
    "an ber chi do el fu ga hé in jo ka lu me ño or pa qui ra sö ta um vi wo zu".split()
)
_STOP_WORDS = "the of and to in a is for".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words; texts from different seeds share no long substring."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(generate_word() + separator for separator in separators).rstrip()


def edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, unusual Unicode, long text, duplicate rows and IDs."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (-4, "x"),
        (-5, "İß  no break\x85 😀😀 é \x00 ﻿日本語\r\n"),
        (-6, generate_text(-6, 30_000)),
        (-7, "a" * 20_000),
        (-8, generate_text(-8000, 60)),
        (-8, generate_text(-8000, 60)),
        (-9, generate_text(-9000, 60)),
        (-9, generate_text(-9001, 60)),
        (None, generate_text(-9002, 60)),
        (None, None),
        (2**63 - 1, generate_text(-9003, 60)),
    ]


def assign_ids(texts: Iterable[str]) -> list[Document]:
    """Pair each text with a sequential document ID, starting at 0."""
    return list(enumerate(texts))


def make_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Build a three-partition documents DataFrame with null metadata and `CONFLICTING_COLUMNS`."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.nulls(len(rows), pa.string()),
            "n_chars": pa.nulls(len(rows), pa.int64()),
        }
    )
    extra_cols = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_cols)


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_passes_columns_through(result_df: DataFrame, docs_df: DataFrame) -> None:
    """Assert that the result keeps the input's columns, types and `CONFLICTING_COLUMNS` values."""
    assert result_df.dtypes == docs_df.dtypes
    assert set(count_rows_by(result_df, *CONFLICTING_COLUMNS)) <= {
        tuple(CONFLICTING_COLUMNS)
    }
