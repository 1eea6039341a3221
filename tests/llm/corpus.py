"""Small test corpora. All texts, addresses and insults are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandcast.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ré",
    "su",
    "ta",
    "ne",
    "ño",
    "vi",
    "por",
    "den",
    "ul",
    "ßa",
)
# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "_range",
    "_key",
    "_salt",
    "item",
    "group",
    "block",
    "node",
    "visit",
    "a.b`c",
)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate lines of sentences from random syllables."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 2]) for i in range(0, len(sentences), 2)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, blanks, multibyte and very long texts, and duplicate texts and ids."""
    rng = random.Random(1)
    text_a, text_b, text_c = (generate_text(rng, 90) for _ in range(3))
    return [
        *enumerate(
            [
                None,
                "",
                " \t\r\n",
                "one",
                "ONE",
                "a b",
                "a b c a b c a b",
                text_a,
                text_a,
            ]
        ),
        (9, "x\n\nx\n x\nx\r\n#*$ | <b>\x0bé\x0c\x1c\xa0 \x00\nx"),
        (10, "漢字 🙂🙂 it's    we'll　 \x85 go <|endoftext|> 12 34 " * 9),
        (11, apply_random_edits(rng, text_a, 1)),
        (12, "a" * 70_000),
        (13, generate_text(rng, 200_000) + "\n" + text_b),
        (14, text_b),
        (14, text_b),
        (15, text_c),
        (15, generate_text(rng, 70)),
        (None, text_c),
        (None, generate_text(rng, 60)),
        (None, None),
        (-5, "la " * 80),
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols)),
    )


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_parquet_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()
