"""Test corpus helpers. All texts are synthetic, including the deliberately garbled ones."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokewise.plain_sql import get_reference_sql

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Syllables for each synthetic language. "de" and "nl" mostly overlap, as do "es" and "pt".
SYLLABLES = {
    "de": "ver be en er ge sch lich ung".split(),
    "nl": "ver be en er ge sch lijk oo".split(),
    "es": "que os as do ar co ción ñe".split(),
    "pt": "que os as do ar co ção nh".split(),
    "ru": "по на ст ов ни ра ко ый".split(),
    "zh": list("的一是不了人我在"),
}


def generate_text(seed: int, words: int = 80, language: str = "de") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    word_syllables = (rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(words))
    return " ".join(map("".join, word_syllables))


def garbled(seed: int, length: int = 300) -> str:
    """Generate a random mix of letters, marks, digits, special tokens and Unicode whitespace."""
    whitespace = map(
        chr, [*range(9, 14), 0x1C, 0x85, 0xA0, 0x2003, 0x200B, 0x2028, 0x3000]
    )
    special_chars = map(chr, [0, 0x130, 0x301, 0x3A3, 0x212A, 0xFFFD, 0x1F6B2])
    fragments = [
        *"  abeAZ19'.-é中",
        *whitespace,
        *special_chars,
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    return "".join(random.Random(seed).choices(fragments, k=length))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "a",
    "Two words",
    "12 + 34 = 46",
    "a" * 5_000,
    "ha " * 2_000,
    *map(garbled, range(30)),
    generate_text(0, words=200_000),
]


def make_document(
    doc_id: int | None, text: str | None, lang=None, source="web"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts: list[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_corpus_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))


def write_corpus(data_dir: Path, rows: list[dict]) -> str:
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "documents.parquet")
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a Parquet table as dicts, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect one column as a list, ordered by `doc_id`."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def run_reference_sql_on_table(
    query_name: str, data_dir: str, table_name: str = "documents"
) -> pa.Table:
    """Run the named reference query in DuckDB against a single table."""
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
    return conn.sql(get_reference_sql(query_name)).to_arrow_table()
