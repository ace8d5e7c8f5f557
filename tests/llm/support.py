"""Helpers for building small test corpora. All texts, addresses and keys are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
TABLE_SCHEMAS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
    "labels": {"doc_id": LONG, "quality": INT, "toxic": INT},
    "benchmark": {"item_id": LONG, "text": TEXT},
}
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh sh ly ou".split(),
    "de": "sch ung ein ach keit ver ge zu tz pf ü ä lich ber en er".split(),
    "es": "ción ado ll rr ñ os as que ja ci ez ó mente ra do es".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "two words",
    "É İ ß \U0001f642\xa0中文 a\x00b",
]
EDGE_CASE_TEXTS += ["a a a a a a", "\n\nx\n\nx\n \n \n"]


def generate_text(seed: object, word_count: int, lang: str = "en") -> str:
    """Generate text in a synthetic language. Texts from different seeds share no long n-grams."""
    rng = random.Random(f"{seed}{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(word_count)
    )


def apply_random_edits(text: str, seed: object, edit_count: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[name], row)) for row in rows],
        pa.schema(TABLE_SCHEMAS[name]),
    )


def table(spark, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(name, rows)).coalesce(2)


def corpus(spark, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its `doc_id`."""
    return table(
        spark,
        "documents",
        [make_document(*id_and_text) for id_and_text in enumerate(texts)],
    )


def write_corpus(output_dir, **tables: list[tuple]) -> str:
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row["doc_id"] is None, row["doc_id"])
    )


def collect_column(df: DataFrame, column: str) -> list:
    return [row[column] for row in collect_sorted_by_id(df)]
