"""Builders for small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from halfstar.llm.corpus import SCHEMAS, WORD_PATTERN
from halfstar.session import create_local_dataframe
from halfstar.sources.tables import table_path

SYLLABLES = {
    "en": ["th", "he", "in", "er", "an", "re", "on", "ing", "ly", "st", "ou", "wh"],
    "de": ["sch", "ung", "ein", "ich", "ge", "ver", "ü", "ß", "keit", "au", "zu", "pf"],
    "ru": ["ст", "но", "то", "на", "ен", "ов", "ни", "ра", "во", "ко", "ый", "ть"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "text_key",
    "row_key",
    "size",
    "score",
    "host",
    "copies",
    "words",
    "count",
    "bucket",
    "class_id",
    "n_links",
    "held_out",
    "edits",
    "n_tokens",
    "start",
    "span",
    "toxic",
    "stride",
    "path",
    "kept",
    "a.b",
    "runs",
    "ids",
    "phrase",
    "group",
    "rank",
    "family",
    "slack",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "12345 67.89 !!!",
    "Ünï ÇÖDÉ İstanbul ΟΔΟΣ 語語 😀😀 é\N{COMBINING ACUTE ACCENT} no\N{NO-BREAK SPACE}break\N{EM SPACE} here",
    "nul\x00byte and\x1cseparator\x85next",
    "line\r\nline\r\nline\n\n\nline\n \n \nline",
    "x" * 5000,
]


def split_words(text) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def prose(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_document_rows(
    texts, first_id: int = 0, lang="en", source="web"
) -> list[tuple]:
    return [
        (first_id + i, text, lang, source, text and len(text) or None)
        for i, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and duplicate ids."""
    rng = random.Random(7)
    duplicate_row = (9100, prose(rng, 60), "en", "web", 1)
    return [
        *make_document_rows(EDGE_CASE_TEXTS, first_id=9000),
        duplicate_row,
        duplicate_row,
        (9100, prose(rng, 60), "en", "news", 1),
        (None, prose(rng, 60), "en", "web", 1),
        (None, prose(rng, 60), None, None, None),
        (None, None, None, None, None),
        (-(2**63), prose(rng, 70), "en", "", 1),
        (2**63 - 1, prose(rng, 30_000), None, "wéb", 1),
    ]


def corpus(spark, rows, partitions: int = 3):
    """Create a documents DataFrame with extra columns whose names conflict with the operators' internal columns."""
    documents = create_local_dataframe(spark, rows, SCHEMAS["documents"]).coalesce(
        partitions
    )
    return documents.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def with_duplicates(df, n_copies: int = 200_000):
    """Append `n_copies` duplicates of the DataFrame's last row."""
    last_row_fields = zip(df.tail(1)[0], df.schema, strict=True)
    return df.union(
        df.sparkSession.range(n_copies).select(
            *(lit(value).cast(field.dataType) for value, field in last_row_fields)
        )
    )


def with_extra_columns(rows) -> list[tuple]:
    """Extend each row with the extra column values that `corpus` adds."""
    return [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]


def run_corpus_sql(sql: str, data_dir: str):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.from_arrow(pq.read_table(table_path(data_dir, name))).create(name)
        return conn.sql(sql).to_arrow_table()
