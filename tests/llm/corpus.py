"""Small test corpora. All text, including the low-quality and offensive samples, is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()
# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score kept label words lines result row key size shard offset signals cutoffs stratum training spans taken "
    "passes original n_words n_tokens token_ids decoded detections set_id text_hash pool tally N_BLOCKS vector"
).split()


def table(spark, schema_ddl, rows):
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark, texts, langs=("en",), sources=("web",)):
    """Build a documents DataFrame with ids starting at 0, assigning languages and sources round-robin."""
    rows = [
        (i, text, langs[i % len(langs)], sources[i % len(sources)], len(text or ""))
        for i, text in enumerate(texts)
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


def labels(spark, values):
    return table(spark, "doc_id long, label int", list(enumerate(values)))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


def generate_text(rng, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, and duplicate rows and ids."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 80)
    unique_text = generate_text(rng, 90)
    return [
        (1, None, "en", "web", None),
        (2, "", "en", "web", 0),
        (3, " \t\n\x0b\x0c\r", None, "web", 6),
        (4, duplicate_text, "en", None, 1),
        (4, duplicate_text, "en", None, 1),
        (4, generate_text(rng, 70), "en", "web", 1),
        (5, duplicate_text, None, "books", 1),
        (None, unique_text, "fr", "books", 1),
        (None, None, None, None, None),
        (6, generate_text(rng, 400_000), "en", "books", 1),
        (7, "x" * 20_000, "en", "web", 1),
        (-(2**63), "Ünï\x00cödé 🚀 漢字", "zh", "é", 1),
    ]


def with_conflicting_columns(df):
    """Add map columns, which cannot be compared or hashed, under names that may collide with an operator's columns."""
    return df.withColumns(
        {
            name: F.create_map(F.lit(1), F.lit("x"))
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def edge_case_documents(spark):
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, edge_case_rows()))


def sort_nulls_first(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
