"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
SYLLABLES = {
    "aa": "th he in er an re on at nd ing".split(),
    "bb": "sch ung keit ein ach ber ü ge lich pf".split(),
    "cc": "eau que ment é ou ç elle oi ré aux".split(),
}


def generate_text(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    """Generate words of one to four syllables in a synthetic language, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from `(doc_id, text, lang, source)`; omitted trailing values are null."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    records = [
        {**record, "n_chars": record["text"] and len(record["text"]) or 0}
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    column_names = """row key size score shard slot range spans ids kept host label block fingerprint component_id
        lang_pred count words kind start taken target leader rank query_id tile node dotted.name"""
    return rows.withColumns(
        {
            name: F.lit("extra")
            for name in column_names.split()
            if name not in rows.columns
        }
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "a a a a a a",
    "ÄÖÜ Éé İstanbul ΣΟΦΟΣ no\xa0break\u2028line \x1c\x85 x",
    "😀 😀😀 \x00 漢字かな \ufeff \ufffd",
    "line\nline\n\n \nline\r\nline",
    "x" * 100_000,
    generate_text(0, 70_000),
]
# Edge case texts, followed by duplicate rows, one ID with two different texts, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, generate_text(50))] * 3,
    (51, generate_text(51)),
    (51, generate_text(52)),
    (None, generate_text(53)),
    (None, generate_text(50)),
    (None, None),
]
