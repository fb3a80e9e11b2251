"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

SYLLABLES = {
    "aa": "ka lo mi ta ne su ra po".split(),
    "bb": "sch ür ung ei ver äu cht pf".split(),
    "cc": list("дамирост"),
}

# Names that collide with the operators' internal or output columns, plus one that needs quoting.
CLASHING_COLUMNS = "doc row_key copy rate kept score result verdict term position label count shard pii a.b".split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "aa", "web"),
    (1, generate_text(1, 60), "aa", "web"),
    (1, generate_text(2, 60, "bb"), "bb", "web"),
    (2, generate_text(1, 60), None, None),
    (3, None, "aa", "books"),
    (4, "", "bb", "books"),
    (5, " \t\n", None, "blank"),
    (6, "12 34 !?", "aa", "web"),
    (-7, generate_text(7, 40_000), "aa", "books"),
    (None, generate_text(8, 30, "bb"), "bb", None),
    (None, None, None, None),
    (2**62, "😀\0 É" + generate_text(9, 20), "aa", "web"),
]


def table(rows: Iterable[Sequence], schema: pa.Schema = DOCUMENTS_SCHEMA) -> pa.Table:
    """Build an Arrow table from the rows, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema)).coalesce(2)


def make_edge_case_df(spark: SparkSession) -> DataFrame:
    return make_df(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS}
    )


def write_corpus(
    output_dir: Path,
    documents: Iterable,
    benchmark: Iterable = (),
    labels: Iterable = (),
) -> str:
    tables = {
        "documents": table(documents),
        "benchmark": table(benchmark, BENCHMARK_SCHEMA),
        "labels": table(labels, LABELS_SCHEMA),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def tokens_of(text: str | None) -> list[str]:
    return [token.decode() for token in (text or "").encode().lower().split()]


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
