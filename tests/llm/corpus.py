"""Small test corpora and helpers. All texts are synthetic."""

import re
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
}

# Column names that the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "copy",
        "lot",
        "range",
        "count",
        "rank",
        "draw",
        "slice",
        "origin",
        "weight",
    ),
    *(
        "version",
        "fingerprint",
        "digest",
        "spans",
        "words",
        "features",
        "label",
        "tokens",
        "a.`b",
    ),
)


def table(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(output_dir, **tables) -> str:
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns and ``output_columns``."""
    return df.select(
        "*",
        *[
            F.lit(name).alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
        ],
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed, word_count: int, syllables="ba de ki lo mu na pe ri so tu"
) -> str:
    rng, choices = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(word_count)
    )


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul straße 🪙🪙 漢字 e\u0301",
    "no\u00a0break\u2003em\x1fsep\x85next \x00nul",
    "123 456 ... !!!",
    "echo " * 300,
    "x" * 20_000,
    generate_text("long", 30_000),
]

# All edge-case texts, followed by null IDs, a duplicate row, and two texts sharing an ID.
EDGE_CASE_DOCUMENTS = [
    *(
        (doc_id, text, "en", f"s{doc_id % 3}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (None, generate_text("no id", 60)),
    (None, None),
    *[(50, generate_text("twice", 60), "en", "s0")] * 2,
    (51, generate_text("first", 60), None, "s1"),
    (51, generate_text("second", 60), "de", None),
    (-(2**63), generate_text("lowest", 60)),
    (2**63 - 1, generate_text("lowest", 60)),
]
