"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Sequence
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    doc id_hash content_hash key size range place line lines line_no removed kept lost fingerprint first count tokens
    values cell probability sampled start length rank part shard block score weight host path vector a.b""".split()


@cache
def _build_vocabulary() -> tuple[list[str], list[float]]:
    syllables = "ka lo mi ren tus é vo sha ни".split()
    vocabulary = [
        "".join(parts)
        for n_syllables in (1, 2, 3, 4)
        for parts in product(syllables, repeat=n_syllables)
    ]
    return vocabulary, list(
        accumulate(1 / (rank + 20) for rank in range(len(vocabulary)))
    )


def generate_text(seed: object, n_words: int) -> str:
    """Generate one line of synthetic words with a Zipf-like frequency distribution."""
    vocabulary, cum_weights = _build_vocabulary()
    return " ".join(
        random.Random(str(seed)).choices(vocabulary, cum_weights=cum_weights, k=n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def make_document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "a",
    lang: str | None = "en",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def edge_case_documents() -> list[dict]:
    """Return documents covering nulls in every column, blank, very long and unusual texts, and duplicate rows and ids."""
    duplicate_doc = make_document(9_001, generate_text("twice", 40))
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "\n\n",
        "One",
        "Two WORDS",
        "no\xa0break\u2003em\x85next\x1fspace \x00 İİİ ẞ ΣΑΣ e\u0301 😀😀 <|endoftext|> don't 3.14 #*$%&|<>",
        "a b c d e a b c d e f g h i j k l m n o p q r s t u v w x y z\r\nsame\nsame\n same\n\n\n",
        "x " * 30,
        "y" * 70_000,
        "\n".join(generate_text(("long", line_no), 35) for line_no in range(2_000)),
    ]
    return [
        *(make_document(9_100 + i, text) for i, text in enumerate(texts)),
        duplicate_doc,
        duplicate_doc,
        make_document(9_001, generate_text("same id", 40)),
        make_document(None, generate_text("no id", 40)),
        make_document(None, generate_text("no id either", 40), None, None),
        make_document(None, None, None, None),
        make_document(-(2**63), generate_text("least id", 40), "", ""),
    ]


def create_documents_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMA)).repartition(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"'own' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def write_documents(folder: Path, rows: Sequence[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(list(rows), SCHEMA), folder / "documents.parquet"
    )
    return str(folder)


def run_sql(data_dir: str, tables: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in tables.split():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
