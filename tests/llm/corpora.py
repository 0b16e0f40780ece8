"""Small test corpora. All texts, addresses and keys are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mapslice.runtime import literal_table
from mapslice.sources.tables import table_path

DOCUMENT_FIELDS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "one",
    "It's  Tuesday,   isn't it?\n\nWe'LL see:  1234567 times.  ",
    "İstanbul ΟΔΟΣ Straße ǅ ﬁ café ́x K",
    "no  break  　 x\u0085 \x1c \x1f y᠎ ﻿ z\x00 \x7f w",
    "日本語のテキスト。 한국어 👩‍👩‍👧 🙂🙂 𝒳",
    "<|endoftext|>a <|endoftext|> <|startoftext|>b<|ENDOFTEXT|> <|endoftext| x</w> y",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!!!!!!!!!! ababababababababab 000000000",
]

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
    n_bytes n_tokens shard depth prefix size target copies source_size spans score key draw _plan _bucket _slot _number
    _result _found _class component_id n_links n_shingles token_ids decoded fingerprint toxic row Kept
""".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of random words, about one in five of which is an article."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("bdfgklmnprstv", k=2))
        + rng.choice(("ar", "el", "on", "ui"))
        for _ in range(n_words)
    )
    return " ".join(
        rng.choice(("the", "a")) if rng.random() < 0.2 else word for word in words
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (row[0], row[1], "en", row[2] if len(row) > 2 else "web", len(row[1] or ""))
        for row in rows
    ]
    return literal_table(spark, records, DOCUMENT_FIELDS)


def edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, null and duplicate ids, null sources and a duplicate row."""
    rows = [
        (doc_id, text, ("a", "b", None)[doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate = (50, random_text(1, 40), "a")
    return [
        *rows,
        (40, random_text(0, 60_000), "b"),
        duplicate,
        duplicate,
        (50, random_text(2, 30), "b"),
        (None, random_text(3, 30), None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use, plus one with a dot in its name."""
    return df.withColumns(
        {name: lit("mine") for name in [*CLASHING_NAMES, "dotted.name"]}
    )


def assert_own_columns_kept(result_df: DataFrame, overwritten: Iterable[str]) -> None:
    """Assert that names are unique and exactly the ``overwritten`` columns of :func:`with_clashing_columns` changed."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    unchanged = {
        name.lower()
        for name, value in result_df.first().asDict().items()
        if value == "mine"
    }
    assert unchanged == {
        name.lower() for name in [*CLASHING_NAMES, "dotted.name"]
    } - set(overwritten)


def run_sql(statement: str, source: str | DataFrame) -> pa.Table:
    """Run SQL in DuckDB against a directory of corpus tables or a DataFrame of documents."""
    with duckdb.connect() as connection:
        if isinstance(source, DataFrame):
            connection.register("documents", source.toArrow())
        else:
            for name in ("documents", "embeddings"):
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{table_path(source, name)}'"
                )
        return connection.sql(statement).to_arrow_table()


def assert_runs_no_python(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan
        for keyword in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
