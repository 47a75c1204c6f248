"""Small corpora and helpers for the operator tests. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "  two   words ",
    "nul\x00inside \x1c separators\x85and spaces too",
    "ÉCOLE école İstanbul ΟΔΟΣ é ́ straße",
    "日本語のテキスト 한국어 😀😀 👩‍👩‍👧",
    "▁marked ▁▁ twice▁ <s> </s> <unk> <0x0A> �",
    "a <|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> it's 12,345.6 'll",
    "line\r\nbreaks \r\n\n\n end\n",
    "x" * 3000,
    " " * 700 + "y",
]


def random_text(seed, n_words, vocab_size=3000):
    """Generate seeded random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def documents(spark, texts, n_partitions=3):
    """Build a documents DataFrame from (id, text) pairs, or from plain texts with ids starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    ids = pa.array([row[0] for row in rows], pa.int64())
    values = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": values})).repartition(
        n_partitions
    )


def with_clashing_columns(df, *names):
    """Add columns whose names collide with an operator's own columns or require quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "count", "a.b"))
    )


def read_texts_by_id(tables_dir, table_name="documents"):
    """Read a Parquet table into a dict mapping id to text."""
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df, *columns):
    """Collect the given columns into a dict keyed by `doc_id`, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    by_id = {
        row["doc_id"]: (
            row[columns[0]] if len(columns) == 1 else tuple(map(row.get, columns))
        )
        for row in rows
    }
    assert len(by_id) == len(rows)
    return by_id


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
