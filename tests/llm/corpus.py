"""Helpers for building small synthetic corpora and running SQL on the sample tables."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "block",
        "bucket",
        "component",
        "content",
        "copy",
        "kept",
        "lines",
        "spans",
        "ids",
    ),
    *(
        "n_bytes",
        "row",
        "file",
        "size",
        "start",
        "digest",
        "host",
        "pivot",
        "node",
        "odd.name",
    ),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Ünï çödé 日本語 🙂 x y",
    "a\0b",
    "\n\nx\n",
]


def words(count, seed=0):
    """Generate `count` random words, nearly all of them distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=6)) for _ in range(count)
    ]


def generate_text(count, seed=0):
    return " ".join(words(count, seed))


def create_df(spark, partitions=3, **columns):
    """Create a DataFrame from Arrow columns with the given number of partitions."""
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def documents(spark, texts, ids=None, partitions=3, **extra_columns):
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return create_df(
        spark,
        partitions,
        doc_id=ids,
        text=pa.array(texts, pa.string()),
        **extra_columns,
    )


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that the schema and rows match DuckDB's result for `sql` on the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
