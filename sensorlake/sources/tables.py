"""Parquet tables with explicit schemas and restartable write operations.

Concurrent writers to the same table are not supported.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from secrets import randbelow

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set, isnotnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake.functions.columns import is_one_of
from sensorlake.operators.joins import lookup
from sensorlake.schemas import BIGINT, schema
from sensorlake.sources.filesystem import (
    exists,
    list_names,
    move,
    read_state_file,
    write_note,
)
from sensorlake.sources.registrations import refresh_registrations, register

# Optional column for swap_partitions that assigns each row to an output file in its partition.
FILE_NO = "_file_no"


class SchemaMismatchError(ValueError):
    """Raised when a stored table's schema or partitioning differs from what the job writes."""


def conform_to_schema(rows: DataFrame, declared: StructType) -> DataFrame:
    """Select only the declared columns, in schema order, and cast them to their declared types."""
    return rows.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in declared
        )
    )


def empty_dataframe(spark: SparkSession, declared: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can eliminate joins with it."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in declared
    )
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python worker that a list would start."""
    df_schema = StructType.fromDDL(columns)
    records = [dict(zip(df_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(df_schema)), df_schema
    )


def isolated_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer with its own temporary output directory.

    By default all writes to a table share one, so an append would also commit any orphaned files
    left there by a killed application.
    """
    return rows.write.option(
        "mapreduce.job.application.attempt.id", 1 + randbelow(2**30)
    )


def distinct_values(rows: DataFrame, value: Column | str) -> list:
    """Collect the sorted distinct non-null values of a low-cardinality (e.g. partition) column."""
    return sorted(rows.agg(collect_set(value)).first()[0])


@dataclass(frozen=True)
class Table:
    """A directory of Snappy-compressed Parquet files, optionally partitioned.

    Rows are rebalanced by the partition columns before writing, which avoids small files while
    still splitting large partitions across tasks. Set ``presorted`` to skip that shuffle when
    each write task already holds rows for only a few partitions.

    Once the table is registered in the catalog, every write refreshes its catalog entry.
    """

    spark: SparkSession
    location: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    presorted: bool = False

    def exists(self) -> bool:
        """Return whether the table location exists."""
        return exists(self.spark, self.location)

    def read(self) -> DataFrame:
        """Read the table. Fails if it has never been written."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.location)
            .select(*self.schema.names)
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist yet."""
        return (
            self.read() if self.exists() else empty_dataframe(self.spark, self.schema)
        )

    def partition_values(self) -> list[str]:
        """List the values of the first partition column as they appear in directory names."""
        prefix = f"{self.partition_by[0]}="
        names = list_names(self.spark, self.location)
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def stored_schema(self) -> StructType | None:
        """Return the first data file's schema plus partition columns, or None if there is no file."""
        try:
            return (
                self.spark.read.parquet(self.location).schema if self.exists() else None
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def require_schema(self) -> None:
        """Raise :class:`SchemaMismatchError` if the stored schema or partitioning doesn't match."""
        stored_schema = self.stored_schema()
        if stored_schema is None:
            return
        actual, expected = (
            {field.simpleString() for field in fields}
            for fields in (stored_schema, self.schema)
        )
        if actual != expected:
            raise SchemaMismatchError(
                f"{self.location} differs in {', '.join(sorted(actual ^ expected))}"
            )
        # Spark lists partition columns last.
        trailing_cols = tuple(stored_schema.names[-len(self.partition_by) :])
        if self.partition_by and (
            trailing_cols != self.partition_by or not self.partition_values()
        ):
            raise SchemaMismatchError(
                f"{self.location} is not split by just {self.partition_by}"
            )

    def register(self, name: str) -> None:
        """Register the table in the catalog as ``name``. Idempotent."""
        register(self.spark, name, self.location, self.schema, self.partition_by)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(rows, "overwrite", "static")

    def clear(self) -> None:
        """Truncate the table."""
        self.overwrite(empty_dataframe(self.spark, self.schema))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._write(rows, "overwrite", "dynamic")

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files. Atomic per file, so an interrupted write may commit only some."""
        self.recover()
        self._write(rows, "append", "static")

    def insert(self, rows: DataFrame) -> None:
        """Insert rows, rewriting only the affected partitions. ``rows`` is evaluated twice."""
        self._merge(rows, keep=lambda existing_df: existing_df)

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Like :meth:`insert`, but replace rows with matching keys in the affected partitions."""
        changed_keys = changes.select(*keys).distinct()
        self._merge(
            changes,
            keep=lambda existing_df: lookup(
                existing_df, changed_keys, keys, "anti", match_nulls=True
            ),
        )

    def swap_partitions(
        self, rows: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Like :meth:`replace_partitions`, for rows that are derived from the table itself.

        Partition overwrite is not atomic, so the rows are staged first to let the next run recover.
        ``validate`` is called on the staged rows and may raise before anything is overwritten.
        """
        if FILE_NO not in rows.columns:
            rows = rows.withColumn(FILE_NO, lit(None))
        self._staged.overwrite(rows)
        if validate:
            validate(self._staged.read().drop(FILE_NO))
        write_note(self.spark, self._merge_state, "staged")
        self.recover()

    def set_aside(self, partition_values: Iterable, location: str) -> None:
        """Move partitions out of the table to ``location``, with a single rename per partition."""
        for value in partition_values:
            name = f"{self.partition_by[0]}={value}"
            move(self.spark, f"{self.location}/{name}", f"{location}/{name}")
        refresh_registrations(self.spark, self.location, is_partitioned=True)

    def recover(self) -> None:
        """Complete a pending or interrupted partition overwrite from the staged rows."""
        if read_state_file(self.spark, self._merge_state) != "staged":
            return
        rows = self._staged.read()
        if rows.where(isnotnull(FILE_NO)).isEmpty():
            self.replace_partitions(rows)
        else:
            repartitioned_df = rows.repartition(*self.partition_by, FILE_NO)
            replace(self, presorted=True).replace_partitions(repartitioned_df)
        write_note(self.spark, self._merge_state, "applied")
        self._staged.clear()

    def _merge(
        self, changes: DataFrame, keep: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.recover()
        existing_df = self._partitions_of(changes)
        if existing_df is None:
            self.replace_partitions(changes)
        else:
            self.swap_partitions(
                keep(existing_df).unionByName(conform_to_schema(changes, self.schema))
            )

    def _partitions_of(self, changes: DataFrame) -> DataFrame | None:
        """Return existing rows in the partitions affected by ``changes``, or None if empty."""
        if not self.exists():
            return None
        (partition_col,) = self.partition_by
        existing_df = self.read().where(
            is_one_of(partition_col, distinct_values(changes, partition_col))
        )
        return None if existing_df.isEmpty() else existing_df

    @property
    def _staged(self) -> "Table":
        return Table(
            self.spark,
            f"{self.location}/_merge/rows",
            schema(self.schema, **{FILE_NO: BIGINT}),
        )

    @property
    def _merge_state(self) -> str:
        return f"{self.location}/_merge/state"

    def _write(self, rows: DataFrame, mode: str, overwrite_mode: str) -> None:
        rows = conform_to_schema(rows, self.schema)
        if self.partition_by and not self.presorted:
            rows = rows.hint("rebalance", *self.partition_by)
        isolated_writer(rows).option("partitionOverwriteMode", overwrite_mode).parquet(
            self.location, mode, list(self.partition_by), compression="snappy"
        )
        refresh_registrations(self.spark, self.location, bool(self.partition_by))
