"""Count how many times a job evaluates its rows."""

from pyspark import Accumulator
from pyspark.sql import DataFrame


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the rows unchanged, with an accumulator that counts them on every evaluation."""
    row_count = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_count.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_count
