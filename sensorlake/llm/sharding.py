"""Reshard stored documents while minimising data movement and file rewrites.

A layout lists each shard's Parquet files. Given the current shard sizes and target capacities, a
minimum-cost flow determines how many bytes to transfer between each pair of shards. Transfers are
mapped to blocks of consecutive rows. Only files with an outgoing block are reread and rewritten;
the new layout references all others in place. Row sizes are shuffled, but document text never is.
"""

import json
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    floor,
    input_file_name,
    lit,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from sensorlake.functions.columns import alias_columns
from sensorlake.llm.min_cost_flow import plan_min_cost_transfers
from sensorlake.operators.joins import measured_lookup
from sensorlake.sources.filesystem import read_state_file, escape_glob, write_note
from sensorlake.sources.scratch import materialise
from sensorlake.sources.tables import empty_dataframe, create_small_dataframe

_LAYOUT_FILE = "layout.json"
_ROWS_PER_SEGMENT = 4096
_PARTITION_COLUMN = "sensorlake_shard"


def document_size(text: Column | str) -> Column:
    """Return the text length in bytes (0 if null), plus one byte of row overhead."""
    return zeroifnull(octet_length(text)).cast("long") + 1


def _uri_to_read_path(uri: str) -> str:
    return escape_glob(unquote(uri))


def _sum_preceding(value_col: str, partition_by: str, order_by: str) -> Column:
    """Return the running total of ``value_col`` per window partition, excluding the current row."""
    return F.sum(value_col).over(
        Window.partitionBy(partition_by).orderBy(order_by)
    ) - col(value_col)


@dataclass(frozen=True)
class Layout:
    """Manifest of each shard's ``files``, as URIs reported by Spark, and the row ``schema``."""

    spark: SparkSession
    schema: StructType
    files: Sequence[Sequence[str]]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> "Layout":
        """Create a layout from a Parquet table, with one shard per file, ordered by name."""
        df = spark.read.parquet(path)
        files = sorted(df.inputFiles())
        if spark.read.parquet(_uri_to_read_path(files[0])).columns != df.columns:
            raise ValueError("Columns that only partition folders hold would be lost.")
        return cls(spark, df.schema, [[file] for file in files])

    @classmethod
    def load(cls, spark: SparkSession, layout_dir: str) -> "Layout":
        """Load the layout written to ``layout_dir`` by the last completed :func:`reshard`."""
        manifest = json.loads(read_state_file(spark, f"{layout_dir}/{_LAYOUT_FILE}"))
        return cls(spark, StructType.fromJson(manifest["schema"]), manifest["files"])

    def save(self, layout_dir: str) -> None:
        """Save this as the current layout in ``layout_dir``, to be read by :meth:`load`."""
        manifest = {"schema": self.schema.jsonValue(), "files": self.files}
        write_note(
            self.spark, f"{layout_dir}/{_LAYOUT_FILE}", json.dumps(manifest, indent=1)
        )

    def scan(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read ``files`` (default: all) as ``doc`` structs with their ``file`` and ``row`` index."""
        files = (
            [file for shard_files in self.files for file in shard_files]
            if files is None
            else files
        )
        if not files:
            position_cols = alias_columns(file=lit(""), row=lit(0).cast("long"))
            return empty_dataframe(self.spark, self.schema).select(
                struct("*").alias("doc"), *position_cols
            )
        df = self.spark.read.schema(self.schema).parquet(*map(_uri_to_read_path, files))
        position_cols = alias_columns(
            file=input_file_name(), row=df.metadataColumn("_metadata")["row_index"]
        )
        return df.select(struct("*").alias("doc"), *position_cols)

    def listing(self) -> DataFrame:
        """Return one row per ``file``, with its ``shard`` and index within the shard (``place``)."""
        entries = [
            (file, shard, file_index)
            for shard, shard_files in enumerate(self.files)
            for file_index, file in enumerate(shard_files)
        ]
        return create_small_dataframe(
            self.spark, entries, "file string, shard int, place int"
        )

    def read(self) -> DataFrame:
        """Read all rows, adding their ``shard`` and 0-based index within the shard (``slot``).

        These overwrite stored columns of the same names. Only per-file row counts are shuffled.
        """
        row_counts = self.scan().groupBy("file").count().join(self.listing(), "file")
        file_offsets = row_counts.withColumn(
            "first_slot", _sum_preceding("count", "shard", "place")
        )
        slot = col("first_slot") + col("row")
        doc = col("doc").withField("shard", col("shard")).withField("slot", slot)
        joined = measured_lookup(self.scan(), file_offsets, ["file"])
        return joined.select(doc.alias("doc")).select("doc.*")


def plan_blocks(
    layout: Layout, weights: Sequence[int], zones: Mapping[int, Hashable] | None = None
) -> DataFrame:
    """Split files into blocks so that new shard ``n`` is sized in proportion to ``weights[n]``.

    A block is a row range of a ``file``, ending at ``last_row`` and totalling ``size`` bytes, that
    moves from ``shard`` to ``new_shard``. Documents are never split, so a transfer can be off by
    the size of one document.
    """
    if min(weights, default=-1) < 0 or not sum(weights):
        raise ValueError("Weights must not be negative, and one must be positive.")
    sizing_cols = alias_columns(
        stretch=floor(col("row") / _ROWS_PER_SEGMENT), size=document_size("doc.text")
    )
    row_sizes = materialise(layout.scan().select("file", "row", *sizing_cols), "sizes")
    segments = _compute_segment_offsets(row_sizes, layout)

    size_by_shard = dict(segments.groupBy("shard").agg(F.sum("stretch_size")).collect())
    old_sizes = [size_by_shard.get(shard, 0) for shard in range(len(layout.files))]
    boundaries = [
        sum(old_sizes) * cum_weight // sum(weights)
        for cum_weight in accumulate(weights, initial=0)
    ]
    transfers = plan_min_cost_transfers(
        old_sizes, [end - start for start, end in pairwise(boundaries)], zones
    )
    segments = measured_lookup(
        segments, _compute_transfer_boundaries(layout.spark, transfers), ["shard"]
    )

    running_size = F.sum("size").over(
        Window.partitionBy("file", "stretch").orderBy("row")
    )
    midpoint = col("stretch_start") + running_size - ceil(col("size") / 2)
    row_offsets = row_sizes.join(segments, ["file", "stretch"]).withColumn(
        "middle", midpoint
    )
    new_shard = F.filter("cuts", lambda boundary: boundary["end"] > col("middle"))[0][
        "new_shard"
    ]
    blocks = row_offsets.groupBy("file", "shard", new_shard.alias("new_shard"))
    return materialise(
        blocks.agg(*alias_columns(last_row=F.max("row"), size=F.sum("size"))), "blocks"
    )


def reshard(
    layout: Layout,
    weights: Sequence[int],
    output_dir: str,
    zones: Mapping[int, Hashable] | None = None,
) -> Layout:
    """Execute the :func:`plan_blocks` plan, writing new files and the new layout to ``output_dir``.

    Existing data files are never modified or deleted, and the layout is saved last, so an
    interrupted run is safe to retry. All columns are preserved. Rows are assigned individually,
    regardless of null or duplicate values, so a large group of duplicates is spread across shards.
    A document larger than a shard leaves other shards undersized or empty. Empty input produces
    empty shards.
    """
    blocks = plan_blocks(layout, weights, zones)
    blocks_by_file = blocks.groupBy("file").agg(
        sort_array(collect_list(struct("last_row", "new_shard"))).alias("blocks"),
        bool_or(col("shard") != col("new_shard")).alias("is_affected"),
    )
    # The collect is bounded: at most one row per file in the layout.
    is_affected = dict(blocks_by_file.select("file", "is_affected").collect())
    files = [[] for _ in weights]
    for shard_files, old_files in zip(files, layout.files):
        shard_files += [file for file in old_files if is_affected.get(file) is False]
    if affected_files := [
        file for file, needs_rewrite in is_affected.items() if needs_rewrite
    ]:
        affected_rows = measured_lookup(
            layout.scan(affected_files), blocks_by_file, ["file"]
        )
        for shard, file in _rewrite_shards(
            affected_rows, f"{output_dir}/files-{uuid4().hex}"
        ):
            files[shard].append(file)
    new_layout = Layout(layout.spark, layout.schema, files)
    new_layout.save(output_dir)
    return new_layout


def _compute_segment_offsets(row_sizes: DataFrame, layout: Layout) -> DataFrame:
    """Compute each bounded row segment's size and starting byte offset within its shard."""
    segments = row_sizes.groupBy("file", "stretch").agg(
        F.sum("size").alias("stretch_size")
    )
    files = (
        segments.groupBy("file")
        .agg(F.sum("stretch_size").alias("file_size"))
        .join(layout.listing(), "file")
        .withColumn("file_start", _sum_preceding("file_size", "shard", "place"))
    )
    start_offset = col("file_start") + _sum_preceding("stretch_size", "file", "stretch")
    return segments.join(files, "file").withColumn("stretch_start", start_offset)


def _compute_transfer_boundaries(
    spark: SparkSession, transfers: Mapping[tuple[int, int], int]
) -> DataFrame:
    """Compute each transfer's end byte offset per source shard, with retained bytes first."""
    boundaries = {}
    for source, target in sorted(
        transfers, key=lambda pair: (pair[0] != pair[1], pair)
    ):
        shard_bounds = boundaries.setdefault(source, [])
        shard_bounds.append(
            {
                "end": (shard_bounds[-1]["end"] if shard_bounds else 0)
                + transfers[source, target],
                "new_shard": target,
            }
        )
    return create_small_dataframe(
        spark,
        boundaries.items(),
        "shard int, cuts array<struct<end:long, new_shard:int>>",
    )


def _rewrite_shards(df: DataFrame, output_dir: str) -> list[tuple[int, str]]:
    """Write rows partitioned by their block's target shard and return the new (shard, file) pairs."""
    new_shard = F.filter("blocks", lambda block: block["last_row"] >= col("row"))[0][
        "new_shard"
    ]
    assigned_rows = df.withColumn(_PARTITION_COLUMN, new_shard).select(
        "doc.*", _PARTITION_COLUMN
    )
    assigned_rows.write.partitionBy(_PARTITION_COLUMN).parquet(output_dir)
    written_rows = df.sparkSession.read.schema(assigned_rows.schema).parquet(
        escape_glob(output_dir)
    )
    return sorted(
        (int(uri.split("/")[-2].partition("=")[2]), uri)
        for uri in written_rows.inputFiles()
    )
