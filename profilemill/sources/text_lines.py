"""Read plain text files with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profilemill.runtime import materialize
from profilemill.sources.locations import Location


def read_numbered_lines(location: Location) -> DataFrame:
    """Read a UTF-8 file, or a directory's files in name order, as `line_no, line_text` rows numbered from 1.

    Each file split is read by its own task. Only the per-split line counts are shuffled to a single partition.
    """
    lines = materialize(
        location.spark.read.text(location.path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.make_valid_utf8("value").alias("line_text"),
        )
    )
    split_stats = lines.groupBy("file", "split").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    last_line_no = F.sum("lines").over(Window.orderBy("file", "split"))
    split_offsets = split_stats.select(
        "file", "split", (last_line_no - F.col("last")).alias("shift")
    )
    return lines.join(split_offsets, ["file", "split"]).selectExpr(
        "serial + shift AS line_no", "line_text"
    )
