"""Split CSV files of any size into records in parallel, with support for multiline values.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell whether it is inside
a quoted value. This module instead reads files as plain text, in blocks. Embedded quotes are escaped by doubling, so
only a line with an odd quote count opens or closes a multiline value. Those lines are counted per block, and a prefix
sum over each file's blocks gives the quote state at the start of every block. Only blocks that overlap a multiline
record are shuffled.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
)

from cohortflow.runtime import broadcast_if_small, checkpoint_to_parquet
from cohortflow.sources.csv_lines import without_carriage_return

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
# Matches zero or more complete fields followed by a quoted field that is still open at the end of the line.
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+),)*+"{_QUOTED_CONTENT_PATTERN}\z'
)


class CsvRecords:
    """Reads raw CSV records from a file, folder or glob. ``multi_line`` can be disabled if no value spans lines.

    When it is enabled, a quote inside an unquoted value or an unclosed quoted value raises an error.
    """

    def __init__(self, spark: SparkSession, path: str, *, multi_line: bool = True):
        lines_df = spark.read.text(path, lineSep="\n").selectExpr(
            *(
                "_metadata.file_path AS file",
                "_metadata.file_block_start AS block",
                "value",
            ),
            "monotonically_increasing_id() AS number",
            (
                """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd"""
                if multi_line
                else "0 AS odd"
            ),
        )
        # Checkpoint because a second scan could produce different splits if executors were added or removed.
        self._lines = checkpoint_to_parquet(lines_df, "csv-lines")
        blocks_df = self._lines.groupBy("file", "block").agg(
            F.sum("odd").alias("turns"), F.min("number").alias("first")
        )
        prior_quote_toggles = F.sum("turns").over(
            Window.partitionBy("file").orderBy("block")
        ) - col("turns")
        self._blocks = broadcast_if_small(
            blocks_df.withColumn("before", prior_quote_toggles)
        )
        if (
            unclosed := self._blocks.groupBy("file")
            .agg(F.sum("turns").alias("turns"))
            .where("turns % 2 = 1")
            .first()
        ):
            raise ValueError(f"{unclosed.file} has a quote that is never closed.")

    def headers(self) -> DataFrame:
        """Return each ``file`` with its header line as ``record``."""
        return _as_records(self._placed().where("block = 0 AND number = first"))

    def records(self) -> DataFrame:
        """Return each data ``record`` with its source ``file``, skipping empty lines between records."""
        lines_df = self._placed().where("block > 0 OR number > first")
        block_has_no_multiline = expr("turns = 0 AND before % 2 = 0")
        quote_toggles = col("before") + F.sum("odd").over(
            Window.partitionBy("file", "block").orderBy("number")
        )
        multiline_blocks_df = lines_df.where(~block_has_no_multiline).withColumn(
            "seen", quote_toggles
        )
        is_complete_record = expr("odd = 0 AND seen % 2 = 0")

        has_invalid_quote = expr("odd = 1 AND seen % 2 = 1") & ~col("value").rlike(
            _UNCLOSED_QUOTE_PATTERN
        )
        quote_error = raise_error(
            concat("file", lit(" has a quote inside an unquoted value: "), "value")
        )
        line = struct(
            "block",
            "number",
            when(has_invalid_quote, quote_error).otherwise(col("value")).alias("text"),
        )
        lines_by_record = multiline_blocks_df.where(~is_complete_record).groupBy(
            "file", expr("(seen + 1) div 2")
        )
        reassembled_df = lines_by_record.agg(
            array_join(sort_array(collect_list(line))["text"], "\n").alias("value")
        )

        record_dfs = (
            df.select("file", "value")
            for df in (
                lines_df.where(block_has_no_multiline),
                multiline_blocks_df.where(is_complete_record),
                reassembled_df,
            )
        )
        return _as_records(
            reduce(DataFrame.union, record_dfs).where(~col("value").isin("", "\r"))
        )

    def _placed(self) -> DataFrame:
        return self._lines.join(self._blocks, ["file", "block"])


def _as_records(df: DataFrame) -> DataFrame:
    return df.select("file", without_carriage_return("value").alias("record"))
