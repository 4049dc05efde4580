"""Read and write sorted, headerless text reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)

from feedtally.operators.ordering import SortedRows
from feedtally.storage.outputs import Output
from feedtally.storage.scratch import materialize


@dataclass(frozen=True)
class ReportFormat:
    """Output options for a report.

    By default, values are comma-separated without escaping; set `quote` to produce valid CSV.
    A report is a folder of part files ordered by file name. Set `single_file` to write one file
    from a single task instead, which is only suitable for small reports.
    """

    quote: bool = False
    single_file: bool = False


def write_report(
    rows: DataFrame,
    order: Sequence[Column | str],
    output: Output,
    form: ReportFormat = ReportFormat(),
) -> DataFrame:
    """Overwrite `output` with one line per row, sorted by `order`; return `line_no` and `line`."""
    values = [col(column).cast("string") for column in rows.columns]
    line = concat_ws(
        ",", *(map(_quote_csv_value, values) if form.quote else values)
    ).alias("line")
    sorted_rows = SortedRows(rows, order)
    lines_df = sorted_rows.rows.select(line)
    output.replace_files(
        (lines_df.coalesce(1) if form.single_file else lines_df).write.text
    )
    return sorted_rows.numbered("line_no").select("line_no", line)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `path` in file name order and return `line_no` and `line`."""
    sort_columns = {
        "file": col("_metadata.file_name"),
        "block": col("_metadata.file_block_start"),
        "row": monotonically_increasing_id(),
    }
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value", *sort_columns.values()
    )
    sorted_rows = SortedRows(
        materialize(lines_df.toDF("line", *sort_columns)), list(sort_columns)
    )
    return sorted_rows.numbered("line_no").select("line_no", "line")


def read_quoted_report(output: Output, columns: Sequence[str]) -> DataFrame:
    """Read a report written with `quote` enabled, returning all columns as strings."""
    schema = ", ".join(f"{column} string" for column in columns)
    reader = output.root.spark.read.schema(schema).options(
        multiLine=True, escape='"', lineSep="\n"
    )
    return reader.csv(output.path()).fillna("")


def _quote_csv_value(value: Column) -> Column:
    # Spark's CSV writer would also quote empty values and those that begin with '#'.
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike('[,"\r\n]'), quoted).otherwise(value)
