"""Apply Python functions to text columns in size-limited Arrow batches."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, explode, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Keep batches small: a task's intermediate data is several times the size of its input text.
BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches the session sends to Python at `BATCH_BYTES`, or one row if larger."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Cast a column to a `text` string for Python, replacing malformed UTF-8 with U+FFFD."""
    text_col = col(text) if isinstance(text, str) else text
    return make_valid_utf8(text_col.cast("string")).alias("text")


def iter_texts(column: pa.Array) -> Iterator[str]:
    """Iterate over the strings in an Arrow column, replacing nulls with empty strings."""
    return (text or "" for text in column.to_pylist())


def apply_text_udf(
    func: Callable[[str], object], text: Column | str, return_type: str
) -> Column:
    """Apply `func` to each text in an Arrow UDF that returns the SQL type `return_type`."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in iter_texts(texts)], arrow_type)

    return compute_batch(sanitize_utf8(text))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns, overwriting existing columns of the same names.

    The struct passes through a generator so that the optimizer does not recompute it when a
    downstream filter references one of its fields.
    """
    temp_name = f"_fields_{uuid.uuid4().hex}"
    df = rows.withColumn(temp_name, explode(array(struct_col)))
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({name: col(temp_name)[name] for name in field_names}).drop(
        temp_name
    )
