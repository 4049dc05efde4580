"""Flat-map rows with a Python generator, using bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def expand_rows(
    df: DataFrame,
    expand_fn: Callable[[dict], Iterable[tuple]],
    schema_ddl: str,
    drop_cols: Sequence[str] = (),
    batch_rows: int = 2048,
) -> DataFrame:
    """Emit one row per tuple from `expand_fn`, keeping all input columns except `drop_cols`.

    `schema_ddl` is the schema of the generated tuples. Output is streamed in batches of up to
    `batch_rows` rows, so a single input row can represent a file of any size.
    """
    added_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(added_schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(list(drop_cols))
            expanded_rows = (
                (index, *result)
                for index, row in enumerate(batch.to_pylist())
                for result in expand_fn(row)
            )
            for chunk in batched(expanded_rows, batch_rows):
                source_indices, *values = zip(*chunk)
                arrays = [
                    pa.array(column, data_type)
                    for column, data_type in zip(values, arrow_schema.types)
                ]
                repeated = passthrough.take(pa.array(source_indices))
                yield pa.record_batch(
                    repeated.columns + arrays,
                    passthrough.schema.names + arrow_schema.names,
                )

    output_schema = StructType(df.drop(*drop_cols).schema.fields + added_schema.fields)
    return df.mapInArrow(expand_batches, output_schema)
