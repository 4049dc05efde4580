"""Replay a stored table through a streaming job in arrival order, as in a backfill."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from feedtally.functions.times import period_conditions
from feedtally.storage.scratch import create_scratch_folder, scratch_scope


@scratch_scope()
def replay(
    df: DataFrame,
    cutoffs: Sequence[datetime],
    job: Callable[[DataFrame], Iterable[StreamingQuery]],
) -> None:
    """Split `df` into periods at the `received_at` `cutoffs` and stream each one to `job` in order.

    The job is started for each period and stops when it has caught up, so every period after the
    first resumes from the job's checkpoint, as a scheduled run would.
    """
    spark = df.sparkSession
    source_dir = create_scratch_folder(spark, "inbox")
    source_dir.make_folder()
    stream_df = spark.readStream.schema(df.schema).parquet(source_dir.uri)
    for period_filter in period_conditions(col("received_at"), cutoffs):
        df.filter(period_filter).write.parquet(source_dir.uri, mode="append")
        await_all(job(stream_df))


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
