"""Read the Parquet tables of a corpus.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic)
and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession

_MIN_BYTES_PER_TASK = 1 << 20
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory.

    Text processing costs far more per byte than Spark assumes, so `documents` is repartitioned for
    parallelism when it is too small to produce an input split for every core.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    num_cores = spark.sparkContext.defaultParallelism
    if (
        name == "documents"
        and 2 * _MIN_BYTES_PER_TASK <= size_bytes < num_cores * _MIN_SPLIT_BYTES
    ):
        return df.repartition(min(num_cores, size_bytes // _MIN_BYTES_PER_TASK))
    return df
