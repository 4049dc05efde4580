"""Read and write CPE names in the dictionary XML format, writing one document per task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from feedtally.sources.dictionary_feed import NAME_ELEMENT

_FORBIDDEN_IN_XML = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def write_dictionary(names: DataFrame, folder: str) -> None:
    """Write one entry per `uri`, dropping names that contain characters invalid in XML 1.0."""
    uri = col("uri")
    valid_df = names.filter(~uri.rlike(_FORBIDDEN_IN_XML))
    items_df = valid_df.select(struct(uri.alias("_name")).alias(NAME_ELEMENT))
    # In an unpartitioned write, a task with no rows creates an empty file, which is invalid XML.
    writer = items_df.withColumn("cpe", lit("2.3")).write.partitionBy("cpe")
    writer.xml(folder, rootTag="cpe-list", rowTag="cpe-item")


def read_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Read each entry's `uri` from plain or gzipped documents using Spark's built-in XML source.

    Use this only for documents known to be valid. It reads only the `name` attribute and does
    not report truncated documents; use `sources.dictionary_feed` for downloads.
    """
    reader = spark.read.schema("_name string").options(
        rowTag=NAME_ELEMENT,
        ignoreNamespace=True,
        ignoreSurroundingSpaces=False,
        mode="FAILFAST",
    )
    return reader.option("recursiveFileLookup", True).xml(folder).toDF("uri")
