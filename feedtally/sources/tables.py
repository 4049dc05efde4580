"""Schemas and readers for the Parquet source tables used by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from feedtally.schemas import NAME_FIELDS

_ARCHIVE_SCHEMA = (
    "archive_id bigint, file_name string, fetched_at timestamp, content binary"
)
_NAME_SCHEMA = ", ".join(f"{field} string" for field in NAME_FIELDS)

TABLE_SCHEMAS = {
    # Downloaded feed files, one per row.
    "dict_archives": _ARCHIVE_SCHEMA,
    "cve_archives": _ARCHIVE_SCHEMA,
    # Individual dictionary entries; each revision arrives as a new row.
    "dict_entries": (
        "entry_id bigint, modified_at timestamp, received_at timestamp, entry_xml string"
    ),
    # Individual vulnerability records, one full snapshot per revision.
    "cve_records": (
        "record_id bigint, cve_id string, feed_year int, published_at timestamp, "
        "modified_at timestamp, received_at timestamp, description string, "
        "weaknesses array<string>, impact struct<base_score: double, severity: string>, "
        "nodes array<string>"
    ),
    # A log of unparsed CPE names seen by the readers of both feeds.
    "cpe_names": (
        "name_id bigint, feed string, uri string, seen_at timestamp, received_at timestamp"
    ),
    # Parsed CPE names from earlier loads: one row per dictionary name, and one per mention.
    "cpe_dictionary": _NAME_SCHEMA,
    "cpe_mentions": _NAME_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_name_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the `cpe_dictionary` and `cpe_mentions` tables, in that order."""
    return read_table(spark, data_dir, "cpe_dictionary"), read_table(
        spark, data_dir, "cpe_mentions"
    )
