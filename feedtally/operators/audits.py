"""Audit downloaded archives before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import nullif

from feedtally.operators.joins import join_skewed_lookup
from feedtally.sources.archives import scan_members
from feedtally.storage.scratch import materialize


def audit_members(files: DataFrame) -> DataFrame:
    """Run `scan_members` on files with a `feed` column and flag duplicate content within each feed.

    `copy_of` is the lowest `archive_id` with the same content, or null for that archive itself.
    """
    columns = (
        "feed",
        "archive_id",
        "member",
        "status",
        "member_bytes",
        "member_sha256",
    )
    members = materialize(scan_members(files).select(*columns))
    content_keys = ["feed", "member_sha256"]
    originals = members.groupBy(*content_keys).agg(
        F.min("archive_id").alias("original")
    )
    copy_of = nullif("original", "archive_id").alias("copy_of")
    return join_skewed_lookup(members, originals, content_keys, "left").select(
        *columns, copy_of
    )
