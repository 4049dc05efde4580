"""Time-based analysis of names, products and mentions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count_if,
    date_diff,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    sequence,
)

from feedtally.functions.names import decode_triple_key
from feedtally.functions.times import utc_date, utc_month
from feedtally.operators.configurations import with_mentioned_triples
from feedtally.operators.joins import join_skewed_lookup
from feedtally.operators.names import with_triples
from feedtally.operators.ordering import SortedRows
from feedtally.operators.revisions import REVISION_ORDER
from feedtally.schemas import CVE, DICT, TRIPLE
from feedtally.storage.scratch import materialize


def compute_time_to_listing(names: DataFrame) -> DataFrame:
    """Compute the lag from each product name's first mention to its first dictionary listing."""
    timestamped = with_triples(names.dropna(subset="seen_at"))
    listed_at = col("first_listed_at")
    listings = timestamped.filter(col("feed") == DICT).groupBy("product")
    listings = listings.agg(F.min("seen_at").alias("first_listed_at"))
    mentions = (
        timestamped.filter(col("feed") == CVE)
        .select("name_id", "product", "seen_at")
        .distinct()
    )
    return (
        join_skewed_lookup(mentions, listings, ["product"], "left")
        .groupBy("product", listed_at)
        .agg(
            F.min("seen_at").alias("first_mention_at"),
            count_if(listed_at.isNull() | (col("seen_at") < listed_at)).alias(
                "early_mentions"
            ),
        )
        .withColumn(
            "lag_days",
            date_diff(utc_date(listed_at), utc_date(col("first_mention_at"))),
        )
        .select("product", "first_mention_at", listed_at, "lag_days", "early_mentions")
    )


def compute_monthly_growth(names: DataFrame) -> DataFrame:
    """Count new vendors and products per feed and UTC month, with running totals.

    Window partitions hold one row per month, so the date range bounds their size, not data volume.
    """
    month = utc_month(col("seen_at"))
    products = (
        with_triples(names.dropna(subset="seen_at"))
        .groupBy("feed", *TRIPLE)
        .agg(F.min(month).alias("first"), F.max(month).alias("last"))
    )
    month_bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    vendors = products.groupBy("feed", "vendor").agg(*month_bounds)
    months = explode(sequence("first", "last", expr("INTERVAL 1 MONTH")))
    calendar = (
        vendors.groupBy("feed").agg(*month_bounds).select("feed", months.alias("first"))
    )

    def to_events(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            "feed", col("first").alias("month_start"), lit(kind).alias("kind")
        )

    cumulative_window = Window.partitionBy("feed").orderBy("month_start")
    return (
        to_events(calendar, "month")
        .unionByName(to_events(vendors, "vendor"))
        .unionByName(to_events(products, "product"))
        .groupBy("feed", "month_start")
        .agg(
            count_if(col("kind") == "vendor").alias("new_vendors"),
            count_if(col("kind") == "product").alias("new_products"),
        )
        .withColumn("total_vendors", F.sum("new_vendors").over(cumulative_window))
        .withColumn("total_products", F.sum("new_products").over(cumulative_window))
    )


def compute_mention_intervals(records: DataFrame) -> DataFrame:
    """Return one row per vulnerability, triple and run of consecutive revisions that mention it.

    A window partitioned by vulnerability would send a heavily revised one to a single task. To
    avoid that skew, revisions are numbered globally and compared with their predecessors. Sorted by
    triple, the changes alternate between start and end, so each successive pair forms an interval.
    """
    timestamped = records.dropna(subset="modified_at").select(
        "cve_id", *REVISION_ORDER, "nodes"
    )
    revisions = materialize(with_mentioned_triples(timestamped.distinct()))
    numbered_revisions = SortedRows(revisions, ["cve_id", *REVISION_ORDER]).numbered(
        "step"
    )
    intervals = (
        SortedRows(
            _detect_mention_changes(numbered_revisions), ["cve_id", "triple", "step"]
        )
        .numbered("change")
        .groupBy("cve_id", "triple", expr("(change + 1) DIV 2"))
        .agg(
            min_by("record_id", "step").alias("first_record_id"),
            min_by("modified_at", "step").alias("valid_from"),
            max_by("modified_at", "step").alias("valid_to"),
            (F.max("step") - F.min("step")).alias("revisions"),
        )
    )
    interval_columns = ("first_record_id", "valid_from", "valid_to", "revisions")
    return intervals.select(
        "cve_id", *decode_triple_key(col("triple")), *interval_columns
    )


def _detect_mention_changes(numbered_revisions: DataFrame) -> DataFrame:
    """Return one row per `triple` added or removed at a `step`, with that step's revision.

    All remaining triples are removed one step after the last revision, with null revision columns.
    """
    previous = numbered_revisions.selectExpr(
        "cve_id", "step + 1 AS step", "triples AS triples_before"
    )
    old, new = (coalesce(column, array()) for column in ("triples_before", "triples"))
    changed_triples = concat(array_except(new, old), array_except(old, new))
    return numbered_revisions.join(previous, ["step", "cve_id"], "full").select(
        "cve_id", "step", *REVISION_ORDER, explode(changed_triples).alias("triple")
    )
