"""Streaming jobs over CPE name events with the `cpe_names` schema.

The output tables converge to the same result even if rows are out of order, late or duplicated.
"""

from datetime import timedelta
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedtally.functions.names import has_all_fields
from feedtally.functions.times import to_microseconds, period_index, utc_week
from feedtally.operators.names import with_triples
from feedtally.schemas import CVE, DICT, TRIPLE
from feedtally.storage.warehouse import Warehouse
from feedtally.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    deduplicate_stream,
    start_append_stream,
    start_upsert_stream,
    get_state_partition_count,
)

ANNOUNCEMENTS = "product_announcements"
VENDOR_REPORT = "vendor_report"
WEEKLY_ACTIVITY = "weekly_activity"
UNTIMELY_NAMES = "untimely_names"
LISTING_PAIRS = "listing_pairs"


def announce_products(
    names: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append the first occurrence of each product in each feed, along with its `name_id`.

    Filtering the output by feed gives an up-to-date product table for that feed.
    """
    products_df = with_triples(names).select("feed", *TRIPLE, "name_id")
    new_products_df = deduplicate_stream(products_df, ["feed", *TRIPLE])
    return [start_append_stream(new_products_df, warehouse, ANNOUNCEMENTS, trigger)]


def report_vendors(
    names: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Upsert `cnt` (distinct mentioned products), `mentions` and `last_seen_at` per part and vendor."""
    key = ["part", "vendor"]
    mentions_df = with_triples(names.filter(col("feed") == CVE))
    distinct_df = _distinct_names_and_products(
        mentions_df, key, of_name=["name_id", "seen_at"], of_product=["product"]
    )
    totals_df = distinct_df.groupBy(*key).agg(
        count("product").alias("cnt"),
        count("name_id").alias("mentions"),
        F.max("seen_at").alias("last_seen_at"),
    )
    return [start_upsert_stream(totals_df, warehouse, VENDOR_REPORT, key, trigger)]


def count_weeks(
    names: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    late_after: timedelta = timedelta(days=30),
) -> list[StreamingQuery]:
    """Count on-time names, their products and late names per feed and UTC publication week.

    Lateness is based on each row's `seen_at` and `received_at` rather than a watermark, so it does
    not depend on processing order. Late rows and rows with a null `seen_at` are also appended to a
    side table with a `reason`.
    """
    key = ["feed", "week_start"]
    is_late = col("is_late")
    valid_df = with_triples(names).withColumns(
        {
            "week_start": utc_week(col("seen_at")),
            "is_late": _micros_between("seen_at", "received_at")
            > to_microseconds(late_after),
        }
    )
    timestamped_df = valid_df.dropna(subset="seen_at")
    distinct_df = _distinct_names_and_products(
        timestamped_df, [*key, "is_late"], of_name=["name_id"], of_product=list(TRIPLE)
    )
    is_name = col("name_id").isNotNull()
    totals_df = distinct_df.groupBy(*key).agg(
        count_if(is_name & ~is_late).alias("name_count"),
        count_if(~is_name & ~is_late).alias("products"),
        count_if(is_name & is_late).alias("late_count"),
    )
    reason = when(is_late.isNull(), "no_seen_at").when(is_late, "late").alias("reason")
    late_or_undated_df = valid_df.select(*names.columns, reason).dropna(subset="reason")
    return [
        start_upsert_stream(totals_df, warehouse, WEEKLY_ACTIVITY, key, trigger),
        start_append_stream(
            deduplicate_stream(late_or_undated_df, ["name_id"]),
            warehouse,
            UNTIMELY_NAMES,
            trigger,
        ),
    ]


def pair_listings(
    names: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    max_delay: timedelta = timedelta(days=30),
) -> list[StreamingQuery]:
    """Append each pair of a CVE mention and a listing of the same name up to `max_delay` later.

    The join key includes the name and a time bucket of width `max_delay`, so rows with a hot key
    are only compared when they are close in time. Mentions are also salted to reduce skew.
    Listings are the smaller side, so only they are replicated: once per salt, for both their own
    time bucket and the previous one. More salts reduce skew further but increase shuffle and state
    size, so the salt count scales with the square root of the state partition count.
    """
    num_salts = max(1, isqrt(get_state_partition_count(warehouse, LISTING_PAIRS) // 2))

    def prepare_join_side(feed: str, prefix: str) -> DataFrame:
        timestamped_df = names.filter(col("feed") == feed).dropna(subset="seen_at")
        valid_df = timestamped_df.filter(has_all_fields(col("uri")))
        deduplicated_df = deduplicate_stream(
            valid_df.select("name_id", "uri", "seen_at"), ["name_id"]
        )
        return deduplicated_df.toDF(f"{prefix}_id", f"{prefix}_uri", f"{prefix}_at")

    listings_df = (
        prepare_join_side(DICT, "listing")
        .withColumn("periods_back", explode(lit([0, 1])))
        .withColumn("salt", explode(sequence(lit(0), lit(num_salts - 1))))
    )
    mention_period = period_index(col("mention_at"), max_delay)
    listing_period = period_index(col("listing_at"), max_delay)
    # Compute join keys in the condition so they add no columns to the shuffle or the stored rows.
    join_conditions = [
        col("mention_uri") == col("listing_uri"),
        mention_period == listing_period - col("periods_back"),
        pmod(F.hash("mention_id"), lit(num_salts)) == col("salt"),
    ]
    wait_micros = _micros_between("mention_at", "listing_at")
    wait_seconds = call_function(
        "div", wait_micros, lit(to_microseconds(timedelta(seconds=1)))
    )
    pairs_df = (
        prepare_join_side(CVE, "mention")
        .join(listings_df, join_conditions)
        .filter(wait_micros.between(0, to_microseconds(max_delay)))
        .select(
            "mention_id",
            "listing_id",
            "mention_uri",
            wait_seconds.alias("wait_seconds"),
        )
        .withColumnRenamed("mention_uri", "uri")
    )
    return [start_append_stream(pairs_df, warehouse, LISTING_PAIRS, trigger)]


def _distinct_names_and_products(
    df: DataFrame, group_cols: list[str], of_name: list[str], of_product: list[str]
) -> DataFrame:
    """Return one row per distinct name and one per distinct product in each group.

    Product columns are null in name rows, and vice versa. Streaming aggregations do not support
    exact distinct counts, but counting these rows gives both from a single deduplication state.
    """
    is_name = col("_is_name")
    exploded_df = df.withColumn("_is_name", explode(lit([True, False]))).select(
        *group_cols,
        *(when(is_name, col(column)).alias(column) for column in of_name),
        *(when(~is_name, col(column)).alias(column) for column in of_product),
    )
    return deduplicate_stream(exploded_df)


def _micros_between(start_col: str, end_col: str) -> Column:
    return unix_micros(end_col) - unix_micros(start_col)
