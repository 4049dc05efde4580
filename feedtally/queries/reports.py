"""Queries for product tables, product counts and report output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedtally.operators.products import (
    count_desc_order,
    count_products,
    distinct_products,
    vendor_shares,
)
from feedtally.operators.profiles import profile_fields, roll_up_catalog
from feedtally.operators.unions import union_with_label
from feedtally.plans import statistics
from feedtally.plans.load import load_feeds
from feedtally.plans.worksheet import count_product_tables, refill_products
from feedtally.queries.inputs import (
    SECOND_DELIVERY_CUTOFF,
    write_landing_files,
    stage_feeds,
    create_landing_folders,
    read_names_by_feed,
)
from feedtally.schemas import CVE, DICT, NAME_TABLES, PRODUCT_TABLES, TRIPLE
from feedtally.sinks.reports import (
    ReportFormat,
    read_quoted_report,
    read_report_lines,
    write_report,
)
from feedtally.sources.tables import read_name_tables, read_table
from feedtally.storage.warehouse import Warehouse


def dict_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products in the CPE dictionary."""
    return distinct_products(read_table(spark, data_dir, "cpe_dictionary"))


def cve_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products mentioned in CVEs."""
    return distinct_products(read_table(spark, data_dir, "cpe_mentions"))


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products in each feed."""
    return count_product_tables(
        {DICT: dict_products(spark, data_dir), CVE: cve_products(spark, data_dir)}
    )


def products_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CVE products by part."""
    return count_products(cve_products(spark, data_dir), ["part"])


def products_by_part_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CVE products by part and vendor."""
    return count_products(cve_products(spark, data_dir), ["part", "vendor"])


def ranked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CVE product counts by part and vendor, sorted by descending count."""
    return products_by_part_vendor(spark, data_dir).orderBy(
        *count_desc_order(["part", "vendor"])
    )


def product_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CVE products in ascending byte order."""
    return cve_products(spark, data_dir).orderBy(*TRIPLE)


def vendor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's rank, share and cumulative share of CVE products within each part."""
    return vendor_shares(cve_products(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field of both name tables: wildcards, missing values, cardinality and mode."""
    return profile_fields(*read_name_tables(spark, data_dir))


def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up row, vendor, product and version counts by feed, part and vendor."""
    return roll_up_catalog(*read_name_tables(spark, data_dir))


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hardware names to `tbl_cpe`, overwrite it with all names, and read the files back."""
    table = Warehouse.scratch(spark).table(NAME_TABLES[DICT])
    names_df = read_table(spark, data_dir, "cpe_dictionary")
    table.replace(names_df.filter("part = 'h'"))
    table.replace(names_df)
    return spark.read.parquet(table.path())


def table_insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate `tbl_cpe_cve` empty, append the CVE products by column name and return the table."""
    return refill_products(Warehouse.scratch(spark), CVE, cve_products(spark, data_dir))


def build_product_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both product tables and return their union, labelled by `table_name`."""
    warehouse = Warehouse.scratch(spark)
    statistics.build_products(warehouse, read_names_by_feed(spark, data_dir))
    return union_with_label(
        {name: warehouse.read(name) for name in PRODUCT_TABLES.values()}, "table_name"
    )


def report_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CVE products as a sorted CSV report and read it back with the CSV reader."""
    report = Warehouse.scratch(spark).output(f"{statistics.LISTING_REPORT}.csv")
    write_report(
        cve_products(spark, data_dir), TRIPLE, report, ReportFormat(quote=True)
    )
    return read_quoted_report(report, TRIPLE)


def write_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three reports from CVE mentions only and return their numbered lines."""
    names_by_feed = {CVE: read_table(spark, data_dir, "cpe_mentions")}
    return statistics.run_statistics(Warehouse.scratch(spark), names_by_feed)


def stat_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 'stat': rebuild both product tables, write the reports and return their lines."""
    return statistics.run_statistics(
        Warehouse.scratch(spark), read_names_by_feed(spark, data_dir)
    )


def dictionary_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three reports on the dictionary as valid CSV and return their numbered lines."""
    names_by_feed = {DICT: read_table(spark, data_dir, "cpe_dictionary")}
    return statistics.run_statistics(
        Warehouse.scratch(spark), names_by_feed, DICT, ReportFormat(quote=True)
    )


def feeds_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 'put', then run 'stat' using only the stored tables, and return the report lines."""
    warehouse = Warehouse.scratch(spark)
    load_feeds(warehouse, stage_feeds(spark, data_dir, DICT, CVE))
    return statistics.run_statistics(warehouse)


def republish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 'put' and 'stat' on two successive deliveries, then read the fixed output paths.

    Returns each table's row count as line 0, along with each report's lines. Values are not
    quoted, so an embedded newline is read as a line break.
    """
    warehouse = Warehouse.scratch(spark)
    is_first_delivery = col("fetched_at") < SECOND_DELIVERY_CUTOFF
    for delivery_filter in (is_first_delivery, ~is_first_delivery):
        folders = create_landing_folders(spark, DICT, CVE)
        write_landing_files(spark, data_dir, folders, delivery_filter)
        load_feeds(warehouse, folders)
        statistics.run_statistics(warehouse)

    root, outputs = warehouse.root.uri, {}
    for table in (*NAME_TABLES.values(), *PRODUCT_TABLES.values()):
        table_df = spark.read.parquet(f"{root}/{table}")
        outputs[table] = table_df.selectExpr(
            "0L AS line_no", "string(count(*)) AS line"
        )
    for report in statistics.REPORTS:
        outputs[report] = read_report_lines(spark, f"{root}/{report}.csv")
    return union_with_label(outputs, "output")
