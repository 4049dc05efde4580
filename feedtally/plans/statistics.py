"""The 'stat' job: build the product tables and the three reports from the name tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from feedtally.operators.products import (
    count_desc_order,
    count_products,
    distinct_products,
)
from feedtally.operators.unions import union_with_label
from feedtally.schemas import CVE, NAME_FIELDS, NAME_TABLES, PRODUCT_TABLES, TRIPLE
from feedtally.session import run_concurrently
from feedtally.sinks.reports import ReportFormat, write_report
from feedtally.storage.warehouse import Warehouse

# Each report is written as `<name>.csv`. Count reports map to their grouping columns.
COUNT_REPORTS = {"group_by_part": ("part",), "group_by_part_vendor": ("part", "vendor")}
LISTING_REPORT = "part_vendor_product"
REPORTS = (*COUNT_REPORTS, LISTING_REPORT)


def stored_names(
    warehouse: Warehouse, tables: Mapping[str, str] = NAME_TABLES
) -> dict[str, DataFrame]:
    """Read each feed's name table, by default the one written by the last load or sync."""
    return {
        feed: warehouse.read(table).select(*NAME_FIELDS)
        for feed, table in tables.items()
    }


def build_products(warehouse: Warehouse, names: Mapping[str, DataFrame]) -> None:
    """Overwrite the product table of each feed in `names`."""
    warehouse.replace_all(
        {PRODUCT_TABLES[feed]: distinct_products(df) for feed, df in names.items()}
    )


def write_reports(
    warehouse: Warehouse,
    products: DataFrame,
    report_format: ReportFormat = ReportFormat(),
) -> DataFrame:
    """Overwrite the three reports for `products`; return their `report`, `line_no` and `line`."""
    reports = {
        name: (count_products(products, group_by), count_desc_order(group_by))
        for name, group_by in COUNT_REPORTS.items()
    }
    reports[LISTING_REPORT] = (products, TRIPLE)
    writes = [
        partial(
            write_report, df, order_by, warehouse.output(f"{name}.csv"), report_format
        )
        for name, (df, order_by) in reports.items()
    ]
    return union_with_label(
        dict(zip(reports, run_concurrently(warehouse.spark, writes))), "report"
    )


def run_statistics(
    warehouse: Warehouse,
    names: Mapping[str, DataFrame] | None = None,
    report_feed: str = CVE,
    report_format: ReportFormat = ReportFormat(),
) -> DataFrame:
    """Rebuild the product tables, write the reports for `report_feed` and return their lines.

    `names` maps feeds to their name tables and defaults to the tables stored in the warehouse.
    """
    build_products(warehouse, names or stored_names(warehouse))
    return write_reports(
        warehouse, warehouse.read(PRODUCT_TABLES[report_feed]), report_format
    )
