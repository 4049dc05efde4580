"""Feed comparison jobs: the coverage worksheet, ad hoc SQL views and the dictionary supplement."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from feedtally.functions.names import Dialect, format_name
from feedtally.operators.coverage import (
    overlap_counts,
    classify_product_coverage,
    count_rows_by_key,
)
from feedtally.operators.membership import anti_join
from feedtally.operators.products import distinct_products
from feedtally.operators.unions import union_with_label, union_all
from feedtally.schemas import CVE, DICT, NAME_TABLES, PRODUCT_TABLES, TRIPLE
from feedtally.session import run_concurrently
from feedtally.sinks.dictionary_xml import read_dictionary, write_dictionary
from feedtally.storage.scratch import materialize
from feedtally.storage.warehouse import Warehouse

COVERAGE_TABLE = "product_coverage"
SUPPLEMENT = "dictionary_supplement"


def refill_products(warehouse: Warehouse, feed: str, products: DataFrame) -> DataFrame:
    """Recreate a feed's product table from the already deduplicated `products` and return it."""
    table = warehouse.table(PRODUCT_TABLES[feed])
    table.recreate(products.schema)
    table.append(products)
    return table.read()


def count_product_tables(products: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each feed's product table as a (`metric`, `cnt`) row."""
    row_counts = {
        f"{feed}_products": df.agg(count("*").alias("cnt"))
        for feed, df in products.items()
    }
    return union_with_label(row_counts, "metric")


def run_worksheet(warehouse: Warehouse, names: Mapping[str, DataFrame]) -> DataFrame:
    """Rebuild both product tables and return their row counts and the six `overlap_counts`.

    The name tables are scanned once into an aggregate that both populates the product tables and
    supplies the name row counts. Product counts come from the rebuilt tables.
    """
    row_counts = materialize(count_rows_by_key(names[DICT], names[CVE], TRIPLE))
    writes = [
        partial(
            refill_products,
            warehouse,
            feed,
            row_counts.filter(f"{feed}_rows > 0").select(*TRIPLE),
        )
        for feed in names
    ]
    products = dict(zip(names, run_concurrently(warehouse.spark, writes)))
    all_products = union_all(products.values()).withColumn("triples", lit(1))
    overlaps = overlap_counts(
        row_counts.unionByName(all_products, allowMissingColumns=True)
    )
    return count_product_tables(products).unionByName(overlaps)


def store_coverage(warehouse: Warehouse, names: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite and return the coverage table, which records the feeds containing each product."""
    warehouse.table(COVERAGE_TABLE).replace(
        classify_product_coverage(names[DICT], names[CVE])
    )
    return warehouse.read(COVERAGE_TABLE)


def register_views(names: Mapping[str, DataFrame]) -> None:
    """Register each feed's names and distinct products as temp views named after their tables."""
    for feed, df in names.items():
        df.createOrReplaceTempView(NAME_TABLES[feed])
        distinct_products(df).createOrReplaceTempView(PRODUCT_TABLES[feed])


def export_supplement(
    warehouse: Warehouse,
    names: Mapping[str, DataFrame],
    dialect: Dialect = Dialect.COMPAT,
) -> DataFrame:
    """Export the mentioned names of unlisted products as dictionary XML and read them back."""
    uri = format_name(dialect).alias("uri")
    unlisted_names = anti_join(names[CVE], names[DICT]).select(uri).distinct()
    folder = warehouse.output(SUPPLEMENT).replace_files(
        partial(write_dictionary, unlisted_names)
    )
    return read_dictionary(warehouse.spark, folder)
