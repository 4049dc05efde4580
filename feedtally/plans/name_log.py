"""Parse the raw name log into a table with one column per field."""

from pyspark.sql import DataFrame

from feedtally.functions.names import Dialect
from feedtally.operators.names import find_rejected_names, split_names
from feedtally.storage.warehouse import Warehouse

QUARANTINE_TABLE = "name_quarantine"


def split_name_log(
    warehouse: Warehouse, names: DataFrame, dialect: Dialect
) -> DataFrame:
    """Return the eleven fields per `name_id`, and quarantine names that are null or too short."""
    distinct_names = names.select("name_id", "uri").distinct()
    warehouse.table(QUARANTINE_TABLE).replace(
        find_rejected_names(distinct_names, dialect)
    )
    return split_names(distinct_names, dialect)
