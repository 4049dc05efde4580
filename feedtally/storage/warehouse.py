"""A warehouse directory of Parquet tables and other outputs, each updated transactionally."""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedtally.session import create_empty_df, run_concurrently
from feedtally.storage.folders import Location, OwnFolder
from feedtally.storage.outputs import HISTORY, Move, Output, Version
from feedtally.storage.scratch import create_scratch_folder

# The partition column of tables that are hash-partitioned by key. `Table.read` drops it.
BUCKET_COLUMN = "key_bucket"


class TransactionId(NamedTuple):
    """Idempotency key for a write. `number` must strictly increase for each `source`."""

    source: str
    number: int = 0


class Table(Output):
    """A tabular output stored as a plain Parquet directory that any tool can read."""

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current table, or only the given `partitions` without listing the others.

        The DataFrame can be used to overwrite this table, but cannot be evaluated afterwards.
        """
        version = self._existing()
        directories = [self.root]
        if partitions is not None:
            partition_dirs = (
                self.root / f"{version.partition_by}={value}" for value in partitions
            )
            directories = [
                directory for directory in partition_dirs if directory.exists()
            ]
        return self._scan(version, directories).drop(BUCKET_COLUMN)

    def properties(self) -> dict[str, int]:
        """Return the table layout properties recorded by the latest write."""
        return self._current().properties

    def has(self, txn_id: TransactionId | None) -> bool:
        """Return whether the transaction has already been committed."""
        if txn_id is None:
            return False
        return txn_id.number <= self._current().deliveries.get(txn_id.source, -1)

    def stage(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        txn_id: TransactionId | None = None,
    ) -> "StagedRows":
        """Write `rows` to a staging directory, hidden until committed through `StagedRows`."""
        base_version = self._current()
        staging_dir = self._stage(
            lambda path: rows.write.parquet(path, partitionBy=partition_by)
        )
        return StagedRows(
            self, base_version, staging_dir, rows.schema, partition_by, txn_id
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        txn_id: TransactionId | None = None,
    ) -> None:
        """Overwrite the entire table with `rows`."""
        if not self.has(txn_id):
            self.stage(rows, partition_by, txn_id).replace_table()

    def recreate(self, schema: StructType) -> None:
        """Replace the table with an empty one using `schema`, and clear its transaction IDs."""
        base_version = Version(self._current().number)
        empty_dir = self._stage(
            lambda path: Location(self.root.spark, path).make_folder()
        )
        StagedRows(self, base_version, empty_dir, schema).replace_table()

    def ensure(self, schema: StructType) -> "Table":
        """Return this table, creating it empty if it does not exist."""
        if not self.exists():
            self.recreate(schema)
        return self

    def append(self, rows: DataFrame, txn_id: TransactionId | None = None) -> None:
        """Append `rows`, matching columns by name. The first append creates the table."""
        if self.has(txn_id):
            return
        base_version = self._current()
        if base_version.schema:
            schema = StructType.fromJson(base_version.schema).toNullable()
            if mismatched_columns := set(schema.names) ^ set(rows.columns):
                raise ValueError(
                    f"the rows and {self.root.uri} differ in the columns {sorted(mismatched_columns)}"
                )
            rows = rows.to(schema)
        self.stage(rows, base_version.partition_by, txn_id).append()

    def compact(self) -> None:
        """Compact the small files left by repeated appends, such as streaming writes."""
        base_version = self._existing()
        partition_columns = (
            [base_version.partition_by] if base_version.partition_by else []
        )
        rebalanced_df = self._scan(base_version, [self.root]).hint(
            "rebalance", *partition_columns
        )
        self.stage(rebalanced_df, *partition_columns).replace_table(
            **base_version.properties
        )

    def _scan(self, version: Version, directories: list[Location]) -> DataFrame:
        spark = self.root.spark
        schema = StructType.fromJson(version.schema)
        if not directories:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self.root.uri)
        return reader.parquet(*(directory.uri for directory in directories)).select(
            *schema.names
        )


class StagedRows(NamedTuple):
    """A staged, uncommitted write. Each commit method takes the new table `properties`."""

    table: Table
    before: Version
    folder: OwnFolder
    schema: StructType
    partition_by: str | None = None
    delivery: TransactionId | None = None

    def replace_table(self, **properties: int) -> None:
        self._publish(self.table.swap_moves(self.before, self.folder), properties)

    def replace_partitions(
        self, clear: Iterable[object] = (), **properties: int
    ) -> list[str]:
        """Overwrite the partitions present in the staged data and return their values.

        Other partitions are left unchanged, or dropped if their value is in `clear`.
        """
        if self.before.number and self.before.partition_by != self.partition_by:
            raise ValueError(
                f"{self.table.root.uri} is not divided by {self.partition_by}"
            )
        values = [name.partition("=")[2] for name in self._partitions()]
        subdirs = (
            f"{self.partition_by}={value}" for value in {*values, *map(str, clear)}
        )
        swaps = (
            self.table.swap_moves(self.before, self.folder, subdir)
            for subdir in subdirs
        )
        self._publish([move for swap in swaps for move in swap], properties)
        return values

    def append(self, **properties: int) -> None:
        moves = [
            self.table.move(
                self.folder / subdir / name, self.table.root / subdir / name
            )
            for subdir in (self._partitions() if self.partition_by else [""])
            for name in (self.folder / subdir).children()
            if name.endswith(".parquet")
        ]
        self._publish(moves, properties)

    def _partitions(self) -> list[str]:
        return [
            name
            for name in self.folder.children()
            if name.startswith(f"{self.partition_by}=")
        ]

    def _publish(self, moves: list[Move], properties: dict[str, int]) -> None:
        if not self.before.number:
            moves = self.table.swap_moves(self.before, self.folder)
        self.table.publish(
            self.before,
            moves,
            schema=self.schema.jsonValue(),
            partition_by=self.partition_by,
            properties=properties,
            deliveries=self.before.deliveries
            | dict([self.delivery] if self.delivery else []),
        )
        self.folder.remove()


class Warehouse:
    """The root directory for a deployment's tables, reports, models and streaming checkpoints."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space for a one-off run."""
        return cls(spark, create_scratch_folder(spark, "warehouse").uri)

    def table(self, name: str) -> Table:
        return Table(self.root, name)

    def output(self, name: str) -> Output:
        return Output(self.root, name)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def names(self) -> list[str]:
        """List the names of all outputs, including those with only uncommitted writes."""
        return (self.root / HISTORY).children()

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage several table overwrites concurrently and commit only after all are staged."""
        writes = [partial(self.table(name).stage, df) for name, df in tables.items()]
        for staged in run_concurrently(self.spark, writes):
            staged.replace_table()

    def superseded(self) -> list[str]:
        """List all directories that a retention job may delete while no other job is running."""
        return [
            path for name in self.names() for path in self.output(name).superseded()
        ]
