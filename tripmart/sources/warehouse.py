"""The warehouse: a database of managed Parquet tables in the session's catalog.

Tables with a ``pickup_month`` column are partitioned by it, so a month is read, overwritten or
dropped without touching the others. Parquet tables have no locks: run only one writer job per
table at a time.
"""

import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tripmart.months import MONTH_PATTERN, validate_months
from tripmart.runtime import scratch_folder
from tripmart.schema import FACT_TABLE, PICKUP_MONTH, ZONE_TABLE
from tripmart.storage import Storage, join

# Matches staging table names. The catalog lists a staging table only once it is fully written.
_STAGING_TABLE_PATTERN = re.compile(r"(\w+)__next_[0-9a-f]{32}")
# Suffix of the marker view for a renamed table whose partition metadata still needs syncing.
_UNSYNCED_SUFFIX = "__unsynced"


@dataclass(frozen=True)
class Warehouse:
    """A handle on the database that holds the star schema."""

    spark: SparkSession
    database: str
    _locations: dict[str, str] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def create(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> "Warehouse":
        """Open a warehouse, creating its database if it does not exist.

        Any interrupted table swap is completed.
        """
        warehouse = cls(spark, database)
        if spark.catalog.databaseExists(_quote_identifier(database)):
            warehouse._recover()
            return warehouse
        statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
        if location is not None:
            statement += (
                f" LOCATION {_quote_literal(Storage(spark).qualified(location))}"
            )
        spark.sql(statement)
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a scratch directory for trial runs."""
        return cls.create(
            spark, f"tripmart_{uuid.uuid4().hex}", scratch_folder(spark, "warehouse")
        )

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._name(table))

    def facts(self) -> DataFrame:
        """Read the fifteen fact columns, plus ``pickup_date`` and ``pickup_month`` for pruning."""
        return self.read(FACT_TABLE)

    def zones(self) -> DataFrame | None:
        """Return the zone dimension, or ``None`` if it has not been loaded."""
        return self.read(ZONE_TABLE) if self.has(ZONE_TABLE) else None

    def months(self, table: str) -> set[str]:
        """Return a table's month partitions from the catalog, including empty ones."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self._name(table)}").collect()
        return set(
            re.findall(MONTH_PATTERN, " ".join(row.partition for row in partitions))
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows without deduplicating them, creating the table if needed."""
        _writer(df).mode("append").saveAsTable(self._name(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite an entire table with ``df``.

        An existing table is swapped for a fully written staging table. It stays readable during
        the write and is left intact if the write fails, and ``df`` may be derived from it.
        """
        if not self.has(table):
            _writer(df).saveAsTable(self._name(table))
            return
        self._drop_successors(table)
        staging_table = f"{table}__next_{uuid.uuid4().hex}"
        _writer(df).saveAsTable(self._name(staging_table))
        self._drop(table)
        self._promote(staging_table, table)

    def replace_months(
        self,
        table: str,
        df: DataFrame,
        filled: Collection[str],
        emptied: Collection[str] = (),
    ) -> None:
        """Overwrite the given month partitions of an existing table, leaving the rest untouched.

        ``filled`` lists the months present in ``df``, and ``emptied`` the months to truncate.
        Spark stages the new files and swaps each partition directory on commit, so a failed
        write changes nothing, and different months can be written concurrently.
        """
        if filled:
            writer = (
                _writer(df)
                .mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
            )
            # Only a write by path honours the option; a write by name would clear every partition.
            writer.save(self.location(table))
        if emptied:
            self.drop_months(table, emptied)
        if filled or emptied:
            partitions = " ".join(_partition_specs([*filled, *emptied]))
            self.spark.sql(
                f"ALTER TABLE {self._name(table)} ADD IF NOT EXISTS {partitions}"
            )
            self.spark.catalog.refreshTable(self._name(table))

    def drop_months(self, table: str, months: Collection[str]) -> None:
        """Drop month partitions without scanning the table. Missing partitions are ignored."""
        partitions = ", ".join(_partition_specs(months))
        self.spark.sql(f"ALTER TABLE {self._name(table)} DROP IF EXISTS {partitions}")

    def drop(self, table: str) -> None:
        """Drop a managed table and its data, if it exists."""
        self._drop_successors(table)
        self._drop(table)

    def location(self, table: str) -> str:
        """Return a table's storage location from the catalog."""
        if table not in self._locations:
            details = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self._name(table)}"
            ).collect()
            self._locations[table] = {row.col_name: row.data_type for row in details}[
                "Location"
            ]
        return self._locations[table]

    def _tables(self) -> list[str]:
        tables_df = self.spark.sql(f"SHOW TABLES IN {_quote_identifier(self.database)}")
        return [row.tableName for row in tables_df.collect()]

    def _successors(self) -> dict[str, str]:
        """Map each pending staging table to its target table."""
        return {
            match[0]: match[1]
            for match in map(_STAGING_TABLE_PATTERN.fullmatch, self._tables())
            if match
        }

    def _promote(self, staging_table: str, table: str) -> None:
        is_partitioned = PICKUP_MONTH in self.read(staging_table).columns
        if is_partitioned:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._name(table + _UNSYNCED_SUFFIX)} AS SELECT 1 n"
            )
        self.spark.sql(
            f"ALTER TABLE {self._name(staging_table)} RENAME TO {self._name(table)}"
        )
        if is_partitioned:
            self._sync_partitions(table)

    def _sync_partitions(self, table: str) -> None:
        # Not every catalog updates partition locations when a table is renamed.
        if self.has(table):
            self.spark.sql(f"REPAIR TABLE {self._name(table)} SYNC PARTITIONS")
        self.spark.sql(f"DROP VIEW IF EXISTS {self._name(table + _UNSYNCED_SUFFIX)}")

    def _recover(self) -> None:
        for staging_table, table in self._successors().items():
            if not self.has(table):
                self._promote(staging_table, table)
        for name in self._tables():
            if name.endswith(_UNSYNCED_SUFFIX):
                self._sync_partitions(name.removesuffix(_UNSYNCED_SUFFIX))

    def _drop_successors(self, table: str) -> None:
        """Drop a table's orphaned staging tables so that recovery cannot promote them later."""
        for staging_table, target_table in self._successors().items():
            if target_table == table.lower():
                self._drop(staging_table)

    def _drop(self, table: str) -> None:
        self._locations.pop(table, None)
        self.spark.sql(f"DROP TABLE IF EXISTS {self._name(table)}")

    def _name(self, table: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"


def month_folder(table_location: str, month: str) -> str:
    """Return the partition directory for one month of a table."""
    return join(table_location, f"{PICKUP_MONTH}={month}")


def _writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.format("parquet")
    return writer.partitionBy(PICKUP_MONTH) if PICKUP_MONTH in df.columns else writer


def _partition_specs(months: Collection[str]) -> list[str]:
    return [
        f"PARTITION ({PICKUP_MONTH} = '{month}')" for month in validate_months(months)
    ]


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"A name may hold only letters, digits and underscores, got {name!r}"
        )
    return f"`{name}`"


def _quote_literal(value: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'"
