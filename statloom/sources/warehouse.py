"""Warehouse tables: a Spark catalog database with all files under one root directory."""

import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from statloom.functions.expressions import quoted
from statloom.sources import files
from statloom.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options shared by its reader and writer."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")

_STAGING_PREFIX = "_staged_"
_CREATE_VIEW = "CREATE OR REPLACE VIEW"


class Warehouse:
    """Creates, loads and replaces external tables so that failed writes leave existing data intact.

    Spark can't update a Parquet table in place, and its overwrite mode deletes before it writes.
    New data is therefore written to a new directory, and the table location is switched once the
    write completes. Files are never deleted; :meth:`unused_folders` lists what a retention job can
    remove.

    Spark's default catalog is in-memory, so each table's DDL is also persisted under the root and
    used to sync the catalog when a warehouse is opened. Concurrent writes to the same table are
    not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = (
            f"statloom_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        )
        # Dropping a database deletes its directory, so table data must be stored outside it.
        statement = f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :folder"
        spark.sql(statement, {"folder": f"{self.root}/database"})
        self._restore_definitions()

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, prefix))

    def sql_name(self, name: str) -> str:
        """Validate a table name and return its database-qualified form for use in SQL."""
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"a table name has lower-case letters, digits and _, not {name!r}"
            )
        return f"{self.database}.{name}"

    def table_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
        names = (table.tableName for table in tables if not table.isTemporary)
        return sorted(name for name in names if not name.startswith(_STAGING_PREFIX))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.sql_name(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.sql_name(name))

    def create(
        self, name: str, schema_ddl: str, file_format: FileFormat = PARQUET
    ) -> None:
        """Create an empty table from a DDL schema string, which may include ``DEFAULT`` values."""
        self._create(
            self.sql_name(name), schema_ddl, file_format, self._new_location(name), {}
        )
        self._save_definition(name, self._definition(name))

    def create_like(self, name: str, template_df: DataFrame) -> None:
        """Create an empty table with a DataFrame's columns and types, without reading its data."""
        self.create(name, _column_definitions(template_df))

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view over the warehouse's tables."""
        statement = f"{_CREATE_VIEW} {self.sql_name(name)} AS {query}"
        self.spark.sql(statement)
        self._save_definition(name, statement)

    def drop(self, name: str) -> None:
        """Drop a table if it exists, keeping its data files."""
        if self.exists(name):
            statement = f"DROP TABLE IF EXISTS {self.sql_name(name)}"
            self.spark.sql(statement)
            self._save_definition(name, statement)

    def insert(self, name: str, df: DataFrame) -> None:
        """Append rows by column name. Omitted columns get their default value or null."""
        self._insert(self.sql_name(name), df)

    def insert_values(
        self, name: str, columns: Sequence[str], values: Sequence[tuple]
    ) -> None:
        """Append one or more literal rows for the listed columns, in one write."""
        literal_rows = F.array(*(F.struct(*map(F.lit, row)) for row in values))
        self.insert(name, self.spark.tvf.inline(literal_rows).toDF(*columns))

    def replace(
        self, name: str, df: DataFrame, file_format: FileFormat = PARQUET
    ) -> DataFrame:
        """Create a table or replace its definition and contents. Returns the stored table."""
        location = self._new_location(name)
        with self._staged(name, _column_definitions(df), file_format, location, {}):
            _write(df, file_format, location)
        return self.read(name)

    def reload(
        self, name: str, schema_ddl: str, df: DataFrame, properties: Mapping
    ) -> None:
        """Like :meth:`replace`, but take a DDL schema and load rows as in :meth:`insert`."""
        with self._staged(
            name, schema_ddl, PARQUET, self._new_location(name), properties
        ) as table:
            self._insert(table, df)

    def rewrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a Parquet table's contents but keep its types, defaults and properties.

        ``df`` may be derived from the table itself. Returns the stored table.
        """
        schema = self.read(name).schema
        location = self._new_location(name)
        casts = (F.col(quoted(column.name)).cast(column.dataType) for column in schema)
        _write(df.select(*casts).toDF(*schema.names), PARQUET, location)
        self._alter(name, "SET LOCATION :location", location=location)
        return self.read(name)

    def get_property(self, name: str, key: str) -> str | None:
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.sql_name(name)}"
        ).collect()
        return dict(properties).get(key)

    def set_property(self, name: str, key: str, value: str) -> None:
        self._alter(name, "SET TBLPROPERTIES (:key = :value)", key=key, value=value)

    def unused_folders(self, name: str) -> list[str]:
        """List a table's unreferenced data directories from previous versions and failed writes."""
        ddl = self._definition(name) if self.exists(name) else ""
        folder = f"{self.root}/tables/{name}"
        versions = files.list_names(self.spark, folder)
        return [f"{folder}/{version}" for version in versions if version not in ddl]

    def _new_location(self, name: str) -> str:
        self.sql_name(name)
        return f"{self.root}/tables/{name}/{uuid.uuid4().hex}"

    def _create(
        self,
        table: str,
        schema_ddl: str,
        file_format: FileFormat,
        location: str,
        properties: Mapping,
    ) -> None:
        def format_clause(keyword: str, entries: Mapping[str, str]) -> str:
            assignments = ", ".join(
                f"{key!r} = {value!r}" for key, value in entries.items()
            )
            return f"{keyword} ({assignments})" if entries else ""

        files.make_folder(self.spark, location)
        self.spark.sql(
            f"CREATE TABLE {table} ({schema_ddl}) USING {file_format.name} LOCATION :location "
            f"{format_clause('OPTIONS', file_format.options)} {format_clause('TBLPROPERTIES', properties)}",
            {"location": location},
        )

    def _insert(self, table: str, df: DataFrame) -> None:
        # A micro-batch belongs to its stream's session, and each session caches file listings.
        df.sparkSession.catalog.refreshTable(table)
        df.sparkSession.sql(f"INSERT INTO {table} BY NAME TABLE {{rows}}", rows=df)
        self.spark.catalog.refreshTable(table)

    @contextmanager
    def _staged(
        self,
        name: str,
        schema_ddl: str,
        file_format: FileFormat,
        location: str,
        properties: Mapping,
    ) -> Iterator[str]:
        """Yield a staging table that replaces ``name`` if the block succeeds."""
        staging_table = f"{self.database}.{_STAGING_PREFIX}{uuid.uuid4().hex}"
        self._create(staging_table, schema_ddl, file_format, location, properties)
        try:
            yield staging_table
            self._publish(staging_table, name, location)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")

    def _publish(self, staging_table: str, name: str, location: str) -> None:
        """Publish a staging table, atomically if only the data changed. Roll back on any error."""
        old_ddl = self._definition(name) if self.exists(name) else None
        new_ddl = (
            old_ddl and self.spark.sql(f"SHOW CREATE TABLE {staging_table}").first()[0]
        )
        try:
            if old_ddl and _strip_name_and_location(
                old_ddl
            ) == _strip_name_and_location(new_ddl):
                self._alter(name, "SET LOCATION :location", location=location)
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(name)}")
                self.spark.sql(
                    f"ALTER TABLE {staging_table} RENAME TO {self.sql_name(name)}"
                )
                self._save_definition(name, self._definition(name))
        except Exception:
            self._reset(name, old_ddl)
            raise

    def _alter(self, name: str, clause: str, **parameters: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name(name)} {clause}", parameters)
        self._save_definition(name, self._definition(name))

    def _definition(self, name: str) -> str:
        return self.spark.sql(f"SHOW CREATE TABLE {self.sql_name(name)}").collect()[0][
            0
        ]

    def _save_definition(self, name: str, statement: str) -> None:
        files.add_numbered_file(
            self.spark, f"{self.root}/definitions/{name}", ".sql", statement
        )

    def _restore_definitions(self) -> None:
        # Unlike a metastore, an in-memory catalog doesn't see changes made by other applications.
        can_be_stale = (
            self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        view_ddls = []
        for name, saved_ddl in self._saved_definitions():
            if saved_ddl.startswith(_CREATE_VIEW):
                view_ddls.append(saved_ddl)
            elif not self.exists(name) or (
                can_be_stale and self._definition(name) != saved_ddl
            ):
                self._reset(name, saved_ddl)
        for saved_ddl in view_ddls:
            self.spark.sql(saved_ddl)

    def _reset(self, name: str, ddl: str | None) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(name)}")
        if ddl:
            self.spark.sql(ddl)

    def _saved_definitions(self) -> Iterator[tuple[str, str]]:
        for name in files.list_names(self.spark, f"{self.root}/definitions"):
            folder = f"{self.root}/definitions/{name}"
            if latest_file := files.get_latest_numbered_file(self.spark, folder):
                yield name, files.read_text(self.spark, f"{folder}/{latest_file}")


def _column_definitions(df: DataFrame) -> str:
    """Return DDL for a DataFrame's column names and types, without defaults or constraints."""
    schema = StructType(
        [StructField(column.name, column.dataType) for column in df.schema]
    )
    return schema.toNullable().toDDL()


def _write(df: DataFrame, file_format: FileFormat, location: str) -> None:
    df.write.format(file_format.name).options(**file_format.options).save(
        location, mode="append"
    )


def _strip_name_and_location(ddl: str) -> str:
    return re.sub(r"\ACREATE TABLE \S+|\nLOCATION .*", "", ddl)
