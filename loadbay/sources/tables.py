"""Atomic loads into file-based tables that persist across processes without an external metastore.

Overwriting a file-based table deletes its files before the new ones exist, so a failed run would leave
it empty. Instead, each load writes to a new folder under ``<database folder>/<table>.loads``, records
that folder in a small commit file, and updates the table's location in the catalog. A process with an
in-memory catalog re-registers the table from the commit log on first access. Previous folders are
retained, so in-flight readers can finish and any load can be restored.

A table can also be identified by a path. It is then stored entirely in that folder, with no catalog entry.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from loadbay.errors import LoadRejectedError
from loadbay.operators.conform import conform_to_schema, is_repeated
from loadbay.sources.commits import CommitLog
from loadbay.sources.storage import (
    NewFolder,
    children,
    exists,
    make_folder,
    qualify_path,
)

# Spark's catalog does not preserve nullability for file-based tables, so it is stored in column comments.
_REQUIRED, _REPEATED = "[required]", "[repeated]"

_FILE_FORMATS = {"parquet", "orc", "json", "avro"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _TableInfo:
    """Metadata for the target table of a load. The table may not exist yet."""

    spark: SparkSession
    name: str
    exists: bool
    schema: StructType
    loads: str
    file_format: str = "parquet"
    partition_column: str | None = None

    @cached_property
    def log(self) -> CommitLog:
        return CommitLog(self.loads)

    def execute(self, statement: str, **params) -> None:
        if not _is_path(self.name):
            self.spark.sql(statement, {"table": self.name, **params})

    def register(self, location: str) -> None:
        partition_clause = (
            f"PARTITIONED BY (`{self.partition_column}`)"
            if self.partition_column
            else ""
        )
        _register_database(self.spark, self.name)
        self.execute(
            f"CREATE TABLE IDENTIFIER(:table) ({_modes_to_comments(self.schema).toDDL()}) "
            f"USING {self.file_format} {partition_clause} LOCATION :location",
            location=location,
        )

    def point_partition(
        self, value: int | None, location: str | None, present: bool
    ) -> None:
        """Add or relocate a catalog partition, or drop it if ``location`` is None. Data files are not modified."""
        spec = f"PARTITION (`{self.partition_column}` = {'null' if value is None else int(value)})"
        if location is None:
            self.execute(f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS {spec}")
        else:
            alter_clause = f"{spec} SET" if present else f"ADD {spec}"
            self.execute(
                f"ALTER TABLE IDENTIFIER(:table) {alter_clause} LOCATION :uri",
                uri=location,
            )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).mode("append")

    def commit(self, action: str, **commit_metadata: Any) -> None:
        table_metadata = {
            "schema": self.schema.jsonValue(),
            "format": self.file_format,
            "partitioned_by": self.partition_column,
        }
        self.log.append({"action": action, **table_metadata, **commit_metadata})

    def publish(self, location: str, action: str, **commit_metadata: Any) -> None:
        self.commit(
            action, location=location, is_first=not self.exists, **commit_metadata
        )
        if self.exists:
            self.execute(
                "ALTER TABLE IDENTIFIER(:table) SET LOCATION :uri", uri=location
            )
        else:
            self.register(location)


def _is_path(table: str) -> bool:
    return "/" in table


def _uses_in_memory_catalog(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation") == "in-memory"


def _register_database(spark: SparkSession, table: str) -> None:
    database = table.rpartition(".")[0]
    if database and not _is_path(table) and _uses_in_memory_catalog(spark):
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
            {"database": database},
        )


def _table_from_commit(
    spark: SparkSession, name: str, commit: Mapping[str, Any]
) -> _TableInfo:
    schema = StructType.fromJson(commit["schema"])
    return _TableInfo(
        spark,
        name,
        True,
        schema,
        _loads_folder(spark, name),
        commit["format"],
        commit["partitioned_by"],
    )


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether the table or view exists, re-registering it if a previous process created it."""
    if _is_path(table):
        return last_commit(spark, table) is not None
    if spark.catalog.tableExists(table):
        return True
    commits = table_history(spark, table) if _uses_in_memory_catalog(spark) else []
    if commits and "query" in commits[-1]:
        open_table(spark, commits[-1]["over"])
        spark.sql(f"CREATE VIEW {table} AS {commits[-1]['query']}")
    elif commits:
        target = _table_from_commit(spark, table, commits[-1])
        target.register(commits[0 if target.partition_column else -1]["location"])
        for value, location in dict(
            change for commit in commits for change in commit.get("partitions", [])
        ).items():
            if location is not None:
                target.point_partition(value, location, present=False)
    return bool(commits)


def open_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the current version of a table, regardless of which process loaded it."""
    if not table_exists(spark, table):
        raise LoadRejectedError(f"table {table} does not exist")
    if not _is_path(table):
        return spark.table(table)
    commit = last_commit(spark, table)
    return spark.read.load(
        commit["location"], commit["format"], StructType.fromJson(commit["schema"])
    )


def table_history(spark: SparkSession, table: str) -> list[dict]:
    """Return a table's commits, oldest first, each with its ``number``, ``action`` and timestamp ``at``."""
    return CommitLog(_loads_folder(spark, table)).since_creation()


def last_commit(spark: SparkSession, table: str) -> dict | None:
    return CommitLog(_loads_folder(spark, table)).last()


def _resolve_table(
    spark: SparkSession,
    name: str,
    create_as: StructType | None,
    partition_column: str | None = None,
) -> _TableInfo:
    if _is_path(name) and partition_column:
        raise LoadRejectedError(
            f"a partitioned table needs a name, not a path like {name}"
        )
    if not table_exists(spark, name):
        if create_as is None:
            raise LoadRejectedError(f"table {name} does not exist")
        return _TableInfo(
            spark,
            name,
            False,
            create_as,
            _loads_folder(spark, name),
            partition_column=partition_column,
        )
    if _is_path(name):
        return _table_from_commit(spark, name, last_commit(spark, name))

    table_metadata = _describe_table(spark, name)
    file_format = table_metadata.get("provider", "").lower()
    if file_format not in _FILE_FORMATS or table_metadata.get("num_buckets"):
        raise LoadRejectedError(
            f"{name} is not an unbucketed table of {sorted(_FILE_FORMATS)} files"
        )
    if table_metadata.get("partition_columns", [None]) != [partition_column]:
        raise LoadRejectedError(
            f"table {name} must be partitioned by {partition_column or 'nothing'}"
        )
    schema = _modes_from_comments(spark.table(name).schema)
    return _TableInfo(
        spark,
        name,
        True,
        schema,
        _loads_folder(spark, name),
        file_format,
        partition_column,
    )


def _loads_folder(spark: SparkSession, table: str) -> str:
    if _is_path(table):
        return qualify_path(spark, table)
    database, _, name = table.replace("`", "").lower().rpartition(".")
    database = database or spark.catalog.currentDatabase()
    if _uses_in_memory_catalog(spark) and not spark.catalog.databaseExists(database):
        return f"{qualify_path(spark, spark.conf.get('spark.sql.warehouse.dir'))}/{database}.db/{name}.loads"
    return f"{spark.catalog.getDatabase(database).locationUri}/{name}.loads"


@contextmanager
def _stage_load(target: _TableInfo) -> Iterator[str]:
    """Yield a staging folder not yet visible to readers. Discard it if the block fails before committing."""
    staging = NewFolder(target.loads, "load")
    commit_file = target.log.next_file
    try:
        yield staging.uri
    except BaseException:
        if not exists(commit_file):
            staging.discard()
        raise


def _describe_table(spark: SparkSession, table: str, partition_spec: str = "") -> dict:
    description_df = spark.sql(
        f"DESCRIBE EXTENDED IDENTIFIER(:table) {partition_spec} AS JSON",
        {"table": table},
    )
    return json.loads(description_df.first()[0])


def _modes_to_comments(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_modes_to_comments(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    annotated_schema = StructType()
    for field in data_type:
        modes = _REQUIRED * (not field.nullable) + _REPEATED * is_repeated(
            field.dataType
        )
        metadata = (
            {"comment": modes + field.metadata.get("comment", "")}
            if modes
            else field.metadata
        )
        annotated_schema.add(
            field.name, _modes_to_comments(field.dataType), metadata=metadata
        )
    return annotated_schema


def _modes_from_comments(data_type: DataType, repeated: bool = False) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _modes_from_comments(data_type.elementType), containsNull=not repeated
        )
    if not isinstance(data_type, StructType):
        return data_type
    declared_schema = StructType()
    for field in data_type:
        comment = field.metadata.get("comment", "")
        field_type = _modes_from_comments(field.dataType, _REPEATED in comment)
        declared_schema.add(field.name, field_type, nullable=_REQUIRED not in comment)
    return declared_schema


def table_schema(spark: SparkSession, table: str) -> StructType:
    """Return the schema enforced on loads, including required and repeated field modes."""
    return _resolve_table(spark, table, None).schema


def create_table(
    spark: SparkSession, table: str, schema: StructType, location: str | None = None
) -> None:
    """Create an empty table, or one backed by the Parquet data at ``location``, which loads never modify."""
    target = _resolve_table(spark, table, schema)
    if target.exists:
        raise LoadRejectedError(f"table {table} exists already")
    target.publish(
        (
            qualify_path(spark, location)
            if location
            else NewFolder(target.loads, "load").uri
        ),
        "create",
    )


def create_view(
    spark: SparkSession, view: str, query: str, over: str, **commit_metadata: Any
) -> None:
    """Create a view on the base table ``over`` if it does not exist. The view persists across processes."""
    if not table_exists(spark, view):
        commit = {
            "action": "create",
            "is_first": True,
            "query": query,
            "over": over,
            **commit_metadata,
        }
        CommitLog(_loads_folder(spark, view)).append(commit)
        spark.sql(f"CREATE VIEW {view} AS {query}")


def replace_table(df: DataFrame, table: str) -> None:
    """Replace all rows of an existing table, matching columns by name.

    The table's schema never changes, and its existing rows are preserved if the load is rejected or fails.
    """
    load_table(df, table)


def create_or_replace_table(
    df: DataFrame, table: str, schema: StructType | None = None
) -> None:
    """Like :func:`replace_table`, but create a missing table with ``schema``, defaulting to that of ``df``."""
    load_table(df, table, create_as=schema or df.schema.toNullable())


class PendingLoad(NamedTuple):
    """A staged load. Its rows become visible to readers as soon as ``commit_file`` exists."""

    publish: Callable[[], None]
    commit_file: str


@contextmanager
def pending_load(
    df: DataFrame,
    table: str,
    create_as: StructType | None = None,
    **commit_metadata: Any,
) -> Iterator[PendingLoad]:
    """Stage a table overwrite for the caller to publish. ``commit_metadata`` is recorded in the commit."""
    target = _resolve_table(df.sparkSession, table, create_as)
    if create_as is not None and create_as != target.schema:
        df = conform_to_schema(df, create_as)
    writer = target.writer(conform_to_schema(df, target.schema))
    with _stage_load(target) as location:
        writer.save(location)
        yield PendingLoad(
            partial(target.publish, location, "load", **commit_metadata),
            target.log.next_file,
        )


def load_table(
    df: DataFrame,
    table: str,
    create_as: StructType | None = None,
    rejects: DataFrame | None = None,
    **commit_metadata: Any,
) -> None:
    """Overwrite a table and, if ``rejects`` is given, its quarantine table.

    Both are staged before either is published.
    """
    with pending_load(df, table, create_as, **commit_metadata) as load:
        if rejects is not None:
            replace_quarantine(rejects, quarantine_table_name(table))
        load.publish()


def restore_load(spark: SparkSession, table: str, version: int) -> None:
    """Restore a table's rows as of commit number ``version``. No data is copied."""
    target = _resolve_table(spark, table, None)
    location = next(
        (
            commit["location"]
            for commit in table_history(spark, table)
            if commit["number"] == version
        ),
        None,
    )
    if location is None or not exists(location):
        raise LoadRejectedError(
            f"table {table} has no finished load {version}, or it has been expired"
        )
    target.publish(location, "restore", restores=version)


def add_columns(
    spark: SparkSession, table: str, columns: Sequence[StructField]
) -> None:
    """Add nullable columns, which are null for existing rows. No data is rewritten."""
    if columns:
        target = _resolve_table(spark, table, None)
        evolved_target = replace(target, schema=StructType([*target.schema, *columns]))
        evolved_target.commit("widen", location=_current_location(spark, table))
        evolved_target.execute(
            f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({StructType(list(columns)).toDDL()})"
        )


def _current_location(spark: SparkSession, table: str) -> str:
    return (
        last_commit(spark, table) if _is_path(table) else _describe_table(spark, table)
    )["location"]


@contextmanager
def pending_quarantine(rejects: DataFrame, table: str) -> Iterator[PendingLoad]:
    """Stage a :func:`pending_load` into a quarantine table, creating it or adding columns as needed."""
    spark = rejects.sparkSession
    schema = rejects.schema.toNullable()
    if table_exists(spark, table):
        existing_columns = open_table(spark, table).columns
        add_columns(
            spark,
            table,
            [field for field in schema if field.name not in existing_columns],
        )
    with pending_load(rejects, table, schema) as load:
        yield load


def replace_quarantine(rejects: DataFrame, table: str) -> None:
    with pending_quarantine(rejects, table) as load:
        load.publish()


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that stores rows rejected by loads into ``table``."""
    return f"{table.rstrip('/')}_rejects"


def fail_on_rejects(rejects: DataFrame) -> None:
    """Enforce strict mode: raise an error with a sample row if any rows were rejected."""
    sample_row = rejects.first()
    if sample_row is not None:
        raise LoadRejectedError(f"rejected input: {sample_row.asDict()}")


def partitions(spark: SparkSession, table: str) -> set[int | None]:
    """Return the published partition values of a table partitioned by a single integer column."""
    if not table_exists(spark, table):
        return set()
    partition_rows = spark.sql(
        "SHOW PARTITIONS IDENTIFIER(:table)", {"table": table}
    ).collect()
    values = (row.partition.partition("=")[2] for row in partition_rows)
    return {None if value == _NULL_PARTITION else int(value) for value in values}


def replace_partitions(
    df: DataFrame,
    table: str,
    partition_column: str,
    values: Sequence[int | None],
    on_published: Callable[[int | None], None] | None = None,
    superseding: Sequence[int] = (),
) -> None:
    """Write ``df`` in one pass, then publish each partition in ``values`` in a separate commit.

    A value with no rows gets an empty partition. The table is created if it does not exist. The
    partitions in ``superseding`` are dropped in the same commit.
    """
    spark = df.sparkSession
    target = _resolve_table(spark, table, df.schema.toNullable(), partition_column)
    df = conform_to_schema(df, target.schema)
    with _stage_load(target) as root:
        locations = {
            v: f"{root}/{partition_column}={_NULL_PARTITION if v is None else v}"
            for v in values
        }
        if len(values) == 1:
            # Write a single partition directly to avoid the sort that partitionBy requires.
            partition_df = df.filter(df[partition_column].eqNullSafe(values[0]))
            target.writer(partition_df.drop(partition_column)).save(
                locations[values[0]]
            )
        else:
            target.writer(df).partitionBy(partition_column).save(root)
    if not target.exists:
        target.publish(NewFolder(target.loads, "root").uri, "create")
    existing_partitions = partitions(spark, table)
    for value, location in locations.items():
        make_folder(location)
        changes = [
            (value, location),
            *((superseded, None) for superseded in superseding),
        ]
        target.commit("load", partitions=changes)
        for changed_value, new_location in changes:
            target.point_partition(
                changed_value, new_location, changed_value in existing_partitions
            )
        if on_published is not None:
            on_published(value)


def sync_metastore(spark: SparkSession, table: str) -> None:
    """Reapply a partitioned table's last commit to the metastore, in case the writer crashed mid-update."""
    if (
        table_exists(spark, table)
        and (commit := last_commit(spark, table))
        and "partitions" in commit
    ):
        target = _table_from_commit(spark, table, commit)
        existing_partitions = partitions(spark, table)
        for value, location in commit["partitions"]:
            target.point_partition(value, location, value in existing_partitions)


def unused_loads(spark: SparkSession, table: str) -> list[str]:
    """Return the load folders that the table no longer references, oldest first.

    They can be expired once no reader or rollback needs them. Call this only while no load is running.
    """
    open_table(spark, table)
    in_use = {CommitLog.FOLDER, *_current_location(spark, table).split("/")}
    for column in (
        []
        if _is_path(table)
        else _describe_table(spark, table).get("partition_columns", [])
    ):
        for value in partitions(spark, table):
            spec = f"PARTITION (`{column}` = '{_NULL_PARTITION if value is None else value}')"
            in_use.update(_describe_table(spark, table, spec)["location"].split("/"))
    loads_uri = _loads_folder(spark, table)
    return sorted(
        f"{loads_uri}/{entry.base_name}"
        for entry in children(loads_uri)
        if entry.base_name not in in_use
    )
