"""Parquet catalog tables with staged writes, so readers never see partially written data.

Overwriting a Parquet table in place deletes its files before the new ones are committed. This module
always writes to a new directory first, then updates the catalog with ``SET LOCATION``. A failed job
leaves each partition either unchanged or fully replaced, and a job can read the table it overwrites.
"""

import hashlib
import re
from collections import defaultdict, deque
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import dropwhile
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.logic import any_of, is_in_values
from tillhouse.sources.files import ManagedFolder, glob_paths, escape_glob
from tillhouse.sources.scratch import create_scratch_dir

# Partition values as strings, in the order of the table's partition columns.
Partition = tuple[str | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DEFINITION_PROPERTY = "tillhouse.definition"
_VERSION_DIR_PREFIX = "version"

# Suffixes for a replacement table: _DRAFT while it is being built, _NEXT once it is ready to promote.
_DRAFT, _NEXT = "__draft", "__next"

# Retain the current version and the previous one, which a reader may still be scanning.
_RETAINED_VERSIONS = 2


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _sql_literal(value: str | None) -> str:
    return "NULL" if value is None else "'" + re.sub(r"(['\\])", r"\\\1", value) + "'"


def _column_definition(column: StructField) -> str:
    definition = f"{_quote_identifier(column.name)} {column.dataType.simpleString()}"
    comment = column.metadata.get("comment")
    return f"{definition} COMMENT {_sql_literal(comment)}" if comment else definition


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_sql_literal(name)} = {_sql_literal(value)}"
        for name, value in properties.items()
    )


def _parse_partition_path(subpath: str) -> Partition:
    values = [segment.partition("=")[2] for segment in subpath.split("/")]
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in values
    )


def _partition_clause(partition_by: Sequence[str], partition: Partition) -> str:
    values = [
        f"{_quote_identifier(name)} = {_sql_literal(value)}"
        for name, value in zip(partition_by, partition, strict=True)
    ]
    return f"PARTITION ({', '.join(values)})"


def get_partitions(df: DataFrame, partition_by: Sequence[str]) -> set[Partition]:
    """Return the distinct partition values in ``df``."""
    distinct_df = df.select(*partition_by).distinct()
    return {
        tuple(row)
        for row in distinct_df.select(
            [F.col(c).cast("string") for c in partition_by]
        ).collect()
    }


def filter_by_partitions(
    df: DataFrame, partition_by: Sequence[str], partitions: Iterable[Partition]
) -> DataFrame:
    """Filter to the given partitions, using simple predicates that allow metastore partition pruning."""
    (first_col, *other_cols), grouped_values, filters = (
        partition_by,
        defaultdict(list),
        [],
    )
    for value, *other_values in partitions:
        grouped_values[tuple(other_values)].append(value)
    for other_values, values in grouped_values.items():
        filters.append(is_in_values(df.schema[first_col], values))
        for column, value in zip(other_cols, other_values, strict=True):
            filters[-1] &= is_in_values(df.schema[column], [value])
    return df.filter(any_of(filters))


def _index_by_partition(
    paths: Iterable[str], partition_by: Sequence[str]
) -> dict[Partition, str]:
    return {
        _parse_partition_path(_partition_subpath(path, partition_by)): path
        for path in paths
    }


def _partition_subpath(path: str, partition_by: Sequence[str]) -> str:
    return "/".join(path.split("/")[-len(partition_by) :])


@dataclass(frozen=True)
class StagedTable:
    """Table data that is fully written but not yet published to the catalog."""

    table: str
    folder: ManagedFolder
    schema: StructType
    partition_by: tuple[str, ...] = ()
    comment: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        df = self.folder.spark.read.schema(self.schema).parquet(self.folder.path)
        return df.select([_quote_identifier(name) for name in self.schema.names])

    def partition_folders(self) -> dict[Partition, str]:
        """Map each staged partition to its directory."""
        pattern = "/".join("*=*" for _ in self.partition_by)
        return _index_by_partition(
            glob_paths(self.folder.spark, self.folder.path, pattern) if pattern else [],
            self.partition_by,
        )

    def definition(self) -> str:
        """Return the schema, format, partitioning and comment clauses of the ``CREATE TABLE`` statement."""
        clauses = [f"({', '.join(map(_column_definition, self.schema))}) USING parquet"]
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(_quote_identifier, self.partition_by))})"
            )
        if self.comment:
            clauses.append(f"COMMENT {_sql_literal(self.comment)}")
        return " ".join(clauses)

    def shape(self) -> str:
        return hashlib.sha256(self.definition().encode()).hexdigest()


class Warehouse:
    """A catalog database, created if it does not exist. Concurrent writes to a table are not supported."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        location_clause = f" LOCATION {_sql_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}{location_clause}"
        )
        self.location = spark.catalog.getDatabase(database).locationUri
        self._own_versions: dict[tuple[str, str], deque[ManagedFolder]] = defaultdict(
            deque
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty database in the shared scratch space. Its files last until the application exits."""
        location = create_scratch_dir(spark, "scratch")
        return cls(spark, location.rpartition("/")[2].replace("-", "_"), location)

    def name(self, table: str) -> str:
        """Return the quoted, qualified table name for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"

    def exists(self, table: str) -> bool:
        """Check whether the table exists, first completing any swap interrupted between the drop and the rename."""
        if self._is_listed(table):
            return True
        if self._is_listed(table + _NEXT):
            self._promote(table)
        return self._is_listed(table)

    def read(self, table: str) -> DataFrame:
        """Read the table, refreshing cached metadata to pick up writes from other applications."""
        if self.exists(table):
            self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def read_or_empty(self, table: str, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return (
            self.read(table)
            if self.exists(table)
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def properties(self, table: str) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect())

    def partitions(self, table: str, **spec: str) -> set[Partition]:
        """Return the table's partitions, optionally filtered by a partial partition spec."""
        if not self.exists(table):
            return set()
        partition_clause = (
            _partition_clause(list(spec), tuple(spec.values())) if spec else ""
        )
        rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name(table)} {partition_clause}"
        ).collect()
        # Filter again: some metastores treat the values as patterns, where an underscore is a wildcard.
        candidates = (_parse_partition_path(row.partition) for row in rows)
        return {
            partition
            for partition in candidates
            if set(spec.values()) <= set(partition)
        }

    def live_folders(self, table: str) -> list[str]:
        """Return the table's current data directories from a single file listing. Their files are immutable."""
        return sorted(
            {unquote(file.rpartition("/")[0]) for file in self.read(table).inputFiles()}
        )

    def partition_sizes(
        self, table: str, partition_by: Sequence[str]
    ) -> dict[Partition, tuple[int, int]]:
        """Return the data file count and total bytes per partition, without opening any files."""
        paths = [escape_glob(path) for path in self.live_folders(table)]
        if not paths:
            return {}
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        subpath = F.substring_index(
            F.substring_index("path", "/", -len(partition_by) - 1),
            "/",
            len(partition_by),
        )
        sizes = files_df.groupBy(subpath).agg(F.count("*"), F.sum("length")).collect()
        return {
            _parse_partition_path(name): (count, size) for name, count, size in sizes
        }

    def superseded_folders(self, table: str) -> list[str]:
        """Return the version directories that the table does not reference, for a retention job to delete.

        This includes in-progress writes, so only delete them while no job is writing to the table.
        """
        in_use = {
            name
            for path in [self._location_of(table), *self.live_folders(table)]
            for name in path.split("/")
        }
        versions = glob_paths(
            self.spark, f"{self.location}/{table}", f"{_VERSION_DIR_PREFIX}-*"
        )
        return [path for path in versions if path.rpartition("/")[2] not in in_use]

    def drop(self, table: str) -> None:
        self._unlist(table + _NEXT)
        self._unlist(table)

    def stage(
        self,
        table: str,
        df_or_schema: DataFrame | StructType,
        partition_by: Sequence[str] = (),
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> StagedTable:
        """Write a new table version without publishing it. Passing a schema stages an empty table."""
        folder = ManagedFolder(
            self.spark, f"{self.location}/{table}", _VERSION_DIR_PREFIX
        )
        if isinstance(df_or_schema, DataFrame):
            df_or_schema.write.mode("append").partitionBy(*partition_by).parquet(
                folder.path
            )
        schema = (
            df_or_schema.schema if isinstance(df_or_schema, DataFrame) else df_or_schema
        )
        return StagedTable(
            table, folder, schema, tuple(partition_by), comment, properties or {}
        )

    def publish(self, staged: StagedTable) -> None:
        """Create or replace the table with the staged data and schema.

        An unpartitioned table that is new or has an unchanged definition is published in one catalog call.
        Any other table is built under a temporary name and renamed, so readers never see it incomplete.
        """
        table = staged.table
        qualified_name = self.name(staged.table)
        if staged.partition_by:
            self._succeed(staged, staged.partition_folders())
            return
        if not self.exists(table):
            self._create(table, staged, {})
        elif self.properties(table).get(_DEFINITION_PROPERTY) == staged.shape():
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_sql_literal(staged.folder.path)}"
            )
            if staged.properties:
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET TBLPROPERTIES ({_format_properties(staged.properties)})"
                )
        else:
            self._succeed(staged, {})
        self._retire_own_versions(staged, "")

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace the table with the data and schema of ``df``, and read it back from the catalog."""
        self.publish(self.stage(table, df, partition_by))
        return self.read(table)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        scope: Iterable[Partition] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop those in ``scope`` that receive no rows.

        Other partitions are untouched. The overwrite is atomic per partition, not across partitions. The
        catalog lookup is filtered by the values that all affected partitions share, such as their delivery.
        """
        staged = self.stage(table, df, partition_by)
        staged_paths = staged.partition_folders()
        if self.exists(table):
            self._switch_partitions(table, partition_by, staged_paths, set(scope))
        else:
            self._succeed(staged, staged_paths)
        for path in staged_paths.values():
            self._retire_own_versions(staged, _partition_subpath(path, partition_by))

    def _switch_partitions(
        self,
        table: str,
        partition_by: Sequence[str],
        staged_paths: Mapping[Partition, str],
        scope: set[Partition],
    ) -> None:
        values_by_column = dict(
            zip(
                partition_by,
                map(set, zip(*scope, *staged_paths, strict=True)),
                strict=False,
            )
        )
        common_spec = {
            column: min(values)
            for column, values in values_by_column.items()
            if len(values) == 1 and None not in values
        }
        existing = self.partitions(table, **common_spec) if values_by_column else set()
        self._add_partitions(
            table,
            partition_by,
            {p: staged_paths[p] for p in staged_paths.keys() - existing},
        )
        for partition in staged_paths.keys() & existing:
            alter_clause = f"{_partition_clause(partition_by, partition)} SET LOCATION {_sql_literal(staged_paths[partition])}"
            self.spark.sql(f"ALTER TABLE {self.name(table)} {alter_clause}")
        for partition in (existing & scope) - staged_paths.keys():
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} DROP {_partition_clause(partition_by, partition)}"
            )

    def exchange_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        scope: Iterable[Partition],
    ) -> None:
        """Like :meth:`replace_partitions`, but swap all partitions at once, for rows that move between them.

        This re-registers every partition of the table, so use it sparingly.
        """
        current_paths = _index_by_partition(self.live_folders(table), partition_by)
        app_properties = {
            name: value
            for name, value in self.properties(table).items()
            if name.startswith("tillhouse.")
        }
        staged = self.stage(
            table,
            df,
            partition_by,
            self.spark.catalog.getTable(self.name(table)).description,
            app_properties,
        )
        retained_paths = {
            partition: current_paths[partition]
            for partition in current_paths.keys() - set(scope)
        }
        self._succeed(staged, retained_paths | staged.partition_folders())

    def free_partitions(
        self, table: str, partition_by: Sequence[str], partitions: Iterable[Partition]
    ) -> None:
        """Delete unreferenced versions of these partitions that were written by this instance.

        Versions from other runs are left to a retention job; see :meth:`superseded_folders`.
        """
        current_paths = _index_by_partition(self.live_folders(table), partition_by)
        partitions = set(partitions)
        for (name, subpath), versions in list(self._own_versions.items()):
            if (
                name != table
                or not subpath
                or _parse_partition_path(subpath) not in partitions
            ):
                continue
            in_use = current_paths.get(_parse_partition_path(subpath), "").split("/")
            for version in [
                version
                for version in versions
                if version.path.rpartition("/")[2] not in in_use
            ]:
                version.remove(subpath)
                versions.remove(version)

    def _is_listed(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def _unlist(self, table: str) -> None:
        if self._is_listed(table):
            self.spark.sql(f"DROP TABLE {self.name(table)}")

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} RENAME TO {self.name(new_name)}"
        )

    def _create(
        self, table: str, staged: StagedTable, partition_paths: Mapping[Partition, str]
    ) -> None:
        properties = _format_properties(
            {**staged.properties, _DEFINITION_PROPERTY: staged.shape()}
        )
        table_clauses = (
            f"LOCATION {_sql_literal(staged.folder.path)} TBLPROPERTIES ({properties})"
        )
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} {staged.definition()} {table_clauses}"
        )
        self._add_partitions(table, staged.partition_by, partition_paths)

    def _succeed(
        self, staged: StagedTable, partition_paths: Mapping[Partition, str]
    ) -> None:
        """Swap in the staged table, dropping the old one only once the new one is complete and suffixed ``__next``."""
        table = staged.table
        draft_table = staged.table + _DRAFT
        self._unlist(draft_table)
        self._create(draft_table, staged, partition_paths)
        if not self.exists(table):
            self._rename(draft_table, table)
            return
        self._unlist(table + _NEXT)
        self._rename(draft_table, table + _NEXT)
        self._unlist(table)
        self._promote(table)

    def _promote(self, table: str) -> None:
        """Rename the ``__next`` table to its final name. A concurrent reader may have already done so."""
        try:
            self._rename(table + _NEXT, table)
        except AnalysisException:
            if not self._is_listed(table):
                raise

    def _location_of(self, table: str, partition_clause: str = "") -> str:
        rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name(table)} {partition_clause}"
        ).collect()
        detail_rows = dropwhile(
            lambda row: not row.col_name.startswith("# Detailed"), rows
        )
        return next(row.data_type for row in detail_rows if row.col_name == "Location")

    def _add_partitions(
        self,
        table: str,
        partition_by: Sequence[str],
        partition_paths: Mapping[Partition, str],
    ) -> None:
        clauses = [
            f"{_partition_clause(partition_by, partition)} LOCATION {_sql_literal(path)}"
            for partition, path in partition_paths.items()
        ]
        if clauses:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD {' '.join(clauses)}")

    def _retire_own_versions(self, staged: StagedTable, subpath: str) -> None:
        """Delete old versions written by this instance, so they do not accumulate in a long-running stream."""
        versions = self._own_versions[staged.table, subpath]
        versions.append(staged.folder)
        if len(versions) > _RETAINED_VERSIONS:
            versions.popleft().remove(subpath)
