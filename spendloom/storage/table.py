"""A versioned Parquet table with atomic commits, so readers never see a partial write.

Spark writes each change to a new directory. A small pointer file then lists the directories that
make up the table, together with the progress of the job that wrote it::

    <table>/data/write=<id>/[<column>=<value>/]part-*.parquet
    <table>/versions/0000000001.json

A job that stops before creating its pointer file leaves the table unchanged. Because data and
progress are committed together, a restarted job knows exactly where to resume. Each table supports
one writer at a time, and files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from spendloom.storage.files import Folder, write_parquet
from spendloom.storage.sizing import small_scans

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """A table version. Until published, it is a draft that is not visible to readers."""

    fields: list[dict]
    folders: list[str]
    partition_by: str | None = None
    progress: dict = field(default_factory=dict)

    def only(self, partition_values: Iterable[object]) -> Version:
        """Return a copy of this version containing only the given partitions."""
        partition_dirs = {f"{self.partition_by}={value}" for value in partition_values}
        return replace(
            self,
            folders=[f for f in self.folders if f.split("/")[-1] in partition_dirs],
        )

    def without(self, partition_values: Iterable[object]) -> Version:
        """Return a copy of this version excluding the given partitions."""
        excluded_dirs = set(self.only(partition_values).folders)
        return replace(
            self, folders=[f for f in self.folders if f not in excluded_dirs]
        )

    def plus(self, draft: Version) -> Version:
        """Return a copy of this version with a draft appended. New columns are null in older rows."""
        if draft.partition_by != self.partition_by:
            raise ValueError(
                f"rows divided by {draft.partition_by} cannot join a table"
                f" divided by {self.partition_by}"
            )
        existing_types = {column["name"]: column["type"] for column in self.fields}
        for column in draft.fields:
            if existing_types.get(column["name"], column["type"]) != column["type"]:
                raise ValueError(
                    f"the column {column['name']} cannot become {column['type']}"
                )
        new_fields = [
            column for column in draft.fields if column["name"] not in existing_types
        ]
        return replace(
            self, fields=self.fields + new_fields, folders=self.folders + draft.folders
        )


class Table:
    """A versioned table. Partition values must be dates, booleans, integers or plain ASCII names."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._versions = Folder(spark, f"{path}/versions")
        self._seen = 0

    def current(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        return next(iter(self.recent_versions(1)), None)

    def recent_versions(self, count: int) -> list[Version]:
        """Return up to ``count`` published versions, newest first. Each is still readable."""
        version_numbers = range(self._last_number(), 0, -1)[:count]
        return [
            Version(**json.loads(self._versions.read_text(_pointer_file_name(n))))
            for n in version_numbers
        ]

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List write directories not referenced by recent versions, for retention cleanup.

        Call this only when no job is writing to the table, since drafts also count as unused.
        """
        retained_versions = self.recent_versions(max(keep_versions, 1))
        referenced_dirs = {
            folder.split("/")[0]
            for version in retained_versions
            for folder in version.folders
        }
        data_dir = Folder(self.spark, f"{self.path}/data")
        return [
            f"{data_dir.path}/{name}"
            for name in data_dir.names("write=*")
            if name not in referenced_dirs
        ]

    def exists(self) -> bool:
        """Return whether the table has a published version, even an empty one."""
        return self._last_number() > 0

    def progress(self, key: str):
        """Return a progress value committed with the current version, or None if it is not set."""
        version = self.current()
        return version.progress.get(key) if version else None

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given version or draft, defaulting to the current version."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"the table {self.path} has not been built yet")
        schema = StructType.fromJson({"fields": version.fields})
        if not version.folders:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        data_dir = f"{self.path}/data"
        reader = self.spark.read.schema(schema).option("basePath", data_dir)
        return reader.parquet(*[f"{data_dir}/{f}" for f in version.folders]).select(
            *schema.names
        )

    def read_if_exists(self) -> DataFrame | None:
        """Read the current version, or return None if nothing has been published."""
        version = self.current()
        return self.read(version) if version else None

    def draft(self, df: DataFrame) -> Version:
        """Stage rows as a draft so that they can be validated before publishing."""
        write_dir = f"write=w{uuid4().hex}"
        write_parquet(df, f"{self.path}/data/{write_dir}", self.partition_by)
        return self._version_of(write_dir, df.schema)

    def draft_where(
        self, df: DataFrame, condition: Column, columns: Sequence[str]
    ) -> tuple[Version, DataFrame]:
        """Split rows by ``condition`` in a single pass.

        Returns a draft with the given columns of the matching rows, and a DataFrame of the rest.
        """
        matched_id = f"w{uuid4().hex}"
        unmatched_id = f"w{uuid4().hex}"
        partition_columns = (
            ["write", self.partition_by] if self.partition_by else ["write"]
        )
        tagged_df = df.withColumn(
            "write", when(condition, matched_id).otherwise(unmatched_id)
        )
        tagged_df = tagged_df.withColumns(
            {name: when(condition, col(name)) for name in partition_columns[1:]}
        )
        # Keep tasks small, because a partitioned write sorts all rows in each task.
        with small_scans(self.spark):
            write_parquet(
                tagged_df, f"{self.path}/data", partition_columns, mode="append"
            )
        draft = self._version_of(
            f"write={matched_id}", df.select(*columns, *partition_columns[1:]).schema
        )
        return draft, self.read(self._version_of(f"write={unmatched_id}", df.schema))

    def publish(
        self,
        draft: Version,
        replacing: Iterable[object] | None = None,
        progress: Mapping | None = None,
    ) -> None:
        """Commit a draft, replacing the whole table or only the partitions in ``replacing``."""
        base_version = None if replacing is None else self.current()
        version = base_version.without(replacing).plus(draft) if base_version else draft
        version = replace(version, progress={**version.progress, **(progress or {})})
        version_number = self._last_number() + 1
        self._versions.create_text(
            _pointer_file_name(version_number), json.dumps(asdict(version))
        )
        log.info("published version %d of %s", version_number, self.path)

    def replace(self, df: DataFrame, progress: Mapping | None = None) -> Table:
        """Replace the entire table."""
        self.publish(self.draft(df), progress=progress)
        return self

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Iterable[object],
        progress: Mapping | None = None,
    ) -> Table:
        """Drop the given partitions and append ``df``. Other files are left untouched."""
        self.publish(self.draft(df), replacing=partition_values, progress=progress)
        return self

    def append(self, df: DataFrame, progress: Mapping | None = None) -> Table:
        """Append rows to the table."""
        return self.replace_partitions(df, (), progress)

    def compact(self) -> Table:
        """Rewrite the table into well-sized files, preserving its partitioning and job progress."""
        df, version = self.read(), self.current()
        partition_columns = [version.partition_by] if version.partition_by else []
        target_table = Table(self.spark, self.path, version.partition_by)
        return target_table.replace(
            df.hint("rebalance", *partition_columns), version.progress
        )

    def _version_of(self, write_dir: str, schema: StructType) -> Version:
        output_folder = Folder(self.spark, f"{self.path}/data/{write_dir}")
        if self.partition_by:
            folders = [
                f"{write_dir}/{partition}"
                for partition in output_folder.names(f"{self.partition_by}=*")
            ]
        else:
            folders = [write_dir] if output_folder.exists() else []
        return Version(schema.jsonValue()["fields"], folders, self.partition_by)

    def _last_number(self) -> int:
        """Find the latest version number using exponential search.

        Version numbers are contiguous, and a long-running stream creates too many to list.
        """
        version_number, step = self._seen, 1
        while step:
            if self._versions.has(_pointer_file_name(version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        self._seen = version_number
        return version_number


def _pointer_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"
