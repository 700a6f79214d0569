"""Tables that readers always see whole, however often they are rewritten.

Every write goes to a new folder. Only when it is complete does a small list
of the table's folders, written as one file, make it the current version. A
write that stops midway leaves the table as it was. A version may keep the
folders of partitions that did not change, so their files are not rewritten.

One job writes to a table at a time; any number may read it. Folders that no
version needs any more are removed only by the job that made them: what
earlier jobs left behind is for the storage's owner to expire.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIST = "number long, folders array<string>, columns string, marks map<string, string>"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """One complete state of a table: its folders, columns and the writer's own marks."""

    number: int = 0
    folders: tuple[str, ...] = ()
    columns: T.StructType = field(default_factory=T.StructType)
    marks: dict[str, str] = field(default_factory=dict)


class VersionedTable:
    """A table at ``path``, partitioned by one whole-number column or not at all."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._made: list[Version] = []

    def current(self) -> Version | None:
        """The newest complete version; None before the first."""
        try:
            lists = self.spark.read.schema(LIST).json(f"{self.path}/versions")
            newest = lists.orderBy(F.desc("number")).select("number", "folders", "columns", "marks").first()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        if newest is None:
            return None
        columns = T.StructType.fromJson(json.loads(newest.columns))
        return Version(newest.number, tuple(newest.folders), columns, dict(newest.marks or {}))

    def read(self, version: Version | None = None) -> DataFrame:
        """The table's rows; filters on the partition column skip whole folders."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"no complete version of a table at {self.path}")
        if not version.folders:
            return self.spark.createDataFrame([], version.columns)
        reader = self.spark.read.schema(version.columns).option("basePath", f"{self.path}/data")
        return reader.parquet(*(f"{self.path}/data/{folder}" for folder in version.folders)).select(*version.columns.names)

    def write(
        self, rows: DataFrame, partition_by: str | None = None, marks: dict[str, str] | None = None, keep_others: bool = False
    ) -> DataFrame:
        """Make ``rows`` the table's next version and return it read back.

        With ``keep_others`` only the partitions that ``rows`` has are
        replaced; all others keep their files. ``rows`` may come from the
        current version.
        """
        before = self.current() or Version()
        load = f"load={uuid.uuid4().hex}"
        writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
        writer.parquet(f"{self.path}/data/{load}")
        folders = [load]
        if partition_by:
            written = self.spark.read.schema(rows.schema).parquet(f"{self.path}/data/{load}")
            values = [row[0] for row in written.select(partition_by).distinct().collect()]  # one for each partition
            names = {f"{partition_by}={NO_VALUE if value is None else value}" for value in values}
            folders = [f"{load}/{name}" for name in sorted(names)]
            if keep_others:
                folders += [folder for folder in before.folders if folder.split("/")[-1] not in names]
        columns = T.StructType([T.StructField(column.name, column.dataType) for column in rows.schema])
        version = Version(before.number + 1, tuple(folders), columns, marks or {})
        self._publish(version)
        return self.read(version)

    def _publish(self, version: Version) -> None:
        row = (version.number, list(version.folders), version.columns.json(), version.marks)
        one_file = self.spark.createDataFrame([row], LIST).coalesce(1)
        one_file.write.json(f"{self.path}/versions/of={uuid.uuid4().hex}")
        self._made.append(version)

    def remove_superseded(self, keep: int = 1) -> None:
        """Delete the data of versions that this object wrote, except the current one and ``keep`` before it."""
        old, self._made = self._made[: -keep - 1], self._made[-keep - 1 :]
        needed = {folder for version in self._made for folder in version.folders}
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        for folder in {folder for version in old for folder in version.folders} - needed:
            place = hadoop.Path(f"{self.path}/data/{folder}")
            place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
