"""Versioned tables with atomic overwrites, kept in the cluster's shared storage.

Overwriting a Parquet directory deletes the old rows before the new ones exist, so a job that fails midway would lose
both. Instead, every write goes to a new directory, and a small manifest, written last, commits it as the new version.
"""

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wildgrid.session import prepare, shared_folder
from wildgrid.sources.files import Files

type Properties = dict[str, str | int | float | None]

_WHOLE_TABLE = ""
_PUBLICATION_MARKER = "_wildgrid_publication"

# Paths written by this application, keyed by table directory, and the IDs of the directories it has published.
_written: defaultdict[str, set[str]] = defaultdict(set)
_published: set[str] = set()


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Replace the files at a fixed path for external tools to read. ``write`` receives a staging directory to fill.

    The staging directory replaces the previous output only once it is complete. The previous output is then deleted if
    this application wrote it, and otherwise kept in a sibling ``_superseded`` directory. Raises ``FileExistsError`` if
    the path contains files that were not published by this library.
    """
    files, publish_id = Files(spark), uuid.uuid4().hex
    path = files.qualified(path)
    parent, name = path.rsplit("/", 1)
    if files.names_in(path) and not files.exists(f"{path}/{_PUBLICATION_MARKER}"):
        raise FileExistsError(
            f"{path} holds files that were not published there by this library"
        )
    staging_dir = f"{parent}/_draft-{name}-{publish_id}"
    backup_dir = f"{parent}/_superseded/{name}-{publish_id}"
    write(staging_dir)
    files.write_text(f"{staging_dir}/{_PUBLICATION_MARKER}", publish_id)
    _published.add(publish_id)
    if files.exists(path):
        files.move(path, backup_dir)
    files.move(staging_dir, path)
    spark.catalog.refreshByPath(path)
    if (
        files.names_in(backup_dir)
        and files.read_text(f"{backup_dir}/{_PUBLICATION_MARKER}") in _published
    ):
        files.remove(backup_dir)


class Workspace:
    """A directory of named, versioned tables.

    An application deletes a version it wrote once two newer versions exist. It never deletes versions written by other
    runs, which may still have readers; ``superseded`` lists them for a retention job.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = str(root).rstrip("/")
        self._files = Files(spark)

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str) -> Self:
        """Return the workspace shared by all jobs that read the same input directory."""
        digest = hashlib.sha256(str(data_dir).rstrip("/").encode()).hexdigest()[:16]
        return cls(spark, f"{shared_folder(spark)}/wildgrid/{digest}")

    @property
    def database(self) -> str:
        """The name of the catalog database for external tables over this workspace's files."""
        return f"wildgrid_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"

    def for_run(self, job: str, run_id: str | None = None) -> Self:
        """Return a nested workspace for one job run: a new, empty one, or that of ``run_id`` to resume it."""
        return type(self)(
            self.spark,
            self.new_folder(job) if run_id is None else f"{self.root}/{job}/{run_id}",
        )

    def new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def properties(self, name: str) -> Properties | None:
        """Return the properties of the table's current version, or None if the table does not exist."""
        manifest = self._manifest(name)
        return manifest and manifest["properties"]

    def version(self, name: str) -> str:
        """Return the table's current version ID, which changes with every write."""
        return self._existing(name)["version"]

    def folder(self, name: str) -> str:
        """Return the current data directory of an unpartitioned table, export or model."""
        return f"{self.root}/{name}/{self._existing(name)['folders'][_WHOLE_TABLE]}"

    def partitions(self, name: str) -> list[int]:
        return sorted(map(int, self._existing(name)["folders"]))

    def size(self, name: str, partitions: Collection[int]) -> int:
        folders = self._existing(name)["folders"]
        return sum(
            self._files.size(f"{self.root}/{name}/{folders[str(value)]}")
            for value in partitions
        )

    def superseded(self, name: str) -> list[str]:
        """List the table's files and directories that its current version does not reference."""
        manifest = self._existing(name)
        referenced = {
            manifest["version"],
            *(folder.split("/")[0] for folder in manifest["folders"].values()),
        }
        table_dir = f"{self.root}/{name}"
        return [
            f"{table_dir}/{entry}"
            for entry in self._files.names_in(table_dir)
            if entry not in referenced
        ]

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table's current version. If ``partitions`` is given, only their files are listed and read."""
        manifest = self._existing(name)
        schema = StructType.fromJson(manifest["schema"])
        selected = (
            manifest["folders"]
            if partitions is None
            else manifest["folders"].keys() & set(map(str, partitions))
        )
        paths = [
            f"{self.root}/{name}/{manifest['folders'][value]}"
            for value in sorted(selected)
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        properties: Properties | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``, optionally partitioned by an integer column, and read it back."""
        self._commit(name, self._write(name, df, partition_by), df.schema, properties)
        return self.read(name)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        partitions: Collection[int],
        properties: Properties | None = None,
    ) -> None:
        """Overwrite the given partitions, dropping any that have no rows in ``df``. Other partitions are untouched."""
        replaced = set(map(str, partitions))
        written = self._write(name, df, partition_by)
        if unexpected := written.keys() - replaced:
            raise ValueError(
                f"rows for {name} lie in partitions that were not to be replaced: {sorted(unexpected)}"
            )
        previous = self._manifest(name) or {"folders": {}}
        retained = {
            value: folder
            for value, folder in previous["folders"].items()
            if value not in replaced
        }
        self._commit(name, retained | written, df.schema, properties)

    def put_partition(
        self,
        name: str,
        partition: int,
        df: DataFrame,
        drop_partitions: Collection[int] = (),
        properties: Properties | None = None,
    ) -> None:
        """Write ``df`` as one partition without a shuffle, and drop ``drop_partitions`` in the same commit."""
        written = {str(partition): self._write(name, df, None)[_WHOLE_TABLE]}
        previous = self._manifest(name) or {"folders": {}}
        retained = {
            value: folder
            for value, folder in previous["folders"].items()
            if int(value) not in drop_partitions
        }
        self._commit(name, retained | written, df.schema, properties)

    def replace_files(
        self,
        name: str,
        write: Callable[[str], None],
        properties: Properties | None = None,
    ) -> str:
        """Overwrite a table in any format by calling ``write`` with a new directory, and return that directory."""
        folder = uuid.uuid4().hex
        write(f"{self.root}/{name}/{folder}")
        _written[f"{self.root}/{name}"].add(folder)
        self._commit(name, {_WHOLE_TABLE: folder}, StructType(), properties)
        return f"{self.root}/{name}/{folder}"

    def read_or_build(
        self, name: str, build: Callable[[], DataFrame], properties: Properties
    ) -> DataFrame:
        """Read the table, building it first unless it is already stored with these properties."""
        if self.properties(name) == properties:
            return self.read(name)
        return self.replace(name, build(), properties=properties)

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None
    ) -> dict[str, str]:
        folder = uuid.uuid4().hex
        path = f"{self.root}/{name}/{folder}"
        if partition_by is None:
            df.write.parquet(path, compression="snappy")
            folders = {_WHOLE_TABLE: folder}
        else:
            # Partition by a copy of the column, so each partition directory can be read alone with the full schema.
            partition_col = f"by_{partition_by}"
            output_df = df.withColumn(partition_col, F.col(partition_by)).hint(
                "rebalance", partition_col
            )
            output_df.write.parquet(
                path, partitionBy=partition_col, compression="snappy"
            )
            partition_dirs = (
                entry
                for entry in self._files.names_in(path)
                if entry.startswith(f"{partition_col}=")
            )
            folders = {
                entry.removeprefix(f"{partition_col}="): f"{folder}/{entry}"
                for entry in partition_dirs
            }
        _written[f"{self.root}/{name}"].update([folder, *folders.values()])
        return folders

    def _commit(
        self,
        name: str,
        folders: dict[str, str],
        schema: StructType,
        properties: Properties | None,
    ) -> None:
        previous = self._manifest(name) or {"number": 0, "version": None, "folders": {}}
        version_number = previous["number"] + 1
        version = f"{version_number:09d}-{uuid.uuid4().hex}.json"
        manifest = {
            "number": version_number,
            "version": version,
            "folders": folders,
            "schema": schema.jsonValue(),
            "properties": properties or {},
        }
        self._files.write_text(
            f"{self.root}/{name}/{version}", json.dumps(manifest, indent=1)
        )
        referenced = {
            previous["version"],
            *previous["folders"].values(),
            *folders.values(),
        }
        referenced |= {folder.split("/")[0] for folder in referenced if folder}
        owned_paths = _written[f"{self.root}/{name}"]
        for stale_path in owned_paths - referenced:
            self._files.remove(f"{self.root}/{name}/{stale_path}")
        owned_paths &= referenced
        owned_paths.add(version)

    def _manifest(self, name: str) -> dict | None:
        versions = [
            entry
            for entry in self._files.names_in(f"{self.root}/{name}")
            if entry.endswith(".json")
        ]
        return (
            json.loads(self._files.read_text(f"{self.root}/{name}/{versions[-1]}"))
            if versions
            else None
        )

    def _existing(self, name: str) -> dict:
        manifest = self._manifest(name)
        if manifest is None:
            raise LookupError(f"no stored table {name} in {self.root}")
        return manifest
