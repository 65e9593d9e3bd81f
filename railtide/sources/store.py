"""A versioned job output folder in which multiple outputs are committed atomically.

Spark writes each output as plain Parquet or CSV to a new subfolder. Once all writes complete, a small index
file in ``_published`` records the current subfolders. If a job fails before that commit, readers see no
changes. Nothing is overwritten or deleted, so earlier versions stay readable.
"""

import copy
import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtide.sources import files
from railtide.sources.workspace import new_folder

log = logging.getLogger(__name__)

# Tiered compaction: MERGE_AT appended folders in one tier are compacted into one folder in the next, up to TOP_TIER.
MERGE_AT, TOP_TIER = 16, 3

_PARTITION_COLUMN = "part"
_TIER_PATTERN = re.compile(r"_tier(\d+)(?:/|$)")


class Store:
    """The latest published snapshot of an output folder. Defaults to a new folder in shared scratch space.

    Supports a single writer per folder and any number of concurrent readers.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_folder(spark)
        latest_index_file = files.find_last_glob_match(
            spark, f"{self.folder}/_published/*.json"
        )
        self.version = (
            int(latest_index_file.removesuffix(".json")) if latest_index_file else 0
        )
        self._index = {"outputs": {}, "notes": {}}
        if self.version:
            self._index = json.loads(
                files.read_text(spark, self._index_file(self.version))
            )

    def __contains__(self, name: str) -> bool:
        return name in self._index["outputs"]

    @property
    def notes(self) -> dict:
        """Metadata committed with the outputs, such as counts or the last streaming batch ID."""
        return self._index["notes"]

    def location(self, name: str) -> str:
        """Return an output's most recently written subfolder, which holds the whole output unless it is appended to."""
        return f"{self.folder}/{self._output(name)['folders'][-1]}"

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version of a table, optionally pruned to the given partitions."""
        output = self._output(name)
        selected_folders = [
            path
            for path in output["folders"]
            if partitions is None or _parse_partition(path) in partitions
        ]
        return _load_output(self, {**output, "folders": selected_folders})

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Stage writes and commit them atomically if the block exits without an error."""
        index = copy.deepcopy(self._index)
        yield Update(self, index)
        files.create_text(
            self.spark, self._index_file(self.version + 1), json.dumps(index)
        )
        changed_outputs = [
            name
            for name, output in index["outputs"].items()
            if output != self._index["outputs"].get(name)
        ]
        self._index = index
        self.version += 1
        log.info(
            "published version %d in %s: %s",
            self.version,
            self.folder,
            ", ".join(changed_outputs),
        )

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace and commit a single table, and return the written rows."""
        with self.update() as update:
            return update.replace(name, df, file_format)

    def unseen(self, df: DataFrame, name: str, key_columns: list[str]) -> DataFrame:
        """Return the rows whose key is not yet in the table."""
        return (
            df.join(self.read(name).select(key_columns), key_columns, "left_anti")
            if name in self
            else df
        )

    def _output(self, name: str) -> dict:
        if name not in self:
            raise FileNotFoundError(f"no '{name}' has been published in {self.folder}")
        return self._index["outputs"][name]

    def _index_file(self, version: int) -> str:
        return f"{self.folder}/_published/{version:010d}.json"


class Update:
    """Staged writes that are committed atomically. Each write returns its rows, read back from the written files."""

    def __init__(self, store: Store, index: dict):
        self.spark = store.spark
        self.version = store.version + 1
        self.notes = index["notes"]
        self._outputs = index["outputs"]
        self._store = store

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace the entire table with ``df``."""
        self._outputs[name] = self._write(name, df, file_format, None)
        return _load_output(self._store, self._outputs[name])

    def append(
        self,
        name: str,
        df: DataFrame,
        partition: Column | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Append rows to a table, creating it if it does not exist.

        Recent folders are periodically compacted, with ``condense`` applied to their rows. This keeps the folder
        count low and rewrites each row at most once per tier.
        """
        new_output = self._write(name, df, "parquet", partition)
        folders = self._folders(name) + new_output["folders"]
        self._outputs[name] = {
            **self._outputs.get(name, {}),
            **new_output,
            "folders": folders,
        }
        for path in new_output["folders"]:
            self._merge_peers(name, path, condense)
        return _load_output(self._store, new_output)

    def adopt(self, name: str, location: str, schema: StructType) -> None:
        """Register existing Parquet files as a table's initial data. The files are not copied, so they must not change."""
        external_paths = [files.qualify_path(self.spark, location)]
        self._outputs[name] = {
            "format": "parquet",
            "schema": schema.jsonValue(),
            "folders": [],
            "adopted": external_paths,
        }

    def replace_partitions(
        self, name: str, df: DataFrame, partition: Column
    ) -> DataFrame:
        """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
        new_output = self._write(name, df, "parquet", partition)
        replaced_partitions = {_parse_partition(path) for path in new_output["folders"]}
        retained_folders = [
            path
            for path in self._folders(name)
            if _parse_partition(path) not in replaced_partitions
        ]
        self._outputs[name] = {
            **new_output,
            "folders": retained_folders + new_output["folders"],
        }
        return _load_output(self._store, new_output)

    def read(self, name: str) -> DataFrame:
        """Read a table, including this update's uncommitted writes."""
        return _load_output(self._store, self._outputs[name])

    def location_for(self, name: str) -> str:
        """Allocate a new location for an output that has its own writer, such as a Spark ML model."""
        path = _new_subfolder(name)
        self._outputs[name] = {"folders": [path]}
        return f"{self._store.folder}/{path}"

    def _folders(self, name: str) -> list[str]:
        return self._outputs.get(name, {}).get("folders", [])

    def _merge_peers(
        self, name: str, path: str, condense: Callable[[DataFrame], DataFrame]
    ) -> None:
        output = self._outputs[name]
        partition = _parse_partition(path)
        tier = _parse_tier(path)
        tier_folders = [
            folder
            for folder in output["folders"]
            if (_parse_partition(folder), _parse_tier(folder)) == (partition, tier)
        ]
        if len(tier_folders) < MERGE_AT or tier == TOP_TIER:
            return
        compacted_path = f"{_new_subfolder(name)}_tier{tier + 1}" + (
            f"/{_PARTITION_COLUMN}={partition}" if partition else ""
        )
        compacted_df = condense(
            _load_output(
                self._store, {**output, "adopted": [], "folders": tier_folders}
            )
        )
        compacted_df.hint("rebalance").write.parquet(
            f"{self._store.folder}/{compacted_path}"
        )
        output["folders"] = [
            folder for folder in output["folders"] if folder not in tier_folders
        ] + [compacted_path]
        self._merge_peers(name, compacted_path, condense)

    def _write(
        self, name: str, df: DataFrame, file_format: str, partition: Column | None
    ) -> dict:
        path = _new_subfolder(name)
        location = f"{self._store.folder}/{path}"
        if partition is None:
            df.write.save(location, file_format, **files.WRITE_OPTIONS[file_format])
            folders = [path]
        else:
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            partitioned_df = df.withColumn(_PARTITION_COLUMN, partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
            partitioned_df.write.save(
                location, file_format, partitionBy=_PARTITION_COLUMN
            )
            folders = [
                f"{path}/{part}"
                for part in files.list_glob_matches(
                    self.spark, f"{location}/{_PARTITION_COLUMN}=*"
                )
            ]
        return {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "folders": folders,
        }


def collect_partition_values(df: DataFrame, partition: Column) -> set[str]:
    """Collect the distinct partition values (dates or integers) as strings, as expected by ``Store.read``."""
    return {row[0] for row in df.select(partition.cast("string")).distinct().collect()}


def _new_subfolder(name: str) -> str:
    return f"{name}/{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:12]}"


def _parse_partition(path: str) -> str:
    return path.partition(f"/{_PARTITION_COLUMN}=")[2]


def _parse_tier(path: str) -> int:
    return int(match[1]) if (match := _TIER_PATTERN.search(path)) else 0


def _load_output(store: Store, output: dict) -> DataFrame:
    locations = [
        *output.get("adopted", []),
        *(f"{store.folder}/{path}" for path in output["folders"]),
    ]
    options = {**files.READ_OPTIONS[output["format"]], "recursiveFileLookup": "true"}
    return store.spark.read.load(
        locations, output["format"], StructType.fromJson(output["schema"]), **options
    )
