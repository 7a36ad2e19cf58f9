"""Storage for job outputs.

Every write goes to a new directory and is committed by a marker file. Readers therefore see either
the old rows or the new ones, never a mix, and an interrupted job cannot corrupt the data. Nothing
is ever deleted: superseded directories are left to the storage retention policy.

A ``Table`` must be read through this module. An ``Export`` is a plain directory that any tool can read.
"""

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from shelfmatch.session import dropping_shuffles, new_scratch_path
from shelfmatch.sources import files

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"


class InvalidInputError(ValueError):
    """Raised in strict mode for input that would otherwise only be quarantined."""


class _Write(NamedTuple):
    number: int
    kind: str
    load: str
    folder: str


class Table:
    """A single-writer table stored in directories named ``<number>-<full|more>-<load>-<attempt>``.

    It consists of the latest overwrite (``full``) and all later appends (``more``). A write can be
    tagged with a ``load_id``, so that a restarted job can skip loads that are already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        schema=None,
        **options: str,
    ):
        self.spark = spark
        self.path = path
        self._format = file_format
        self._schema = schema
        self._options = options
        # Cached commits. After its first write, this instance is the only writer and can skip directory listings.
        self._own_view: list[_Write] | None = None

    def exists(self) -> bool:
        return bool(self._current())

    def holds(self, load_id: str) -> bool:
        """Return whether the current version includes a write with the given load ID."""
        return load_id in self.loads()

    def loads(self) -> list[str]:
        return [write.load for write in self._current()]

    def version(self) -> str:
        """Return the ID of the latest write. Derived tables can use it as their load ID."""
        return self.folders()[-1].rpartition("-")[2]

    def folders(self) -> list[str]:
        """Return the data directories of the current version, for readers outside this class."""
        folders = [write.folder for write in self._current()]
        if not folders:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        return folders

    def read(self) -> DataFrame:
        return self.spark.read.load(
            self.folders(), self._format, self._schema, **self._options
        )

    def replace(self, df: DataFrame, load_id: str = "run") -> None:
        self._write(df, "full", load_id)

    def append(self, df: DataFrame, load_id: str = "run") -> None:
        self._write(df, "more", load_id)

    def _write(self, df: DataFrame, mode: str, load_id: str) -> None:
        current_writes = self._current()
        sequence_no = current_writes[-1].number + 1 if current_writes else 1
        folder = (
            f"{self.path}/{sequence_no:06d}-{mode}-{load_id}-{uuid.uuid4().hex[:8]}"
        )
        with dropping_shuffles(df.sparkSession):
            df.write.options(**self._options).save(folder, self._format)
        files.touch(self.spark, f"{folder}/{COMMIT_MARKER}")
        self._schema = self._schema or df.schema
        self._own_view = [
            *(current_writes if mode == "more" else ()),
            _Write(sequence_no, mode, load_id, folder),
        ]

    def _writes(self) -> list[_Write]:
        writes = []
        for marker in files.glob(self.spark, f"{self.path}/*/{COMMIT_MARKER}"):
            folder = marker.removesuffix(f"/{COMMIT_MARKER}")
            sequence_no, mode, suffix = folder.rsplit("/", 1)[1].split("-", 2)
            writes.append(
                _Write(int(sequence_no), mode, suffix.rsplit("-", 1)[0], folder)
            )
        return sorted(writes)

    def _current(self) -> list[_Write]:
        writes = self._own_view or self._writes()
        return writes[
            max(
                (i for i, write in enumerate(writes) if write.kind == "full"), default=0
            ) :
        ]


class Export(Table):
    """A plain directory for downstream consumers that always contains exactly one version of the data.

    A new version is written to a staging directory and then renamed into place. The previous one moves
    to the sibling ``_superseded`` directory. Directories not written by this class are never modified.
    """

    def _write(self, df: DataFrame, mode: str, load_id: str) -> None:
        if mode != "full":
            raise ValueError("An export can only be replaced as a whole.")
        if files.glob(self.spark, self.path) and not self.exists():
            raise FileExistsError(f"{self.path} exists and is not an export.")
        parent, name = self.path.rsplit("/", 1)
        attempt_id = f"{name}-{uuid.uuid4().hex[:8]}"
        staging_dir = f"{parent}/_pending/{attempt_id}"
        df.write.options(**self._options).save(
            staging_dir, self._format, partitionBy=self._options.get("partitionBy")
        )
        files.touch(self.spark, f"{staging_dir}/{COMMIT_MARKER}-{load_id}")
        if self.exists():
            files.rename(self.spark, self.path, f"{parent}/_superseded/{attempt_id}")
        files.rename(self.spark, staging_dir, self.path)
        self.spark.catalog.refreshByPath(self.path)

    def _writes(self) -> list[_Write]:
        markers = files.glob(self.spark, f"{self.path}/{COMMIT_MARKER}-*")
        return [
            _Write(1, "full", marker.rpartition(f"{COMMIT_MARKER}-")[2], self.path)
            for marker in markers
        ]


def data_paths(spark: SparkSession, paths: files.Paths) -> list[str]:
    """Resolve table paths to their current data directories, leaving other paths unchanged."""
    tables = (Table(spark, path) for path in files.as_list(paths))
    return [
        folder
        for table in tables
        for folder in (table.folders() if table.exists() else [table.path])
    ]


class Outputs:
    """A job's output directory: ``out_dir`` if given, otherwise a new path under the shared directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.path = str(out_dir or new_scratch_path(spark, "outputs"))

    def table(
        self, name: str, file_format: str = "parquet", schema=None, **options: str
    ) -> Table:
        return Table(self.spark, f"{self.path}/{name}", file_format, schema, **options)

    def export(
        self, name: str, file_format: str = "parquet", schema=None, **options: str
    ) -> Export:
        return Export(self.spark, f"{self.path}/{name}", file_format, schema, **options)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back."""
        table = self.table(name)
        table.replace(df)
        log.info("Published %s", table.path)
        return table.read()

    def set_aside(
        self,
        name: str,
        rejected_df: DataFrame,
        strict: bool = False,
        load_id: str | None = None,
    ) -> int:
        """Quarantine rejected rows and return their count. In strict mode, raise if there are any.

        Rows are computed only once per ``load_id``, if one is given.
        """
        table = self.table(name)
        observation = Observation()
        if load_id and table.holds(load_id):
            count = table.read().count()
        else:
            table.replace(
                rejected_df.observe(observation, expr("count(*) AS n")),
                load_id or "run",
            )
            count = observation.get["n"]
        log.info("Set aside %d rows in %s", count, table.path)
        if strict and count:
            example = (
                table.read()
                .orderBy(rejected_df.columns[0])
                .first()
                .asDict(recursive=True)
            )
            raise InvalidInputError(
                f"{count} invalid rows, listed in {table.path}. The first is {example}."
            )
        return count

    def report(self, name: str, metrics_df: DataFrame) -> dict:
        """Write and log a single row of metrics, and return it as a dict."""
        summary = self.publish(name, metrics_df).first().asDict()
        log.info("%s: %s", name, summary)
        return summary
