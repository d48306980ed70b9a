"""Versioned storage for a job's reports, state and models."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlens.runtime import parallel_map, create_small_df, get_shared_dir
from lendlens.sources import files, models

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
FORMAT_OPTIONS = {"parquet": {}, "csv": {"header": "true"}}


class Store:
    """Stores named tables and models under ``root``, which defaults to a new run directory in the shared directory.

    The store is append-only. Every write goes to a new directory ``<name>/<version>-<attempt>``
    and is committed only once it contains a ``_SUCCESS`` marker. An interrupted job therefore leaves the
    last committed version in effect and is safe to rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        table_format: str = "parquet",
    ):
        if root is None:
            run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
            root = f"{get_shared_dir(spark)}/lendlens/runs/{run_id}"
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._options = {"format": table_format, **FORMAT_OPTIONS[table_format]}

    def path(self, name: str) -> str:
        """Return the base directory of the artifact ``name``."""
        return f"{self.root}/{name}"

    def has(self, name: str, version: int | None = None) -> bool:
        """Return whether ``name`` has a committed version, or the specific ``version`` if given."""
        return any(self._finished(name, version))

    def newest(self, name: str) -> str:
        """Return the directory of the latest committed version."""
        for _, version_dir in self._finished(name):
            return version_dir
        raise FileNotFoundError(f"{self.path(name)} has no finished version.")

    def write(self, name: str, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the given version of a table (default: the next) and return it read back from storage."""
        with self._attempt(name, version) as version_dir:
            df.write.save(version_dir, **self._options)
        return self._load([version_dir], df.schema)

    def write_all(self, **tables: DataFrame) -> None:
        """Write several tables concurrently."""
        parallel_map(lambda name: self.write(name, tables[name]), tables)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read the latest committed version of a table."""
        return self._load([self.newest(name)], schema)

    def read_all(self, name: str, schema: str) -> DataFrame:
        """Read all committed versions of a table, such as a stream's micro-batches, using one attempt per version."""
        committed = files.find_subdirs_containing(
            self.spark, self.path(name), SUCCESS_MARKER
        )
        dir_by_version = {
            version: path
            for version, path in self._attempts(name)
            if path.rpartition("/")[2] in committed
        }
        paths = list(dir_by_version.values())
        return (
            self._load(paths, schema)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def save_model(self, name: str, model: Any) -> None:
        """Save a fitted model as the next version of ``name``."""
        with self._attempt(name) as version_dir:
            models.save(self.spark, model, version_dir)

    def load_model(self, name: str) -> Any:
        """Load the latest committed version of a fitted model."""
        return models.load(self.spark, self.newest(name))

    def _load(self, paths: list[str], schema: str | StructType | None) -> DataFrame:
        return self.spark.read.load(paths, schema=schema, **self._options)

    def _attempts(self, name: str) -> list[tuple[int, str]]:
        """List the version and directory of every write attempt, committed or not, latest version first."""
        entries = (
            (entry.partition("-")[0], entry)
            for entry in files.list_dir(self.spark, self.path(name))
        )
        attempts = [
            (int(version), f"{self.path(name)}/{entry}")
            for version, entry in entries
            if version.isdigit()
        ]
        return attempts[::-1]

    def _finished(
        self, name: str, version: int | None = None
    ) -> Iterator[tuple[int, str]]:
        for attempt_version, version_dir in self._attempts(name):
            if version in (None, attempt_version) and files.exists(
                self.spark, f"{version_dir}/{SUCCESS_MARKER}"
            ):
                yield attempt_version, version_dir

    @contextmanager
    def _attempt(self, name: str, version: int | None = None) -> Iterator[str]:
        if version is None:
            version = (
                max(
                    (attempt_version for attempt_version, _ in self._attempts(name)),
                    default=-1,
                )
                + 1
            )
        version_dir = f"{self.path(name)}/{version:08d}-{uuid.uuid4().hex[:8]}"
        yield version_dir
        if not files.exists(self.spark, f"{version_dir}/{SUCCESS_MARKER}"):
            files.create_text_file(self.spark, f"{version_dir}/{SUCCESS_MARKER}", "")
        log.info("Wrote %s", version_dir)
