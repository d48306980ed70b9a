"""What makes a function a job, and the catalogue of all jobs.

A job is called as ``job(spark, data_dir)`` and returns its main table. A job that also writes reports,
state or models takes the folder for them as ``out``; see ``Store``.
"""

import functools
import importlib
import logging
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlens.errors import NotEnoughData
from lendlens.runtime import create_small_df

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("lendlens.plans", "lendlens.streaming")
_job_registry: dict[str, Job] = {}


def job(schema: str) -> Callable[[Job], Job]:
    """Declare a job and the columns that it returns; any others are dropped.

    Where the data cannot support the job's fit, it logs why and returns no rows.
    """

    def declare(function: Job) -> Job:
        @functools.wraps(function)
        def run(
            spark: SparkSession, data_dir: str, *args: object, **kwargs: object
        ) -> DataFrame:
            try:
                return function(spark, data_dir, *args, **kwargs).to(
                    StructType.fromDDL(schema)
                )
            except NotEnoughData as reason:
                log.warning("%s has no result: %s", function.__name__, reason)
                return create_small_df(spark, [], schema)

        run.schema = schema
        _job_registry[function.__name__] = run
        return run

    return declare


def get_job_registry() -> dict[str, Job]:
    """Every job by its name."""
    for name in JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(name).__path__, f"{name}."
        ):
            importlib.import_module(module.name)
    return dict(_job_registry)
