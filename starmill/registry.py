"""Registry of the jobs that run on a data directory.

A job is a public function ``(spark, data_dir) -> DataFrame`` in a package's ``queries`` module.
Its SQL equivalent, if any, is in the package's ``sql`` module under the upper-cased job name.
"""

import inspect
from collections import ChainMap
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "features",
    "store",
    "profiling",
    "quality",
    "recommend",
    "graph",
    "models",
    "streaming",
)


def jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    modules = (import_module(f"starmill.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_job_options(job: Job) -> list[str]:
    """Return the names of a job's optional parameters."""
    return list(inspect.signature(job).parameters)[2:]


def sql_statements() -> dict[str, str]:
    """Return the available DuckDB queries by job name. They read views named after the tables."""
    module_names = (f"starmill.{package}.sql" for package in PACKAGES)
    constants = ChainMap(
        *(vars(import_module(name)) for name in module_names if find_spec(name))
    )
    return {
        name: constants[name.upper()] for name in jobs() if name.upper() in constants
    }
