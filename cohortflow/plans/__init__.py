"""The study's jobs. Each is a function that takes a SparkSession and a data directory and returns a DataFrame.

If a job can be expressed in SQL, a ``.sql`` file of the same name next to it holds the equivalent DuckDB query.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a ``jobs`` module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs of all subpackages, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}.jobs")
        for info in iter_modules(__path__)
        if info.ispkg
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_equivalent_sql(name: str) -> str | None:
    """Load and expand the named SQL statement, or return None if it does not exist."""
    for entry in resources.files(__name__).iterdir():
        if entry.is_dir() and (sql_file := entry / f"{name}.sql").is_file():
            return expand_sql(sql_file.read_text())
    return None


def expand_sql(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the SQL statement of that name."""
    return re.sub(r"\{\{(\w+)}}", lambda match: get_equivalent_sql(match[1]), statement)
