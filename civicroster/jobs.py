"""Job registry: discovers every public function whose first parameters are ``spark, data_dir``."""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from civicroster import plans, streaming


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module_info.name)).items():
                if _is_job(member) and member.__module__ == module_info.name:
                    jobs[name] = member
    return jobs


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
