"""Job discovery. A job is a public function in a job package that takes a session and a data directory."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("marginbook.plans", "marginbook.models", "marginbook.streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        ):
            jobs |= get_module_jobs(import_module(module.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in a module, keyed by name."""
    members = (
        (name, member)
        for name, member in vars(module).items()
        if not name.startswith("_")
    )
    return {
        name: member
        for name, member in members
        if _is_job(member) and member.__module__ == module.__name__
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
