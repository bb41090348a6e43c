"""Registry of standalone warehouse jobs for the CLI and schedulers."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("analytics", "plans", "quality", "reports", "sources", "streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that require exactly ``spark`` and ``source``, keyed by name."""
    return {
        name: member
        for module in _iter_job_modules()
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"starmart.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [param.name for param in parameters if param.default is param.empty]
    return required == ["spark", "source"] and not function.__name__.startswith("_")
