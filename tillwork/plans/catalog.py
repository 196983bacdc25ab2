"""Job registry. A job is a public function whose first parameters are ``spark`` and ``source``."""

from __future__ import annotations

import difflib
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from tillwork.streaming.live_table import LiveTable

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("tillwork.reports", "tillwork.maintenance", "tillwork.streaming")


@cache
def jobs() -> dict[str, Job]:
    """Return all report, drill-level, maintenance and streaming jobs by name, in module order."""
    registry: dict[str, Job] = {}
    for module in _iter_job_modules():
        for name, member in vars(module).items():
            if (
                _is_job(module, name, member)
                and registry.setdefault(name, member) is not member
            ):
                raise ImportError(
                    f"{module.__name__} and {registry[name].__module__} both define the job {name}"
                )
    return registry


@cache
def live_tables() -> dict[str, LiveTable]:
    """Return the public tables maintained by streaming jobs, excluding internal state tables."""
    return {
        member.name: member
        for module in _iter_job_modules()
        for name, member in vars(module).items()
        if isinstance(member, LiveTable) and not name.startswith("_")
    }


def find_job(name: str) -> Job:
    if name not in jobs():
        similar = difflib.get_close_matches(name, jobs())
        raise ValueError(
            f"there is no job called {name}"
            + (f"; try {', '.join(similar)}" if similar else "")
        )
    return jobs()[name]


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(name).__path__, f"{name}."
        ):
            yield importlib.import_module(module.name)


def _is_job(module: ModuleType, name: str, member: object) -> bool:
    is_public_func = (
        inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    )
    return is_public_func and list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "source",
    ]
