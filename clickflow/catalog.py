"""Discover the streaming jobs, load jobs, queries and tables in ``clickflow.plans`` by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from clickflow import plans
from clickflow.streaming.tables import Table


def streams() -> dict[str, Callable]:
    return _find_jobs_by_prefix("start_")


def discover_load_jobs() -> dict[str, Callable]:
    return _find_jobs_by_prefix("load_")


def queries() -> dict[str, Callable]:
    return {
        name: function
        for name, function in _find_jobs_by_prefix("").items()
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def discover_tables() -> dict[str, Table]:
    tables = {
        member.name: member
        for member in _iter_plan_members()
        if isinstance(member, Table)
    }
    return dict(sorted(tables.items()))


def _find_jobs_by_prefix(prefix: str) -> dict[str, Callable]:
    jobs = {
        function.__name__.removeprefix(prefix): function
        for function in filter(inspect.isfunction, _iter_plan_members())
        if function.__name__.startswith(prefix)
    }
    return dict(sorted(jobs.items()))


def _iter_plan_members() -> Iterator[object]:
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        yield from vars(importlib.import_module(module.name)).values()
