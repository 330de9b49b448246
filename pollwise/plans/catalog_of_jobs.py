"""Every named job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pollwise.plans import listings, logs, sessions, statements, streams, tables

_MODULES = (tables, listings, sessions, statements, logs, streams)


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public job functions of the plan modules, by function name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                jobs[name] = fn
    return dict(sorted(jobs.items()))
