"""Registry for looking up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamtally.plans import (
    consumers,
    delivery,
    end_to_end,
    files,
    leaderboards,
    messages,
    models,
    posts,
    producers,
    readings,
    rules,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    producers,
    consumers,
    end_to_end,
    files,
    messages,
    rules,
    leaderboards,
    posts,
    delivery,
    readings,
    models,
)


def all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
