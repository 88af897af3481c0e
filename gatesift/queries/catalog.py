"""Registry of all named queries, keyed by ``module.function``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gatesift.queries import (
    campaigns,
    clients,
    curated,
    http,
    incidents,
    models,
    raw_store,
    reputation,
    threats,
    waf,
)

_MODULES = (
    curated,
    reputation,
    http,
    waf,
    threats,
    incidents,
    campaigns,
    clients,
    models,
    raw_store,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
