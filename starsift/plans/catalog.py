"""Query registry for tools that look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.plans import (
    figures,
    findings,
    intake,
    models,
    quality,
    storage,
    streams,
    tagging,
    terms,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    modules = (
        intake,
        quality,
        tagging,
        terms,
        figures,
        findings,
        storage,
        streams,
        models,
    )
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query) and query.__module__ == module.__name__
    }
