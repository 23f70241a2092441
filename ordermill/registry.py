"""Query registry. A query is a public function in a ``queries`` module that takes a session and a data directory."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("jobs", "plans", "sources", "quality", "reports", "streaming", "ml")


def all_queries() -> dict[str, Query]:
    modules = [import_module(f"ordermill.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
