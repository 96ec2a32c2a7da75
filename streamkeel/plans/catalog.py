"""All jobs of the library by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from . import event_time, messages, readings, reports, tables, windows, words

_MODULES = (readings, words, windows, event_time, tables, messages, reports)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function ``(spark, data_dir) -> DataFrame`` for every public job of ``plans``."""
    out = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = list(getattr(fn, "__code__").co_varnames[: fn.__code__.co_argcount])
                returns = fn.__annotations__.get("return")
                if params[:2] == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                    out[name] = fn
    return out
