"""Registry of the built-in jobs exposed by the CLI, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from wayweave import plans, streaming


def _discover_jobs() -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    """Yield (name, function) for each public function in a job module that requires only ``spark`` and ``data_dir``."""
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if (
                    function.__module__ == module.__name__
                    and name[0] != "_"
                    and required == ["spark", "data_dir"]
                ):
                    yield name, function


JOBS = dict(_discover_jobs())
