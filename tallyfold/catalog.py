"""Discovers the ``NAME_query`` functions in the report, job, streaming and model packages."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

_PACKAGES = (
    "tallyfold.plans",
    "tallyfold.jobs",
    "tallyfold.streaming",
    "tallyfold.models",
)
_SUFFIX = "_query"


@dataclass(frozen=True)
class QueryDefinition:
    """A named query. ``run`` takes a session and the directory of the ledger tables."""

    name: str
    package: str
    run: Callable[..., DataFrame]
    purpose: str

    def accepts(self, parameter: str) -> bool:
        """Return whether ``run`` explicitly declares ``parameter``."""
        return parameter in inspect.signature(self.run).parameters


@cache
def discover_queries() -> dict[str, QueryDefinition]:
    """Return all queries keyed by name, in package, module and definition order."""
    queries = {}
    for package in _PACKAGES:
        for module_info in pkgutil.iter_modules(import_module(package).__path__):
            members = vars(import_module(f"{package}.{module_info.name}"))
            for function_name, function in members.items():
                if function_name.endswith(_SUFFIX):
                    name = function_name.removesuffix(_SUFFIX)
                    queries[name] = QueryDefinition(
                        name, package, function, inspect.getdoc(function)
                    )
    return queries


def load_reference_sql(name: str) -> str | None:
    """Return the DuckDB SQL in ``sql/NAME.sql``, or None if no package has that file.

    Each file defines the expected result of the query of the same name with default parameters.
    """
    paths = (resources.files(package) / "sql" / f"{name}.sql" for package in _PACKAGES)
    return next(
        (path.read_text(encoding="utf-8") for path in paths if path.is_file()), None
    )
