"""Plan discovery and lookup by name."""

import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from remitflow import plans

Plan = Callable[[SparkSession, str], DataFrame]


class UnknownArgument(ValueError):
    """Raised when a plan is given an argument that it does not accept."""


def discover_plans() -> dict[str, Plan]:
    """Return every public function in this package that takes ``(spark, data_dir)``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_plan_arguments(plan: Plan, raw_args: Mapping[str, str]) -> dict[str, object]:
    """Parse string arguments into the plan's annotated types. Booleans are 'true' and 'false'."""
    optional_params = dict(list(inspect.signature(plan).parameters.items())[2:])
    if unknown := raw_args.keys() - optional_params.keys():
        raise UnknownArgument(
            f"{plan.__name__} takes {list(optional_params)}, but not {sorted(unknown)}"
        )
    parsers = {int: int, float: float, bool: json.loads}
    return {
        name: parsers.get(optional_params[name].annotation, str)(value)
        for name, value in raw_args.items()
    }


def get_plan_sql(plan: Plan) -> str | None:
    """Return the plan's reference SQL query, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
