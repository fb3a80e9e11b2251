"""Registry of jobs by name, used by the CLI and tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from opslake import plans


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose required parameters are exactly ``(spark, data_dir)``."""
    batch_modules = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in [
            *batch_modules,
            "opslake.warehouse.jobs",
            "opslake.streaming.jobs",
        ]
        for name, function in inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        )
        if function.__module__ == module
        and not name.startswith("_")
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def writes_output(job: Callable[..., DataFrame]) -> bool:
    return "output_root" in inspect.signature(job).parameters


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
