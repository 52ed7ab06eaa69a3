"""Job registry for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starsift.plans import (
    analytics,
    export_runs,
    exports,
    loads,
    modelling,
    predictions,
    profiles,
    reports,
    text,
)
from starsift.streaming import intake, live_reports, submissions

_BATCH_MODULES = (
    export_runs,
    exports,
    profiles,
    analytics,
    text,
    reports,
    modelling,
    predictions,
    loads,
)
_STREAMING_MODULES = (intake, submissions, live_reports)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public job-module functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in (*_BATCH_MODULES, *_STREAMING_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
