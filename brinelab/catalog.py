"""Job registry: public functions in the job modules whose only required parameters are ``spark`` and ``data_dir``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from brinelab.plans import (
    baselines,
    cleaning,
    diagnostics,
    estimators,
    forests,
    ingest,
    linear,
    networks,
    players,
    profiling,
    publishing,
    reports,
    scoring,
    selection,
    splitting,
    stores,
    structures,
    studies,
    sweeps,
)
from brinelab.streaming import jobs as streams

MODULES = (
    *(
        ingest,
        cleaning,
        players,
        structures,
        profiling,
        splitting,
        linear,
        forests,
        networks,
        studies,
        selection,
    ),
    *(
        baselines,
        estimators,
        reports,
        diagnostics,
        sweeps,
        scoring,
        stores,
        publishing,
        streams,
    ),
)


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
    and _is_job(function)
}
