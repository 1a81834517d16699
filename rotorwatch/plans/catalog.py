"""Registry of all predefined jobs, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.plans import (
    alerting,
    maintenance,
    payloads,
    scoring,
    sensors,
    storage,
    streams,
    training,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        payloads,
        storage,
        scoring,
        alerting,
        maintenance,
        sensors,
        training,
        streams,
    )
    for name, job in vars(module).items()
    if isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
