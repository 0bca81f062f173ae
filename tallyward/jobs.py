"""Job registry of every public function in the job modules that takes `(spark, source, ...)`."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyward.plans import (
    audits,
    diagnostics,
    estimates,
    findings,
    loading,
    models,
    policies,
    quality,
    review,
    upserts,
)
from tallyward.streaming import alerts, payments, revenue

_BATCH = (
    review,
    loading,
    models,
    quality,
    diagnostics,
    findings,
    audits,
    upserts,
    policies,
    estimates,
)
_STREAMING = (payments, alerts, revenue)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _BATCH + _STREAMING
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
