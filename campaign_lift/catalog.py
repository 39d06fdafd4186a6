"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from campaign_lift.plans import (
    bias,
    charts,
    comparisons,
    coupon_use,
    incremental,
    ingestion,
    lifetime,
    live,
    next_test,
    predictions,
    retest,
    significance,
    study,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    study,
    ingestion,
    comparisons,
    charts,
    significance,
    bias,
    coupon_use,
    lifetime,
    next_test,
    predictions,
    retest,
    incremental,
    live,
)

JOBS: dict[str, Job] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
