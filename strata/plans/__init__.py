"""Jobs over a warehouse folder: each is a function of (spark, folder, **params)."""

from __future__ import annotations

import importlib

JOB_MODULES = ("strata.plans.ingest", "strata.plans.history", "strata.plans.stats",
               "strata.plans.feed_reports", "strata.plans.refresh", "strata.plans.publish",
               "strata.plans.edits", "strata.plans.analysis", "strata.plans.checks", "strata.plans.restatements",
               "strata.streaming.jobs")


def find_job(name: str):
    """The job function called ``name`` in one of the job modules."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module_name:
            return fn
    raise KeyError(f"no job named {name!r}")
