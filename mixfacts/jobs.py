"""Every batch job by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from mixfacts.analytics import queries as analytics
from mixfacts.audits import queries as audits
from mixfacts.models import queries as models
from mixfacts.plans import queries as plans
from mixfacts.plans import steps

# A job takes a session, a folder or `DataModel`, and any options of its own.
Job = Callable[..., DataFrame]


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    functions = inspect.getmembers(module, inspect.isfunction)
    own = ((name, job) for name, job in functions if job.__module__ == module.__name__)
    return {name: job for name, job in own if not name.startswith("_")}


JOBS_BY_TOPIC = {
    "data model": _discover_jobs(plans),
    "audits": _discover_jobs(audits),
    "reports": _discover_jobs(analytics),
    "models": _discover_jobs(models),
    "single steps": _discover_jobs(steps),
}
JOBS = {name: job for jobs in JOBS_BY_TOPIC.values() for name, job in jobs.items()}
