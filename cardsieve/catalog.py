"""Registry of the built-in jobs.

A job is a public function in ``plans`` or ``streaming`` whose first parameters are ``spark`` and
``data_dir``. It reads the tables and topics in that directory without modifying them and returns a DataFrame.
Jobs that apply a fraud rule also take ``rules``, and jobs that persist tables or checkpoints take ``work_dir``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cardsieve import plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs_by_name.update(
                inspect.getmembers(importlib.import_module(module.name), _is_job)
            )
    return jobs_by_name


def get_optional_params(job: Job) -> list[str]:
    """Return the names of a job's optional parameters."""
    return list(inspect.signature(job).parameters)[2:]


def _is_job(member: object) -> bool:
    is_public_function = inspect.isfunction(member) and not member.__name__.startswith(
        "_"
    )
    return is_public_function and list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "data_dir",
    ]
