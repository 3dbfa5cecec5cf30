"""Registry of jobs by name. Each takes a session and an input directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.analyses import jobs as analyses
from tillhouse.incremental import jobs as incremental
from tillhouse.learning import jobs as learning
from tillhouse.plans import jobs as plans
from tillhouse.quality import jobs as quality
from tillhouse.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (plans, analyses, quality, incremental, streaming, learning)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
