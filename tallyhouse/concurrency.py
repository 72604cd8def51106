"""Running independent Spark jobs side by side.

Landing, loading and staging handle one table per Spark job.  The jobs are
independent, so they are submitted from a small thread pool: the scheduler
then interleaves their tasks and a small table no longer waits for a large one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

DEFAULT_CONCURRENT_JOBS = 8


def run_all(tasks: Sequence[Callable[[], T]], max_jobs: int = DEFAULT_CONCURRENT_JOBS) -> list[T]:
    """Run the callables concurrently; results come back in order, the first error is raised."""
    if len(tasks) <= 1 or max_jobs <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
