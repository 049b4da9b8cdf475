"""Running independent Spark actions side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target


def run_together(jobs: list[Callable[[], object]]) -> list[object]:
    """Run independent Spark actions from driver threads, so their jobs share the cluster.

    The threads keep the caller's job group, so cancelling it cancels them too.

    Results come back in the order given; the first failure is raised after all jobs end.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(job)) for job in jobs]
    return [f.result() for f in futures]
