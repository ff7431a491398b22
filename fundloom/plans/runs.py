"""Track the completed stages of a run so that an interrupted run can resume."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from fundloom.sources.files import HadoopDirectory
from fundloom.sources.lake import Lake

log = logging.getLogger(__name__)

Report = dict[str, int]
Result = TypeVar("Result")


class Run:
    """A single job run. Reusing a ``run_id`` resumes that run; omitting it starts a new one."""

    def __init__(self, lake: Lake, run_id: str | None = None):
        self.run_id = run_id or HadoopDirectory.fresh_name()
        if not re.fullmatch(r"\w[\w.-]*", self.run_id):
            raise ValueError(
                f"a run id holds only letters, digits, '_', '.' and '-', unlike {run_id!r}"
            )
        self._folder = HadoopDirectory(lake.spark, f"{lake.root}/runs/{self.run_id}")

    def stage(self, name: str, task: Callable[[], Report]) -> Report:
        """Run ``task`` and persist its report, or return the saved report if the stage already completed."""
        report_file = f"{name}.json"
        if self._folder.has(report_file):
            log.info("run %s: %s is already done", self.run_id, name)
            return self._folder.read_json(report_file)
        report = task()
        self._folder.publish_json(report_file, report)
        log.info("run %s: %s is done", self.run_id, name)
        return report


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark jobs concurrently, waiting for all to finish before raising any failure."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
    return {name: future.result() for name, future in futures.items()}
