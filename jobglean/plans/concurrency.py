"""Run independent steps of a job concurrently.

A harvest alternates between scans that saturate the cluster and small queries dominated by planning time on the
driver. Submitting steps concurrently lets one step's scans use the cores that another leaves idle.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from jobglean.sources.folders import ensure_checkpoint_dir


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps concurrently in the caller's job group and return their results in input order.

    All steps finish before any exception is raised.
    """
    # Set the checkpoint directory up front so that steps in a local session do not each create their own.
    ensure_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
