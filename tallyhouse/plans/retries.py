"""Retry jobs after transient failures."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException

Result = TypeVar("Result")

_log = logging.getLogger(__name__)


def with_retries(
    job: Callable[[], Result], retries: int, wait_seconds: float
) -> Result:
    """Run `job`, retrying up to `retries` times on failure. The job must be idempotent.

    Errors such as a missing table or column are not retryable and are raised immediately.
    """
    for _ in range(retries):
        try:
            return job()
        except (AnalysisException, FileNotFoundError):
            raise
        except Exception:
            _log.exception("The job failed; trying again in %s seconds", wait_seconds)
            time.sleep(wait_seconds)
    return job()
