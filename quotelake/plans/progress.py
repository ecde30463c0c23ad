"""Sequential stage execution with retries and run state that persists across restarts."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from quotelake.errors import ConfigurationError, MissingFieldError, StageFailedError
from quotelake.sources import filesystem

logger = logging.getLogger(__name__)

Stages = Mapping[str, Callable[[], object]]
# These errors are not transient, so a stage that raises one is not retried until the job is restarted.
PERMANENT_ERRORS = (ConfigurationError, MissingFieldError)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed stage, and the delay between attempts."""

    retries: int = 3
    delay_seconds: float = 300.0


@dataclass(frozen=True)
class RunLedger:
    """An append-only log of a run's progress, stored as empty marker files named ``<stage>.<attempt>.<event>``."""

    spark: SparkSession
    folder: str

    def record(self, stage: str, attempt: int, event: str) -> None:
        """Record a ``started``, ``failed`` or ``succeeded`` event for an attempt."""
        filesystem.touch(self.spark, f"{self.folder}/{stage}.{attempt}.{event}")

    def attempts(self, stage: str) -> int:
        """Return the number of times the stage was started, including killed attempts."""
        return self._count(stage, "started")

    def status(self, stage: str) -> str:
        """Return ``pending``, ``succeeded``, ``failed`` or ``started`` (the last attempt is running or was killed)."""
        attempt = self.attempts(stage)
        events = (
            event
            for event in ("succeeded", "failed", "started")
            if self._count(stage, event, attempt)
        )
        return next(events, "pending")

    def _count(self, stage: str, event: str, attempt: int | str = "*") -> int:
        return len(
            filesystem.glob(self.spark, f"{self.folder}/{stage}.{attempt}.{event}")
        )


def run_stages(
    stages: Stages, ledger: RunLedger, policy: RetryPolicy
) -> dict[str, object]:
    """Run the stages in order, skipping any that already succeeded, and return their reports.

    Attempt counts persist across restarts. If a stage exhausts its retries, :class:`StageFailedError` is raised and
    downstream stages do not run.
    """
    return {
        name: _run_stage(name, stage, ledger, policy)
        for name, stage in stages.items()
        if ledger.status(name) != "succeeded"
    }


def _run_stage(
    name: str, stage: Callable[[], object], ledger: RunLedger, policy: RetryPolicy
) -> object:
    last_error = None
    for attempt in range(ledger.attempts(name) + 1, policy.retries + 2):
        if last_error is not None:
            time.sleep(policy.delay_seconds)
        ledger.record(name, attempt, "started")
        try:
            report = stage()
        except Exception as error:
            logger.warning("Stage %s failed in attempt %d: %s", name, attempt, error)
            ledger.record(name, attempt, "failed")
            last_error = error
            if isinstance(error, PERMANENT_ERRORS):
                break
        else:
            ledger.record(name, attempt, "succeeded")
            return report
    cause = f": {last_error}" if last_error else ""
    raise StageFailedError(
        f"Stage {name} gave up after {ledger.attempts(name)} attempt(s){cause}"
    ) from last_error
