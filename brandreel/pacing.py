"""Calling a service from many tasks: at a set rate, again after a fault, and not in an outage.

Tasks cannot talk to each other, so they share the rate by the clock. Time is cut into slots of one
call each, and the slots are dealt out to the tasks in turn. A task that starts late or is run again
just waits for its next slot, and no two calls are ever closer than the executors' clocks differ.
"""

from __future__ import annotations

import math
import threading
import time
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, NamedTuple


class Clock:
    """The real time in seconds. Jobs that wait take a clock, so that tests need not."""

    def now(self) -> float:
        return time.time()

    def wait_until(self, moment: float) -> None:
        while (left := moment - self.now()) > 0:
            time.sleep(left)


class TemporaryError(Exception):
    """A fault that may pass, such as a rate limit. It is never stored as a file's result.

    `retry_after` is the least wait in seconds, if the service names one. Connection errors,
    timeouts and any exception whose `is_temporary` is true are treated alike.
    """

    is_temporary = True

    def __init__(self, message: str = "", retry_after: float = 0.0):
        super().__init__(message)
        self.retry_after = retry_after


@dataclass(frozen=True, eq=False)
class RateLimitPolicy:
    """How to treat one service. Models that are given the same object share its rate.

    All tasks together start at most `calls_per_second`. A call that fails temporarily is made up to
    `tries` times, after a `first_wait` that grows by the factor `growth`; then its file stays
    pending. If `outage_share` of `outage_calls` calls fail so, the service is taken to be down and
    the run ends. Jobs that go on until nothing is pending make up to `runs` runs, `pause` apart.

    A long run that `stops_on_errors` also ends once that share of files has failed for good, since
    a wrong key or setting is then likelier than so many bad files.
    """

    calls_per_second: float = math.inf
    tries: int = 3
    first_wait: float = 1.0
    growth: float = 2.0
    outage_calls: int = 50
    outage_share: float = 0.9
    stops_on_errors: bool = True
    runs: int = 12
    pause: float = 300.0
    clock: Clock = Clock()

    def __post_init__(self) -> None:
        if (
            self.calls_per_second <= 0
            or min(self.tries, self.outage_calls, self.runs) < 1
        ):
            raise ValueError(
                "The rate, the tries, the outage calls and the runs must be positive."
            )

    @property
    def is_limited(self) -> bool:
        return math.isfinite(self.calls_per_second)

    def is_outage(self, calls: int, faults: int) -> bool:
        return calls >= self.outage_calls and faults >= self.outage_share * calls


class CallOutcome(NamedTuple):
    """What came of the `calls` for one question. It is `deferred` if none of them settled it."""

    value: Any
    error: Exception | None
    calls: int
    deferred: bool


class RateLimitedCaller:
    """Makes the calls of the task with the number `lane` among `lanes`, on any of its threads."""

    def __init__(self, pacing: RateLimitPolicy, lane: int = 0, lanes: int = 1):
        self.pacing = pacing
        self.has_given_up = False
        self._lane = lane
        self._lanes = lanes
        self._slot = -math.inf
        self._faults: deque[bool] = deque(maxlen=pacing.outage_calls)
        self._lock = threading.Lock()

    def call(self, ask: Callable[[int], Any]) -> CallOutcome:
        """Call `ask` with the number of the attempt until it answers or fails for good."""
        pacing = self.pacing
        calls = 0
        wait = self.pacing.first_wait
        fault: Exception = TemporaryError("the service is down")
        while calls < pacing.tries and not self.has_given_up:
            if calls:
                wait = max(wait, getattr(fault, "retry_after", None) or 0)
                pacing.clock.wait_until(pacing.clock.now() + wait)
                wait *= pacing.growth
            self._await_slot()
            calls += 1
            try:
                value, error = ask(calls), None
            except Exception as raised:
                value, error = None, raised
            if not self._note(_is_temporary(error)):
                return CallOutcome(value, error, calls, deferred=False)
            fault = error
        return CallOutcome(None, fault, calls, deferred=True)

    def _await_slot(self) -> None:
        rate = self.pacing.calls_per_second
        clock = self.pacing.clock
        if self.pacing.is_limited:
            with self._lock:
                earliest = max(math.floor(clock.now() * rate), self._slot) + 1
                slot = self._slot = earliest + (self._lane - earliest) % self._lanes
            clock.wait_until(slot / rate)

    def _note(self, is_fault: bool) -> bool:
        with self._lock:
            self._faults.append(is_fault)
            if is_fault and self.pacing.is_outage(len(self._faults), sum(self._faults)):
                self.has_given_up = True
        return is_fault


def _is_temporary(error: Exception | None) -> bool:
    # A task may hold two copies of TemporaryError: one that came with it, and the model's own.
    return getattr(
        error, "is_temporary", isinstance(error, ConnectionError | TimeoutError)
    )
