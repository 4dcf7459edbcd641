"""Tests for running steps concurrently."""

import time
from functools import partial

import pytest

from closebook.session import run_concurrently


def test_returns_results_in_submission_order(spark):
    def sleep_and_return(seconds):
        time.sleep(seconds)
        return seconds

    assert run_concurrently(
        spark, [partial(sleep_and_return, 0.3), partial(sleep_and_return, 0)]
    ) == [0.3, 0]


def test_raises_earliest_failure_after_all_steps_finish(spark):
    finished = []

    def fail(name, seconds):
        time.sleep(seconds)
        finished.append(name)
        raise RuntimeError(name)

    with pytest.raises(RuntimeError, match="cause"):
        run_concurrently(spark, [partial(fail, "effect", 1), partial(fail, "cause", 0)])
    assert finished == ["cause", "effect"]
