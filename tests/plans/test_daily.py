import pytest

from tarnhouse.plans import daily
from tarnhouse.plans.daily import ATTEMPTS_TABLE, StepFailed, run_steps


def make_flaky_steps(calls, **failure_counts):
    """Return three steps that record their calls and fail the number of times given in `failure_counts`."""

    def make_step(name):
        def run(lake):
            calls.append(name)
            if calls.count(name) <= failure_counts.get(name, 0):
                raise OSError("made-up fault")

        return run

    return {name: make_step(name) for name in ("first", "second", "third")}


def test_failed_step_is_retried_after_five_minutes(lake, monkeypatch):
    calls = []
    monkeypatch.setattr(daily, "sleep", calls.append)
    assert run_steps(lake, make_flaky_steps(calls, second=1)) == 1
    assert calls == ["first", "second", 300, "second", "third"]


def test_run_aborts_on_second_failure_and_resumes_from_failed_step(lake):
    steps = make_flaky_steps([], second=2)
    with pytest.raises(StepFailed) as exc_info:
        run_steps(lake, steps, retry_delay=0)
    assert isinstance(exc_info.value.__cause__, OSError)
    run_steps(lake, steps, resume=True, retry_delay=0)

    attempts_df = lake.operations(ATTEMPTS_TABLE).read().orderBy("ingest_batch")
    assert [tuple(row[:5]) for row in attempts_df.collect()] == [
        (1, "first", 1, "SUCCESS", None),
        (1, "second", 1, "FAILED", "made-up fault"),
        (1, "second", 2, "FAILED", "made-up fault"),
        (2, "second", 1, "SUCCESS", None),
        (2, "third", 1, "SUCCESS", None),
    ]


def test_resume_after_successful_run_reruns_all_steps(lake):
    calls = []
    for _ in range(2):
        run_steps(lake, make_flaky_steps(calls), resume=True)
    assert calls == ["first", "second", "third"] * 2
