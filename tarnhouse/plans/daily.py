"""The daily pipeline: Bronze, Silver and Gold, then audit, quality and lineage. Works with any scheduler."""

import logging
from collections.abc import Callable, Mapping
from time import sleep
from typing import NamedTuple

from pyspark.sql import functions as F

from tarnhouse.lineage.tables import run_lineage
from tarnhouse.operations.audit import run_audit
from tarnhouse.plans.bronze import ingest_folder
from tarnhouse.plans.gold import refresh_gold
from tarnhouse.plans.silver import SALES_COLUMNS, refresh_silver
from tarnhouse.quality.profiles import run_quality
from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.csv import CsvReader
from tarnhouse.sources.job_log import FAILED, SUCCESS
from tarnhouse.storage.lake import Lake

ATTEMPTS_TABLE = "step_attempts"
MAX_STEP_ATTEMPTS = 2
RETRY_DELAY_SECONDS = 300

# Silver deduplicates sales rows on their raw text. Inferring numeric types would treat '2' and '2.0', or '07' and '7',
# as duplicates, and a single key written as '1.0' would reformat every key in its export.
DAILY_CSV = CsvReader(
    text_columns=("order_number", "order_quantity"), exact_columns=SALES_COLUMNS
)

_ATTEMPT_SCHEMA = "run_no int, step_name string, attempt int, processing_status string, error_text string"

logger = logging.getLogger(__name__)

Step = Callable[[Lake], object]


class Attempt(NamedTuple):
    """Log record for a single attempt of a step."""

    run_no: int
    step_name: str
    attempt: int
    processing_status: str
    error_text: str | None


class StepFailed(RuntimeError):
    """Raised when a step exhausts its retries. Downstream steps have not started."""


def daily_steps(ingest_step: Step) -> dict[str, Step]:
    """Return the steps in execution order. The lake is their only shared state."""
    return {
        "bronze": ingest_step,
        "silver": refresh_silver,
        "gold": refresh_gold,
        "audit": run_audit,
        "quality": run_quality,
        "lineage": run_lineage,
    }


def run_daily(
    lake: Lake,
    source_folder: str,
    prefix: str = "",
    csv: CsvReader = DAILY_CSV,
    resume: bool = False,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> int:
    """Run the Bronze, Silver, Gold, audit, quality and lineage steps on a folder of CSV exports.

    See `run_steps` for retry and resume behaviour.
    """
    steps = daily_steps(
        lambda target_lake: ingest_folder(target_lake, source_folder, prefix, csv=csv)
    )
    return run_steps(lake, steps, resume, retry_delay)


def run_steps(
    lake: Lake,
    steps: Mapping[str, Step],
    resume: bool = False,
    retry_delay: float = RETRY_DELAY_SECONDS,
    on_attempt: Callable[[Attempt], None] | None = None,
) -> int:
    """Run the steps in order, log every attempt in the lake, and return the run number.

    A failed step is retried once after `retry_delay` seconds; a second failure raises StepFailed. With `resume`,
    steps completed by an unfinished previous run are skipped. Use the `on_attempt` callback for alerting.
    """
    attempt_log = lake.operations(ATTEMPTS_TABLE)
    last_attempt = _last_attempt(lake)
    run_no = last_attempt.run_no + 1 if last_attempt else 1
    step_names = list(steps)
    if resume and last_attempt:
        step_names = (
            step_names[
                step_names.index(last_attempt.step_name)
                + (last_attempt.processing_status == SUCCESS) :
            ]
            or step_names
        )

    for step_name in step_names:
        for attempt_no in range(1, MAX_STEP_ATTEMPTS + 1):
            error = _try_step(steps[step_name], lake, step_name)
            attempt = Attempt(
                run_no,
                step_name,
                attempt_no,
                FAILED if error else SUCCESS,
                error and str(error),
            )
            attempt_df = create_local_dataframe(lake.spark, [attempt], _ATTEMPT_SCHEMA)
            attempt_log.append(
                attempt_df.withColumn("execution_ts", F.current_timestamp())
            )
            if on_attempt:
                on_attempt(attempt)
            if not error:
                break
            if attempt_no == MAX_STEP_ATTEMPTS:
                raise StepFailed(
                    f"run {run_no} stopped at the step {step_name}"
                ) from error
            sleep(retry_delay)
    return run_no


def _try_step(step: Step, lake: Lake, step_name: str) -> Exception | None:
    try:
        step(lake)
    except Exception as error:
        logger.warning("the step %s failed: %s", step_name, error)
        return error
    return None


def _last_attempt(lake: Lake) -> Attempt | None:
    attempt_log = lake.operations(ATTEMPTS_TABLE)
    batches = attempt_log.batches()
    return (
        Attempt(*attempt_log.read(first=batches[-1]).select(*Attempt._fields).first())
        if batches
        else None
    )
