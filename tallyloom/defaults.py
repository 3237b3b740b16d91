"""Default dates and timestamps for the built-in queries.

The values are fixed to keep query results reproducible. They do not apply to the underlying jobs
or to queries with an explicit output directory, for which the scheduler must pass the run time.
"""

from datetime import date, datetime
from typing import TypeVar

Moment = TypeVar("Moment", date, datetime)

RUN_TIME = datetime(2025, 1, 1, 3, 0)
RUN_DATE = RUN_TIME.date()
LOAD_DATE = date(2024, 12, 10)
MISSED_RUN_DATES = tuple(date(2024, 12, day) for day in (10, 12, 14, 16))

# Models are trained on data before these cutoffs and score the data that follows.
ORDER_CUTOFF = date(2024, 7, 1)
PRODUCT_CUTOFF = date(2024, 1, 1)
REPEAT_PURCHASE_CUTOFF = date(2024, 9, 1)


def resolve_run_time(
    run_time: Moment | None, default: Moment, output_dir: str | None
) -> Moment:
    """Return `run_time`, falling back to `default` only when `output_dir` is not set.

    The default is for trial runs only: a mart with a later load date would miss the rows.
    """
    if run_time is None and output_dir is not None:
        raise ValueError("a query that writes to output_dir needs the time of its run")
    return run_time or default
