"""DuckDB reference SQL for the expected catch-up run log."""

from tallyloom.marts.sql import customer_report
from tallyloom.sources.sql import STAR_ORDERS

_RUN_DATES = ("2024-12-10", "2024-12-12", "2024-12-14", "2024-12-16")


def _run_log_cte(run_index: int, run_date: str) -> str:
    loaded_orders = (
        f"(FROM star_orders WHERE last_load_dttm::DATE <= DATE '{run_date}')"
    )
    prev_watermark = "DATE '1900-01-01'"
    if run_index:
        prev_watermark = f"(SELECT max(load_date_written) FROM log_{run_index - 1})"
    return f"""log_{run_index} AS MATERIALIZED (
    SELECT DATE '{run_date}' AS run_date, {prev_watermark} AS load_date_before, count(*) AS delta_orders,
           count(DISTINCT customer_id) AS delta_customers,
           coalesce(max(dimension_load_dttm)::DATE, DATE '{run_date}') AS load_date_written,
           (SELECT count(*) FROM {customer_report(loaded_orders)}) AS mart_rows,
           (SELECT coalesce(sum(count_order), 0)::BIGINT FROM {customer_report(loaded_orders)})
               AS mart_orders
    FROM {loaded_orders} WHERE last_load_dttm > {prev_watermark}
    {f"UNION ALL FROM log_{run_index - 1}" if run_index else ""})"""


CATCH_UP_LOG = f"""
WITH {STAR_ORDERS}, {", ".join(_run_log_cte(*run) for run in enumerate(_RUN_DATES))}
FROM log_{len(_RUN_DATES) - 1}"""
