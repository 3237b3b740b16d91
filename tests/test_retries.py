"""Test that task retries, such as after executor loss, do not change report output."""

from datetime import date

from tallyloom.marts.customer_report import CUSTOMER_MART
from tallyloom.marts.refresh import refresh
from tallyloom.sources.star import StarSchema
from tallyloom.storage.layer import Layer
from tests.support.running import fail_first_attempt, values

FIRST_DAY = date(2024, 12, 1)
SECOND_DAY = date(2025, 1, 1)


def test_task_retries_produce_same_rows_ids_and_summaries(spark, odd_dir, tmp_path):
    def build_and_refresh(star, subdir):
        marts = Layer(spark, str(tmp_path / subdir))
        build_summary = refresh(
            marts, CUSTOMER_MART, star.stamped_until(FIRST_DAY), FIRST_DAY
        )
        refresh_summary = refresh(marts, CUSTOMER_MART, star, SECOND_DAY)
        assert refresh_summary.rows["inserted"] and refresh_summary.rows["updated"]
        return build_summary, refresh_summary, values(CUSTOMER_MART.stored_rows(marts))

    star = StarSchema.read(spark, odd_dir)
    flaky_star = star.with_fact(fail_first_attempt(star.fact))
    assert build_and_refresh(flaky_star, "shaky") == build_and_refresh(star, "steady")
