"""Zone-less periods give the same rows whatever the session time zone."""

import pytest

from compare import assert_same, duck
from data_folder import data_root
from paylens.plans import reference_sql, runs


@pytest.mark.parametrize(
    "report",
    ["client_daily_report", "latest_ticket_per_order", "daily_active_cohort_size", "ticket_response_latency", "appeal_resolution_latency"],
)
def test_reports_do_not_depend_on_session_time_zone(spark, report):
    folder = str(data_root() / "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = getattr(runs, report)(spark, folder)
        assert "timestamp," not in df.schema.simpleString().replace("timestamp_ntz", "")
        assert_same(df, duck(folder), reference_sql.BY_REPORT[report])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
