"""Each ready-to-run report equals its DuckDB reference SQL on two data sets."""

import pytest

from compare import assert_same, duck
from paylens.plans import reference_sql, runs

REPORTS = sorted(reference_sql.BY_REPORT)
WRITING = {"invoice_ingest", "withdraw_ingest", "ticket_ingest", "appeal_ingest"}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_sql(spark, report, folder_name):
    from data_folder import data_root

    folder = str(data_root() / folder_name)
    df = getattr(runs, report)(spark, folder)
    assert_same(df, duck(folder), reference_sql.BY_REPORT[report])
