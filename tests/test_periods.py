"""Monthly, period and as-known attainment against reference SQL."""

from __future__ import annotations

import pytest

from salesmart.operators import periods
from salesmart.plans import jobs
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.monthly_target_attainment, periods.MONTHLY_TARGET_ATTAINMENT_SQL),
        (jobs.period_target_attainment, periods.PERIOD_TARGET_ATTAINMENT_SQL),
        (jobs.attainment_as_known, periods.ATTAINMENT_AS_KNOWN_SQL),
    ],
    ids=["monthly", "period", "as_known"],
)
@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_attainment_matches_reference_sql(spark, request, job, sql, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert assert_matches_sql(job(spark, folder), folder, sql)
