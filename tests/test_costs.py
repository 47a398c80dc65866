import pytest

from tallyline.plans import costs
from tallyline.testing import difference

CASES = [
    (costs.run_job_cost_transactions, costs.JOB_COST_TRANSACTIONS_SQL),
    (costs.run_work_billed, costs.WORK_BILLED_SQL),
    (costs.run_percent_overrides, costs.PERCENT_OVERRIDES_SQL),
    (costs.run_job_cost_to_date, costs.JOB_COST_TO_DATE_SQL),
    (costs.run_monthly_job_cost_by_type, costs.MONTHLY_JOB_COST_BY_TYPE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, query, sql):
    assert difference(query(spark, root), root, sql) is None
