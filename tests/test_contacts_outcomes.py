"""Contact, hold and outcome jobs against SQL and small cases; all people, numbers and texts are made up."""

import datetime as dt
import os

import pytest
from encore.operators import outcomes, reviews
from tests.compare import assert_same_rows
from tests.conftest import duck_connect

SMS = "seq long, received_at timestamp, from_phone string, to_phone string, sms_body string, message_sid string"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("run, sql", [
    (outcomes.run_outreach_conversion, outcomes.OUTREACH_CONVERSION_SQL),
    (outcomes.run_promoter_commissions, outcomes.PROMOTER_COMMISSIONS_SQL)])
def test_equals_sql(spark, folder, run, sql):
    location = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(run(spark, location).toPandas(), duck_connect(location).execute(sql).df())


def test_dispatch_over_tables(spark, tiny):
    statuses = {r.status for r in reviews.run_approved_task_dispatch(spark, tiny).collect()}
    assert "sent" in statuses
