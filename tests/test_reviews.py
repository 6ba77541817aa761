"""Review decisions on a small queue; tasks and reviewers are made up."""

from encore.operators import reviews
from tests.conftest import duck_connect
from tests.helpers import BASE, request, requests_df

TASKS = "id string, status string, approved_by string, approved_at timestamp, updated_at timestamp"


def test_first_valid_decision_wins(spark):
    tasks = spark.createDataFrame([("ab", "pending_approval", None, None, BASE), ("cd", "sent", None, None, BASE)], TASKS)
    paths = [("ab/approve", {"approved_by": 7}), ("ab/approve", '{"approved_by": "x'), ("AB/approve", {"approved_by": ""}),
             ("ab/reject", "?"), ("zz/reject", {}), ("cd/approve", {"approved_by": "Ann"}), ("zz/approve", [])]
    rows = [request(i, f"/hitl/tasks/{path}", body) for i, (path, body) in enumerate(paths)]
    decisions = reviews.decide(tasks, requests_df(spark, rows + rows[2:4]))
    got = [(r.outcome, r.approved_by) for r in decisions.orderBy("seq").collect()]
    assert got == [("invalid", None), ("invalid", None), ("applied", ""), ("not_pending", None), ("unknown", None),
                   ("not_pending", None), ("invalid", None)]
    after = {r.id: r for r in reviews.decided_tasks(tasks, decisions).collect()}
    assert after["ab"].status == "approved" and after["ab"].updated_at == after["ab"].approved_at
    assert after["cd"].status == "sent" and after["cd"].approved_by is None


def test_queue_equals_sql(spark, sf001):
    want = [r[0] for r in duck_connect(sf001).execute(reviews.REVIEW_QUEUE_SQL).fetchall()]
    assert [r.id for r in reviews.run_review_queue(spark, sf001).collect()] == want and want


def test_each_task_is_decided_once(spark, sf001):
    applied = reviews.run_review_decisions(spark, sf001).filter("outcome = 'applied'")
    assert applied.count() == applied.select("task_id").distinct().count() > 0
