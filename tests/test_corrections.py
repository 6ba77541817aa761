"""Rules at their edges: strict JSON, large ids, consent texts, long failure lists. All inputs are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from encore.operators import campaigns, ingest, maintenance, reports
from encore.sources.requests import json_fields
from tests.helpers import BASE, promoters_df, request, requests_df


def test_bodies_must_be_strict_json(spark):
    bodies = spark.createDataFrame([('{"a": 1}',), ("{'a': 1}",), ('{"a": NaN}',), ("[1]",)], "body string")
    assert [r[0] for r in bodies.select(json_fields(F.col("body"))).collect()] == [{"a": "1"}, None, None, None]


def test_event_ids_keep_all_digits(spark):
    big = 9007199254740993
    posts = spark.createDataFrame([(str(big),)], "event_id string").select(
        F.regexp_extract("event_id", ingest.LEADING_INTEGER, 1).try_cast("long")).first()[0]
    assert posts == big


def test_only_the_exact_text_false_withdraws_consent(spark):
    rows = [request(i, "/admin/api/customers/1", {"first_name": "A", "email": "a@x", "email_opt_in": value}, method="PUT")
            for i, value in enumerate(["False", "false", False, True, " false"])]
    changes = maintenance.customer_values(maintenance.admin_changes(requests_df(spark, rows)))
    assert [r.email_opt_in for r in changes.orderBy("seq").collect()] == [True, False, False, True, True]


def test_form_encoded_blasts_count(spark):
    row = request(1, "/admin/api/blasts", "title=Hi&body=Come+along", content_type="application/x-www-form-urlencoded")
    assert campaigns.manual_campaigns(requests_df(spark, [row])).first().outcome == "accepted"


def test_every_failed_address_is_listed(spark):
    outreach = spark.range(150).select(F.lit("failed").alias("status"), F.lit("email").alias("channel"),
                                       F.concat(F.lit("c"), "id").alias("destination"))
    row = campaigns.reengagement_run(spark.range(150), spark.range(150), outreach, spark.range(1)).first()
    assert len(row.failed_emails) == 150


def test_a_fanout_figure_beyond_64_bits_is_null(spark):
    bookings = spark.createDataFrame([(i, i, 1, 1, 2 ** 61, "confirmed", BASE, 1) for i in range(3)], "id long, customer_id long, "
                                     "event_id long, quantity int, total_cents long, status string, booking_date timestamp, promoter_id long")
    reservations = spark.createDataFrame([], "id long, promoter_id long")
    row = reports.promoter_summary(promoters_df(spark, [(1, "P", "t", True)]), bookings, reservations).first()
    assert row.ticket_revenue_cents == 3 * 2 ** 61 and row.ticket_revenue_fanout_cents is None


def test_daily_bookings_filter_reaches_the_scan(spark, sf001):
    bookings = spark.read.parquet(f"{sf001}/crm_bookings.parquet")
    plan = reports.daily_bookings(bookings, dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(booking_date" in plan


def test_text_after_the_object_is_malformed(spark):
    bodies = spark.createDataFrame([('{"a": 1} x',), ('{"a": 1}{}',), ('{"a": 1},{}',), ('{"a": 1}]',), (' {"a": 1}\n',)], "body string")
    assert [r[0] for r in bodies.select(json_fields(F.col("body"))).collect()] == [None, None, None, None, {"a": "1"}]


def test_only_json_true_or_one_makes_a_vip(spark):
    rows = [request(i, "/admin/api/customers/1", {"first_name": "A", "email": "a@x", "vip_status": value}, method="PUT")
            for i, value in enumerate([True, 1, "true", "1", False, 2, None])]
    changes = maintenance.customer_values(maintenance.admin_changes(requests_df(spark, rows)))
    assert [r.vip_status for r in changes.orderBy("seq").collect()] == [True, True, False, False, False, False, False]


def replay(stored: dict, changes: list) -> set:
    """Apply (seq, id, email) one by one; returns the seqs whose email another row holds."""
    held, refused = dict(stored), set()
    for seq, row, email in sorted(changes):
        if any(other != row and address == email for other, address in held.items()):
            refused.add(seq)
        else:
            held[row] = email
    return refused


def test_emails_are_judged_at_each_point_of_the_log(spark):
    stored = {1: "a", 2: "b", 3: "c"}
    # 1 is refused and so claims nothing; 3 frees c, which 4 takes; 5 then comes too late
    chosen = [(1, 1, "b"), (2, 2, "b"), (3, 3, "d"), (4, 1, "c"), (5, 3, "c")]
    rng = random.Random(11)
    for changes in [chosen, [(seq, rng.randint(1, 8), rng.choice("abcdef")) for seq in range(60)]]:
        table = spark.createDataFrame(list(stored.items()), "id long, email string")
        got = maintenance.taken_emails(table, spark.createDataFrame(changes, "seq long, id long, email string"))
        assert {r.seq for r in got.collect()} == replay(stored, changes)
    assert replay(stored, chosen) == {1, 5}
