"""Campaign shaping, fan-out, delivery counters, re-engagement copy and draft gating."""

import datetime as dt
import re

from pyspark.sql import functions as F

from encore.operators import campaigns
from tests.helpers import customers_df, request, requests_df


def test_blast_channels_subject_and_title(spark):
    rows = [
        request(1, "/admin/api/blasts", {"title": "T", "subject": "", "body": "B", "channels": []}),
        request(2, "/admin/api/blasts", {"title": "", "subject": "S", "body": "B", "channels": ["sms", "sms", "email"]}),
        request(3, "/admin/api/blasts", {"body": "B", "channels": ["fax"]}),
        request(4, "/admin/api/blasts", {"title": "T", "body": ""}),
        request(5, "/admin/api/blasts", {"body": "B", "channels": "sms"}),
    ]
    got = {r.seq: r for r in campaigns.manual_campaigns(requests_df(spark, rows)).collect()}
    assert (got[1].title, got[1].subject, got[1].channels) == ("T", "T", ["email", "sms", "social_dm"])
    assert (got[2].title, got[2].subject, got[2].channels) == ("S", "S", ["sms", "email"])
    assert (got[3].title, got[3].subject, got[3].channels) == ("News", "News", [])
    assert (got[4].outcome, got[4].reason, got[4].channels) == ("rejected", "missing_body", None)
    assert got[5].channels == ["email", "sms", "social_dm"]


def test_event_announcement_slots(spark):
    rows = [
        request(1, "/admin/api/events", {"title": "Night", "event_date": "2026-05-01", "event_time": "",
                                         "venue": "Hall", "ticket_price": "25.5", "status": "weird"}),
        request(2, "/admin/api/events", {"title": "Free", "event_date": "2026-05-02", "ticket_price": "free"}),
        request(3, "/admin/api/events", {"title": "Off", "event_date": "2026-05-02", "status": "cancelled"}),
    ]
    got = {r.seq: r for r in campaigns.event_campaigns(campaigns.event_inserts(requests_df(spark, rows))).collect()}
    assert set(got) == {1, 2}
    one = got[1]
    assert (one.venue_part, one.date_line, one.genre_label, one.price_label) == (" at Hall", "2026-05-01",
                                                                                  "Nightlife", "$25.50")
    for text in (one.subject, one.body, one.sms, one.social_dm):
        assert "Night" in text and " at Hall" in text
    assert got[2].price_label == "Tickets available now" and got[2].venue_part == ""


def _people(spark):
    df = customers_df(spark, [(1, "A", "", "a@x", "+1555", 0), (2, "B", "", "", "555", 0),
                              (3, "C", "", "c@x", None, 0)])
    return (df.withColumn("social_handles", F.when(F.col("id") == 1, F.lit("@a")))
              .withColumn("sms_opt_in", F.when(F.col("id") == 1, F.lit(None).cast("boolean")).otherwise(F.lit(True)))
              .withColumn("email_opt_in", F.col("id") != 3))


def test_audience_needs_consent_and_destination_and_salting_changes_nothing(spark):
    rows = [request(1, "/admin/api/blasts", {"title": "T", "body": "x" * 2000})]
    channels = campaigns.campaign_channels(campaigns.manual_campaigns(requests_df(spark, rows)), None)
    people = _people(spark)
    got = sorted((r.customer_id, r.channel, r.destination, len(r.preview))
                 for r in campaigns.expand_audience(channels, people).collect())
    assert got == [(1, "email", "a@x", 1), (1, "sms", "+1555", 1550), (1, "social_dm", "@a", 2000),
                   (2, "sms", "555", 1550)]
    salted = sorted((r.customer_id, r.channel, r.destination, len(r.preview))
                    for r in campaigns.expand_audience(channels, people, salt_buckets=4).collect())
    assert salted == got


def _outbox_and_receipts(spark):
    channels = spark.createDataFrame([(1, "email", "Hello"), (2, "sms", "Hi")], "seq long, channel string, preview string")
    outbox = campaigns.expand_audience(channels, _people(spark), campaigns.delivery_buckets(channels, _people(spark)))
    # made-up receipts: everything arrived
    return channels, outbox, outbox.select("seq", "customer_id", "channel", F.lit(True).alias("ok"), F.lit(None).cast("string").alias("error"))


def _moved_by(df):
    """The first column by which each shuffle of the plan deals its rows."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", df._jdf.queryExecution().executedPlan().toString())


def test_recorded_deliveries_stay_with_their_customers(spark):
    _, outbox, receipts = _outbox_and_receipts(spark)
    messages = campaigns.record_deliveries(outbox, receipts)
    assert _moved_by(messages) == ["customer_id", "customer_id"]  # the customers of the outbox and of the receipts
    assert {r.status for r in messages.collect()} == {"sent"} and messages.count() == outbox.count()


def test_counted_receipts_stay_with_their_customers(spark):
    channels, _, receipts = _outbox_and_receipts(spark)
    totals = campaigns.count_deliveries(channels, _people(spark), receipts)
    assert _moved_by(totals).count("customer_id") == 2  # the customers of the receipts and those they are looked up in
    assert {(r.seq, r.attempted, r.sent) for r in totals.collect()} == {(1, 1, 1), (2, 2, 2)}


def test_outbox_is_made_in_many_parts(spark):
    channels = spark.createDataFrame([(1, "sms", "Hi")], "seq long, channel string, preview string").coalesce(1)
    people = customers_df(spark, [(i, "A", "", "", "+1555", 0) for i in range(50)]).coalesce(1)
    outbox = campaigns.expand_audience(channels, people)
    assert outbox.select(F.spark_partition_id()).distinct().count() > 8


def test_delivery_counters_add_up(spark):
    rows = [request(1, "/admin/api/blasts", {"title": "T", "body": "B"}),
            request(2, "/admin/api/blasts", {"title": "T", "body": "B", "channels": ["fax"]})]
    manual = campaigns.manual_campaigns(requests_df(spark, rows))
    outbox = campaigns.expand_audience(campaigns.campaign_channels(manual, None), _people(spark))
    receipts = outbox.filter(F.col("channel") != "social_dm").select(
        "seq", "customer_id", "channel", F.col("destination").startswith("+").alias("ok"),
        F.lit("bad number " * 50).alias("error"))
    messages = campaigns.record_deliveries(outbox, receipts)
    by_key = {(r.customer_id, r.channel): r for r in messages.collect()}
    assert by_key[(1, "social_dm")].status == "queued" and by_key[(1, "sms")].status == "sent"
    assert by_key[(2, "sms")].status == "failed" and len(by_key[(2, "sms")].error_message) == 300
    totals = {r.seq: r for r in campaigns.campaign_totals(manual.select("seq"), messages).collect()}
    assert totals[1].attempted == totals[1].sent + totals[1].queued + totals[1].failed == 4
    assert (totals[2].attempted, totals[2].status) == (0, "completed")


def test_generated_copy_needs_all_four_strings(spark):
    defaults = spark.createDataFrame([(1, "s", "b", "t", "d"), (2, "s", "b", "t", "d"), (3, "s", "b", "t", "d"),
                                      (4, "s", "b", "t", "d")],
                                     "customer_id long, email_subject string, email_body string, sms string, "
                                     "social_dm string")
    # made-up generator replies for the test
    replies = spark.createDataFrame(
        [(1, '{"email_subject":"S","email_body":"B","sms":"T","social_dm":"D"}'), (2, "{bad"),
         (3, '{"email_subject":"S","email_body":"B","sms":"T","social_dm":5}')], "customer_id long, reply string")
    got = {r.customer_id: (r.source, r.sms) for r in campaigns.merge_generated_copy(defaults, replies).collect()}
    assert got == {1: ("generated", "T"), 2: ("default", "t"), 3: ("default", "t"), 4: ("default", "t")}
