"""Queries whose results SQL states badly, against plain versions over the small tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from encore.operators import campaigns, ingest, listings, profiles, reports
from encore.sources.tables import TableSet


@pytest.fixture(scope="module")
def outbox(spark, sf001):
    t = TableSet(spark, sf001)
    return campaigns.expand_audience(campaigns.all_campaign_channels(t), t["crm_customers"]).persist()


def test_counted_deliveries_equal_the_outbox(spark, sf001, outbox):
    t = TableSet(spark, sf001)
    channels = campaigns.all_campaign_channels(t)
    # made-up receipts for some rows, and for a campaign and a customer that don't exist
    receipts = outbox.filter(F.xxhash64("seq", "customer_id", "channel") % 3 == 0).select(
        "seq", "customer_id", "channel", (F.col("customer_id") % 2 == 0).alias("ok"), F.lit("late").alias("error"))
    strays = spark.createDataFrame([(-1, 1, "email", True, None), (receipts.first().seq, -5, "email", True, None)], "seq long, customer_id long, channel string, ok boolean, error string")
    for given in (None, receipts.unionByName(strays)):
        want = campaigns.campaign_totals(channels, campaigns.record_deliveries(outbox, given))
        got = campaigns.count_deliveries(channels, t["crm_customers"], given)
        assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_campaign_messages(spark, sf001, outbox):
    people = {r.id: r for r in TableSet(spark, sf001)["crm_customers"].collect()}
    by_campaign = defaultdict(list)
    for r in outbox.collect():
        by_campaign[r.seq].append((-r.customer_id, r.channel, r.destination))
    want = {(seq, -c, channel, destination, people[-c].first_name, people[-c].last_name, people[-c].email, i)
            for seq, rows in by_campaign.items() for i, (c, channel, destination) in enumerate(sorted(rows)[:300], 1)}
    got = campaigns.run_campaign_messages(spark, sf001).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_event_leaderboards(spark, sf001):
    scores = defaultdict(list)
    for r in reports.run_promoter_scorecard(spark, sf001).collect():
        scores[r.event_id].append((-r.performance_score, r.promoter_name, r.promoter_id, r.tickets_sold))
    got = {r.event_id: [(-p.performance_score, p.promoter_name, p.promoter_id, p.tickets_sold) for p in r.promoters]
           for r in profiles.run_event_leaderboards(spark, sf001).collect()}
    assert got == {event: sorted(rows) for event, rows in scores.items()}


def test_campaign_history(spark, sf001):
    t = TableSet(spark, sf001)
    blasts = campaigns.run_manual_campaigns(spark, sf001).filter("outcome = 'accepted'").collect()
    shows = campaigns.run_event_campaigns(spark, sf001).collect()
    received = {r.seq: r.received_at for r in t["api_requests"].collect()}
    rows = [(r.seq, r.title, None, r.channels) for r in blasts] + [(r.seq, r.title, r.title, r.channels) for r in shows]
    rows.sort(key=lambda r: (received[r[0]], r[0]), reverse=True)
    got = campaigns.run_campaign_history(spark, sf001).orderBy("position").collect()
    assert [(r.seq, r.title, r.event_title, r.channels) for r in got] == rows[:50]
    assert all(r.created_at == received[r.seq] and r.status == "completed" for r in got)


def test_recent_preferences(spark, sf001):
    by_email = defaultdict(list)
    for r in ingest.run_preference_ingest(spark, sf001).collect():
        by_email[r.email].append((r.created_at, r.seq, r.preferred_drinks, r.preferred_venue_types))
    want = {(email, *row, i) for email, rows in by_email.items() for i, row in enumerate(sorted(rows, reverse=True)[:10], 1)}
    got = profiles.run_recent_preferences(spark, sf001).collect()
    assert len(got) == len(want)
    assert {(r.email, r.created_at, r.seq, r.preferred_drinks, r.preferred_venue_types, r.position) for r in got} == want


def test_reengagement_copy_and_prompts(spark, sf001):
    targets = {r.id: r for r in listings.run_outreach_cooldown(spark, sf001).collect()}
    people = {r.id: r for r in TableSet(spark, sf001)["crm_customers"].collect()}
    shows = listings.run_upcoming_events(spark, sf001).orderBy("position").take(4)
    titles = defaultdict(list)
    for r in listings.run_recent_attended_titles(spark, sf001).orderBy("position").collect():
        titles[r.customer_id].append(r.title)

    copy = campaigns.run_reengagement_copy(spark, sf001).collect()
    assert {r.customer_id for r in copy} == set(targets) and len(copy) == len(targets)
    for r in copy:
        assert (r.first_name, r.featured_event_ids, r.lead_event_id) == (targets[r.customer_id].first_name, [e.id for e in shows[:3]], shows[0].id)
        assert all(e.title in r.email_body and f"${e.ticket_price_cents / 100:.2f}" in r.email_body.replace(",", "") for e in shows[:3])
        assert all((r.first_name or "") in text for text in (r.email_subject + r.email_body, r.sms, r.social_dm))
        assert shows[0].title in r.sms and shows[0].title in r.social_dm

    prompts = campaigns.run_reengagement_prompts(spark, sf001).collect()
    assert len(prompts) == len(targets)
    for r in prompts:
        days, person = targets[r.customer_id].days_since, people[r.customer_id]
        assert (r.vip_status, r.days_since) == (person.vip_status, "never" if days is None else str(days))
        assert (r.recent_titles, r.total_spent_cents) == (titles[r.customer_id], person.total_spent_cents or 0)
        assert r.upcoming_titles == [e.title for e in shows] and all(title in r.prompt for title in (*r.recent_titles, *r.upcoming_titles))


def test_outreach_follows_consent(spark, sf001):
    people = {r.id: r for r in TableSet(spark, sf001)["crm_customers"].collect()}
    copy = campaigns.run_reengagement_copy(spark, sf001).persist()
    want = set()
    for r in copy.collect():
        p = people[r.customer_id]
        for channel, given, consent in (("email", p.email, p.email_opt_in), ("sms", p.phone, p.sms_opt_in), ("social_dm", "always", p.social_opt_in)):
            if given:
                want.add((r.customer_id, channel, consent is not False, "queued" if consent is not False else None))
    got = campaigns.reengagement_outreach(copy, TableSet(spark, sf001)["crm_customers"], None).collect()
    assert len(got) == len(want) and {(r.customer_id, r.channel, r.consented, r.status) for r in got} == want
