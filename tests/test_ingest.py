"""Request decoding and public form ingest: hand cases and the batch-split property."""

from pyspark.sql import functions as F

from encore.operators import ingest
from encore.plans import form_ingest
from encore.sources.requests import decode_requests, request_decode
from tests.helpers import customers_df, events_df, promoters_df, request, requests_df


def test_decode_json_form_and_rejects(spark):
    big = {"email": "x@y", "message": "m" * 11000, "name": "n"}
    rows = [
        request(1, "/api/subscribe", {"email": " A@X ", "n": 2, "b": True, "l": [1, "a"], "z": None}),
        request(2, "/webhooks/sms", "From=%2B1555&To=%2B1666&Body=hi+there&MessageSid=SM1",
                content_type="application/x-www-form-urlencoded"),
        request(3, "/webhooks/sms", "From=%2B1555&Body=x", content_type="application/x-www-form-urlencoded"),
        request(4, "/api/contact", big),
        request(5, "/api/bookings", '{"event_id": "2"'),
        request(6, "/api/contact", "name=a&email=b%ZZ", content_type="application/x-www-form-urlencoded"),
        request(6, "/api/contact", "name=a&email=b%ZZ", content_type="application/x-www-form-urlencoded"),
    ]
    got = {r.seq: r for r in request_decode(requests_df(spark, rows)).collect()}
    assert len(got) == 6  # the repeated seq counts once
    assert got[1].fields == {"email": " A@X ", "n": "2", "b": "true", "l": '[1,"a"]'}
    assert got[2].fields["Body"] == "hi there" and got[2].fields["From"] == "+1555"
    assert (got[3].outcome, got[3].reason) == ("rejected", "missing_field")
    assert got[4].reason == "too_large"
    assert got[5].reason == "malformed" and got[5].fields is None
    assert got[6].reason == "malformed"


def test_validation_reasons_in_order(spark):
    rows = [
        request(1, "/api/bookings", {"event_id": "", "full_name": "", "email": ""}),
        request(2, "/api/bookings", {"event_id": "0x1f", "full_name": "A", "email": "a@x"}),
        request(3, "/api/bookings", {"event_id": " 3 seats", "full_name": "A", "email": "a@x"}),
        request(4, "/api/reservations", {"full_name": "  ", "email": "a@x"}),
        request(5, "/api/contact", {"name": "n", "email": "e"}),
    ]
    got = {r.seq: r.reason for r in ingest.form_validation(decode_requests(requests_df(spark, rows))).collect()}
    assert got == {1: "missing:event_id", 2: "invalid_event", 3: None, 4: "missing:reservation_date",
                   5: "missing:message"}


def test_pricing_clamps_quantity_and_needs_an_active_show(spark):
    events = events_df(spark, [(1, "Open", "active", 2500), (2, "Gone", "cancelled", 1000)])
    rows = [request(i, "/api/bookings", {"event_id": e, "full_name": "A B", "email": "a@x", "quantity": q})
            for i, (e, q) in enumerate([("1", "3 seats"), ("1", "-2"), ("1", "25"), ("1", "two"), ("1", "0"),
                                        ("2", "1"), ("9", "1")], start=1)]
    got = {r.seq: r for r in ingest.booking_pricing(decode_requests(requests_df(spark, rows)), events).collect()}
    assert [got[i].quantity for i in range(1, 6)] == [3, 1, 20, 1, 1]
    assert got[1].total_cents == 7500 and got[1].status == "confirmed"
    assert got[6].reason == "event_not_found" and got[7].reason == "event_not_found"
    assert got[6].total_cents is None


def test_reservation_cleaning(spark):
    promoters = promoters_df(spark, [(7, "Pat", "tok7", True), (8, "Old", "tok8", False)])
    rows = [
        request(1, "/api/reservations", {"full_name": "A", "email": "a@x", "reservation_date": "2026-02-30"}),
        request(2, "/api/reservations", {"full_name": "A", "email": "a@x", "reservation_date": "2026-02-03",
                                         "party_size": "2.9", "table_type": "VIP", "phone": "", "ref": "tok7"}),
        request(3, "/api/reservations", {"full_name": "A", "email": "a@x", "reservation_date": "2026-02-03",
                                         "party_size": "99", "table_type": "vip", "ref": "tok8"}),
    ]
    got = {r.seq: r for r in ingest.reservation_ingest(decode_requests(requests_df(spark, rows)), promoters).collect()}
    assert got[1].reason == "invalid_date"
    assert (got[2].party_size, got[2].table_type, got[2].phone, got[2].promoter_id) == (2, "standard", None, 7)
    assert (got[3].party_size, got[3].table_type, got[3].promoter_id) == (20, "vip", None)


def test_preference_answers_lists_and_scalars(spark):
    rows = [request(1, "/api/preference-game", {
        "full_name": "Q", "email": "q@x", "preferred_drinks": [str(i) for i in range(25)],
        "preferred_party_types": "Club", "preferred_music": [], "preferred_venue_types": "x" * 600})]
    r = ingest.preference_ingest(decode_requests(requests_df(spark, rows))).first()
    assert r.preferred_drinks == ", ".join(str(i) for i in range(20))
    assert r.preferred_party_types == "Club" and r.preferred_music == ""
    assert len(r.preferred_venue_types) == 500
    latest = ingest.latest_preferences(ingest.ingest_preferences(decode_requests(requests_df(spark, rows)))).first()
    assert latest.preferred_event_types == "Club, " + "x" * 500


def test_customer_merge_names_phones_and_handles(spark):
    customers = customers_df(spark, [(1, "Stored", "Name", "old@x", "555", 100)])
    events = events_df(spark, [(1, "Open", "active", 1000)])
    promoters = promoters_df(spark, [(7, "Pat", "tok7", True)])
    rows = [
        request(1, "/api/bookings", {"event_id": "1", "full_name": "  Ana  de   la Luz ", "email": "new@x",
                                     "phone": "", "ref": "tok7"}),
        request(2, "/api/preference-game", {"full_name": "Other Name", "email": "new@x", "phone": "777",
                                            "social_handles": "@ana"}),
        request(3, "/api/reservations", {"full_name": "Changed", "email": "old@x", "reservation_date": "2026-01-01",
                                         "phone": "999"}),
        request(4, "/api/bookings", {"event_id": "1", "full_name": "   ", "email": "NEW@x", "quantity": "2"}),
    ]
    decoded = decode_requests(requests_df(spark, rows))
    got = {r.email: r for r in ingest.customer_upsert(customers, decoded, events, promoters).collect()}
    assert (got["new@x"].first_name, got["new@x"].last_name, got["new@x"].phone) == ("Ana", "de la Luz", "777")
    assert got["new@x"].social_handles == "@ana" and not got["new@x"].existed
    assert (got["old@x"].first_name, got["old@x"].phone, got["old@x"].existed) == ("Stored", "999", True)
    assert (got["NEW@x"].first_name, got["NEW@x"].last_name) == ("Guest", "")  # case makes a new person
    spend = {r.email: r.total_spent_cents for r in
             ingest.customer_spend_accumulation(customers, decoded, events, promoters).collect()}
    assert spend == {"old@x": 100, "new@x": 1000, "NEW@x": 2000}
    links = ingest.referral_pairs(decoded, events, promoters).collect()
    assert [(r.promoter_id, r.email) for r in links] == [(7, "new@x")]


def _ingest_in_batches(spark, rows, cuts):
    customers = customers_df(spark, [(1, "Stored", "Name", "old@x", "555", 100)])
    events = events_df(spark, [(1, "Open", "active", 1000)])
    promoters = promoters_df(spark, [(7, "Pat", "tok7", True)])
    outcomes, subscribers, links = [], None, None
    start = 0
    for cut in cuts + [len(rows)]:
        part = requests_df(spark, rows[start:cut])
        result = form_ingest.ingest_forms(part, customers, events, promoters, subscribers, links)
        customers = spark.createDataFrame(result.customers.collect(), result.customers.schema)
        subs = result.subscribers.collect()
        subscribers = spark.createDataFrame(subs + (subscribers.collect() if subscribers is not None else []),
                                            result.subscribers.schema)
        new_links = result.links.collect()
        links = spark.createDataFrame(new_links + (links.collect() if links is not None else []), result.links.schema)
        outcomes += result.outcomes.collect()
        start = cut
    return (sorted(outcomes), sorted(customers.collect(), key=lambda r: r.email),
            sorted(subscribers.collect()), sorted(links.collect()))


def test_cutting_the_feed_into_batches_changes_nothing(spark):
    rows = [
        request(1, "/api/bookings", {"event_id": "1", "full_name": "Ana Luz", "email": "new@x", "ref": "tok7"}),
        request(2, "/api/subscribe", {"email": "s@x"}),
        request(3, "/api/preference-game", {"full_name": "X", "email": "new@x", "phone": "777",
                                            "preferred_drinks": ["Gin"]}),
        request(4, "/api/subscribe", {"email": "s@x"}),
        request(5, "/api/bookings", {"event_id": "1", "full_name": "Z", "email": "old@x", "quantity": "3"}),
        request(6, "/api/reservations", {"full_name": "R", "email": "r@x", "reservation_date": "2026-03-01",
                                         "ref": "tok7"}),
        request(7, "/api/bookings", {"event_id": "1", "full_name": "Ana", "email": "new@x", "ref": "tok7"}),
        request(8, "/api/contact", {"name": "C", "email": "c@x", "message": "hello"}),
    ]
    whole = _ingest_in_batches(spark, rows, [])
    cut = _ingest_in_batches(spark, rows, [3])
    assert whole == cut
    outcomes = {r.seq: r for r in whole[0]}
    assert outcomes[7].customer_id == outcomes[1].customer_id  # a later post matches the created customer
    spent = {r.email: r.total_spent_cents for r in whole[1]}
    assert spent["old@x"] == 3100 and spent["new@x"] == 2000


def test_table_holds(spark):
    from encore.sources.schemas import AP_VENUE_TABLES
    tables = spark.createDataFrame([("t1", "e1", "A", "vip", 1, 8, 65050, True)], AP_VENUE_TABLES)
    rows = [
        request(1, "/local/bookings", {"contact_id": "c", "event_id": "e1", "venue_table_id": "t1"}),
        request(2, "/local/bookings", {"contact_id": "c", "event_id": "e1", "venue_table_id": "zz", "party_size": 4}),
        request(3, "/local/bookings", {"contact_id": "", "event_id": "e1", "venue_table_id": "t1"}),
    ]
    got = {r.seq: r for r in ingest.table_holds(requests_df(spark, rows), tables).collect()}
    assert (got[1].amount_cents, got[1].party_size, got[1].status) == (65050, 2, "pending_payment")
    assert (got[1].hold_expires_at - rows[0][1].replace(tzinfo=None)).total_seconds() == 900
    assert got[1].payment_link_url.endswith(ingest.hold_tables(requests_df(spark, rows), tables).filter(
        F.col("seq") == 1).first().id)
    assert got[2].reason == "unknown_table" and got[3].reason == "malformed"
