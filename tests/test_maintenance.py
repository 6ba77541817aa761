"""Admin change feeds, deletes, token rotation and automation settings."""

from pyspark.sql import functions as F

from encore.operators import maintenance
from tests.helpers import customers_df, events_df, promoters_df, request, requests_df


def test_customer_changes_reject_taken_emails_and_keep_spend(spark):
    customers = customers_df(spark, [(1, "A", "", "a@x", None, 500), (2, "B", "", "b@x", None, 0)])
    rows = [
        request(1, "/admin/api/customers/1", {"first_name": "A2", "email": "b@x"}, method="PUT"),
        request(2, "/admin/api/customers/1", {"first_name": "A3", "email": "a@x", "email_opt_in": "false",
                                              "sms_opt_in": "0", "vip_status": 1}, method="PUT"),
        request(3, "/admin/api/customers", {"first_name": "N", "email": "n@x"}),
        request(4, "/admin/api/customers", {"first_name": "M", "email": "n@x"}),
        request(5, "/admin/api/customers/99", {"first_name": "Z", "email": "z@x"}, method="PUT"),
        request(6, "/admin/api/customers", {"first_name": "", "email": "q@x"}),
    ]
    table, outcomes = maintenance.apply_customer_changes(customers, maintenance.admin_changes(requests_df(spark, rows)))
    out = {r.seq: r.outcome for r in outcomes.collect()}
    assert out == {1: "rejected", 2: "applied", 3: "applied", 4: "rejected", 5: "unknown_key", 6: "rejected"}
    rows_by_email = {r.email: r for r in table.collect()}
    a = rows_by_email["a@x"]
    assert (a.first_name, a.email_opt_in, a.sms_opt_in, a.vip_status, a.total_spent_cents) == ("A3", False, True,
                                                                                               True, 500)
    assert rows_by_email["n@x"].total_spent_cents == 0 and set(rows_by_email) == {"a@x", "b@x", "n@x"}


def test_event_changes_coerce_defaults(spark):
    events = events_df(spark, [(1, "Old", "active", 1000)])
    rows = [
        request(1, "/admin/api/events/1", {"title": "New", "event_date": "2026-07-01", "status": "Active",
                                           "ticket_price": "12.345", "capacity": "0"}, method="PUT"),
        request(2, "/admin/api/events", {"title": "Ins", "event_date": "2026-08-01", "ticket_price": "abc",
                                         "capacity": "300"}),
    ]
    table, _ = maintenance.apply_event_changes(events, maintenance.admin_changes(requests_df(spark, rows)))
    got = {r.title: r for r in table.collect()}
    assert (got["New"].status, got["New"].ticket_price_cents, got["New"].capacity) == ("active", 1235, 100)
    assert (got["Ins"].ticket_price_cents, got["Ins"].capacity) == (0, 300)


def test_promoter_changes_tokens_and_deactivation(spark):
    promoters = promoters_df(spark, [(1, "Pat", "tok1", True)])
    rows = [
        request(1, "/admin/api/promoters/1", {"name": "Pat", "email": "pat@promo.test", "commission_rate": "abc"},
                method="PUT"),
        request(2, "/admin/api/promoters", {"name": "New", "email": "new@promo.test", "commission_rate": "0"}),
    ]
    table, _ = maintenance.apply_promoter_changes(promoters, maintenance.admin_changes(requests_df(spark, rows)))
    got = {r.name: r for r in table.collect()}
    assert (got["Pat"].active, got["Pat"].commission_rate, got["Pat"].qr_token) == (False, 10.0, "tok1")
    assert got["New"].active and len(got["New"].qr_token) == 32


def test_status_changes_last_wins_and_coerce(spark):
    bookings = spark.createDataFrame([(1, "confirmed"), (2, "confirmed")], "id long, status string")
    rows = [
        request(1, "/admin/api/bookings/1/status", {"status": "refunded"}, method="PUT"),
        request(2, "/admin/api/bookings/1/status", {"status": "refundd"}, method="PUT"),
        request(3, "/admin/api/bookings/9/status", {"status": "cancelled"}, method="PUT"),
    ]
    table, changed = maintenance.apply_status_changes(bookings, maintenance.admin_changes(requests_df(spark, rows)),
                                                      "bookings")
    assert [(r.id, r.status, r.coerced, r.seq) for r in changed.collect()] == [(1, "confirmed", True, 2)]
    assert sorted((r.id, r.status) for r in table.collect()) == [(1, "confirmed"), (2, "confirmed")]


def test_delete_blocks_referenced_rows(spark):
    events = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    bookings = spark.createDataFrame([(10, 2)], "id long, event_id long")
    keys = spark.createDataFrame([(1,), (2,), (7,)], "id long")
    remaining, outcome = maintenance.delete_rows(events, keys, [(bookings, "event_id")], "crm_events")
    assert sorted((r.id, r.outcome) for r in outcome.collect()) == [(1, "deleted"), (2, "blocked")]
    assert sorted(r.id for r in remaining.collect()) == [2, 3]


def test_token_rotation(spark):
    promoters = promoters_df(spark, [(1, "A", "t1", True), (2, "B", "t2", False)])
    rotated = maintenance.rotate_referral_tokens(promoters, promoters.filter(~F.col("active")).select("id"))
    rows = {r.id: r for r in rotated.collect()}
    assert rows[1].qr_token == "t1" and not rows[1].rotated
    assert rows[2].rotated and rows[2].changed and rows[2].qr_token not in ("t1", "t2")


def test_settings_last_valid_write_wins(spark):
    rows = [
        request(1, "/autopilot", {"enabled": True, "min_confidence": 0.9}),
        request(2, "/autopilot", {"enabled": "yes", "min_confidence": 0.5}),
        request(3, "/autopilot", {"enabled": False, "min_confidence": 1.2}),
    ]
    settings = maintenance.upsert_settings(maintenance.settings_changes(requests_df(spark, rows)))
    mode = maintenance.automation_mode(settings).first()
    assert (mode.enabled, mode.min_confidence) == (True, 0.9)
    empty = maintenance.automation_mode(maintenance.upsert_settings(
        maintenance.settings_changes(requests_df(spark, rows[1:])))).first()
    assert (empty.enabled, empty.min_confidence) == (False, 0.82)
