"""Listings checked against SQL, plus hand cases for search, cooldown and availability rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from encore.operators import listings, maintenance
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_connect

CASES = [
    ("booking_ledger", listings.run_booking_ledger, listings.BOOKING_LEDGER_SQL),
    ("customer_bookings", listings.run_customer_bookings, listings.CUSTOMER_BOOKINGS_SQL),
    ("promoter_ticket_sales", listings.run_promoter_ticket_sales, listings.PROMOTER_TICKET_SALES_SQL),
    ("promoter_client_list", listings.run_promoter_client_list, listings.PROMOTER_CLIENT_LIST_SQL),
    ("recent_attended_titles", listings.run_recent_attended_titles, listings.RECENT_ATTENDED_TITLES_SQL),
    ("outreach_log", listings.run_outreach_log, listings.OUTREACH_LOG_SQL),
    ("outreach_cooldown", listings.run_outreach_cooldown, listings.OUTREACH_COOLDOWN_SQL),
    ("retention_candidates", listings.run_retention_candidates, listings.RETENTION_CANDIDATES_SQL),
    ("available_tables", listings.run_available_tables, listings.AVAILABLE_TABLES_SQL),
    ("customer_search", listings.run_customer_search, listings.CUSTOMER_SEARCH_SQL),
    ("upcoming_events", listings.run_upcoming_events, listings.UPCOMING_EVENTS_SQL),
    ("next_automation_events", listings.run_next_automation_events, listings.NEXT_AUTOMATION_EVENTS_SQL),
    ("reservation_listing", listings.run_reservation_listing, listings.RESERVATION_LISTING_SQL),
    ("customer_reservations", listings.run_customer_reservations, listings.CUSTOMER_RESERVATIONS_SQL),
    ("promoter_table_sales", listings.run_promoter_table_sales, listings.PROMOTER_TABLE_SALES_SQL),
    ("catalog_listing", listings.run_catalog_listing, listings.CATALOG_LISTING_SQL),
    ("row_lookup", listings.run_row_lookup, listings.ROW_LOOKUP_SQL),
    ("promoter_referral_links", maintenance.run_promoter_referral_links, maintenance.PROMOTER_REFERRAL_LINKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_listing_matches_sql(spark, folder, name, job, sql):
    location = os.path.join(data_root(), folder)
    got = job(spark, location).toPandas()
    want = duck_connect(location).execute(sql).df()
    assert_same_rows(got, want)


def test_search_folds_ascii_only_and_keeps_wildcards(spark):
    people = spark.createDataFrame(
        [(1, "ANA", "", "x@y", dt.datetime(2025, 1, 1)), (2, "Élan", "", "e@y", dt.datetime(2025, 1, 2)),
         (3, "b\\c", "", "z@y", dt.datetime(2025, 1, 3)), (4, "Bob", "", "b@y", dt.datetime(2025, 1, 4))],
        "id long, first_name string, last_name string, email string, created_at timestamp")

    def ids(q):
        return sorted(r.id for r in listings.search_customers(people, q).collect())

    assert ids("a_a") == [1]
    assert ids("é") == []  # É does not fold to é
    assert ids("\\") == [3]  # a backslash is a literal character
    assert ids("") == [1, 2, 3, 4]
    assert ids("%o%") == [4]


def test_cooldown_bound_is_inclusive_for_crm_and_strict_for_automation(spark):
    now = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    week_ago = now - dt.timedelta(days=7)
    candidates = spark.createDataFrame([(1,), (2,)], "id long")
    outreach = spark.createDataFrame([(1, week_ago), (2, week_ago - dt.timedelta(seconds=1))],
                                     "customer_id long, sent_at timestamp")
    kept = [r.id for r in listings.apply_cooldown(candidates, outreach, now).collect()]
    assert kept == [2]  # a row exactly seven days old blocks

    contacts = spark.createDataFrame(
        [("a", "A", None, ["House"], True), ("b", "B", None, [], True), ("c", "C", None, [], False)],
        "id string, first_name string, last_attended_date date, preferred_genres array<string>, sms_opt_in boolean")
    messages = spark.createDataFrame([("a", "sms", "outbound", week_ago), ("b", "sms", "outbound", now)],
                                     "contact_id string, channel string, direction string, created_at timestamp")
    got = [r.id for r in listings.retention_candidates(contacts, messages, now).collect()]
    assert got == ["a"]  # exactly seven days old does not block; c has no SMS consent


def test_available_tables_ignore_expired_status_only_by_status(spark):
    now = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([("e1", now + dt.timedelta(days=1)), ("e0", now - dt.timedelta(days=1))],
                                   "id string, starts_at timestamp")
    tables = spark.createDataFrame(
        [("t1", "e1", "A", 5000, True), ("t2", "e1", "B", 9000, True), ("t3", "e1", "C", 7000, False),
         ("t4", "e0", "D", 9900, True), ("t5", "e1", "E", 9000, True)],
        "id string, event_id string, label string, price_cents long, active boolean")
    bookings = spark.createDataFrame([("t2", "hold"), ("t1", "expired")], "venue_table_id string, status string")
    got = [(r.id, r.position) for r in listings.available_tables(tables, events, bookings, now).collect()]
    assert got == [("t5", 1), ("t1", 2)]


def test_positions_are_dense_across_many_partitions(spark):
    from encore.functions.positions import with_position
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"), F.col("id")).repartition(13)
    got = with_position(df, [F.desc("v"), F.asc("id")]).toPandas()
    want = got.sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    assert list(want["position"]) == list(range(1, 5001))


def test_group_positions_split_a_hot_group(spark):
    from encore.functions.positions import with_group_position
    # one key holds most rows, so the range sort cuts it across partitions
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 97).alias("k"),
        (F.col("id") * 7919 % 6007).alias("v"), F.col("id")).repartition(11)
    got = with_group_position(df, ["k"], [F.desc("v"), F.asc("id")]).toPandas()
    want = got.sort_values(["k", "v", "id"], ascending=[True, False, True]).copy()
    want["expected"] = want.groupby("k").cumcount() + 1
    assert (want["position"] == want["expected"]).all()
