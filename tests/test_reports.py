"""Reports checked against SQL that joins first and aggregates second, on two table sets."""

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from encore.functions import positions
from encore.operators import reports
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_connect

CASES = [
    ("venue_performance", reports.run_venue_performance, reports.VENUE_PERFORMANCE_SQL),
    ("event_fill", reports.run_event_fill, reports.EVENT_FILL_SQL),
    ("genre_revenue", reports.run_genre_revenue, reports.GENRE_REVENUE_SQL),
    ("monthly_revenue", reports.run_monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    ("promoter_event_revenue", reports.run_promoter_event_revenue, reports.PROMOTER_EVENT_REVENUE_SQL),
    ("top_events", reports.run_top_events, reports.TOP_EVENTS_SQL),
    ("daily_bookings", reports.run_daily_bookings, reports.DAILY_BOOKINGS_SQL),
    ("event_sales", reports.run_event_sales, reports.EVENT_SALES_SQL),
    ("promoter_summary", reports.run_promoter_summary, reports.PROMOTER_SUMMARY_SQL),
    ("inferred_preferences", reports.run_inferred_preferences, reports.INFERRED_PREFERENCES_SQL),
    ("promoter_scorecard", reports.run_promoter_scorecard, reports.PROMOTER_SCORECARD_SQL),
    ("dormant_customers", reports.run_dormant_customers, reports.DORMANT_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder, name, job, sql):
    location = os.path.join(data_root(), folder)
    got = job(spark, location).toPandas()
    want = duck_connect(location).execute(sql).df()
    assert_same_rows(got, want)


def _bookings(spark, rows):
    return spark.createDataFrame(
        [Row(id=r[0], customer_id=r[1], event_id=r[2], quantity=r[3], total_cents=r[4], status=r[5],
             booking_date=r[6], promoter_id=r[7]) for r in rows],
        "id long, customer_id long, event_id long, quantity int, total_cents long, status string, "
        "booking_date timestamp, promoter_id long",
    )


def _events(spark, rows):
    return spark.createDataFrame(
        rows, "id long, title string, genre string, venue string, event_date date, capacity int, status string"
    )


def test_venue_fill_uses_largest_capacity_and_keeps_empty_venues(spark):
    import datetime as dt
    d = dt.date(2026, 1, 1)
    ts = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    events = _events(spark, [(1, "A", "House", "Hall", d, 100, "active"), (2, "B", "House", "Hall", d, 50, "active"),
                             (3, "C", None, "Empty Room", d, 0, "active"), (4, "D", None, None, d, 10, "active")])
    bookings = _bookings(spark, [(10, 1, 1, 150, 1000, "confirmed", ts, None),
                                 (10, 1, 1, 150, 1000, "confirmed", ts, None),  # exported twice
                                 (11, 1, 2, 5, 500, "refunded", ts, None),
                                 (12, 1, 2, 1, 100, "cancelled", ts, None)])
    got = {r["venue"]: r for r in reports.venue_performance(events, bookings).collect()}
    assert set(got) == {"Hall", "Empty Room"}
    hall = got["Hall"]
    assert (hall.event_count, hall.total_revenue_cents, hall.tickets_sold, hall.capacity) == (2, 1100, 151, 100)
    assert hall.avg_fill_pct == 75.5  # 151 * 100 / (2 * 100), can exceed a single show's fill
    assert got["Empty Room"].avg_fill_pct is None and got["Empty Room"].tickets_sold == 0


def test_half_up_rounding_is_exact(spark):
    from encore.functions.columns import ratio_half_up
    df = spark.createDataFrame([(1, 8), (5, 40), (-1, 8), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n") * 100, "d", 1)).collect()]
    assert got == [12.5, 12.5, -12.5, None]
    df = spark.createDataFrame([(1, 16)], "n long, d long")  # 6.25 rounds away from zero
    assert df.select(ratio_half_up(F.col("n") * 100, "d", 1)).first()[0] == 6.3


def test_dormancy_needs_more_than_thirty_whole_days(spark):
    import datetime as dt
    now = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    customers = spark.createDataFrame(
        [(1, "a", "a@x", None), (2, "b", "b@x", None), (3, "c", "c@x", None)],
        "id long, first_name string, email string, phone string",
    )
    bookings = _bookings(spark, [
        (1, 1, 9, 1, 1, "confirmed", now - dt.timedelta(days=30, hours=23), None),  # 30 whole days: active
        (2, 2, 9, 1, 1, "confirmed", now - dt.timedelta(days=31), None),
        (3, 3, 9, 1, 1, "cancelled", now - dt.timedelta(days=1), None),  # only confirmed count
    ])
    got = [(r.id, r.days_since, r.position) for r in reports.dormant_customers(customers, bookings, now).collect()]
    assert sorted(got, key=lambda r: r[2]) == [(2, 31, 1), (3, None, 2)]


def test_scorecard_credits_reservations_to_every_show_on_the_date(spark):
    import datetime as dt
    d = dt.date(2026, 5, 1)
    events = _events(spark, [(1, "A", None, "V", d, 10, "active"), (2, "B", None, "W", d, 10, "active")])
    bookings = _bookings(spark, [(1, 5, 1, 2, 200, "confirmed", dt.datetime(2026, 4, 1), 7)])
    reservations = spark.createDataFrame([(1, d, 4, 7), (2, d, 2, 7), (3, d, 3, None)],
                                         "id long, reservation_date date, party_size int, promoter_id long")
    promoters = spark.createDataFrame([(7, "P")], "id long, name string")
    got = {r.event_id: r for r in reports.promoter_scorecard(events, bookings, reservations, promoters).collect()}
    assert got[1].tickets_sold == 2 and got[1].table_reservations == 2 and got[1].performance_score == 10
    assert got[2].tickets_sold == 0 and got[2].table_guests == 6 and got[2].performance_score == 8


def _busy_day(spark, shows=40, promoters=40):
    """Made-up tables with all shows and table reservations on one date."""
    day = "date'2026-06-01'"
    events = spark.range(shows).selectExpr("id", "'Show' AS title", f"{day} AS event_date", "'Hall' AS venue")
    people = spark.range(promoters).selectExpr("id", "'P' AS name")
    reservations = spark.range(promoters).selectExpr("id AS promoter_id", f"{day} AS reservation_date", "2 AS party_size")
    bookings = _bookings(spark, [(1, 1, 1, 2, 500, "confirmed", None, 1)])
    return [df.coalesce(1) for df in (events, bookings, reservations, people)]


def test_scores_of_a_busy_day_are_made_in_many_tasks(spark):
    scores = reports.promoter_scores(*_busy_day(spark))
    assert scores.count() == 1600 and scores.select(F.spark_partition_id()).distinct().count() == 8
    assert {r.performance_score for r in scores.collect()} == {4, 6}


def test_scorecard_of_a_busy_day_numbers_every_score(spark):
    rows = reports.promoter_scorecard(*_busy_day(spark)).collect()
    assert sorted(r.position for r in rows) == list(range(1, 1601))
    assert min(rows, key=lambda r: r.position).performance_score == 6


def test_more_scores_are_dealt_into_more_parts(spark, monkeypatch):
    monkeypatch.setattr(positions, "ROWS_PER_PART", 100)
    tables = _busy_day(spark)
    assert reports.score_parts(tables[0], tables[2]) == 17
    scored = reports.promoter_scorecard(*tables).withColumn("part", F.spark_partition_id())
    sizes = [r["count"] for r in scored.groupBy("part").count().collect()]
    assert sum(sizes) == 1600 and len(sizes) > 12 and max(sizes) < 200
    assert sorted(r.position for r in scored.collect()) == list(range(1, 1601))
