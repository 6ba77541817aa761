"""The ticket forecast, measured against what the shows sold in the end."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from encore.operators.forecast import show_forecast
from encore.operators.reports import confirmed
from encore.sources.tables import TableSet
from tests.conftest import data_root


@pytest.mark.parametrize("folder,as_of", [("sf0.1", date(2026, 8, 1)), ("sf0.1", date(2025, 8, 1)), ("sf0.01", date(2026, 8, 1))])
def test_forecast_beats_sales_so_far(spark, folder, as_of):
    t = TableSet(spark, os.path.join(data_root(), folder))
    made = show_forecast(t["crm_events"], t["crm_bookings"], as_of)
    total = confirmed(t["crm_bookings"]).groupBy("event_id").agg(F.sum("quantity").alias("total"))
    rows = made.join(total, "event_id", "left").na.fill(0, ["total"]).collect()
    assert rows and all(r.forecast_tickets >= r.sold_so_far for r in rows)
    missed, unforeseen = (sum(abs(getattr(r, c) - r.total) for r in rows) for c in ("forecast_tickets", "sold_so_far"))
    assert missed <= 0.4 * unforeseen


def test_later_bookings_change_nothing(spark, sf001):
    t = TableSet(spark, sf001)
    known = t["crm_bookings"].filter("booking_date < TIMESTAMP '2026-08-01'")
    got, again = (sorted(show_forecast(t["crm_events"], b).collect()) for b in (t["crm_bookings"], known))
    assert got == again


def test_without_past_shows(spark, sf001):
    t = TableSet(spark, sf001)
    got = show_forecast(t["crm_events"].filter("event_date >= DATE '2026-08-01'"), t["crm_bookings"]).collect()
    assert got and all(r.forecast_tickets == r.sold_so_far for r in got)
    assert all(r.forecast_tickets == 0 for r in show_forecast(t["crm_events"], t["crm_bookings"].limit(0)).collect())
