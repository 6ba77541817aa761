"""Nested profiles keep the order of the flat listings they fold."""

import os

from encore.operators import listings, profiles, reports
from encore.sources.tables import TableSet
from tests.conftest import data_root


def _ordered(rows, key, value):
    out = {}
    for r in sorted(rows, key=lambda r: r.position):
        out.setdefault(r[key], []).append(value(r))
    return out


def test_profile_arrays_follow_listing_positions(spark):
    location = os.path.join(data_root(), "odd")
    t = TableSet(spark, location)
    cust = {r.id: r for r in profiles.run_customer_profiles(spark, location).collect()}
    bookings = _ordered(listings.customer_bookings(t["crm_bookings"], t["crm_events"]).collect(), "customer_id",
                        lambda r: r.id)
    inferred = _ordered(reports.inferred_preferences(t["crm_bookings"], t["crm_events"]).collect(), "customer_id",
                        lambda r: (r.genre, r.venue, r.attended_count))
    reservations = _ordered(listings.customer_reservations(t["crm_reservations"]).collect(), "customer_id",
                            lambda r: r.id)
    for cid, row in cust.items():
        assert [b.id for b in row.bookings] == bookings.get(cid, [])
        assert [(i.genre, i.venue, i.attended_count) for i in row.inferred] == inferred.get(cid, [])
        assert [x.id for x in row.reservations] == reservations.get(cid, [])
    prom = {r.id: r for r in profiles.run_promoter_profiles(spark, location).collect()}
    sales = _ordered(listings.promoter_ticket_sales(t["crm_bookings"], t["crm_customers"], t["crm_events"]).collect(),
                     "promoter_id", lambda r: r.id)
    clients = _ordered(listings.promoter_client_list(listings.referral_links_from_bookings(t["crm_bookings"]),
                                                     t["crm_customers"]).collect(), "promoter_id",
                       lambda r: r.customer_id)
    for pid, row in prom.items():
        assert [s.id for s in row.ticket_sales] == sales.get(pid, [])
        assert [c.customer_id for c in row.clients] == clients.get(pid, [])
