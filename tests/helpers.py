"""Small request logs built by the tests (all names, emails and bodies are made up)."""

import datetime as dt
import json

from encore.sources.schemas import API_REQUESTS

BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def request(seq, path, body, method="POST", content_type="application/json", minutes=None, client="10.0.0.1"):
    if not isinstance(body, str):
        body = json.dumps(body)
    at = BASE + dt.timedelta(minutes=seq if minutes is None else minutes)
    return (seq, at, method, path, client, content_type, body)


def requests_df(spark, rows):
    return spark.createDataFrame(rows, API_REQUESTS)


def customers_df(spark, rows):
    """rows: (id, first_name, last_name, email, phone, total_spent_cents)."""
    from encore.sources.schemas import CRM_CUSTOMERS
    full = []
    for r in rows:
        cid, first, last, email, phone, spent = r
        full.append((cid, first, last, email, phone, None, None, None, None, None, None, True, True, True, False,
                     None, spent, BASE - dt.timedelta(days=400)))
    return spark.createDataFrame(full, CRM_CUSTOMERS)


def events_df(spark, rows):
    """rows: (id, title, status, ticket_price_cents)."""
    from encore.sources.schemas import CRM_EVENTS
    return spark.createDataFrame(
        [(i, t, "House", None, dt.date(2026, 6, 1), "21:00", "Hall", None, p, 100, s, BASE) for i, t, s, p in rows],
        CRM_EVENTS)


def promoters_df(spark, rows):
    """rows: (id, name, token, active)."""
    from encore.sources.schemas import CRM_PROMOTERS
    return spark.createDataFrame(
        [(i, n, f"{n.lower()}@promo.test", None, None, None, tok, 10.0, a, None, BASE) for i, n, tok, a in rows],
        CRM_PROMOTERS)
