"""Admin listings, per-entity histories and the automation catalog.

An admin page asks for "the bookings of customer :id" one id at a time. Here each
listing runs for every entity at once: a per-entity `ORDER BY ... LIMIT` becomes a ranking
window partitioned by the entity, and a whole-table listing gets positions from
`with_position`, which numbers rows without a single-partition window.

Positions are computed on the driving table before lookups are joined on, so the joins
(one row per key on the other side) never change the numbering.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import DEFAULT_NOW, like_pattern_ascii_ci, ts_lit, utc_today
from encore.functions.positions import with_group_position, with_position
from encore.operators.reports import confirmed, distinct_bookings, dormant
from encore.sources.tables import TableSet

LIVE_BOOKING_STATUSES = ("hold", "pending_payment", "paid", "confirmed")


# ---------------------------------------------------------------- bookings


def booking_ledger(bookings: DataFrame, customers: DataFrame, events: DataFrame) -> DataFrame:
    """Every booking with its customer's name and email and its show's title and date, newest first."""
    ranked = with_position(
        distinct_bookings(bookings).select("id", "customer_id", "event_id", "booking_date", "status", "quantity",
                                           "total_cents"),
        [F.desc("booking_date"), F.desc("id")],
    )
    cust = customers.select(F.col("id").alias("customer_id"), "first_name", "last_name", "email")
    ev = events.select(F.col("id").alias("event_id"), "title", "event_date")
    return ranked.join(cust, "customer_id", "left").join(ev, "event_id", "left").select(
        "id", "booking_date", "status", "quantity", "total_cents", "first_name", "last_name", "email", "title",
        "event_date", "position")


BOOKING_LEDGER_SQL = """
WITH b AS (SELECT DISTINCT * FROM crm_bookings)
SELECT b.id, b.booking_date, b.status, b.quantity, b.total_cents, c.first_name, c.last_name, c.email,
       e.title, e.event_date,
       ROW_NUMBER() OVER (ORDER BY b.booking_date DESC NULLS LAST, b.id DESC) AS position
FROM b LEFT JOIN crm_customers c ON c.id = b.customer_id LEFT JOIN crm_events e ON e.id = b.event_id
"""


def customer_bookings(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """For every customer, their bookings in any status with show title and date, newest first."""
    b = distinct_bookings(bookings.filter(F.col("customer_id").isNotNull()))
    ranked = with_group_position(b, ["customer_id"], [F.desc("booking_date"), F.desc("id")])
    ev = events.select(F.col("id").alias("event_id"), "title", "event_date")
    return ranked.join(ev, "event_id", "left").select(
        "customer_id", "id", "event_id", "title", "event_date", "status", "total_cents", "booking_date", "position")


CUSTOMER_BOOKINGS_SQL = """
WITH b AS (SELECT DISTINCT * FROM crm_bookings WHERE customer_id IS NOT NULL)
SELECT b.customer_id, b.id, b.event_id, e.title, e.event_date, b.status, b.total_cents, b.booking_date,
       ROW_NUMBER() OVER (PARTITION BY b.customer_id ORDER BY b.booking_date DESC NULLS LAST, b.id DESC) AS position
FROM b LEFT JOIN crm_events e ON e.id = b.event_id
"""


def promoter_ticket_sales(bookings: DataFrame, customers: DataFrame, events: DataFrame) -> DataFrame:
    """For every promoter id on bookings, the referred bookings with customer and show, newest first."""
    b = distinct_bookings(bookings.filter(F.col("promoter_id").isNotNull()))
    ranked = with_group_position(b, ["promoter_id"], [F.desc("booking_date"), F.desc("id")])
    cust = customers.select(F.col("id").alias("customer_id"), "first_name", "last_name", "email")
    ev = events.select(F.col("id").alias("event_id"), "title", "event_date")
    return ranked.join(cust, "customer_id", "left").join(ev, "event_id", "left").select(
        "promoter_id", "id", "first_name", "last_name", "email", "title", "event_date", "quantity", "total_cents",
        "status", "booking_date", "position")


PROMOTER_TICKET_SALES_SQL = """
WITH b AS (SELECT DISTINCT * FROM crm_bookings WHERE promoter_id IS NOT NULL)
SELECT b.promoter_id, b.id, c.first_name, c.last_name, c.email, e.title, e.event_date, b.quantity,
       b.total_cents, b.status, b.booking_date,
       ROW_NUMBER() OVER (PARTITION BY b.promoter_id ORDER BY b.booking_date DESC NULLS LAST, b.id DESC) AS position
FROM b LEFT JOIN crm_customers c ON c.id = b.customer_id LEFT JOIN crm_events e ON e.id = b.event_id
"""


def referral_links_from_bookings(bookings: DataFrame) -> DataFrame:
    """One link per (promoter, customer) seen on bookings, at the pair's earliest booking."""
    return (
        distinct_bookings(bookings.filter(F.col("promoter_id").isNotNull() & F.col("customer_id").isNotNull()))
        .groupBy("promoter_id", "customer_id")
        .agg(F.min("booking_date").alias("referred_at"))
        .withColumn("referred_via", F.lit("qr_code"))
    )


def promoter_client_list(links: DataFrame, customers: DataFrame) -> DataFrame:
    """For every promoter, the customers they referred with contact details, latest first."""
    cust = customers.select(F.col("id").alias("customer_id"), "first_name", "last_name", "email", "phone",
                            "vip_status", "total_spent_cents")
    joined = links.join(cust, "customer_id")
    ranked = with_group_position(joined, ["promoter_id"], [F.desc("referred_at"), F.desc("customer_id")])
    return ranked.select("promoter_id", "customer_id", "first_name", "last_name", "email", "phone", "vip_status",
                         "total_spent_cents", "referred_via", "referred_at", "position")


PROMOTER_CLIENT_LIST_SQL = """
WITH l AS (SELECT promoter_id, customer_id, MIN(booking_date) AS referred_at
           FROM (SELECT DISTINCT * FROM crm_bookings)
           WHERE promoter_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2)
SELECT l.promoter_id, l.customer_id, c.first_name, c.last_name, c.email, c.phone, c.vip_status,
       c.total_spent_cents, 'qr_code' AS referred_via, l.referred_at,
       ROW_NUMBER() OVER (PARTITION BY l.promoter_id ORDER BY l.referred_at DESC NULLS LAST, l.customer_id DESC)
         AS position
FROM l JOIN crm_customers c ON c.id = l.customer_id
"""


def recent_attended_titles(bookings: DataFrame, events: DataFrame, limit: int = 5) -> DataFrame:
    """Each customer's latest distinct show titles from confirmed bookings."""
    per_event = confirmed(bookings).filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "event_id").agg(
        F.max("booking_date").alias("_last"))
    titled = per_event.join(events.select(F.col("id").alias("event_id"), "title"), "event_id")
    per_title = titled.groupBy("customer_id", "title").agg(F.max("_last").alias("last_booked"))
    ranked = with_group_position(per_title, ["customer_id"], [F.desc_nulls_last("last_booked"), F.asc("title")],
                                 limit=limit)
    return ranked.select("customer_id", "title", "last_booked", "position")


RECENT_ATTENDED_TITLES_SQL = """
WITH t AS (SELECT b.customer_id, e.title, MAX(b.booking_date) AS last_booked
           FROM (SELECT DISTINCT * FROM crm_bookings) b JOIN crm_events e ON e.id = b.event_id
           WHERE b.status = 'confirmed' AND b.customer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY last_booked DESC NULLS LAST, title)
                AS position FROM t)
SELECT * FROM r WHERE position <= 5
"""


# ---------------------------------------------------------------- outreach


def outreach_log(outreach: DataFrame, customers: DataFrame, limit: int = 200) -> DataFrame:
    """The latest outreach attempts with the customer's name and email (top-k first, then lookups)."""
    top = with_position(outreach.select("id", "customer_id", "channel", "status", "message_preview", "sent_at"),
                        [F.desc_nulls_last("sent_at"), F.desc("id")], limit=limit)
    cust = customers.select(F.col("id").alias("customer_id"), "first_name", "last_name",
                            F.col("email").alias("customer_email"))
    return top.join(cust, "customer_id", "left").select(
        "id", "customer_id", "channel", "status", "message_preview", "sent_at", "first_name", "last_name",
        "customer_email", "position")


OUTREACH_LOG_SQL = """
WITH t AS (SELECT *, ROW_NUMBER() OVER (ORDER BY sent_at DESC NULLS LAST, id DESC) AS position
           FROM crm_agent_outreach)
SELECT t.id, t.customer_id, t.channel, t.status, t.message_preview, t.sent_at, c.first_name, c.last_name,
       c.email AS customer_email, t.position
FROM t LEFT JOIN crm_customers c ON c.id = t.customer_id WHERE t.position <= 200
"""


def apply_cooldown(candidates: DataFrame, outreach: DataFrame, now: datetime = DEFAULT_NOW,
                   days: int = 7) -> DataFrame:
    """Drop candidates with any outreach row at sent_at >= now - days (any channel and status)."""
    recent = outreach.filter(F.col("sent_at") >= ts_lit(now - timedelta(days=days))).select(
        F.col("customer_id").alias("id"))
    return candidates.join(recent, "id", "left_anti")


def outreach_cooldown(customers: DataFrame, bookings: DataFrame, outreach: DataFrame,
                      now: datetime = DEFAULT_NOW, days: int = 7) -> DataFrame:
    return apply_cooldown(dormant(customers, bookings, now), outreach, now, days).select("id", "first_name", "email", "days_since")


OUTREACH_COOLDOWN_SQL = """
WITH last AS (SELECT customer_id, MAX(booking_date) AS last_booking_date
              FROM (SELECT DISTINCT * FROM crm_bookings) WHERE status = 'confirmed' GROUP BY customer_id),
d AS (SELECT c.id, c.first_name, c.email, l.last_booking_date,
             CAST((epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00') - epoch_us(l.last_booking_date))
                  // 86400000000 AS INTEGER) AS days_since
      FROM crm_customers c LEFT JOIN last l ON l.customer_id = c.id)
SELECT id, first_name, email, days_since FROM d
WHERE (last_booking_date IS NULL OR days_since > 30)
  AND NOT EXISTS (SELECT 1 FROM crm_agent_outreach o WHERE o.customer_id = d.id
                  AND o.sent_at >= TIMESTAMPTZ '2026-09-24 00:00:00+00')
"""


# ---------------------------------------------------------------- automation targeting


def retention_candidates(contacts: DataFrame, messages: DataFrame, now: datetime = DEFAULT_NOW,
                         limit: int | None = 250, cooldown_days: int = 7, lapse_days: int = 30) -> DataFrame:
    """Contacts opted in to SMS, not seen for `lapse_days`, and sent no SMS in the last week.

    The cooldown bound is strict: a message exactly `cooldown_days` old does not block.
    """
    cutoff_date = utc_today(now) - timedelta(days=lapse_days)
    lapsed = contacts.filter(
        F.col("sms_opt_in") & (F.col("last_attended_date").isNull() | (F.col("last_attended_date") < F.lit(cutoff_date)))
    )
    recent_sms = messages.filter(
        (F.col("channel") == "sms") & (F.col("direction") == "outbound") & F.col("contact_id").isNotNull()
        & (F.col("created_at") > ts_lit(now - timedelta(days=cooldown_days)))
    ).select(F.col("contact_id").alias("id"))
    out = lapsed.join(recent_sms, "id", "left_anti").select("id", "first_name", "last_attended_date",
                                                           "preferred_genres")
    out = out.orderBy("id")
    return out.limit(limit) if limit is not None else out


RETENTION_CANDIDATES_SQL = """
SELECT c.id, c.first_name, c.last_attended_date, c.preferred_genres
FROM ap_contacts c
WHERE c.sms_opt_in AND (c.last_attended_date IS NULL OR c.last_attended_date < DATE '2026-09-01')
  AND NOT EXISTS (SELECT 1 FROM ap_outreach_messages m WHERE m.contact_id = c.id AND m.channel = 'sms'
                  AND m.direction = 'outbound' AND m.created_at > TIMESTAMPTZ '2026-09-24 00:00:00+00')
ORDER BY c.id LIMIT 250
"""


def available_tables(tables: DataFrame, events: DataFrame, bookings: DataFrame, now: datetime = DEFAULT_NOW,
                     limit: int | None = 3) -> DataFrame:
    """Active venue tables at future shows with no live hold or sale; soonest show, dearest table first.

    Show status and party size are deliberately ignored: any free table at a future show counts.
    """
    future = events.filter(F.col("starts_at") > ts_lit(now)).select(F.col("id").alias("event_id"), "starts_at")
    live = bookings.filter(F.col("status").isin(*LIVE_BOOKING_STATUSES) & F.col("venue_table_id").isNotNull()).select(
        F.col("venue_table_id").alias("id"))
    free = (
        tables.filter(F.col("active")).select("id", "event_id", "label", "price_cents")
        .join(future, "event_id")
        .join(live, "id", "left_anti")
    )
    out = with_position(free, [F.asc("starts_at"), F.desc("price_cents"), F.asc("id")], limit=limit)
    return out.select("id", "event_id", "label", "price_cents", "starts_at", "position")


AVAILABLE_TABLES_SQL = """
WITH f AS (SELECT t.id, t.event_id, t.label, t.price_cents, e.starts_at
           FROM ap_venue_tables t JOIN ap_events e ON e.id = t.event_id
           WHERE t.active AND e.starts_at > TIMESTAMPTZ '2026-10-01 00:00:00+00'
             AND NOT EXISTS (SELECT 1 FROM ap_bookings b WHERE b.venue_table_id = t.id
                             AND b.status IN ('hold', 'pending_payment', 'paid', 'confirmed')))
SELECT *, ROW_NUMBER() OVER (ORDER BY starts_at, price_cents DESC, id) AS position FROM f
ORDER BY position LIMIT 3
"""


def resolve_senders(sms: DataFrame, contacts: DataFrame) -> DataFrame:
    """Match each inbound SMS sender to the contact with exactly that phone (lowest id on ties)."""
    by_phone = contacts.filter(F.col("phone_e164").isNotNull()).groupBy(F.col("phone_e164").alias("from_phone")).agg(
        F.min("id").alias("contact_id"))
    return sms.join(by_phone, "from_phone", "left")


def inbound_sms(decoded: DataFrame) -> DataFrame:
    """Accepted SMS webhook calls with sender, body and carrier message id."""
    f = F.col("fields")
    return decoded.filter((F.col("kind") == "sms") & (F.col("outcome") == "accepted")).select(
        "seq", "received_at", f.getItem("From").alias("from_phone"), f.getItem("To").alias("to_phone"),
        f.getItem("Body").alias("sms_body"), f.getItem("MessageSid").alias("message_sid"))


def sms_sender_resolution(decoded: DataFrame, contacts: DataFrame) -> DataFrame:
    return resolve_senders(inbound_sms(decoded), contacts).select("seq", "from_phone", "contact_id")


# ---------------------------------------------------------------- search and simple listings


def search_customers(customers: DataFrame, q: str = "ka") -> DataFrame:
    """Customers whose first name, last name or email contains the LIKE pattern q, newest first.

    Only ASCII letters fold case, `%` and `_` are wildcards and backslash is literal; an
    empty q matches everyone.
    """
    hits = customers
    if q:
        hits = customers.filter(
            like_pattern_ascii_ci("first_name", q) | like_pattern_ascii_ci("last_name", q)
            | like_pattern_ascii_ci("email", q))
    ranked = with_position(hits.select("id", "first_name", "last_name", "email", "created_at"),
                           [F.desc_nulls_last("created_at"), F.desc("id")])
    return ranked


CUSTOMER_SEARCH_SQL = """
WITH h AS (SELECT id, first_name, last_name, email, created_at FROM crm_customers
           WHERE translate(first_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ka%'
              OR translate(last_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ka%'
              OR translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ka%')
SELECT *, ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS position FROM h
"""


def upcoming_events(events: DataFrame, now: datetime = DEFAULT_NOW, limit: int | None = None) -> DataFrame:
    """Active shows dated today or later, soonest first."""
    up = events.filter((F.col("status") == "active") & (F.col("event_date") >= F.lit(utc_today(now)))).select(
        "id", "title", "event_date", "event_time", "venue", "ticket_price_cents")
    return with_position(up, [F.asc("event_date"), F.asc("id")], limit=limit)


UPCOMING_EVENTS_SQL = """
SELECT id, title, event_date, event_time, venue, ticket_price_cents,
       ROW_NUMBER() OVER (ORDER BY event_date, id) AS position
FROM crm_events WHERE status = 'active' AND event_date >= DATE '2026-10-01'
"""


def next_events(events: DataFrame, now: datetime = DEFAULT_NOW, limit: int | None = 5) -> DataFrame:
    """The next active automation shows starting strictly after now, soonest first."""
    nxt = events.filter((F.col("status") == "active") & (F.col("starts_at") > ts_lit(now))).select(
        "id", "title", "venue_name", "starts_at", "genre_tags")
    return with_position(nxt, [F.asc("starts_at"), F.asc("id")], limit=limit)


NEXT_AUTOMATION_EVENTS_SQL = """
SELECT id, title, venue_name, starts_at, ROW_NUMBER() OVER (ORDER BY starts_at, id) AS position
FROM ap_events WHERE status = 'active' AND starts_at > TIMESTAMPTZ '2026-10-01 00:00:00+00'
ORDER BY position LIMIT 5
"""


def list_reservations(reservations: DataFrame) -> DataFrame:
    """All reservations, latest reservation date first, then latest created."""
    return with_position(
        reservations.select("id", "full_name", "email", "party_size", "reservation_date", "table_type", "status",
                            "created_at"),
        [F.desc_nulls_last("reservation_date"), F.desc_nulls_last("created_at"), F.desc("id")],
    ).drop("created_at")


RESERVATION_LISTING_SQL = """
SELECT id, full_name, email, party_size, reservation_date, table_type, status,
       ROW_NUMBER() OVER (ORDER BY reservation_date DESC NULLS LAST, created_at DESC NULLS LAST, id DESC) AS position
FROM crm_reservations
"""


def list_messages(messages: DataFrame) -> DataFrame:
    """Inbox messages, newest first."""
    return with_position(messages.select("seq", "name", "email", "subject", "status", "created_at"),
                         [F.desc_nulls_last("created_at"), F.desc("seq")])


def list_subscribers(subscribers: DataFrame) -> DataFrame:
    """Newsletter subscribers, newest first, inactive ones included."""
    return with_position(subscribers.select("email", "subscribed_at", "active"),
                         [F.desc_nulls_last("subscribed_at"), F.asc("email")])


def customer_reservations(reservations: DataFrame) -> DataFrame:
    """Each customer's reservations, latest reservation date first."""
    r = reservations.filter(F.col("customer_id").isNotNull()).select("customer_id", "id", "reservation_date",
                                                                     "party_size", "status")
    return with_group_position(r, ["customer_id"], [F.desc_nulls_last("reservation_date"), F.desc("id")])


CUSTOMER_RESERVATIONS_SQL = """
SELECT customer_id, id, reservation_date, party_size, status,
       ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY reservation_date DESC NULLS LAST, id DESC) AS position
FROM crm_reservations WHERE customer_id IS NOT NULL
"""


def promoter_table_sales(reservations: DataFrame) -> DataFrame:
    """Each promoter's referred reservations, any status, latest date first."""
    r = reservations.filter(F.col("promoter_id").isNotNull()).select(
        "promoter_id", "id", "full_name", "email", "party_size", "table_type", "reservation_date", "reservation_time",
        "status")
    return with_group_position(r, ["promoter_id"], [F.desc_nulls_last("reservation_date"), F.desc("id")])


PROMOTER_TABLE_SALES_SQL = """
SELECT promoter_id, id, full_name, email, party_size, table_type, reservation_date, reservation_time, status,
       ROW_NUMBER() OVER (PARTITION BY promoter_id ORDER BY reservation_date DESC NULLS LAST, id DESC) AS position
FROM crm_reservations WHERE promoter_id IS NOT NULL
"""


def lookup_rows(table: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Fetch rows by primary key; `found` flags keys that exist in no row."""
    hits = table.select(F.col("id").alias("key_id"), F.lit(True).alias("found"), *columns)
    return keys.select("key_id").distinct().join(hits, "key_id", "left").withColumn(
        "found", F.coalesce("found", F.lit(False))).select("key_id", "found", *columns)


def list_catalog(contacts: DataFrame, events: DataFrame, tables: DataFrame) -> DataFrame:
    """The automation catalog: contacts newest first, shows by start, venue tables by label."""
    sections = [
        with_position(contacts.select(F.lit("contacts").alias("section"), "id", F.col("first_name").alias("title"),
                                      "created_at"), [F.desc_nulls_last("created_at"), F.asc("id")]),
        with_position(events.select(F.lit("events").alias("section"), "id", "title", "starts_at"),
                      [F.asc_nulls_last("starts_at"), F.asc("id")]),
        with_position(tables.select(F.lit("tables").alias("section"), "id", F.col("label").alias("title")),
                      [F.asc_nulls_last("title"), F.asc("id")]),
    ]
    out = None
    for s in sections:
        s = s.select("section", "id", "title", "position")
        out = s if out is None else out.unionByName(s)
    return out


CATALOG_LISTING_SQL = """
SELECT 'contacts' AS section, id, first_name AS title,
       ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, id) AS position FROM ap_contacts
UNION ALL
SELECT 'events', id, title, ROW_NUMBER() OVER (ORDER BY starts_at NULLS LAST, id) FROM ap_events
UNION ALL
SELECT 'tables', id, label, ROW_NUMBER() OVER (ORDER BY label NULLS LAST, id) FROM ap_venue_tables
"""


# ---------------------------------------------------------------- entry points over a location


def run_booking_ledger(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return booking_ledger(t["crm_bookings"], t["crm_customers"], t["crm_events"])


def run_customer_bookings(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return customer_bookings(t["crm_bookings"], t["crm_events"])


def run_promoter_ticket_sales(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return promoter_ticket_sales(t["crm_bookings"], t["crm_customers"], t["crm_events"])


def run_promoter_client_list(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return promoter_client_list(referral_links_from_bookings(t["crm_bookings"]), t["crm_customers"])


def run_recent_attended_titles(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return recent_attended_titles(t["crm_bookings"], t["crm_events"])


def run_outreach_log(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return outreach_log(t["crm_agent_outreach"], t["crm_customers"])


def run_outreach_cooldown(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return outreach_cooldown(t["crm_customers"], t["crm_bookings"], t["crm_agent_outreach"])


def run_retention_candidates(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return retention_candidates(t["ap_contacts"], t["ap_outreach_messages"])


def run_available_tables(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return available_tables(t["ap_venue_tables"], t["ap_events"], t["ap_bookings"])


def run_sms_sender_resolution(spark, location: str) -> DataFrame:
    from encore.sources.requests import decode_requests
    t = TableSet(spark, location)
    return sms_sender_resolution(decode_requests(t["api_requests"], "sms"), t["ap_contacts"])


def run_customer_search(spark, location: str) -> DataFrame:
    return search_customers(TableSet(spark, location)["crm_customers"])


def run_upcoming_events(spark, location: str) -> DataFrame:
    return upcoming_events(TableSet(spark, location)["crm_events"])


def run_next_automation_events(spark, location: str) -> DataFrame:
    return next_events(TableSet(spark, location)["ap_events"]).drop("genre_tags")


def run_reservation_listing(spark, location: str) -> DataFrame:
    return list_reservations(TableSet(spark, location)["crm_reservations"])


def run_inbox_listing(spark, location: str) -> DataFrame:
    from encore.operators.ingest import ingest_contact_messages
    from encore.sources.requests import decode_requests
    return list_messages(ingest_contact_messages(decode_requests(TableSet(spark, location)["api_requests"], "contact")))


def run_subscriber_listing(spark, location: str) -> DataFrame:
    from encore.operators.ingest import ingest_subscribers
    from encore.sources.requests import decode_requests
    return list_subscribers(ingest_subscribers(decode_requests(TableSet(spark, location)["api_requests"], "subscribe")))


def run_customer_reservations(spark, location: str) -> DataFrame:
    return customer_reservations(TableSet(spark, location)["crm_reservations"])


def run_promoter_table_sales(spark, location: str) -> DataFrame:
    return promoter_table_sales(TableSet(spark, location)["crm_reservations"])


def run_catalog_listing(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return list_catalog(t["ap_contacts"], t["ap_events"], t["ap_venue_tables"])


def run_row_lookup(spark, location: str) -> DataFrame:
    from encore.sources.requests import distinct_requests
    t = TableSet(spark, location)
    keys = (
        distinct_requests(t["api_requests"].filter(
            (F.col("method") == "PUT") & F.col("path").rlike(r"^/admin/api/customers/[0-9]+$")))
        .select(F.regexp_extract("path", r"([0-9]+)$", 1).try_cast("long").alias("key_id"))
        .filter(F.col("key_id").isNotNull())
    )
    return lookup_rows(t["crm_customers"], keys, ["first_name", "last_name", "email"])


ROW_LOOKUP_SQL = """
WITH k AS (SELECT DISTINCT TRY_CAST(regexp_extract(path, '([0-9]+)$', 1) AS BIGINT) AS key_id
           FROM api_requests WHERE method = 'PUT' AND regexp_matches(path, '^/admin/api/customers/[0-9]+$'))
SELECT k.key_id, c.id IS NOT NULL AS found, c.first_name, c.last_name, c.email
FROM k LEFT JOIN crm_customers c ON c.id = k.key_id WHERE k.key_id IS NOT NULL
"""


def _contact_sql():
    from encore.operators.ingest import CONTACT_MESSAGE_INGEST_SQL
    return CONTACT_MESSAGE_INGEST_SQL


def _subscriber_sql():
    from encore.operators.ingest import SUBSCRIBER_INGEST_SQL
    return SUBSCRIBER_INGEST_SQL


INBOX_LISTING_SQL = """
SELECT seq, name, email, subject, status, created_at,
       ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, seq DESC) AS position
FROM ({inner})
"""

SUBSCRIBER_LISTING_SQL = """
SELECT email, subscribed_at, active, ROW_NUMBER() OVER (ORDER BY subscribed_at DESC NULLS LAST, email) AS position
FROM ({inner})
"""


def _sms_sql() -> str:
    from encore.sources.requests import decoded_requests_sql
    return ("WITH " + decoded_requests_sql(["From", "To", "Body", "MessageSid"], "path = '/webhooks/sms'") + """,
s AS (SELECT * FROM decoded WHERE reason IS NULL AND f_From IS NOT NULL AND f_To IS NOT NULL AND f_Body IS NOT NULL),
c AS (SELECT phone_e164, MIN(id) AS contact_id FROM ap_contacts WHERE phone_e164 IS NOT NULL GROUP BY phone_e164)
""")


SMS_SENDER_RESOLUTION_SQL = _sms_sql() + """
SELECT s.seq, s.f_From AS from_phone, c.contact_id FROM s LEFT JOIN c ON c.phone_e164 = s.f_From
"""
INBOX_LISTING_SQL = INBOX_LISTING_SQL.format(inner=_contact_sql())
SUBSCRIBER_LISTING_SQL = SUBSCRIBER_LISTING_SQL.format(inner=_subscriber_sql())
