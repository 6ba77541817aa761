"""Sales, venue and promoter reports over the CRM tables.

Bookings are exported with occasional exact repeats, so each report first keeps one row
per booking id. Aggregates are computed on the child table before it is joined to its
parent (events, promoters), so the join sees one row per key instead of one per booking,
and parents without bookings stay in the result with zero totals.

Three booking filters are in use, each fixed by its report: all statuses
(dashboard, event sales, top events, promoter figures), everything but refunds (venue,
fill, genre and monthly figures) and confirmed only (preferences, dormancy).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import DEFAULT_NOW, ratio_half_up, ts_lit, utc_today
from encore.functions.positions import parts_for, spread, with_group_position, with_position
from encore.sources.tables import TableSet


def distinct_bookings(bookings: DataFrame) -> DataFrame:
    """One row per booking id; repeated exports of a booking are identical rows. Filter before, so that
    the filter reaches the scan and only what it keeps is shuffled."""
    return bookings.dropDuplicates(["id"])


def not_refunded(bookings: DataFrame) -> DataFrame:
    return distinct_bookings(bookings.filter(F.col("status") != "refunded"))


def confirmed(bookings: DataFrame) -> DataFrame:
    return distinct_bookings(bookings.filter(F.col("status") == "confirmed"))


def _per_event(bookings: DataFrame) -> DataFrame:
    """Booking count, revenue and tickets per event id, before any join."""
    return bookings.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("_bookings"),
        F.sum("total_cents").alias("_revenue"),
        F.sum("quantity").cast("long").alias("_tickets"),
    )


def _zero_filled_events(events: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every event row with its booking count, revenue and tickets (0 when none)."""
    agg = _per_event(bookings)
    return (
        events.join(agg, events["id"] == agg["event_id"], "left")
        .drop("event_id")
        .withColumn("_bookings", F.coalesce("_bookings", F.lit(0)).cast("long"))
        .withColumn("_revenue", F.coalesce("_revenue", F.lit(0)).cast("long"))
        .withColumn("_tickets", F.coalesce("_tickets", F.lit(0)).cast("long"))
    )


# ---------------------------------------------------------------- venue analytics


def venue_performance(events: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per non-null venue: shows, revenue, tickets, largest capacity and average fill.

    Fill divides tickets by (shows x largest capacity), not by summed capacity, so it can
    exceed 100; it is null when that divisor is 0.
    """
    ev = _zero_filled_events(events.filter(F.col("venue").isNotNull()), not_refunded(bookings))
    per_venue = ev.groupBy("venue").agg(
        F.count("id").alias("event_count"),
        F.sum("_revenue").cast("long").alias("total_revenue_cents"),
        F.sum("_tickets").cast("long").alias("tickets_sold"),
        F.max("capacity").alias("capacity"),
    )
    return per_venue.withColumn(
        "avg_fill_pct",
        ratio_half_up(F.col("tickets_sold") * 100, F.col("event_count") * F.col("capacity"), 1),
    ).orderBy(F.desc("total_revenue_cents"), F.asc("venue"))


VENUE_PERFORMANCE_SQL = """
WITH b AS (SELECT DISTINCT * FROM crm_bookings),
joined AS (
  SELECT e.id, e.venue, e.capacity, b.total_cents, b.quantity
  FROM crm_events e LEFT JOIN b ON b.event_id = e.id AND b.status <> 'refunded'
  WHERE e.venue IS NOT NULL
),
v AS (
  SELECT venue, COUNT(DISTINCT id) AS event_count,
         CAST(COALESCE(SUM(total_cents), 0) AS BIGINT) AS total_revenue_cents,
         CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS tickets_sold,
         MAX(capacity) AS capacity
  FROM joined GROUP BY venue
)
SELECT venue, event_count, total_revenue_cents, tickets_sold, capacity,
       CASE WHEN event_count * capacity = 0 OR capacity IS NULL THEN NULL
            ELSE sign(tickets_sold * 100) * sign(event_count * capacity)
                 * floor((abs(tickets_sold * 100) * 20 + abs(event_count * capacity))
                         / (2 * abs(event_count * capacity))) / 10.0 END AS avg_fill_pct
FROM v ORDER BY total_revenue_cents DESC, venue
"""


def event_fill(events: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per show with a venue: tickets, revenue and fill percentage of its capacity."""
    ev = _zero_filled_events(
        events.filter(F.col("venue").isNotNull()).select("id", "title", "venue", "event_date", "capacity"),
        not_refunded(bookings),
    )
    return ev.select(
        "id", "title", "venue", "event_date", "capacity",
        F.col("_tickets").alias("tickets_sold"),
        F.col("_revenue").alias("revenue_cents"),
        ratio_half_up(F.col("_tickets") * 100, F.col("capacity"), 1).alias("fill_pct"),
    ).orderBy(F.desc("revenue_cents"), F.asc("id"))


EVENT_FILL_SQL = """
WITH b AS (SELECT DISTINCT * FROM crm_bookings WHERE status <> 'refunded'),
agg AS (SELECT event_id, SUM(quantity) AS t, SUM(total_cents) AS r FROM b GROUP BY event_id)
SELECT e.id, e.title, e.venue, e.event_date, e.capacity,
       CAST(COALESCE(agg.t, 0) AS BIGINT) AS tickets_sold,
       CAST(COALESCE(agg.r, 0) AS BIGINT) AS revenue_cents,
       CASE WHEN e.capacity IS NULL OR e.capacity = 0 THEN NULL
            ELSE sign(COALESCE(agg.t, 0)) * sign(e.capacity)
                 * floor((abs(COALESCE(agg.t, 0) * 100) * 20 + abs(e.capacity)) / (2 * abs(e.capacity))) / 10.0
       END AS fill_pct
FROM crm_events e LEFT JOIN agg ON agg.event_id = e.id
WHERE e.venue IS NOT NULL
ORDER BY revenue_cents DESC, id
"""


def genre_revenue(events: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per genre text taken whole: number of shows, revenue and tickets."""
    ev = _zero_filled_events(events.filter(F.col("genre").isNotNull()).select("id", "genre"), not_refunded(bookings))
    return ev.groupBy("genre").agg(
        F.count("id").alias("event_count"),
        F.sum("_revenue").cast("long").alias("revenue_cents"),
        F.sum("_tickets").cast("long").alias("tickets_sold"),
    ).orderBy(F.desc("revenue_cents"), F.asc("genre"))


GENRE_REVENUE_SQL = """
WITH b AS (SELECT DISTINCT * FROM crm_bookings WHERE status <> 'refunded'),
agg AS (SELECT event_id, SUM(quantity) AS t, SUM(total_cents) AS r FROM b GROUP BY event_id)
SELECT e.genre, COUNT(DISTINCT e.id) AS event_count,
       CAST(COALESCE(SUM(agg.r), 0) AS BIGINT) AS revenue_cents,
       CAST(COALESCE(SUM(agg.t), 0) AS BIGINT) AS tickets_sold
FROM crm_events e LEFT JOIN agg ON agg.event_id = e.id
WHERE e.genre IS NOT NULL GROUP BY e.genre ORDER BY revenue_cents DESC, genre
"""


def monthly_revenue(bookings: DataFrame, limit: int = 12) -> DataFrame:
    """Revenue and booking count for the `limit` latest months that have bookings."""
    per_month = (
        not_refunded(bookings)
        .groupBy(F.date_format("booking_date", "yyyy-MM").alias("month"))
        .agg(F.sum("total_cents").cast("long").alias("revenue_cents"), F.count(F.lit(1)).alias("bookings_count"))
        .filter(F.col("month").isNotNull())
    )
    return per_month.orderBy(F.desc("month")).limit(limit)


MONTHLY_REVENUE_SQL = """
SELECT strftime(booking_date AT TIME ZONE 'UTC', '%Y-%m') AS month,
       CAST(SUM(total_cents) AS BIGINT) AS revenue_cents, COUNT(*) AS bookings_count
FROM (SELECT DISTINCT * FROM crm_bookings WHERE status <> 'refunded')
WHERE booking_date IS NOT NULL
GROUP BY 1 ORDER BY month DESC LIMIT 12
"""


def promoter_event_revenue(bookings: DataFrame, events: DataFrame, promoters: DataFrame,
                           limit: int = 50) -> DataFrame:
    """Top show-and-promoter pairs by referred booking revenue, any status."""
    pairs = (
        distinct_bookings(bookings.filter(F.col("promoter_id").isNotNull() & F.col("event_id").isNotNull()))
        .groupBy("event_id", "promoter_id")
        .agg(F.count(F.lit(1)).alias("bookings_count"), F.sum("total_cents").cast("long").alias("revenue_cents"))
    )
    joined = pairs.join(
        events.select(F.col("id").alias("event_id"), "title"), "event_id"
    ).join(promoters.select(F.col("id").alias("promoter_id"), F.col("name").alias("promoter_name")), "promoter_id")
    out = with_position(
        joined, [F.desc("revenue_cents"), F.asc("event_id"), F.asc("promoter_id")], limit=limit
    )
    return out.select("event_id", "title", "promoter_id", "promoter_name", "bookings_count", "revenue_cents",
                      "position")


PROMOTER_EVENT_REVENUE_SQL = """
WITH b AS (SELECT DISTINCT * FROM crm_bookings),
p AS (
  SELECT b.event_id, e.title, b.promoter_id, pr.name AS promoter_name,
         COUNT(*) AS bookings_count, CAST(SUM(b.total_cents) AS BIGINT) AS revenue_cents
  FROM b JOIN crm_events e ON e.id = b.event_id JOIN crm_promoters pr ON pr.id = b.promoter_id
  GROUP BY b.event_id, e.title, b.promoter_id, pr.name
)
SELECT *, ROW_NUMBER() OVER (ORDER BY revenue_cents DESC, event_id, promoter_id) AS position
FROM p ORDER BY position LIMIT 50
"""

# ---------------------------------------------------------------- dashboard


def top_events(events: DataFrame, bookings: DataFrame, limit: int = 5) -> DataFrame:
    """The shows with the most booking revenue, any booking status."""
    ev = _zero_filled_events(events.select("id", "title"), distinct_bookings(bookings))
    ev = ev.select("id", "title", F.col("_revenue").alias("revenue_cents"), F.col("_bookings").alias("bookings_count"))
    return with_position(ev, [F.desc("revenue_cents"), F.asc("id")], limit=limit)


TOP_EVENTS_SQL = """
WITH b AS (SELECT DISTINCT * FROM crm_bookings),
agg AS (SELECT event_id, SUM(total_cents) AS r, COUNT(*) AS n FROM b GROUP BY event_id),
t AS (SELECT e.id, e.title, CAST(COALESCE(agg.r, 0) AS BIGINT) AS revenue_cents,
             CAST(COALESCE(agg.n, 0) AS BIGINT) AS bookings_count
      FROM crm_events e LEFT JOIN agg ON agg.event_id = e.id)
SELECT *, ROW_NUMBER() OVER (ORDER BY revenue_cents DESC, id) AS position FROM t ORDER BY position LIMIT 5
"""


def daily_bookings(bookings: DataFrame, now: datetime = DEFAULT_NOW, days: int = 7) -> DataFrame:
    """Booking count and revenue per UTC day from midnight of today - days onward (no upper bound)."""
    start = utc_today(now) - timedelta(days=days)
    return (
        distinct_bookings(bookings.filter(F.col("booking_date") >= F.lit(start).cast("timestamp")))
        .groupBy(F.to_date("booking_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("bookings_count"), F.sum("total_cents").cast("long").alias("revenue_cents"))
        .orderBy("day")
    )


DAILY_BOOKINGS_SQL = """
SELECT CAST(booking_date AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS bookings_count,
       CAST(SUM(total_cents) AS BIGINT) AS revenue_cents
FROM (SELECT DISTINCT * FROM crm_bookings)
WHERE booking_date AT TIME ZONE 'UTC' >= TIMESTAMP '2026-09-24 00:00:00'
GROUP BY 1 ORDER BY day
"""


def event_sales(events: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every show with its booking count and revenue over all statuses, latest show first."""
    ev = _zero_filled_events(events.select("id", "title", "event_date", "status", "capacity"),
                             distinct_bookings(bookings))
    ev = ev.select("id", "title", "event_date", "status", "capacity",
                   F.col("_bookings").alias("bookings_count"), F.col("_revenue").alias("revenue_cents"))
    return with_position(ev, [F.desc("event_date"), F.desc("id")])


EVENT_SALES_SQL = """
WITH b AS (SELECT DISTINCT * FROM crm_bookings),
agg AS (SELECT event_id, SUM(total_cents) AS r, COUNT(*) AS n FROM b GROUP BY event_id)
SELECT e.id, e.title, e.event_date, e.status, e.capacity,
       CAST(COALESCE(agg.n, 0) AS BIGINT) AS bookings_count,
       CAST(COALESCE(agg.r, 0) AS BIGINT) AS revenue_cents,
       ROW_NUMBER() OVER (ORDER BY e.event_date DESC, e.id DESC) AS position
FROM crm_events e LEFT JOIN agg ON agg.event_id = e.id ORDER BY position
"""


def dashboard_kpis(customers: DataFrame, events: DataFrame, bookings: DataFrame, reservations: DataFrame,
                   messages: DataFrame, subscribers: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The admin dashboard's nine headline figures in one row.

    Each table is scanned once into a one-row partial; the partials are stacked with
    `unionByName` and summed, so no join is needed to put them side by side.
    """
    today = utc_today(now)
    metrics = ["customers", "vips", "active_events", "upcoming_events", "bookings", "revenue_cents",
               "pending_reservations", "unread_messages", "active_subscribers"]
    parts = [
        customers.agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("vip_status")).alias("vips")),
        events.agg(
            F.count_if(F.col("status") == "active").alias("active_events"),
            F.count_if((F.col("status") == "active") & (F.col("event_date") >= F.lit(today))).alias("upcoming_events"),
        ),
        distinct_bookings(bookings).agg(
            F.count(F.lit(1)).alias("bookings"), F.coalesce(F.sum("total_cents"), F.lit(0)).alias("revenue_cents")
        ),
        reservations.agg(F.count_if(F.col("status") == "pending").alias("pending_reservations")),
        messages.agg(F.count_if(F.col("status") == "unread").alias("unread_messages")),
        subscribers.agg(F.count_if(F.col("active")).alias("active_subscribers")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in metrics])


def promoter_summary(promoters: DataFrame, bookings: DataFrame, reservations: DataFrame) -> DataFrame:
    """Every promoter with referred bookings, revenue, reservations and clients.

    Joining the three child tables at once would multiply revenue by
    max(1, reservations) x max(1, clients); that figure is still reported, as
    `ticket_revenue_fanout_cents`, computed from the true sums instead of materialising the
    product. It is null where it exceeds 64 bits.
    """
    referred = distinct_bookings(bookings.filter(F.col("promoter_id").isNotNull()))
    sales = referred.groupBy("promoter_id").agg(
        F.count(F.lit(1)).alias("ticket_sales_count"),
        F.sum("total_cents").cast("long").alias("ticket_revenue_cents"),
    )
    clients = (
        referred.filter(F.col("customer_id").isNotNull()).select("promoter_id", "customer_id").distinct()
        .groupBy("promoter_id").agg(F.count(F.lit(1)).alias("client_count"))
    )
    tables = (
        reservations.filter(F.col("promoter_id").isNotNull())
        .groupBy("promoter_id").agg(F.count_distinct("id").alias("table_count"))
    )
    out = promoters.select("id", "name", "active", "created_at")
    for part in (sales, tables, clients):
        out = out.join(part, out["id"] == part["promoter_id"], "left").drop("promoter_id")
    for c in ("ticket_sales_count", "ticket_revenue_cents", "table_count", "client_count"):
        out = out.withColumn(c, F.coalesce(c, F.lit(0)).cast("long"))
    out = out.withColumn(
        "ticket_revenue_fanout_cents",
        F.try_multiply(F.try_multiply("ticket_revenue_cents", F.greatest(F.lit(1), "table_count")),
                       F.greatest(F.lit(1), "client_count")),
    )
    out = with_position(out, [F.desc("created_at"), F.desc("id")])
    return out.select("id", "name", "active", "ticket_sales_count", "ticket_revenue_cents", "table_count",
                      "client_count", "ticket_revenue_fanout_cents", "position")


PROMOTER_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT * FROM crm_bookings WHERE promoter_id IS NOT NULL),
s AS (SELECT promoter_id, COUNT(*) AS n, SUM(total_cents) AS r,
             COUNT(DISTINCT customer_id) AS c FROM b GROUP BY promoter_id),
t AS (SELECT promoter_id, COUNT(DISTINCT id) AS n FROM crm_reservations
      WHERE promoter_id IS NOT NULL GROUP BY promoter_id)
SELECT p.id, p.name, p.active,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS ticket_sales_count,
       CAST(COALESCE(s.r, 0) AS BIGINT) AS ticket_revenue_cents,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS table_count,
       CAST(COALESCE(s.c, 0) AS BIGINT) AS client_count,
       CAST(COALESCE(s.r, 0) * greatest(1, COALESCE(t.n, 0)) * greatest(1, COALESCE(s.c, 0)) AS BIGINT)
         AS ticket_revenue_fanout_cents,
       ROW_NUMBER() OVER (ORDER BY p.created_at DESC NULLS LAST, p.id DESC) AS position
FROM crm_promoters p LEFT JOIN s ON s.promoter_id = p.id LEFT JOIN t ON t.promoter_id = p.id
ORDER BY position
"""


def inferred_preferences(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """How often each customer attended each (genre, venue), from confirmed bookings.

    Bookings are first reduced to (customer, event) counts, so the join to events carries
    one row per pair rather than one per ticket purchase.
    """
    per_pair = confirmed(bookings).groupBy("customer_id", "event_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_pair.join(events.select(F.col("id").alias("event_id"), "genre", "venue"), "event_id")
    counts = joined.groupBy("customer_id", "genre", "venue").agg(F.sum("_n").cast("long").alias("attended_count"))
    return with_group_position(
        counts, ["customer_id"],
        [F.desc("attended_count"), F.asc_nulls_first("genre"), F.asc_nulls_first("venue")],
    )


INFERRED_PREFERENCES_SQL = """
WITH b AS (SELECT DISTINCT * FROM crm_bookings WHERE status = 'confirmed'),
c AS (SELECT b.customer_id, e.genre, e.venue, COUNT(*) AS attended_count
      FROM b JOIN crm_events e ON e.id = b.event_id GROUP BY 1, 2, 3)
SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
          ORDER BY attended_count DESC, genre ASC NULLS FIRST, venue ASC NULLS FIRST) AS position
FROM c
"""


def score_parts(events: DataFrame, reservations: DataFrame) -> int:
    """Into how many parts to deal the `promoter_scores`: a date has one for each of its shows and promoters,
    so they outgrow the tables. They are counted from one row per date."""
    shows = events.groupBy("event_date").agg(F.count(F.lit(1)).alias("shows"))
    credited = reservations.groupBy(F.col("reservation_date").alias("event_date")).agg(F.count_distinct("promoter_id").alias("promoters"))
    rows = shows.join(credited, "event_date").agg(F.sum(F.col("shows") * F.col("promoters"))).first()[0]
    return parts_for(events.sparkSession, rows or 0)


def promoter_scores(events: DataFrame, bookings: DataFrame, reservations: DataFrame, promoters: DataFrame,
                    parts: int | None = None) -> DataFrame:
    """Per show and promoter: referred tickets and revenue, table reservations credited by
    date, guests and a performance score (tickets + 4 x reservations).

    A reservation names a date, not a show, so it is credited to every show on that date.
    Reservations are first reduced to (date, promoter) totals so that this date join
    multiplies totals, not reservation rows. It still makes many rows of few, so these are
    spread before the join and again before they are summed up, into `parts` parts or as many as
    `score_parts` finds. The sums stay there: shows and promoters, far fewer, are sent to each part.
    """
    parts = parts or score_parts(events, reservations)
    ev = events.select(F.col("id").alias("event_id"), F.col("title").alias("event_title"), "event_date", "venue")
    pr = promoters.select(F.col("id").alias("promoter_id"), F.col("name").alias("promoter_name"))
    tickets = (
        distinct_bookings(bookings.filter(F.col("promoter_id").isNotNull() & F.col("event_id").isNotNull()))
        .groupBy("event_id", "promoter_id")
        .agg(F.sum("quantity").cast("long").alias("tickets_sold"),
             F.sum("total_cents").cast("long").alias("ticket_revenue_cents"))
        .join(ev.select("event_id"), "event_id", "left_semi")
    )
    per_date = (
        spread(reservations.filter(F.col("promoter_id").isNotNull() & F.col("reservation_date").isNotNull())
               .select(F.col("reservation_date").alias("event_date"), "promoter_id", "party_size"), "event_date", "promoter_id", parts=parts)
        .groupBy("event_date", "promoter_id")
        .agg(F.count(F.lit(1)).alias("table_reservations"), F.sum("party_size").cast("long").alias("table_guests"))
    )
    tables = per_date.join(F.broadcast(ev.select("event_id", "event_date")), "event_date").drop("event_date")
    both = (
        spread(tickets.unionByName(tables, allowMissingColumns=True), "event_id", "promoter_id", parts=parts)
        .groupBy("event_id", "promoter_id")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
               for c in ("tickets_sold", "ticket_revenue_cents", "table_reservations", "table_guests")])
    )
    return (
        both.join(F.broadcast(pr), "promoter_id")
        .join(F.broadcast(ev), "event_id")
        .withColumn("performance_score", F.col("tickets_sold") + 4 * F.col("table_reservations"))
    )


def promoter_scorecard(events: DataFrame, bookings: DataFrame, reservations: DataFrame,
                       promoters: DataFrame) -> DataFrame:
    """The `promoter_scores` as a numbered list, latest show first, best promoter first."""
    parts = score_parts(events, reservations)
    scored = promoter_scores(events, bookings, reservations, promoters, parts)
    out = with_position(scored, [F.desc("event_date"), F.desc("performance_score"), F.asc("promoter_name"),
                                 F.asc("promoter_id"), F.asc("event_id")], parts=parts)
    return out.select("event_id", "event_title", "event_date", "venue", "promoter_id", "promoter_name",
                      "tickets_sold", "ticket_revenue_cents", "table_reservations", "table_guests",
                      "performance_score", "position")


PROMOTER_SCORECARD_SQL = """
WITH b AS (SELECT DISTINCT * FROM crm_bookings),
tk AS (SELECT b.event_id, b.promoter_id, SUM(b.quantity) AS tickets_sold, SUM(b.total_cents) AS rev,
              0 AS tr, 0 AS tg
       FROM b JOIN crm_events e ON e.id = b.event_id WHERE b.promoter_id IS NOT NULL GROUP BY 1, 2),
tb AS (SELECT e.id AS event_id, r.promoter_id, 0 AS tickets_sold, 0 AS rev,
              COUNT(*) AS tr, SUM(r.party_size) AS tg
       FROM crm_reservations r JOIN crm_events e ON e.event_date = r.reservation_date
       WHERE r.promoter_id IS NOT NULL GROUP BY 1, 2),
u AS (SELECT event_id, promoter_id, SUM(tickets_sold) AS tickets_sold, SUM(rev) AS rev,
             SUM(tr) AS tr, SUM(tg) AS tg FROM (SELECT * FROM tk UNION ALL SELECT * FROM tb) GROUP BY 1, 2),
s AS (SELECT u.event_id, e.title AS event_title, e.event_date, e.venue, u.promoter_id, p.name AS promoter_name,
             CAST(COALESCE(u.tickets_sold, 0) AS BIGINT) AS tickets_sold,
             CAST(COALESCE(u.rev, 0) AS BIGINT) AS ticket_revenue_cents,
             CAST(COALESCE(u.tr, 0) AS BIGINT) AS table_reservations,
             CAST(COALESCE(u.tg, 0) AS BIGINT) AS table_guests,
             CAST(COALESCE(u.tickets_sold, 0) + 4 * COALESCE(u.tr, 0) AS BIGINT) AS performance_score
      FROM u JOIN crm_events e ON e.id = u.event_id JOIN crm_promoters p ON p.id = u.promoter_id)
SELECT *, ROW_NUMBER() OVER (ORDER BY event_date DESC, performance_score DESC, promoter_name, promoter_id,
                             event_id) AS position
FROM s ORDER BY position
"""


def dormant(customers: DataFrame, bookings: DataFrame, now: datetime = DEFAULT_NOW, days: int = 30) -> DataFrame:
    """Customers with no confirmed booking, or whose last one is more than `days` whole days old."""
    last = confirmed(bookings).groupBy("customer_id").agg(F.max("booking_date").alias("last_booking_date"))
    joined = customers.select("id", "first_name", "email", "phone").join(
        last, customers["id"] == last["customer_id"], "left"
    ).drop("customer_id")
    since = F.timestamp_diff("DAY", F.col("last_booking_date"), ts_lit(now)).cast("int")
    return joined.withColumn("days_since", since).filter(
        F.col("last_booking_date").isNull() | (F.col("days_since") > days)
    )


def dormant_customers(customers: DataFrame, bookings: DataFrame, now: datetime = DEFAULT_NOW,
                      days: int = 30) -> DataFrame:
    """The `dormant` customers as a numbered list, longest away first."""
    return with_position(dormant(customers, bookings, now, days), [F.desc_nulls_last("days_since"), F.asc("id")])


DORMANT_CUSTOMERS_SQL = """
WITH last AS (SELECT customer_id, MAX(booking_date) AS last_booking_date
              FROM (SELECT DISTINCT * FROM crm_bookings) WHERE status = 'confirmed' GROUP BY customer_id),
d AS (SELECT c.id, c.first_name, c.email, c.phone, l.last_booking_date,
             CAST((epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00') - epoch_us(l.last_booking_date))
                  // 86400000000 AS INTEGER) AS days_since
      FROM crm_customers c LEFT JOIN last l ON l.customer_id = c.id)
SELECT *, ROW_NUMBER() OVER (ORDER BY days_since DESC NULLS LAST, id) AS position
FROM d WHERE last_booking_date IS NULL OR days_since > 30 ORDER BY position
"""


# ---------------------------------------------------------------- entry points over a location


def run_venue_performance(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return venue_performance(t["crm_events"], t["crm_bookings"])


def run_event_fill(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return event_fill(t["crm_events"], t["crm_bookings"])


def run_genre_revenue(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return genre_revenue(t["crm_events"], t["crm_bookings"])


def run_monthly_revenue(spark, location: str) -> DataFrame:
    return monthly_revenue(TableSet(spark, location)["crm_bookings"])


def run_promoter_event_revenue(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return promoter_event_revenue(t["crm_bookings"], t["crm_events"], t["crm_promoters"])


def run_top_events(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return top_events(t["crm_events"], t["crm_bookings"])


def run_daily_bookings(spark, location: str) -> DataFrame:
    return daily_bookings(TableSet(spark, location)["crm_bookings"])


def run_event_sales(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return event_sales(t["crm_events"], t["crm_bookings"])


def run_promoter_summary(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return promoter_summary(t["crm_promoters"], t["crm_bookings"], t["crm_reservations"])


def run_inferred_preferences(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return inferred_preferences(t["crm_bookings"], t["crm_events"])


def run_promoter_scorecard(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return promoter_scorecard(t["crm_events"], t["crm_bookings"], t["crm_reservations"], t["crm_promoters"])


def run_dormant_customers(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return dormant_customers(t["crm_customers"], t["crm_bookings"])
