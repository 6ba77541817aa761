"""Nested records: customer and promoter profiles, per-show promoter leaderboards.

Each child table is folded into one array per parent with `collect_list` of (sort key, row)
structs and `array_sort`, so the listing order is kept without numbering rows in a window
first, and the array is joined to the parent. Parents without children get empty arrays,
never nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.positions import with_group_position
from encore.operators import listings, reports
from encore.operators.ingest import ingest_preferences
from encore.sources.requests import decode_requests
from encore.sources.tables import TableSet


def nest(children: DataFrame, key: str, fields: list[str], name: str, order: str = "position") -> DataFrame:
    """Fold child rows into one ordered array of structs per `key`."""
    return children.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), F.struct(*fields).alias("_r")))),
            lambda s: s["_r"],
        ).alias(name)
    )


def _empty_if_null(name: str, children: DataFrame) -> Column:
    element = children.schema[name].dataType
    return F.coalesce(F.col(name), F.array().cast(element)).alias(name)


def attach(parents: DataFrame, key: str, nested: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Left-join each nested child array onto the parents by (child key column, array name)."""
    out = parents
    names = []
    for child, child_key, name in nested:
        out = out.join(child.withColumnRenamed(child_key, key), key, "left")
        names.append((name, child))
    return out.select(*parents.columns, *[_empty_if_null(n, c) for n, c in names])


def recent_preferences(prefs: DataFrame, limit: int = 10) -> DataFrame:
    """Each email's latest questionnaire submissions, newest first."""
    ranked = with_group_position(prefs, ["email"], [F.desc_nulls_last("created_at"), F.desc("seq")], limit=limit)
    return ranked.select("email", "seq", "preferred_drinks", "preferred_party_types", "preferred_music",
                         "preferred_venue_types", "created_at", "position")


def event_leaderboards(scorecard: DataFrame) -> DataFrame:
    """One row per show with its promoters ranked by score, nested; shows without activity are absent."""
    ranked = scorecard.select(
        "event_id", "event_title", "event_date", "promoter_id", "promoter_name", "tickets_sold",
        "ticket_revenue_cents", "table_reservations", "table_guests", "performance_score",
        F.struct(-F.col("performance_score"), F.col("promoter_name"), F.col("promoter_id")).alias("_o"))
    fields = ["promoter_id", "promoter_name", "tickets_sold", "ticket_revenue_cents", "table_reservations",
              "table_guests", "performance_score"]
    return ranked.groupBy("event_id", "event_title", "event_date").agg(
        F.transform(F.sort_array(F.collect_list(F.struct(F.col("_o"), F.struct(*fields).alias("_r")))),
                    lambda s: s["_r"]).alias("promoters"))


_LAST = 2 ** 62  # sorts after every real key, so nulls come last in descending orders


def _desc_time(c: str) -> Column:
    return F.coalesce(-F.unix_micros(F.col(c)), F.lit(_LAST))


def _desc_date(c: str) -> Column:
    return F.coalesce(-F.unix_date(F.col(c)).cast("long"), F.lit(_LAST))


def nest_sorted(children: DataFrame, key: str, fields: list[str], name: str, sort_key: list[Column]) -> DataFrame:
    """Fold child rows into one array per `key`, ordered by `sort_key` (ascending).

    Sorting inside the array needs no per-parent numbering first, so no window runs.
    """
    return children.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.struct(*sort_key).alias("_o"), F.struct(*fields).alias("_r")))),
            lambda s: s["_r"],
        ).alias(name)
    )


def customer_profiles(customers: DataFrame, bookings: DataFrame, events: DataFrame, reservations: DataFrame,
                      prefs: DataFrame) -> DataFrame:
    """One nested record per customer: bookings, reservations, recent questionnaires, inferred tastes."""
    ev = events.select(F.col("id").alias("event_id"), "title")
    bk = reports.distinct_bookings(bookings.filter(F.col("customer_id").isNotNull())).join(ev, "event_id", "left")
    b = nest_sorted(bk, "customer_id", ["id", "event_id", "title", "status", "total_cents", "booking_date"],
                    "bookings", [_desc_time("booking_date"), -F.col("id")])
    r = nest_sorted(reservations.filter(F.col("customer_id").isNotNull()), "customer_id",
                    ["id", "reservation_date", "party_size", "status"], "reservations",
                    [_desc_date("reservation_date"), -F.col("id")])
    p = nest(recent_preferences(prefs), "email",
             ["seq", "preferred_drinks", "preferred_party_types", "preferred_music", "preferred_venue_types",
              "created_at"], "preferences")
    counts = reports.confirmed(bookings).groupBy("customer_id", "event_id").agg(F.count(F.lit(1)).alias("_n")).join(
        events.select(F.col("id").alias("event_id"), "genre", "venue"), "event_id").groupBy(
        "customer_id", "genre", "venue").agg(F.sum("_n").cast("long").alias("attended_count"))
    i = nest_sorted(counts, "customer_id", ["genre", "venue", "attended_count"], "inferred",
                    [-F.col("attended_count"), F.col("genre").isNotNull(), F.col("genre"),
                     F.col("venue").isNotNull(), F.col("venue")])
    base = customers.select("id", "first_name", "last_name", "email")
    out = attach(base, "id", [(b, "customer_id", "bookings"), (r, "customer_id", "reservations")])
    out = out.join(p, "email", "left").withColumn("preferences", _empty_if_null("preferences", p))
    out = attach(out, "id", [(i, "customer_id", "inferred")])
    return out.select("id", "first_name", "last_name", "email", "bookings", "reservations", "preferences", "inferred")


def promoter_profiles(promoters: DataFrame, bookings: DataFrame, customers: DataFrame, events: DataFrame,
                      reservations: DataFrame) -> DataFrame:
    """One nested record per promoter: referred bookings, table sales and clients."""
    ev = events.select(F.col("id").alias("event_id"), "title")
    sales = reports.distinct_bookings(bookings.filter(F.col("promoter_id").isNotNull())).join(ev, "event_id", "left")
    t = nest_sorted(sales, "promoter_id", ["id", "title", "quantity", "total_cents", "status", "booking_date"],
                    "ticket_sales", [_desc_time("booking_date"), -F.col("id")])
    s = nest_sorted(reservations.filter(F.col("promoter_id").isNotNull()), "promoter_id",
                    ["id", "full_name", "party_size", "reservation_date", "status"], "table_sales",
                    [_desc_date("reservation_date"), -F.col("id")])
    links = listings.referral_links_from_bookings(bookings).join(
        customers.select(F.col("id").alias("customer_id"), "email", "vip_status", "total_spent_cents"), "customer_id")
    c = nest_sorted(links, "promoter_id", ["customer_id", "email", "vip_status", "total_spent_cents", "referred_at"],
                    "clients", [_desc_time("referred_at"), -F.col("customer_id")])
    base = promoters.select("id", "name", "active")
    return attach(base, "id", [(t, "promoter_id", "ticket_sales"), (s, "promoter_id", "table_sales"),
                               (c, "promoter_id", "clients")])


# ---------------------------------------------------------------- entry points over a location


def _prefs(t: TableSet) -> DataFrame:
    return ingest_preferences(decode_requests(t["api_requests"], "preference"))


def run_recent_preferences(spark, location: str) -> DataFrame:
    return recent_preferences(_prefs(TableSet(spark, location)))


def run_event_leaderboards(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return event_leaderboards(reports.promoter_scores(t["crm_events"], t["crm_bookings"], t["crm_reservations"],
                                                         t["crm_promoters"]))


def run_customer_profiles(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return customer_profiles(t["crm_customers"], t["crm_bookings"], t["crm_events"], t["crm_reservations"], _prefs(t))


def run_promoter_profiles(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return promoter_profiles(t["crm_promoters"], t["crm_bookings"], t["crm_customers"], t["crm_events"],
                             t["crm_reservations"])
