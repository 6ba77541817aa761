"""Settling and seating bookings: payments against what is due, shows sold beyond capacity, tables sold twice.

Jobs that change a table write the new version to a fresh folder and return what they found.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.columns import ts_lit
from encore.operators.contacts import HELD, OCCUPIED, expired
from encore.operators.reports import confirmed
from encore.sources.tables import TableSet, ensure_checkpoint_dir, work_dir, write_parquet

# ---------------------------------------------------------------- payments


def reconcile(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """What was received and what is due for each booking, and for each unknown booking that payments name.

    A held booking becomes paid once a payment has succeeded and nothing is missing. Payments that name no
    booking at all are left out.
    """
    kind, amount = F.col("event_type"), F.col("amount_cents")
    received = payments.filter("booking_id IS NOT NULL").dropDuplicates(["id"]).groupBy("booking_id").agg(
        F.sum(F.when(kind == "payment_succeeded", amount).when(kind == "refund_succeeded", -amount).otherwise(0)).alias("received_cents"),
        F.bool_or(kind == "payment_succeeded").alias("paid"))
    known = bookings.select(F.col("id").alias("booking_id"), "status", F.lit(True).alias("known"),
                            F.when(F.col("status").isin(*OCCUPIED), F.col("amount_cents")).otherwise(0).alias("due_cents"))
    both = known.join(received, "booking_id", "full").withColumn("received_cents", F.coalesce("received_cents", F.lit(0)))
    outcome = F.when(F.col("known").isNull(), "unknown_booking").when(F.col("received_cents") < F.col("due_cents"), "underpaid") \
        .when(F.col("received_cents") > F.col("due_cents"), "overpaid").otherwise("matched")
    settled = F.col("status").isin(*HELD) & F.coalesce("paid", F.lit(False)) & (outcome != "underpaid")
    return both.select("booking_id", "status", F.when(settled, "paid").otherwise(F.col("status")).alias("new_status"),
                       "due_cents", "received_cents", outcome.alias("outcome"))


PAYMENT_RECONCILIATION_SQL = """
WITH e AS (SELECT booking_id, coalesce(sum(CASE event_type WHEN 'payment_succeeded' THEN amount_cents
                                                  WHEN 'refund_succeeded' THEN -amount_cents END), 0)::BIGINT AS received,
                  bool_or(event_type = 'payment_succeeded') AS paid
           FROM (SELECT DISTINCT * FROM ap_payment_events) WHERE booking_id IS NOT NULL GROUP BY 1),
b AS (SELECT coalesce(b.id, e.booking_id) AS booking_id, b.id IS NULL AS unknown, status, coalesce(received, 0) AS received_cents, paid,
             CASE WHEN b.id IS NULL THEN NULL WHEN status IN ('hold', 'pending_payment', 'paid', 'confirmed') THEN amount_cents ELSE 0 END AS due_cents
      FROM ap_bookings b FULL JOIN e ON e.booking_id = b.id),
o AS (SELECT *, CASE WHEN unknown THEN 'unknown_booking' WHEN received_cents < due_cents THEN 'underpaid'
                     WHEN received_cents > due_cents THEN 'overpaid' ELSE 'matched' END AS outcome FROM b)
SELECT booking_id, status, CASE WHEN status IN ('hold', 'pending_payment') AND paid AND outcome <> 'underpaid' THEN 'paid' ELSE status END AS new_status,
       due_cents, received_cents, outcome FROM o
"""

# ---------------------------------------------------------------- capacity


def oversold(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """Bookings with tickets beyond their show's capacity, when the earliest bookings are served first.

    Only shows that have sold too much are looked at. Their tickets are added up by day, and booking by
    booking within a day, so that no task sorts all bookings of a show.
    """
    places = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).cast("long")
    sold = confirmed(bookings).select("id", "event_id", "customer_id", "booking_date", places.alias("places"))
    shows = events.filter(~F.col("status").eqNullSafe("cancelled") & (F.col("capacity") > 0)).select(F.col("id").alias("event_id"), "capacity")
    full = sold.groupBy("event_id").agg(F.sum("places").alias("sold")).join(shows, "event_id").filter("sold > capacity").drop("sold")
    rows = sold.join(full, "event_id").withColumn("day", F.coalesce(F.to_date("booking_date"), F.lit("9999-12-31").cast("date")))
    earlier = Window.partitionBy("event_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("event_id", "day").agg(F.sum("places").alias("n")).select(
        "event_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    served = Window.partitionBy("event_id", "day").orderBy(F.asc_nulls_last("booking_date"), "id").rowsBetween(Window.unboundedPreceding, 0)
    excess = F.least(F.col("places"), F.col("before") + F.col("within") - F.col("capacity"))
    return rows.withColumn("within", F.sum("places").over(served)).join(days, ["event_id", "day"]).select(
        F.col("id").alias("booking_id"), "event_id", "customer_id", excess.alias("excess_tickets")).filter("excess_tickets > 0")


OVERSOLD_BOOKINGS_SQL = """
WITH b AS (SELECT id, event_id, customer_id, booking_date, greatest(coalesce(quantity, 0), 0) AS places
           FROM (SELECT DISTINCT * FROM crm_bookings) WHERE status = 'confirmed'),
s AS (SELECT b.*, capacity, sum(places) OVER (PARTITION BY event_id ORDER BY booking_date NULLS LAST, b.id
                                            ROWS UNBOUNDED PRECEDING) AS served
      FROM b JOIN crm_events e ON e.id = b.event_id WHERE e.status IS DISTINCT FROM 'cancelled' AND capacity > 0)
SELECT id AS booking_id, event_id, customer_id, least(places, served - capacity)::BIGINT AS excess_tickets
FROM s WHERE least(places, served - capacity) > 0
"""

# ---------------------------------------------------------------- tables

SEATING_NOW = datetime(2026, 1, 1, tzinfo=timezone.utc)
DEFAULT_PARTY = 2


def reseat(bookings: DataFrame, tables: DataFrame, events: DataFrame, now: datetime = SEATING_NOW) -> DataFrame:
    """Where bookings go whose table another one keeps: (booking_id, event_id, old_table_id, new_table_id).

    Paid bookings come before held ones, then the earlier. The first of a table keeps it; the others choose in
    turn among the free tables of the same show that fit their party, the cheapest first. `new_table_id` is
    null when none is left. A show's displaced bookings and free tables are few, so one task seats them.
    """
    shows = events.filter(F.col("starts_at") > ts_lit(now)).select(F.col("id").alias("event_id"))
    offered = tables.join(shows, "event_id")
    turn = F.struct((~F.col("status").isin("paid", "confirmed")).alias("unpaid"), "created_at", "id")
    live = expired(bookings, now).filter(F.col("status").isin(*OCCUPIED)).withColumn("turn", turn).drop("event_id") \
        .join(offered.select(F.col("id").alias("venue_table_id"), "event_id"), "venue_table_id")
    keeper = live.groupBy("venue_table_id").agg(F.min("turn").alias("keeper"))
    displaced = live.join(keeper, "venue_table_id").filter(F.col("turn") > F.col("keeper")).select(
        "event_id", F.col("id").alias("booking_id"), F.col("venue_table_id").alias("old_table_id"), "turn.unpaid",
        "created_at", F.coalesce("party_size", F.lit(DEFAULT_PARTY)).alias("party"))
    free = offered.filter("active").join(keeper.select(F.col("venue_table_id").alias("id")), "id", "left_anti").select(
        F.col("event_id").alias("show"), "id", "price_cents", "min_party_size", "max_party_size") \
        .join(displaced.select(F.col("event_id").alias("show")), "show", "left_semi")
    return displaced.groupBy("event_id").cogroup(free.groupBy("show")).applyInPandas(
        _seat, "booking_id string, event_id string, old_table_id string, new_table_id string")


def _seat(parties: pd.DataFrame, free: pd.DataFrame) -> pd.DataFrame:
    """One show's displaced bookings, each with the table it takes."""
    left = free.sort_values(["price_cents", "id"])
    parties = parties.sort_values(["unpaid", "created_at", "booking_id"])
    taken = []
    for party in parties["party"]:
        fits = left[(left["min_party_size"] <= party) & (left["max_party_size"] >= party)]
        taken.append(fits["id"].iloc[0] if len(fits) else None)
        left = left.drop(fits.index[:1])
    return pd.DataFrame({"booking_id": parties["booking_id"], "event_id": parties["event_id"],
                         "old_table_id": parties["old_table_id"], "new_table_id": pd.Series(taken, index=parties.index, dtype=object)})


def with_values(table: DataFrame, key: str, changes: DataFrame, column: str, value: Column) -> DataFrame:
    """The table with another value in a column wherever `changes` has the row's key and a value that isn't null."""
    new = changes.select(F.col(key).alias("changed_id"), value.alias("new_value"))
    return table.join(new, F.col("id") == F.col("changed_id"), "left").withColumn(
        column, F.coalesce("new_value", column)).select(*table.columns)


# ---------------------------------------------------------------- entry points over a location


def run_payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Write the settled booking table and the payments for unknown bookings, and return what was found."""
    t = TableSet(spark, location)
    ensure_checkpoint_dir(spark)
    found, folder = reconcile(t["ap_bookings"], t["ap_payment_events"]).checkpoint(), work_dir(spark, "payment_reconciliation")
    write_parquet(with_values(t["ap_bookings"], "booking_id", found, "status", F.col("new_status")), f"{folder}/bookings")
    unknown = found.filter("outcome = 'unknown_booking'").select("booking_id")
    write_parquet(t["ap_payment_events"].join(unknown, "booking_id", "left_semi"), f"{folder}/unknown_payments")
    return found


def run_oversold_bookings(spark: SparkSession, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return oversold(t["crm_bookings"], t["crm_events"])


def run_table_reseating(spark: SparkSession, location: str) -> DataFrame:
    """Write the booking table with the new tables and the bookings left without one, and return the moves."""
    t = TableSet(spark, location)
    ensure_checkpoint_dir(spark)
    moves, folder = reseat(t["ap_bookings"], t["ap_venue_tables"], t["ap_events"]).checkpoint(), work_dir(spark, "table_reseating")
    bookings = expired(t["ap_bookings"], SEATING_NOW)
    write_parquet(with_values(bookings, "booking_id", moves, "venue_table_id", F.col("new_table_id")), f"{folder}/bookings")
    write_parquet(moves.filter("new_table_id IS NULL"), f"{folder}/without_table")
    return moves
