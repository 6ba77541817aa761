"""How many tickets coming shows will have sold in the end."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.columns import one_row
from encore.operators.reports import confirmed
from encore.sources.tables import TableSet

AS_OF = date(2026, 8, 1)
DAYS_AHEAD = 30
#: How many tickets' worth of weight the average past show has beside a show's own sales.
PRIOR_TICKETS = 5.0


def booking_curve(sold: DataFrame, as_of: date, days: int = DAYS_AHEAD) -> DataFrame:
    """(lead, share): the share of their tickets that past shows had sold when they were `lead` days away.

    `sold` has event_date, booking_date and tickets. There is a row for each lead from 0 to days - 1.
    """
    lead = F.least(F.greatest(F.date_diff("event_date", F.to_date("booking_date")), F.lit(0)), F.lit(days))
    by_lead = sold.filter(F.col("event_date") < F.lit(as_of)).groupBy(lead.alias("lead")).agg(F.sum("tickets").alias("n"))
    every = sold.sparkSession.range(days + 1).select(F.col("id").cast("int").alias("lead")).join(by_lead, "lead", "left")
    earlier = Window.orderBy(F.desc("lead")).rowsBetween(Window.unboundedPreceding, -1)  # over days + 1 rows
    return every.select("lead", (F.sum("n").over(earlier) / F.sum("n").over(Window.partitionBy())).alias("share")).filter(F.col("lead") < days)


def show_forecast(events: DataFrame, bookings: DataFrame, as_of: date = AS_OF, days: int = DAYS_AHEAD) -> DataFrame:
    """Tickets sold before `as_of`, and those expected in the end, for each show of the next `days` days.

    A show that has sold s tickets, where past shows had sold a share p, is expected to sell s / p. Few sales
    say little, so the average past show counts too, with a weight of PRIOR_TICKETS. Only bookings dated
    before `as_of` are read.
    """
    shows = events.filter(~F.col("status").eqNullSafe("cancelled")).select(F.col("id").alias("event_id"), "event_date")
    sold = confirmed(bookings.filter(F.col("booking_date") < F.lit(as_of).cast("timestamp"))).select(
        "event_id", "booking_date", F.coalesce("quantity", F.lit(0)).cast("long").alias("tickets")).join(shows, "event_id")
    coming = shows.filter(F.col("event_date").between(F.lit(as_of), F.lit(as_of + timedelta(days=days - 1))))
    so_far = sold.filter(F.col("event_date") >= F.lit(as_of)).groupBy("event_id").agg(F.sum("tickets").alias("sold_so_far"))
    past = one_row(shows.filter(F.col("event_date") < F.lit(as_of)).agg(F.count("event_id").alias("shows")))
    tickets = one_row(sold.filter(F.col("event_date") < F.lit(as_of)).agg(F.sum("tickets").alias("sold")))

    known = coming.join(so_far, "event_id", "left").na.fill(0, ["sold_so_far"]) \
        .withColumn("lead", F.date_diff("event_date", F.lit(as_of))).join(booking_curve(sold, as_of, days), "lead", "left")
    prior = F.lit(PRIOR_TICKETS) * past["shows"] / F.nullif(tickets["sold"], F.lit(0))
    in_all = (F.col("sold_so_far") + PRIOR_TICKETS) / (F.col("share") + prior)
    return known.select("event_id", "sold_so_far", (
        F.col("sold_so_far") + F.coalesce((1 - F.col("share")) * in_all, F.lit(0.0))).alias("forecast_tickets"))


def run_show_demand_forecast(spark: SparkSession, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return show_forecast(t["crm_events"], t["crm_bookings"])
