"""What outreach and referrals brought in: bookings after a contact, and promoters' commissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.reports import confirmed
from encore.sources.tables import TableSet

WEEK_SECONDS = 7 * 24 * 3600
DEFAULT_COMMISSION = 10.0  # percent, where a promoter has no rate


def outreach_conversion(outreach: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per month and channel, the sent contact attempts and the bookings that followed within a week.

    A confirmed booking belongs to its customer's latest earlier attempt, so it counts once. The
    lookup runs per customer and calendar week, each week also holding the last attempt of the week
    before; a customer with a very long history is thereby spread over many groups.
    """
    month = F.date_format("sent_at", "yyyy-MM").alias("month")
    attempts = outreach.filter((F.col("status") == "sent") & F.col("sent_at").isNotNull())
    totals = attempts.groupBy(month, "channel").agg(F.count("*").alias("attempts"))

    def week(time: str):
        return F.floor(F.unix_seconds(time) / WEEK_SECONDS)

    points = attempts.select("customer_id", week("sent_at").alias("week"),
                             F.struct("sent_at", "id", "channel").alias("attempt"))
    carried = points.groupBy("customer_id", (F.col("week") + 1).alias("week")).agg(F.max("attempt").alias("attempt"))
    known = points.unionByName(carried).withColumn("at", F.col("attempt.sent_at"))
    bought = confirmed(bookings).filter(F.col("customer_id").isNotNull() & F.col("booking_date").isNotNull()).select(
        "customer_id", week("booking_date").alias("week"), F.col("booking_date").alias("at"),
        F.coalesce("total_cents", F.lit(0)).alias("cents"))
    # at equal times a booking sorts before the attempts (null first), since an attempt must be earlier
    earlier = Window.partitionBy("customer_id", "week").orderBy("at", F.asc_nulls_first("attempt")).rowsBetween(
        Window.unboundedPreceding, -1)
    followed = known.unionByName(bought, allowMissingColumns=True).withColumn(
        "latest", F.last("attempt", ignorenulls=True).over(earlier)).filter(
        F.col("cents").isNotNull() & (F.col("at") <= F.col("latest.sent_at") + F.expr("INTERVAL 168 HOURS")))
    converted = followed.groupBy("latest").agg(F.count("*").alias("n"), F.sum("cents").alias("cents")).select(
        "latest.*", "n", "cents").groupBy(month, "channel").agg(
        F.count("*").alias("converted_attempts"), F.sum("n").alias("bookings"), F.sum("cents").alias("revenue_cents"))
    return totals.join(converted, ["month", "channel"], "left").fillna(
        0, ["converted_attempts", "bookings", "revenue_cents"])


OUTREACH_CONVERSION_SQL = """
WITH a AS (SELECT * FROM crm_agent_outreach WHERE status = 'sent' AND sent_at IS NOT NULL),
b AS (SELECT DISTINCT id, customer_id, booking_date, total_cents FROM crm_bookings WHERE status = 'confirmed'),
m AS (SELECT b.id, arg_max(a.id, (a.sent_at, a.id)) AS attempt, any_value(coalesce(total_cents, 0)) AS cents
      FROM b JOIN a ON a.customer_id = b.customer_id AND a.sent_at < b.booking_date
        AND b.booking_date <= a.sent_at + INTERVAL 168 HOUR GROUP BY b.id)
SELECT strftime(a.sent_at, '%Y-%m') AS month, channel, count(DISTINCT a.id) AS attempts,
       count(DISTINCT m.attempt) AS converted_attempts, count(m.id) AS bookings,
       coalesce(sum(m.cents), 0)::BIGINT AS revenue_cents
FROM a LEFT JOIN m ON m.attempt = a.id GROUP BY ALL
"""


def promoter_commissions(promoters: DataFrame, bookings: DataFrame) -> DataFrame:
    """Commission per promoter and month on the confirmed bookings they referred, in unrounded cents."""
    earned = confirmed(bookings.filter(F.col("promoter_id").isNotNull() & F.col("booking_date").isNotNull())).groupBy(
        "promoter_id", F.date_format("booking_date", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("bookings"), F.sum(F.coalesce("total_cents", F.lit(0))).alias("revenue_cents"))
    rates = promoters.select(F.col("id").alias("promoter_id"), F.col("name").alias("promoter_name"),
                             F.coalesce("commission_rate", F.lit(DEFAULT_COMMISSION)).alias("rate"))
    return earned.join(rates, "promoter_id").select(
        "promoter_id", "month", "promoter_name", "bookings", "revenue_cents",
        (F.col("revenue_cents") * F.col("rate") / 100).alias("commission_cents"))


PROMOTER_COMMISSIONS_SQL = """
SELECT p.id AS promoter_id, strftime(booking_date, '%Y-%m') AS month, any_value(p.name) AS promoter_name,
       count(*) AS bookings, coalesce(sum(total_cents), 0)::BIGINT AS revenue_cents,
       coalesce(sum(total_cents), 0)::BIGINT * any_value(coalesce(commission_rate, 10.0)) / 100 AS commission_cents
FROM (SELECT DISTINCT id, promoter_id, booking_date, total_cents FROM crm_bookings WHERE status = 'confirmed') b
JOIN crm_promoters p ON p.id = b.promoter_id WHERE booking_date IS NOT NULL GROUP BY p.id, month
"""


def run_outreach_conversion(spark: SparkSession, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return outreach_conversion(t["crm_agent_outreach"], t["crm_bookings"])


def run_promoter_commissions(spark: SparkSession, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return promoter_commissions(t["crm_promoters"], t["crm_bookings"])
