"""Who is who across the CRM and the automation service, and what their visits say about them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import DEFAULT_NOW, empty_to_null, ts_lit
from encore.functions.components import connected_components
from encore.operators.contacts import trimmed
from encore.sources.tables import TableSet, ensure_checkpoint_dir, work_dir, write_parquet

# ---------------------------------------------------------------- matching records to people


def phone_key(phone) -> Column:
    """The digits of a phone number, with the country code 1 before ten digits; null for fewer."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) == 10, F.concat(F.lit("1"), digits)).when(F.length(digits) > 10, digits)


def match_people(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """(record, person, records): the records of both tables by person, named after the person's lowest record.

    Records with the same email or phone are one person, and so are records linked through others. Each
    shared email or phone links its records to the lowest one only, so a number that thousands share makes
    thousands of links, not millions.
    """
    def records(table: DataFrame, prefix: str, phone: str) -> DataFrame:
        email = empty_to_null(F.lower(trimmed("email")))
        return table.select(F.concat(F.lit(prefix), F.col("id").cast("string")).alias("record"),
                            F.array(F.concat(F.lit("email "), email), F.concat(F.lit("phone "), phone_key(phone))).alias("keys"))

    everyone = records(customers, "crm:", "phone").unionByName(records(contacts, "ap:", "phone_e164"))
    keyed = everyone.select("record", F.explode("keys").alias("key")).filter("key IS NOT NULL")
    lowest = keyed.groupBy("key").agg(F.min("record").alias("lowest"), F.count("record").alias("n")).filter("n > 1")
    links = keyed.join(lowest, "key").select(F.col("record").alias("a"), F.col("lowest").alias("b"))
    people = everyone.select("record").join(connected_components(links).withColumnRenamed("node", "record"), "record", "left") \
        .select("record", F.coalesce("component", "record").alias("person"))
    sizes = people.groupBy("person").agg(F.count("record").alias("records"))
    return people.join(sizes, "person").select("record", "person", "records")


# ---------------------------------------------------------------- visits


def visits(contacts: DataFrame, bookings: DataFrame, events: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Each contact's number of visits, last attendance and average spend, and whether the last two are news.

    A visit is a paid or confirmed booking for a show that has begun and wasn't cancelled.
    """
    past = events.filter(F.col("status").isin("active", "completed") & (F.col("starts_at") < ts_lit(now))).select(
        F.col("id").alias("event_id"), F.to_date("starts_at").alias("day"))
    total = F.sum("amount_cents")
    seen = bookings.filter(F.col("status").isin("paid", "confirmed")).join(past, "event_id").groupBy(F.col("contact_id")).agg(
        F.count("day").alias("visits"), F.max("day").alias("day"),
        ((total - F.pmod(total, F.count("amount_cents"))) / F.count("amount_cents")).cast("long").alias("spend"))
    stored = contacts.select(F.col("id").alias("contact_id"), F.col("last_attended_date").alias("stored_day"),
                             F.col("average_spend_cents").alias("stored_spend"))
    return stored.join(seen, "contact_id").select(
        "contact_id", "visits", F.greatest("day", "stored_day").alias("last_attended_date"), F.col("spend").alias("average_spend_cents"),
        (~F.greatest("day", "stored_day").eqNullSafe(F.col("stored_day")) | ~F.col("spend").eqNullSafe(F.col("stored_spend"))).alias("changed"))


def with_visits(contacts: DataFrame, found: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The contact table with the changed contacts brought up to date."""
    new = found.filter("changed").select(F.col("contact_id").alias("_id"), F.col("last_attended_date").alias("_day"),
                                         F.col("average_spend_cents").alias("_spend"))
    return contacts.join(new, F.col("id") == F.col("_id"), "left").withColumns({
        "last_attended_date": F.coalesce("_day", "last_attended_date"), "average_spend_cents": F.coalesce("_spend", "average_spend_cents"),
        "updated_at": F.when(F.col("_id").isNotNull(), ts_lit(now)).otherwise(F.col("updated_at"))}).select(*contacts.columns)


ATTENDANCE_UPDATE_SQL = """
WITH v AS (SELECT contact_id, count(*) AS visits, max(CAST(starts_at AT TIME ZONE 'UTC' AS DATE)) AS day,
                  floor(sum(amount_cents) / count(*))::BIGINT AS spend
           FROM ap_bookings b JOIN ap_events e ON e.id = b.event_id
           WHERE b.status IN ('paid', 'confirmed') AND e.status IN ('active', 'completed') AND starts_at < TIMESTAMPTZ '2026-10-01 00:00:00+00'
           GROUP BY 1)
SELECT contact_id, visits, greatest(day, last_attended_date) AS last_attended_date, spend AS average_spend_cents,
       last_attended_date IS DISTINCT FROM greatest(day, last_attended_date) OR average_spend_cents IS DISTINCT FROM spend AS changed
FROM v JOIN ap_contacts c ON c.id = v.contact_id
"""


# ---------------------------------------------------------------- entry points over a location


def run_person_matching(spark: SparkSession, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return match_people(t["crm_customers"], t["ap_contacts"])


def run_attendance_update(spark: SparkSession, location: str) -> DataFrame:
    """Write the contact table brought up to date, and return each visitor's figures."""
    t = TableSet(spark, location)
    ensure_checkpoint_dir(spark)
    found = visits(t["ap_contacts"], t["ap_bookings"], t["ap_events"]).checkpoint()
    write_parquet(with_visits(t["ap_contacts"], found), work_dir(spark, "attendance_update"))
    return found
