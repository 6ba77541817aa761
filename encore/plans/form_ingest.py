"""The public form ingest job: request log in, updated CRM tables out.

One run reads a batch of requests (every distinct request to the five public forms), the
current customer table and the shows and promoters, and produces:

* an outcome per request (accepted, or rejected with the first failing reason) with the
  customer it created or matched and the promoter its referral token names;
* the new customer table (merged people, added spend, overwritten questionnaire answers);
* rows to append: bookings, reservations, inbox messages, subscribers, questionnaires,
  promoter-client links, and the quarantine of rejected requests.

`publish` writes all tables of a batch under one batch folder and then a commit marker, so
a reader never sees half a batch and a replayed batch overwrites its own folder instead of
adding rows twice. Every rule is an aggregate over `seq`, so cutting the feed into batches
in seq order gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from encore.operators import ingest
from encore.sources.commits import batch_folder, commit
from encore.sources.requests import decode_once
from encore.sources.tables import TableSet, write_parquet

NEW_BOOKING_ID_BASE = 1_000_000_000_000

SUBSCRIBERS = StructType([StructField("email", StringType()), StructField("subscribed_at", TimestampType()), StructField("active", BooleanType())])
LINKS = StructType([StructField("promoter_id", LongType()), StructField("customer_id", LongType()), StructField("email", StringType()),
                    StructField("referred_via", StringType()), StructField("created_at", TimestampType())])


@dataclass
class FormIngestResult:
    outcomes: DataFrame
    customers: DataFrame
    bookings: DataFrame
    reservations: DataFrame
    messages: DataFrame
    subscribers: DataFrame
    questionnaires: DataFrame
    links: DataFrame
    quarantine: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "bookings": self.bookings, "reservations": self.reservations,
                "contact_messages": self.messages, "subscribers": self.subscribers,
                "questionnaires": self.questionnaires, "promoter_clients": self.links,
                "quarantine": self.quarantine, "outcomes": self.outcomes}


def public_requests(requests: DataFrame) -> DataFrame:
    paths = ("/api/bookings", "/api/reservations", "/api/contact", "/api/subscribe", "/api/preference-game")
    return requests.filter(F.col("path").isin(*paths))


def ingest_forms(requests: DataFrame, customers: DataFrame, events: DataFrame, promoters: DataFrame,
                 subscribers: DataFrame | None = None, links: DataFrame | None = None) -> FormIngestResult:
    """Run the whole public form ingest over one batch of the request log."""
    return ingest_decoded(decode_once(public_requests(requests)), customers, events, promoters, subscribers, links)


def ingest_decoded(decoded: DataFrame, customers: DataFrame, events: DataFrame, promoters: DataFrame,
                   subscribers: DataFrame | None = None, links: DataFrame | None = None) -> FormIngestResult:
    """The same for requests that are decoded already. Of the customers, subscribers and links, those with
    the requests' emails are enough; the new customer table then has no others either."""
    validated = ingest.validate_forms(decoded).select("seq", F.col("reason").alias("_v_reason"))
    priced = ingest.price_bookings(decoded, events)
    reservations = ingest.ingest_reservations(decoded, promoters)
    refs = ingest.resolve_referrals(decoded, promoters).select("seq", "promoter_id")

    sources = ingest.customer_sources(decoded, events, promoters)
    merged = ingest.merge_customers(customers, sources)
    table = merged.drop("existed", "_touched")
    table = ingest.accumulate_spend(table, priced)
    prefs = ingest.ingest_preferences(decoded)
    # the new customer table feeds the outcomes and every appended table: compute it once
    table = ingest.apply_preferences(table, prefs).checkpoint(eager=True)

    ids = table.select("email", F.col("id").alias("customer_id"))
    created_or_matched = sources.select("seq", "email").join(ids, "email").select("seq", "customer_id")

    outcomes = (
        decoded.select("seq", "kind", F.col("reason").alias("_d_reason"))
        .join(validated, "seq", "left")
        .join(priced.select("seq", F.col("reason").alias("_p_reason")), "seq", "left")
        .join(reservations.select("seq", F.col("reason").alias("_r_reason")), "seq", "left")
        .join(created_or_matched, "seq", "left")
        .join(refs, "seq", "left")
        .withColumn("reason", F.coalesce("_d_reason", "_v_reason", "_p_reason", "_r_reason"))
        .select("seq", "kind",
                F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
                "reason", "customer_id", "promoter_id")
    )

    accepted_bookings = priced.filter(F.col("outcome") == "accepted").join(ids, F.col("fields")["email"] == ids["email"]).join(
        refs, "seq", "left").select(
        (F.lit(NEW_BOOKING_ID_BASE) + F.col("seq")).alias("id"), "customer_id", "event_id", "quantity",
        "total_cents", "status", F.col("received_at").alias("booking_date"), "promoter_id")
    accepted_reservations = reservations.filter(F.col("outcome") == "accepted").join(ids, "email", "left").select(
        (F.lit(NEW_BOOKING_ID_BASE) + F.col("seq")).alias("id"), "customer_id", "full_name", "email", "phone",
        "party_size", "reservation_date", "reservation_time", "table_type", "special_requests", "status",
        F.col("received_at").alias("created_at"), "promoter_id")
    pairs = ingest.referral_pairs(decoded, events, promoters).join(ids, "email").select(
        "promoter_id", "customer_id", "email", "referred_via", "created_at")
    new_links = pairs if links is None else pairs.join(links.select("promoter_id", "email"),
                                                       ["promoter_id", "email"], "left_anti").select(*pairs.columns)
    new_subscribers = ingest.ingest_subscribers(decoded)
    if subscribers is not None:
        new_subscribers = new_subscribers.join(subscribers.select("email"), "email", "left_anti").select(
            "email", "subscribed_at", "active")
    quarantine = outcomes.filter(F.col("outcome") == "rejected").join(
        decoded.select("seq", "received_at", "path", "body"), "seq")

    return FormIngestResult(
        outcomes=outcomes, customers=table, bookings=accepted_bookings, reservations=accepted_reservations,
        messages=ingest.ingest_contact_messages(decoded), subscribers=new_subscribers,
        questionnaires=prefs.join(refs, "seq", "left").join(ids, "email", "left"), links=new_links,
        quarantine=quarantine,
    )


def publish(result: FormIngestResult, out_dir: str, batch_id: int, leave_out: tuple[str, ...] = ()) -> str:
    """Write every table of a batch, but those to `leave_out`, under `out_dir/batch=<id>/` and commit the folder.

    A replay of the same batch id rewrites the same folder, so nothing is appended twice.
    """
    folder = batch_folder(out_dir, batch_id)
    for name, df in result.tables().items():
        if name not in leave_out:
            write_parquet(df, f"{folder}/{name}")
    commit(result.outcomes.sparkSession, folder)
    return folder


def run_public_form_ingest(spark: SparkSession, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return ingest_forms(t["api_requests"], t["crm_customers"], t["crm_events"], t["crm_promoters"]).outcomes
