"""The message log: conversations by phone number, and queued campaigns sent to the contacts they suit."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import DEFAULT_NOW, empty_to_null, non_empty, one_row, ts_lit
from encore.operators import contacts as people
from encore.operators.listings import inbound_sms
from encore.operators.reviews import decide, decided_tasks, dispatch, dispatched_tasks
from encore.sources.requests import decode_requests
from encore.sources.schemas import AP_OUTREACH_MESSAGES
from encore.sources.tables import TableSet, ensure_checkpoint_dir, work_dir, write_parquet

# ---------------------------------------------------------------- conversations


def threads(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per phone number with its contact, its SMS and how many of them wait for a reply.

    A retried inbound message counts once, at its first arrival. Its number is the one it came from, else
    its contact's; outbound ones go to their contact's, and failed ones don't count.
    """
    sms = messages.filter(F.col("channel") == "sms").select("id", "contact_id", "direction", "status", "created_at", "metadata",
                                                            empty_to_null("provider_message_id").alias("carrier_id"))
    inbound = sms.filter("direction = 'inbound'")
    retried = inbound.filter("carrier_id IS NOT NULL").groupBy("carrier_id").agg(
        F.min_by(F.struct("contact_id", "created_at", "metadata"), F.struct("created_at", "id")).alias("m")).select("m.*")
    received = retried.unionByName(inbound.filter("carrier_id IS NULL").select("contact_id", "created_at", "metadata")).select(
        "contact_id", "created_at", empty_to_null(F.try_variant_get(F.try_parse_json("metadata"), "$.from", "string")).alias("sender"),
        F.lit(True).alias("inbound"))
    sent = sms.filter("direction = 'outbound' AND NOT status <=> 'failed'").select(
        "contact_id", "created_at", F.lit(None).cast("string").alias("sender"), F.lit(False).alias("inbound"))
    phones = contacts.select(F.col("id").alias("contact_id"), empty_to_null("phone_e164").alias("phone"))
    placed = received.unionByName(sent).join(phones, "contact_id", "left").select(
        F.coalesce("sender", "phone").alias("phone_e164"), "created_at", "inbound").filter("phone_e164 IS NOT NULL")

    answered = placed.filter("NOT inbound").groupBy("phone_e164").agg(F.max("created_at").alias("last_outbound_at"))
    waiting = F.col("inbound") & F.coalesce(F.col("created_at") > F.col("last_outbound_at"), F.lit(True))
    owner = phones.filter("phone IS NOT NULL").groupBy(F.col("phone").alias("phone_e164")).agg(F.min("contact_id").alias("contact_id"))
    return placed.join(answered, "phone_e164", "left").groupBy("phone_e164").agg(
        F.count("inbound").alias("messages"), F.max(F.when(F.col("inbound"), F.col("created_at"))).alias("last_inbound_at"),
        F.max("last_outbound_at").alias("last_outbound_at"), F.count_if(waiting).alias("unanswered")) \
        .join(owner, "phone_e164", "left").select("phone_e164", "contact_id", "messages", "last_inbound_at", "last_outbound_at", "unanswered")


# ---------------------------------------------------------------- campaigns

QUIET_DAYS = 7


def reachable(contacts: DataFrame, opted_out: DataFrame, messages: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Contacts with the channel and address by which a campaign may reach them: SMS with consent and none sent
    within a week, else email with consent."""
    recent = messages.filter((F.col("channel") == "sms") & (F.col("direction") == "outbound") &
                             (F.col("created_at") > ts_lit(now - timedelta(days=QUIET_DAYS)))).select(
        F.col("contact_id").alias("id"), F.lit(True).alias("recent")).distinct()
    known = people.without_consent(contacts, opted_out).join(recent, "id", "left")
    by_sms = non_empty("phone_e164") & F.col("sms_opt_in") & F.col("recent").isNull()
    by_email = non_empty("email") & F.col("email_opt_in")
    channel = F.when(by_sms, "sms").when(by_email, "email")
    return known.select(F.col("id").alias("contact_id"), "preferred_genres", channel.alias("channel"),
                        F.when(channel == "sms", F.col("phone_e164")).otherwise(F.col("email")).alias("recipient")).filter("channel IS NOT NULL")


def queued_campaigns(tasks: DataFrame, events: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """(task_id, body, starts_at, genre_tags) of campaigns that can be sent: with a text, and for a coming show if for any."""
    shows = events.filter((F.col("status") == "active") & (F.col("starts_at") > ts_lit(now))).select(
        F.col("id").alias("event_id"), "starts_at", "genre_tags")
    queued = tasks.filter((F.col("task_type") == "campaign_generation") & (F.col("status") == "queued") & non_empty("draft_body"))
    return queued.select(F.col("id").alias("task_id"), F.col("draft_body").alias("body"), "event_id").join(shows, "event_id", "left") \
        .filter("event_id IS NULL OR starts_at IS NOT NULL").select("task_id", "body", "event_id", "starts_at", "genre_tags")


def suit_campaigns(audience: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each contact with the campaign that shares most genres with them, then the soonest show's, then the lowest id.

    Campaigns for the same genres suit everyone alike, so only the first of them counts; contacts with the same
    taste get the same campaign. Tastes meet campaigns through the genres they share.
    """
    def genres(tags: str):
        known = F.filter(F.coalesce(tags, F.array().cast("array<string>")), lambda tag: tag.isNotNull())
        return F.array_sort(F.array_distinct(F.transform(known, F.lower)))

    place = F.struct(F.col("starts_at").isNull().alias("undated"), "starts_at", "task_id")
    kinds = campaigns.groupBy(genres("genre_tags").alias("tags")).agg(F.min(place).alias("place"))
    first = one_row(kinds.agg(F.min("place").alias("place")))
    tastes = audience.withColumn("taste", F.to_json(genres("preferred_genres")))
    shared = tastes.select("taste").distinct().select("taste", F.explode(F.from_json("taste", "array<string>")).alias("tag")) \
        .join(kinds.select("place", F.explode("tags").alias("tag")), "tag").groupBy("taste", "place").agg(F.count("tag").alias("n"))
    best = shared.groupBy("taste").agg(F.min(F.struct(-F.col("n"), "place")).alias("best")).select("taste", "best.place")
    return tastes.join(best, "taste", "left").select(
        "contact_id", F.coalesce("place.task_id", first["place"]["task_id"]).alias("task_id"), "channel", "recipient").filter("task_id IS NOT NULL")


def campaign_messages(sent: DataFrame, campaigns: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """One outbound row for the message log per contact reached."""
    return people.as_table(sent.join(campaigns.select("task_id", "body", "event_id"), "task_id").withColumns({
        "id": people.stable_id(F.lit("campaign"), "task_id", "contact_id"), "direction": F.lit("outbound"), "status": F.lit("sent"),
        "metadata": F.to_json(F.struct(F.col("task_id").alias("agent_task_id"), F.col("recipient").alias("to"))),
        "created_at": ts_lit(now)}), AP_OUTREACH_MESSAGES)


# ---------------------------------------------------------------- entry points over a location


def run_conversation_threads(spark: SparkSession, location: str) -> DataFrame:
    """Write the thread table, from the log and the texts it lacks yet, and return it."""
    t = TableSet(spark, location)
    ensure_checkpoint_dir(spark)
    new = people.new_inbound_messages(inbound_sms(decode_requests(t["api_requests"], "sms")), t["ap_contacts"], t["ap_outreach_messages"])
    found = threads(t["ap_outreach_messages"].unionByName(people.message_log_rows(new)), t["ap_contacts"]).checkpoint()
    write_parquet(found, work_dir(spark, "conversation_threads"))
    return found


def run_campaign_dispatch(spark: SparkSession, location: str) -> DataFrame:
    """Send the queued campaigns: write the message log and the task queue, and return who gets which."""
    t = TableSet(spark, location)
    ensure_checkpoint_dir(spark)
    decisions = decide(t["ap_agent_tasks"], t["api_requests"].unionByName(t["ap_review_requests"]))
    approved = decided_tasks(t["ap_agent_tasks"], decisions).checkpoint()
    tasks = dispatched_tasks(approved, dispatch(approved, t["ap_contacts"])).checkpoint()
    campaigns = queued_campaigns(tasks, t["ap_events"])
    opted_out, _ = people.opt_outs(inbound_sms(decode_requests(t["api_requests"], "sms")), t["ap_outreach_messages"], t["ap_contacts"])
    sent = suit_campaigns(reachable(t["ap_contacts"], opted_out, t["ap_outreach_messages"]), campaigns).checkpoint()
    folder, done = work_dir(spark, "campaign_dispatch"), campaigns.select(F.col("task_id").alias("done"))
    write_parquet(t["ap_outreach_messages"].unionByName(campaign_messages(sent, campaigns)), f"{folder}/messages")
    write_parquet(tasks.join(done, F.col("id") == F.col("done"), "left").withColumn(
        "status", F.when(F.col("done").isNotNull(), "sent").otherwise(F.col("status"))).select(*tasks.columns), f"{folder}/tasks")
    return sent
