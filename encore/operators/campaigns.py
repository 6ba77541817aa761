"""Campaign fan-out and re-engagement copy for the CRM.

A campaign (an admin blast or the announcement of a new active show) is expanded to one
outbox row per customer and channel with consent and a destination. The jobs write an
outbox and read a receipts table; they send nothing themselves.

Fan-out is customers x campaigns x channels. Customers are dealt into parts by their id and the
campaigns are sent to each, so what is joined with the outbox later need not move its rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import DEFAULT_NOW, cut, dollars, first_non_empty, non_empty, one_row
from encore.functions.positions import with_group_position, with_position
from encore.functions.templates import fill
from encore.operators.listings import outreach_cooldown, recent_attended_titles, upcoming_events
from encore.operators.maintenance import admin_changes, event_values
from encore.sources.requests import distinct_requests, json_value_list, with_body_fields
from encore.sources.tables import TableSet

CHANNELS = ("email", "sms", "social_dm")
SMS_PREVIEW_CHARS = 1550
MESSAGE_PREVIEW_CHARS = 250
LOG_PREVIEW_CHARS = 200
ERROR_CHARS = 300

SALT_BUCKETS = 64
ROWS_PER_BUCKET = 2_000_000

DEFAULT_SUBJECT = "News"
DEFAULT_PRICE_PHRASE = "Tickets available now"
DEFAULT_GENRE = "Nightlife"

# announcement wording; the slots are fixed, the words are a parameter
EVENT_TEMPLATES = {
    "subject": "Just announced: {title}{venue_part}",
    "body": "{title}{venue_part}\n{date_line}\n{genre_label}\n\n{description}\n\nTickets: {price_label}",
    "sms": "{title}{venue_part}, {date_line}. Tickets: {price_label}",
    "social_dm": "New night: {title}{venue_part}. {price_label}",
}


# ---------------------------------------------------------------- campaigns


def blast_requests(requests: DataFrame) -> DataFrame:
    return distinct_requests(requests.filter((F.col("method") == "POST") & (F.col("path") == "/admin/api/blasts")))


def manual_campaigns(requests: DataFrame, default_subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Validate admin blast requests and shape them into campaigns.

    The body is required. Subject falls back to title, then the default; title falls back
    to subject. A missing, non-list or empty channel list means all three channels;
    otherwise the known channels are kept once each, in order.
    """
    reqs = with_body_fields(blast_requests(requests))
    f = F.col("fields")
    ok = f.isNotNull() & non_empty(f.getItem("body"))
    listed = json_value_list("body", "channels")
    known = F.array_distinct(F.filter(listed, lambda c: c.isin(*CHANNELS)))
    channels = F.when(listed.isNull() | (F.size(listed) == 0), F.array(*[F.lit(c) for c in CHANNELS])).otherwise(known)
    return reqs.select(
        "seq",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(~ok, F.lit("missing_body")).alias("reason"),
        F.when(ok, first_non_empty(f.getItem("title"), f.getItem("subject"), F.lit(default_subject))).alias("title"),
        F.when(ok, first_non_empty(f.getItem("subject"), f.getItem("title"), F.lit(default_subject))).alias("subject"),
        F.when(ok, f.getItem("body")).alias("body"),
        F.when(ok, channels).alias("channels"),
        F.when(ok, F.lit("all")).alias("audience"),
        F.when(ok, F.lit("running")).alias("status"),
        F.col("received_at").alias("created_at"),
    )


def event_inserts(requests: DataFrame) -> DataFrame:
    """Admin show inserts that create an active show (missing or unknown status counts as active)."""
    ch = event_values(admin_changes(requests).filter((F.col("target") == "events") & (F.col("op") == "insert")))
    return ch.filter(F.col("complete") & (F.col("status") == "active"))


def event_campaigns(inserts: DataFrame, templates: dict | None = None,
                    price_phrase: str = DEFAULT_PRICE_PHRASE) -> DataFrame:
    """One three-channel announcement per new active show, copy slots filled from the show."""
    t = dict(EVENT_TEMPLATES, **(templates or {}))
    venue = F.col("venue")
    date_parts = F.filter(F.array(F.col("event_date_text"), F.col("event_time")), lambda p: non_empty(p))
    slots = {
        "title": F.col("title"),
        "venue_part": F.when(non_empty(venue), F.concat(F.lit(" at "), venue)).otherwise(F.lit("")),
        "date_line": F.array_join(date_parts, " "),
        "genre_label": first_non_empty(F.col("genre"), F.lit(DEFAULT_GENRE)),
        "price_label": F.when(F.col("ticket_price_cents") > 0, F.concat(F.lit("$"), dollars("ticket_price_cents")))
        .otherwise(F.lit(price_phrase)),
        "description": F.coalesce(F.col("description"), F.lit("")),
    }
    base = inserts.select("seq", F.col("received_at").alias("created_at"), *[v.alias(k) for k, v in slots.items()])
    s = {k: F.col(k) for k in slots}
    return base.select(
        "seq", F.array(*[F.lit(c) for c in CHANNELS]).alias("channels"), "title", "venue_part", "date_line",
        "genre_label", "price_label",
        fill(t["subject"], **s).alias("subject"), fill(t["body"], **s).alias("body"),
        fill(t["sms"], **s).alias("sms"), fill(t["social_dm"], **s).alias("social_dm"), "created_at",
    )


def campaign_channels(manual: DataFrame | None, announced: DataFrame | None) -> DataFrame:
    """(campaign seq, channel, preview) for every channel of every campaign.

    Email previews are the subject; other channels use the show's channel text, or the
    blast body; SMS is capped at 1550 characters.
    """
    parts = []
    if manual is not None:
        m = manual.filter(F.col("outcome") == "accepted").select(
            "seq", "subject", F.col("body").alias("sms"), F.col("body").alias("social_dm"), "channels")
        parts.append(m)
    if announced is not None:
        parts.append(announced.select("seq", "subject", "sms", "social_dm", "channels"))
    campaigns = parts[0]
    for p in parts[1:]:
        campaigns = campaigns.unionByName(p)
    exploded = campaigns.select("seq", "subject", "sms", "social_dm", F.explode("channels").alias("channel"))
    preview = (F.when(F.col("channel") == "email", F.col("subject"))
               .when(F.col("channel") == "sms", cut("sms", SMS_PREVIEW_CHARS))
               .otherwise(F.col("social_dm")))
    return exploded.select("seq", "channel", preview.alias("preview"))


def reachable(customers: DataFrame) -> DataFrame:
    """One row per customer and channel with consent (null counts as yes) and a destination."""
    options = F.array(
        F.struct(F.lit("email").alias("channel"), F.col("email").alias("destination"),
                 F.col("email_opt_in").alias("opt_in")),
        F.struct(F.lit("sms").alias("channel"), F.col("phone").alias("destination"),
                 F.col("sms_opt_in").alias("opt_in")),
        F.struct(F.lit("social_dm").alias("channel"), F.col("social_handles").alias("destination"),
                 F.col("social_opt_in").alias("opt_in")),
    )
    return (
        customers.select(F.col("id").alias("customer_id"), F.inline(options))
        .filter(F.coalesce("opt_in", F.lit(True)) & non_empty("destination"))
        .drop("opt_in")
    )


def expand_audience(channels: DataFrame, customers: DataFrame, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """One outbox row per (campaign, customer, channel) with consent and a destination.

    The outbox grows with campaigns times customers, so it is never moved: customers are dealt into `salt_buckets`
    parts by their id, and the campaigns, a few rows each, are sent to every part.
    """
    people = reachable(customers).repartition(salt_buckets, "customer_id")
    return people.join(F.broadcast(channels), "channel").select("seq", "customer_id", "channel", "destination", "preview")


def delivery_buckets(channels: DataFrame, customers: DataFrame) -> int:
    """Into how many parts to deal an outbox that is joined with its receipts, so that those of one part fit in memory."""
    rows = count_deliveries(channels, customers).agg(F.sum("attempted")).first()[0] or 0
    # Spark keeps a table's parts for a join only if there are at least as many as it would make itself
    return max(int(customers.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_BUCKET + 1)


def join_where_dealt(df: DataFrame) -> None:
    """Let joins by customer and further columns keep rows that are already dealt by customer where they are."""
    df.sparkSession.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def record_deliveries(outbox: DataFrame, receipts: DataFrame | None) -> DataFrame:
    """Delivery rows from provider receipts: sent or failed with a receipt, else queued.

    Social DMs are always queued. Errors are capped at 300 characters, message previews at
    250 and outreach-log previews at 200. The outbox stays where `expand_audience` dealt it, and
    each part looks its rows up in its customers' receipts; `delivery_buckets` says how many parts suit.
    """
    if receipts is None:
        joined = outbox.withColumn("ok", F.lit(None).cast("boolean")).withColumn("error", F.lit(None).cast("string"))
    else:
        join_where_dealt(outbox)
        joined = outbox.join(receipts.select("seq", "customer_id", "channel", "ok", "error").hint("shuffle_hash"),
                             ["seq", "customer_id", "channel"], "left")
    status = (F.when(F.col("channel") == "social_dm", F.lit("queued"))
              .when(F.col("ok"), F.lit("sent")).when(~F.col("ok"), F.lit("failed")).otherwise(F.lit("queued")))
    return joined.select(
        "seq", "customer_id", "channel", status.alias("status"),
        F.when(status == "failed", cut("error", ERROR_CHARS)).alias("error_message"),
        cut("preview", MESSAGE_PREVIEW_CHARS).alias("message_preview"),
        cut("preview", LOG_PREVIEW_CHARS).alias("log_preview"),
        "destination",
    )


def campaign_totals(campaign_seqs: DataFrame, messages: DataFrame) -> DataFrame:
    """Attempted, sent, queued and failed counts per campaign; every campaign ends completed."""
    counts = messages.groupBy("seq").agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(F.col("status") == "sent").alias("sent"),
        F.count_if(F.col("status") == "queued").alias("queued"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )
    out = campaign_seqs.select("seq").distinct().join(counts, "seq", "left")
    for c in ("attempted", "sent", "queued", "failed"):
        out = out.withColumn(c, F.coalesce(c, F.lit(0)).cast("long"))
    return out.withColumn("status", F.lit("completed"))


def count_deliveries(channels: DataFrame, customers: DataFrame, receipts: DataFrame | None = None) -> DataFrame:
    """The `campaign_totals` of campaigns, from their (seq, channel) rows, without building their outbox.

    A campaign attempts as many deliveries as customers can be reached on its channels, which is counted once
    for all campaigns. All are queued but those with a receipt. Each receipt is looked up by its campaign's
    channel and its customer, so that strays don't count. Receipts that are dealt by customer are not moved.
    """
    pairs = channels.select("seq", "channel").distinct()
    reach = reachable(customers).groupBy("channel").agg(F.count(F.lit(1)).alias("reached"))  # one row for each channel
    totals = pairs.join(F.broadcast(reach), "channel", "left").groupBy("seq").agg(F.coalesce(F.sum("reached"), F.lit(0)).alias("attempted"))
    if receipts is None:
        totals = totals.withColumns({"sent": F.lit(0).cast("long"), "failed": F.lit(0).cast("long")})
    else:
        join_where_dealt(receipts)
        known = receipts.filter((F.col("channel") != "social_dm") & F.col("ok").isNotNull()).select("seq", "customer_id", "channel", "ok") \
            .join(F.broadcast(pairs), ["seq", "channel"], "left_semi") \
            .join(reachable(customers).hint("shuffle_hash"), ["customer_id", "channel"], "left_semi")
        reported = known.groupBy("seq").agg(F.count_if("ok").alias("sent"), F.count_if(~F.col("ok")).alias("failed"))
        totals = totals.join(reported, "seq", "left").na.fill(0, ["sent", "failed"])
    return totals.select("seq", "attempted", "sent", (F.col("attempted") - F.col("sent") - F.col("failed")).alias("queued"),
                         "failed", F.lit("completed").alias("status"))


def campaign_history(manual: DataFrame, announced: DataFrame, limit: int = 50) -> DataFrame:
    """The latest campaigns with their show's title (null for manual blasts)."""
    m = manual.filter(F.col("outcome") == "accepted").select(
        "seq", "title", F.lit(None).cast("string").alias("event_title"), "channels", "created_at")
    e = announced.select("seq", "title", F.col("title").alias("event_title"), "channels", "created_at")
    both = m.unionByName(e).withColumn("status", F.lit("completed"))
    out = with_position(both, [F.desc_nulls_last("created_at"), F.desc("seq")], limit=limit)
    return out.select("seq", "title", "event_title", "channels", "status", "created_at", "position")


def campaign_messages(channels: DataFrame, customers: DataFrame, limit: int = 300) -> DataFrame:
    """The latest delivery rows of each campaign with the customer's name and email.

    All rows of a campaign share one time, so the order is customer id descending, then channel. No campaign
    shows more than the last `limit` customers of a channel, so only these meet the campaigns.
    """
    last = F.broadcast(with_group_position(reachable(customers), ["channel"], [F.desc("customer_id")], limit=limit, name="nth")
                       .join(customers.select(F.col("id").alias("customer_id"), "first_name", "last_name", "email"), "customer_id"))
    ranked = with_group_position(channels.select("seq", "channel").join(last, "channel"), ["seq"],
                                 [F.desc("customer_id"), F.asc("channel")], limit=limit)
    return ranked.select("seq", "customer_id", "channel", "destination", "first_name", "last_name", "email", "position")


# ---------------------------------------------------------------- re-engagement

REENGAGEMENT_TEMPLATES = {
    "email_subject": "We miss you, {first_name}",
    "email_intro": "Hi {first_name}, here is what is coming up:",
    "email_line": "- {title} at {venue}, {date}, ${price}",
    "sms": "Hi {first_name}, {lead_title} is coming up. Want in?",
    "social_dm": "Hey {first_name}! {lead_title} is coming up soon, want a spot?",
}
FEATURED_EVENTS = 3
UPCOMING_FOR_COPY = 4
NO_RECENT_TITLES = "none yet"


def _upcoming_summary(upcoming: DataFrame, templates: dict) -> DataFrame:
    """The upcoming shows folded into one row: featured ids, email lines and the lead title."""
    line = fill(templates["email_line"], title=F.col("title"), venue=F.coalesce("venue", F.lit("TBA")),
                date=F.col("event_date").cast("string"), price=dollars(F.coalesce("ticket_price_cents", F.lit(0))))
    feat = upcoming.filter(F.col("position") <= FEATURED_EVENTS).select("position", "id", "title", line.alias("_line"))
    return feat.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "id"))), lambda s: s["id"]).alias(
            "featured_event_ids"),
        F.transform(F.array_sort(F.collect_list(F.struct("position", "_line"))), lambda s: s["_line"]).alias("_lines"),
        F.min_by("id", "position").alias("lead_event_id"),
        F.min_by("title", "position").alias("lead_title"),
    )


def reengagement_copy(targets: DataFrame, upcoming: DataFrame, templates: dict | None = None) -> DataFrame:
    """Default email, SMS and DM per target featuring the next shows; no rows without an upcoming show.

    The upcoming shows are one row (at most three featured), joined to every target on a
    constant key by broadcast.
    """
    t = dict(REENGAGEMENT_TEMPLATES, **(templates or {}))
    summary = one_row(_upcoming_summary(upcoming, t))
    joined = targets.select("id", "first_name", *[summary[c].alias(c) for c in (
        "featured_event_ids", "_lines", "lead_event_id", "lead_title")]).filter(F.col("lead_event_id").isNotNull())
    name = F.coalesce("first_name", F.lit(""))
    intro = fill(t["email_intro"], first_name=name)
    return joined.select(
        F.col("id").alias("customer_id"), "first_name", "featured_event_ids", "lead_event_id",
        fill(t["email_subject"], first_name=name).alias("email_subject"),
        F.array_join(F.concat(F.array(intro), F.col("_lines")), "\n").alias("email_body"),
        fill(t["sms"], first_name=name, lead_title=F.col("lead_title")).alias("sms"),
        fill(t["social_dm"], first_name=name, lead_title=F.col("lead_title")).alias("social_dm"),
    )


PROMPT_TEMPLATE = ("Write a short, friendly note to {first_name} (VIP: {vip}). Last visit: {days_since} days ago. "
                   "Recently attended: {recent}. Lifetime spend: ${spend}. Upcoming shows: {upcoming}. "
                   "Reply as JSON with email_subject, email_body, sms and social_dm.")


def reengagement_prompts(targets: DataFrame, customers: DataFrame, attended: DataFrame, upcoming: DataFrame,
                         template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Per target, the facts a text generator needs and a prompt that contains all of them."""
    titles = attended.groupBy("customer_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "title"))), lambda s: s["title"]).alias(
            "recent_titles"))
    up = one_row(upcoming.filter(F.col("position") <= UPCOMING_FOR_COPY).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "title"))), lambda s: s["title"]).alias(
            "upcoming_titles")))
    cust = customers.select("id", "vip_status", "total_spent_cents")
    base = (targets.select("id", "first_name", "days_since").join(cust, "id", "left")
            .join(titles, targets["id"] == titles["customer_id"], "left").drop("customer_id")
            .withColumn("upcoming_titles", up["upcoming_titles"]))
    recent = F.coalesce(F.col("recent_titles"), F.array().cast("array<string>"))
    upcoming_titles = F.coalesce(F.col("upcoming_titles"), F.array().cast("array<string>"))
    days = F.coalesce(F.col("days_since").cast("string"), F.lit("never"))
    spend = F.coalesce("total_spent_cents", F.lit(0)).cast("long")
    prompt = fill(template, first_name=F.coalesce("first_name", F.lit("")),
                  vip=F.coalesce(F.col("vip_status"), F.lit(False)).cast("string"), days_since=days,
                  recent=F.when(F.size(recent) > 0, F.array_join(recent, ", ")).otherwise(F.lit(NO_RECENT_TITLES)),
                  spend=dollars(spend), upcoming=F.array_join(upcoming_titles, "; "))
    return base.select(F.col("id").alias("customer_id"), "first_name", "vip_status", days.alias("days_since"),
                       recent.alias("recent_titles"), spend.alias("total_spent_cents"),
                       upcoming_titles.alias("upcoming_titles"), prompt.alias("prompt"))


COPY_FIELDS = ("email_subject", "email_body", "sms", "social_dm")


def merge_generated_copy(defaults: DataFrame, responses: DataFrame) -> DataFrame:
    """Use a generated reply only when it is a JSON object with all four fields as strings."""
    parsed = responses.select("customer_id", F.expr("try_parse_json(reply)").alias("_v"))
    checks = [F.expr(f"schema_of_variant(try_variant_get(_v, '$.{f}', 'variant'))") == "STRING" for f in COPY_FIELDS]
    complete = F.lit(True)
    for c in checks:
        complete = complete & F.coalesce(c, F.lit(False))
    gen = parsed.select("customer_id", complete.alias("_ok"),
                        *[F.expr(f"try_variant_get(_v, '$.{f}', 'string')").alias("_g_" + f) for f in COPY_FIELDS])
    joined = defaults.join(gen, "customer_id", "left")
    use = F.coalesce(F.col("_ok"), F.lit(False))
    return joined.select(
        "customer_id", F.when(use, F.lit("generated")).otherwise(F.lit("default")).alias("source"),
        *[F.when(use, F.col("_g_" + f)).otherwise(F.col(f)).alias(f) for f in COPY_FIELDS])


PREVIEW_LIMITS = {"email": 200, "sms": 155, "social_dm": 200}


def reengagement_outreach(copy: DataFrame, customers: DataFrame, receipts: DataFrame | None = None) -> DataFrame:
    """Per target: email if there is an address, SMS if there is a phone, always a DM.

    `consented` is the channel's opt-in (null counts as yes); only consented rows reach the
    outbox. Status comes from the receipts: sent or failed for email and SMS, queued for DMs,
    null when not consented. A failed row has no preview and an error capped at 200.
    """
    cust = customers.select(F.col("id").alias("customer_id"), "email", "phone", "email_opt_in", "sms_opt_in",
                            "social_opt_in")
    rows = copy.join(cust, "customer_id", "left").select(
        "customer_id",
        F.inline(F.array(
            F.struct(F.lit("email").alias("channel"), non_empty("email").alias("_has"),
                     F.coalesce("email_opt_in", F.lit(True)).alias("consented"),
                     cut("email_subject", PREVIEW_LIMITS["email"]).alias("_preview"),
                     F.col("email").alias("destination")),
            F.struct(F.lit("sms").alias("channel"), non_empty("phone").alias("_has"),
                     F.coalesce("sms_opt_in", F.lit(True)).alias("consented"),
                     cut("sms", PREVIEW_LIMITS["sms"]).alias("_preview"), F.col("phone").alias("destination")),
            F.struct(F.lit("social_dm").alias("channel"), F.lit(True).alias("_has"),
                     F.coalesce("social_opt_in", F.lit(True)).alias("consented"),
                     cut("social_dm", PREVIEW_LIMITS["social_dm"]).alias("_preview"),
                     F.lit(None).cast("string").alias("destination")),
        )),
    ).filter(F.col("_has")).drop("_has")
    if receipts is None:
        rows = rows.withColumn("ok", F.lit(None).cast("boolean")).withColumn("error", F.lit(None).cast("string"))
    else:
        rows = rows.join(receipts.select("customer_id", "channel", "ok", "error"), ["customer_id", "channel"], "left")
    status = (F.when(~F.col("consented"), F.lit(None).cast("string"))
              .when(F.col("channel") == "social_dm", F.lit("queued"))
              .when(F.col("ok"), F.lit("sent")).when(~F.col("ok"), F.lit("failed")).otherwise(F.lit("queued")))
    return rows.select(
        "customer_id", "channel", "consented", status.alias("status"),
        F.when(status == "failed", F.lit(None).cast("string")).otherwise(F.col("_preview")).alias("preview"),
        F.when(status == "failed", cut("error", 200)).alias("error_message"),
        "destination",
    )


def reengagement_run(dormant: DataFrame, targets: DataFrame, outreach: DataFrame, upcoming: DataFrame) -> DataFrame:
    """The run log row: customers found, skipped by cooldown, outreach sent, status and failed emails.

    With no upcoming show the run is skipped: no outreach and 0 skipped.
    """
    found = one_row(dormant.agg(F.count(F.lit(1)).cast("int").alias("customers_found")))
    n_targets = one_row(targets.agg(F.count(F.lit(1)).cast("int").alias("n")))
    has_upcoming = one_row(upcoming.agg((F.count(F.lit(1)) > 0).alias("b")))
    sent = one_row(outreach.agg(
        F.count_if(F.col("status") == "sent").cast("int").alias("n"),
        F.array_sort(F.collect_set(F.when((F.col("status") == "failed") & (F.col("channel") == "email"),
                                          F.col("destination")))).alias("failed")))
    row = dormant.sparkSession.range(1).select(
        found["customers_found"].alias("customers_found"), n_targets["n"].alias("_targets"),
        has_upcoming["b"].alias("_has_upcoming"), sent["n"].alias("_sent"), sent["failed"].alias("_failed"))
    return row.select(
        "customers_found",
        F.when(F.col("_has_upcoming"), F.col("customers_found") - F.col("_targets")).otherwise(F.lit(0)).alias("skipped"),
        F.when(F.col("_has_upcoming"), F.col("_sent")).otherwise(F.lit(0)).alias("outreach_sent"),
        F.when(F.col("_has_upcoming"), F.lit("completed")).otherwise(F.lit("skipped")).alias("status"),
        F.when(F.col("_has_upcoming"), F.col("_failed")).otherwise(F.array().cast("array<string>")).alias(
            "failed_emails"),
    )


# ---------------------------------------------------------------- entry points over a location


def run_manual_campaigns(spark, location: str) -> DataFrame:
    return manual_campaigns(TableSet(spark, location)["api_requests"]).drop("created_at")


def run_event_campaigns(spark, location: str) -> DataFrame:
    return event_campaigns(event_inserts(TableSet(spark, location)["api_requests"])).drop("created_at")


def all_campaign_channels(t: TableSet) -> DataFrame:
    reqs = t["api_requests"]
    return campaign_channels(manual_campaigns(reqs), event_campaigns(event_inserts(reqs)))


def run_audience_expansion(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return expand_audience(all_campaign_channels(t), t["crm_customers"])


def campaign_seqs(t: TableSet) -> DataFrame:
    reqs = t["api_requests"]
    m = manual_campaigns(reqs).filter(F.col("outcome") == "accepted").select("seq")
    return m.unionByName(event_inserts(reqs).select("seq"))


def run_campaign_history(spark, location: str) -> DataFrame:
    reqs = TableSet(spark, location)["api_requests"]
    return campaign_history(manual_campaigns(reqs), event_campaigns(event_inserts(reqs)))


def run_campaign_messages(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return campaign_messages(all_campaign_channels(t), t["crm_customers"])


def run_event_campaign_fanout(spark, location: str) -> DataFrame:
    """Totals per show announcement: with no receipts every delivery is queued."""
    t = TableSet(spark, location)
    announced = event_campaigns(event_inserts(t["api_requests"]))
    return count_deliveries(campaign_channels(None, announced), t["crm_customers"])


def run_manual_blast_campaigns(spark, location: str) -> DataFrame:
    """Outcome, channels and counts per blast request: with no receipts every delivery is queued."""
    t = TableSet(spark, location)
    manual = manual_campaigns(t["api_requests"])
    totals = count_deliveries(campaign_channels(manual, None), t["crm_customers"])
    return manual.join(totals.select("seq", "attempted", "queued"), "seq", "left").select(
        "seq", "outcome", "channels", F.coalesce("attempted", F.lit(0)).cast("long").alias("attempted"),
        F.coalesce("queued", F.lit(0)).cast("long").alias("queued"),
        F.when(F.col("outcome") == "accepted", F.lit("completed")).alias("status"))


def reengagement_targets(t: TableSet, now: datetime = DEFAULT_NOW) -> DataFrame:
    return outreach_cooldown(t["crm_customers"], t["crm_bookings"], t["crm_agent_outreach"], now)


def run_reengagement_copy(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return reengagement_copy(reengagement_targets(t), upcoming_events(t["crm_events"], limit=UPCOMING_FOR_COPY))


def run_reengagement_prompts(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    return reengagement_prompts(reengagement_targets(t), t["crm_customers"],
                                recent_attended_titles(t["crm_bookings"], t["crm_events"]),
                                upcoming_events(t["crm_events"], limit=UPCOMING_FOR_COPY))

