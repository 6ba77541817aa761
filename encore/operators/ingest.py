"""Public form ingest: validation, pricing, referral attribution and customer merging.

The public site posts bookings, table reservations, contact messages, newsletter sign-ups
and a preference questionnaire. Each step here takes decoded requests (see
`encore.sources.requests`) and returns rows plus an `outcome` / `reason` pair, so rejects
are quarantined next to the accepted rows instead of being dropped.

Order matters and comes from `seq`, the request's arrival number: the first post names
a new customer, the last non-empty phone wins, the latest questionnaire overwrites the
stored answers. Each of these is one aggregate per email (`min_by` / `max_by` over `seq`)
rather than a replay of the feed, so the result does not depend on how the feed is cut
into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import (
    clamped_count,
    cut,
    empty_to_null,
    LEADING_INTEGER,
    leading_integer,
    non_empty,
    split_words,
)
from encore.sources.requests import accepted, decode_once, decode_requests, decoded_requests_sql, json_value_list

PUBLIC_KINDS = ("booking", "reservation", "contact", "subscribe", "preference")
#: Forms that create or update customers.
CUSTOMER_KINDS = ("booking", "reservation", "preference")

# required non-empty fields per form, in the order they are checked
REQUIRED_FIELDS = {
    "reservation": ("full_name", "email", "reservation_date"),
    "contact": ("name", "email", "message"),
    "subscribe": ("email",),
    "preference": ("full_name", "email"),
    "booking": ("event_id", "full_name", "email"),
}

TABLE_TYPES = ("standard", "premium", "vip")
PREFERENCE_ANSWERS = ("preferred_drinks", "preferred_party_types", "preferred_music", "preferred_venue_types")
MAX_LIST_ITEMS = 20
MAX_ANSWER_CHARS = 500
MAX_REF_CHARS = 64

# new customers get this offset plus the seq of the request that created them
NEW_CUSTOMER_ID_BASE = 1_000_000_000_000


def field(name: str) -> Column:
    return F.col("fields").getItem(name)


# ---------------------------------------------------------------- validation


def validate_forms(decoded: DataFrame) -> DataFrame:
    """Add `valid` and `reason` (first empty required field, or a bad booking event id)."""
    forms = accepted(decoded, *PUBLIC_KINDS)
    reason = None
    for kind, names in REQUIRED_FIELDS.items():
        for name in names:
            cond = (F.col("kind") == kind) & ~non_empty(field(name))
            reason = F.when(cond, F.lit(f"missing:{name}")) if reason is None else reason.when(
                cond, F.lit(f"missing:{name}"))
    bad_event = (F.col("kind") == "booking") & ~F.coalesce(leading_integer(field("event_id")) >= 1, F.lit(False))
    reason = reason.when(bad_event, F.lit("invalid_event"))
    return forms.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def form_validation(decoded: DataFrame) -> DataFrame:
    return validate_forms(decoded).select("seq", "kind", "valid", "reason")


def valid_forms(decoded: DataFrame, kind: str) -> DataFrame:
    return validate_forms(decoded).filter(F.col("valid") & (F.col("kind") == kind))


# ---------------------------------------------------------------- referrals


def resolve_referrals(decoded: DataFrame, promoters: DataFrame) -> DataFrame:
    """Map each post's `ref` to an active promoter by exact token; unknown tokens keep the row.

    """
    posts = accepted(decoded, "booking", "reservation", "preference").withColumn("ref", field("ref"))
    active = promoters.filter(F.col("active")).select(
        F.col("qr_token").alias("_token"), F.col("id").alias("promoter_id"), F.col("name").alias("promoter_name")
    )
    usable = F.length("ref").between(1, MAX_REF_CHARS)
    return posts.join(active, usable & (F.col("ref") == F.col("_token")), "left").drop("_token")


def referral_resolution(decoded: DataFrame, promoters: DataFrame) -> DataFrame:
    return resolve_referrals(decoded, promoters).select("seq", "ref", "promoter_id", "promoter_name")


# ---------------------------------------------------------------- bookings


def price_bookings(decoded: DataFrame, events: DataFrame) -> DataFrame:
    """Price valid booking posts against active shows; reject posts for missing or inactive shows.

    Quantity is the leading integer of the posted text, 0 or none giving 1, clamped to 1-20.
    """
    posts = valid_forms(decoded, "booking").withColumn(
        "event_id", F.regexp_extract(field("event_id"), LEADING_INTEGER, 1).try_cast("long")
    ).withColumn("quantity", clamped_count(field("quantity"), default=1))
    active = events.filter(F.col("status") == "active").select(F.col("id").alias("_eid"), "ticket_price_cents")
    priced = posts.join(active, posts["event_id"] == active["_eid"], "left")
    found = F.col("_eid").isNotNull()
    return (
        priced.withColumn("outcome", F.when(found, F.lit("accepted")).otherwise(F.lit("rejected")))
        .withColumn("reason", F.when(~found, F.lit("event_not_found")))
        .withColumn("total_cents", F.when(found, F.col("ticket_price_cents") * F.col("quantity")))
        .withColumn("status", F.when(found, F.lit("confirmed")))
        .drop("_eid", "ticket_price_cents")
    )


def booking_pricing(decoded: DataFrame, events: DataFrame) -> DataFrame:
    return price_bookings(decoded, events).select(
        "seq", "event_id", "quantity", "outcome", "reason", "total_cents", "status")


# ---------------------------------------------------------------- reservations, inbox, newsletter


def ingest_reservations(decoded: DataFrame, promoters: DataFrame) -> DataFrame:
    """Valid reservation posts as pending reservations with cleaned party size and table type."""
    posts = valid_forms(decoded, "reservation")
    refs = resolve_referrals(decoded, promoters).select("seq", "promoter_id")
    date_text = field("reservation_date")
    parsed_date = F.when(date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(date_text, "yyyy-MM-dd"))
    table_type = field("table_type")
    out = posts.join(refs, "seq", "left").select(
        "seq", "received_at",
        F.when(parsed_date.isNull(), F.lit("rejected")).otherwise(F.lit("accepted")).alias("outcome"),
        F.when(parsed_date.isNull(), F.lit("invalid_date")).alias("reason"),
        field("full_name").alias("full_name"),
        field("email").alias("email"),
        empty_to_null(field("phone")).alias("phone"),
        clamped_count(field("party_size"), default=2).alias("party_size"),
        parsed_date.alias("reservation_date"),
        empty_to_null(field("reservation_time")).alias("reservation_time"),
        F.when(table_type.isin(*TABLE_TYPES), table_type).otherwise(F.lit("standard")).alias("table_type"),
        empty_to_null(field("special_requests")).alias("special_requests"),
        F.lit("pending").alias("status"),
        "promoter_id",
    )
    return out


def reservation_ingest(decoded: DataFrame, promoters: DataFrame) -> DataFrame:
    return ingest_reservations(decoded, promoters).drop("received_at")


def ingest_contact_messages(decoded: DataFrame) -> DataFrame:
    """Valid contact posts as unread inbox messages; no customer is created."""
    return valid_forms(decoded, "contact").select(
        "seq",
        field("name").alias("name"),
        field("email").alias("email"),
        empty_to_null(field("phone")).alias("phone"),
        empty_to_null(field("social_handles")).alias("social_handles"),
        empty_to_null(field("subject")).alias("subject"),
        field("message").alias("message"),
        F.lit("unread").alias("status"),
        F.col("received_at").alias("created_at"),
    )


def ingest_subscribers(decoded: DataFrame, subscribers: DataFrame | None = None) -> DataFrame:
    """Each newsletter email once, at its first subscription by seq; repeats change nothing."""
    firsts = (
        valid_forms(decoded, "subscribe")
        .groupBy(field("email").alias("email"))
        .agg(F.min_by("received_at", "seq").alias("subscribed_at"))
        .withColumn("active", F.lit(True))
    )
    if subscribers is None:
        return firsts
    return subscribers.select("email", "subscribed_at", "active").unionByName(
        firsts.join(subscribers.select("email"), "email", "left_anti")
    )


# ---------------------------------------------------------------- questionnaire


def _answer_text(name: str) -> Column:
    is_json = F.lower(F.col("content_type")).startswith("application/json")
    as_list = F.when(is_json, json_value_list("body", name))
    scalar = field(name)
    return (
        F.when(as_list.isNotNull(), F.array_join(F.slice(as_list, 1, MAX_LIST_ITEMS), ", ", ""))
        .when(scalar.isNotNull(), cut(scalar, MAX_ANSWER_CHARS))
        .otherwise(F.lit(""))
    )


def ingest_preferences(decoded: DataFrame) -> DataFrame:
    """Valid questionnaires with each answer as comma-joined text (lists) or a capped scalar."""
    return valid_forms(decoded, "preference").select(
        "seq",
        field("full_name").alias("full_name"),
        field("email").alias("email"),
        field("phone").alias("phone"),
        field("social_handles").alias("social_handles"),
        *[_answer_text(name).alias(name) for name in PREFERENCE_ANSWERS],
        F.col("received_at").alias("created_at"),
        field("ref").alias("ref"),
    )


def preference_ingest(decoded: DataFrame) -> DataFrame:
    return ingest_preferences(decoded).drop("ref")


def _trim_blanks(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def latest_preferences(prefs: DataFrame) -> DataFrame:
    """Per email, the four answers of the highest-seq questionnaire and the derived event types."""
    latest = prefs.groupBy("email").agg(
        F.max_by(F.struct(*PREFERENCE_ANSWERS), "seq").alias("_p")
    ).select("email", "_p.*")
    party, venue = F.col("preferred_party_types"), F.col("preferred_venue_types")
    joined = F.when(non_empty(party) & non_empty(venue), F.concat(party, F.lit(", "), venue)).when(
        non_empty(party), party).when(non_empty(venue), venue).otherwise(F.lit(""))
    return latest.withColumn("preferred_event_types", _trim_blanks(joined))


def apply_preferences(customers: DataFrame, prefs: DataFrame) -> DataFrame:
    """The customer table with each questioned customer's stored answers overwritten."""
    latest = latest_preferences(prefs)
    cols = list(PREFERENCE_ANSWERS) + ["preferred_event_types"]
    renamed = latest.select("email", *[F.col(c).alias("_new_" + c) for c in cols])
    merged = customers.join(renamed, "email", "left")
    hit = F.col("_new_preferred_drinks").isNotNull()
    for c in cols:
        merged = merged.withColumn(c, F.when(hit, F.col("_new_" + c)).otherwise(F.col(c)))
    return merged.select(*customers.columns)


# ---------------------------------------------------------------- customers


def customer_sources(decoded: DataFrame, events: DataFrame, promoters: DataFrame) -> DataFrame:
    """The posts that create or update customers: priced bookings, accepted reservations and
    valid questionnaires, with the fields the merge needs. Only questionnaires carry handles."""
    bookings = price_bookings(decoded, events).filter(F.col("outcome") == "accepted").select(
        "seq", "received_at", "kind", field("email").alias("email"), field("full_name").alias("full_name"),
        field("phone").alias("phone"), F.lit(None).cast("string").alias("social_handles"), field("ref").alias("ref"),
    )
    reservations = ingest_reservations(decoded, promoters).filter(F.col("outcome") == "accepted").select(
        "seq", "received_at", F.lit("reservation").alias("kind"), "email", "full_name", "phone",
        F.lit(None).cast("string").alias("social_handles"), F.lit(None).cast("string").alias("ref"),
    )
    prefs = valid_forms(decoded, "preference").select(
        "seq", "received_at", "kind", field("email").alias("email"), field("full_name").alias("full_name"),
        field("phone").alias("phone"), field("social_handles").alias("social_handles"), field("ref").alias("ref"),
    )
    return bookings.unionByName(reservations).unionByName(prefs)


def merge_customers(customers: DataFrame, sources: DataFrame,
                    new_id_base: int = NEW_CUSTOMER_ID_BASE) -> DataFrame:
    """Merge posted people into the customer table by exact email.

    New emails take their name from the first post (first word, rest, or `Guest`) and the id
    `new_id_base + seq` of that post; existing customers keep id and name. Phone and social
    handle take the last non-empty posted value, else the stored one. Returns the full
    customer table plus `existed` and `_touched` flags.
    """
    per_email = sources.groupBy("email").agg(
        F.min_by(F.struct("seq", "full_name", "received_at"), "seq").alias("_first"),
        F.max_by("phone", F.when(non_empty("phone"), F.col("seq"))).alias("_phone"),
        F.max_by("social_handles", F.when(non_empty("social_handles"), F.col("seq"))).alias("_handles"),
    )
    words = split_words(F.col("_first.full_name"))
    new_first = F.when(F.size(words) > 0, words[0]).otherwise(F.lit("Guest"))
    new_last = F.when(F.size(words) > 1, F.array_join(F.slice(words, F.lit(2), F.size(words)), " ")).otherwise(F.lit(""))

    stored = customers.withColumn("_stored", F.lit(True))
    merged = stored.join(per_email, "email", "full_outer")
    existed = F.coalesce(F.col("_stored"), F.lit(False))
    out = merged.select(
        F.when(existed, F.col("id")).otherwise(F.lit(new_id_base) + F.col("_first.seq")).alias("id"),
        F.when(existed, F.col("first_name")).otherwise(new_first).alias("first_name"),
        F.when(existed, F.col("last_name")).otherwise(new_last).alias("last_name"),
        "email",
        F.coalesce("_phone", "phone").alias("phone"),
        F.coalesce("_handles", "social_handles").alias("social_handles"),
        *[F.col(c) for c in ("preferred_event_types", "preferred_drinks", "preferred_party_types",
                             "preferred_music", "preferred_venue_types")],
        F.when(existed, F.col("email_opt_in")).otherwise(F.lit(True)).alias("email_opt_in"),
        F.when(existed, F.col("sms_opt_in")).otherwise(F.lit(True)).alias("sms_opt_in"),
        F.when(existed, F.col("social_opt_in")).otherwise(F.lit(True)).alias("social_opt_in"),
        F.when(existed, F.col("vip_status")).otherwise(F.lit(False)).alias("vip_status"),
        "notes",
        F.when(existed, F.col("total_spent_cents")).otherwise(F.lit(0).cast("long")).alias("total_spent_cents"),
        F.when(existed, F.col("created_at")).otherwise(F.col("_first.received_at")).alias("created_at"),
        existed.alias("existed"),
        F.col("_first").isNotNull().alias("_touched"),
    )
    return out


def customer_upsert(customers: DataFrame, decoded: DataFrame, events: DataFrame, promoters: DataFrame) -> DataFrame:
    merged = merge_customers(customers, customer_sources(decoded, events, promoters))
    return merged.select("email", "existed", "first_name", "last_name", "phone", "social_handles")


def accumulate_spend(customers: DataFrame, priced: DataFrame) -> DataFrame:
    """Add accepted booking totals to each customer's stored running spend (matched by email).

    `customers` must already contain the customers the bookings created. Spend only grows;
    refunds and cancellations never reduce it.
    """
    new_spend = (
        priced.filter(F.col("outcome") == "accepted")
        .groupBy(field("email").alias("email"))
        .agg(F.sum("total_cents").alias("_new"))
    )
    merged = customers.join(new_spend, "email", "left")
    return merged.withColumn(
        "total_spent_cents",
        F.when(F.col("_new").isNotNull(), F.coalesce("total_spent_cents", F.lit(0)) + F.col("_new"))
        .otherwise(F.col("total_spent_cents")),
    ).drop("_new")


def customer_spend_accumulation(customers: DataFrame, decoded: DataFrame, events: DataFrame,
                                promoters: DataFrame) -> DataFrame:
    merged = merge_customers(customers, customer_sources(decoded, events, promoters)).drop("existed", "_touched")
    spent = accumulate_spend(merged, price_bookings(decoded, events))
    return spent.select("email", F.coalesce("total_spent_cents", F.lit(0)).cast("long").alias("total_spent_cents"))


def referral_pairs(decoded: DataFrame, events: DataFrame, promoters: DataFrame) -> DataFrame:
    """Each (promoter, customer email) referral pair once, at the time of its first post by seq."""
    sources = customer_sources(decoded, events, promoters).select("seq", "email", "received_at")
    refs = resolve_referrals(decoded, promoters).filter(F.col("promoter_id").isNotNull()).select("seq", "promoter_id")
    return (
        sources.join(refs, "seq")
        .groupBy("promoter_id", "email")
        .agg(F.min_by("received_at", "seq").alias("created_at"))
        .withColumn("referred_via", F.lit("qr_code"))
        .select("promoter_id", "email", "referred_via", "created_at")
    )


# ---------------------------------------------------------------- automation table holds

HOLD_MINUTES = 15
DEFAULT_PAYMENT_BASE = "https://pay.example.org/checkout"


def hold_tables(requests: DataFrame, venue_tables: DataFrame, base_url: str = DEFAULT_PAYMENT_BASE) -> DataFrame:
    """Turn table-hold requests into pending-payment bookings with a 15-minute expiry.

    Availability, the table's show and party limits are deliberately not checked; a hold
    names a known table or is rejected. The booking id is derived from the
    request's seq, so a replay produces the same id.
    """
    decoded = decode_requests(requests.filter(F.col("path") == "/local/bookings"))
    is_json = F.lower(F.col("content_type")).startswith("application/json")
    complete = is_json & F.col("fields").isNotNull() & non_empty(field("contact_id")) & non_empty(
        field("event_id")) & non_empty(field("venue_table_id"))
    tables = venue_tables.select(F.col("id").alias("_tid"), F.col("price_cents").alias("_price"))
    joined = decoded.join(tables, field("venue_table_id") == F.col("_tid"), "left")
    ok = complete & F.col("_tid").isNotNull()
    booking_id = F.concat(F.lit("hold-"), F.substring(F.sha2(F.concat(F.lit("hold:"), F.col("seq").cast("string")), 256), 1, 32))
    party = field("party_size").try_cast("int")
    return joined.select(
        "seq",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(~complete, F.lit("malformed")).when(~ok, F.lit("unknown_table")).alias("reason"),
        F.when(ok, booking_id).alias("id"),
        field("contact_id").alias("contact_id"),
        field("event_id").alias("event_id"),
        field("venue_table_id").alias("venue_table_id"),
        F.when(ok, F.col("_price")).alias("amount_cents"),
        F.when(ok, F.coalesce(party, F.lit(2))).alias("party_size"),
        F.when(ok, F.lit("pending_payment")).alias("status"),
        F.when(ok, F.col("received_at") + F.expr(f"INTERVAL {HOLD_MINUTES} MINUTES")).alias("hold_expires_at"),
        F.when(ok, F.concat(F.lit(base_url.rstrip("/") + "/"), booking_id)).alias("payment_link_url"),
        F.col("received_at").alias("created_at"),
    )


def table_holds(requests: DataFrame, venue_tables: DataFrame) -> DataFrame:
    return hold_tables(requests, venue_tables).select(
        "seq", "outcome", "reason", "contact_id", "venue_table_id", "amount_cents", "party_size", "status",
        "hold_expires_at", "payment_link_url")



# ---------------------------------------------------------------- entry points over a location


def run_form_validation(spark, location: str) -> DataFrame:
    from encore.sources.tables import TableSet
    return form_validation(decode_requests(TableSet(spark, location)["api_requests"], *PUBLIC_KINDS))


def run_referral_resolution(spark, location: str) -> DataFrame:
    from encore.sources.tables import TableSet
    t = TableSet(spark, location)
    return referral_resolution(decode_requests(t["api_requests"], "booking", "reservation", "preference"), t["crm_promoters"])


def run_booking_pricing(spark, location: str) -> DataFrame:
    from encore.sources.tables import TableSet
    t = TableSet(spark, location)
    return booking_pricing(decode_requests(t["api_requests"], "booking"), t["crm_events"])


def run_reservation_ingest(spark, location: str) -> DataFrame:
    from encore.sources.tables import TableSet
    t = TableSet(spark, location)
    return reservation_ingest(decode_once(t["api_requests"], "reservation"), t["crm_promoters"])


def run_contact_message_ingest(spark, location: str) -> DataFrame:
    from encore.sources.tables import TableSet
    return ingest_contact_messages(decode_requests(TableSet(spark, location)["api_requests"], "contact"))


def run_subscriber_ingest(spark, location: str) -> DataFrame:
    from encore.sources.tables import TableSet
    return ingest_subscribers(decode_requests(TableSet(spark, location)["api_requests"], "subscribe"))


def run_preference_ingest(spark, location: str) -> DataFrame:
    from encore.sources.tables import TableSet
    return preference_ingest(decode_requests(TableSet(spark, location)["api_requests"], "preference"))


def run_preference_apply(spark, location: str) -> DataFrame:
    from encore.sources.tables import TableSet
    return latest_preferences(ingest_preferences(decode_requests(TableSet(spark, location)["api_requests"], "preference")))


def run_customer_upsert(spark, location: str) -> DataFrame:
    from encore.sources.tables import TableSet
    t = TableSet(spark, location)
    return customer_upsert(t["crm_customers"], decode_once(t["api_requests"], *CUSTOMER_KINDS), t["crm_events"], t["crm_promoters"])


def run_customer_spend_accumulation(spark, location: str) -> DataFrame:
    from encore.sources.tables import TableSet
    t = TableSet(spark, location)
    return customer_spend_accumulation(t["crm_customers"], decode_once(t["api_requests"], *CUSTOMER_KINDS), t["crm_events"], t["crm_promoters"])


def run_promoter_client_links(spark, location: str) -> DataFrame:
    from encore.sources.tables import TableSet
    t = TableSet(spark, location)
    return referral_pairs(decode_once(t["api_requests"], *CUSTOMER_KINDS), t["crm_events"], t["crm_promoters"])


def run_table_holds(spark, location: str) -> DataFrame:
    from encore.sources.tables import TableSet
    t = TableSet(spark, location)
    return table_holds(t["api_requests"], t["ap_venue_tables"])


# ---------------------------------------------------------------- the same rules as SQL, for checking

_PUBLIC_PATHS = "path IN ('/api/bookings', '/api/reservations', '/api/contact', '/api/subscribe', '/api/preference-game')"
_FORM_FIELDS = ["full_name", "email", "reservation_date", "name", "message", "event_id", "quantity", "phone",
                "party_size", "reservation_time", "table_type", "special_requests", "ref", "social_handles",
                "subject"]
_LEADING_INT = "TRY_CAST(regexp_extract({0}, '^\\s*([+-]?[0-9]+)', 1) AS DOUBLE)"


def _validation_sql() -> str:
    whens = []
    for kind, names in REQUIRED_FIELDS.items():
        for name in names:
            whens.append(f"WHEN kind = '{kind}' AND coalesce(f_{name}, '') = '' THEN 'missing:{name}'")
    whens.append("WHEN kind = 'booking' AND NOT coalesce(" + _LEADING_INT.format("f_event_id")
                 + " >= 1, FALSE) THEN 'invalid_event'")
    return ("WITH " + decoded_requests_sql(_FORM_FIELDS, _PUBLIC_PATHS) + """,
v AS (SELECT *, CASE """ + " ".join(whens) + """ END AS v_reason FROM decoded WHERE reason IS NULL),
refs AS (SELECT v.seq, p.id AS promoter_id, p.name AS promoter_name FROM v
         JOIN crm_promoters p ON p.active AND p.qr_token = v.f_ref AND length(v.f_ref) BETWEEN 1 AND 64
         WHERE v.kind IN ('booking', 'reservation', 'preference'))
""")


_V = _validation_sql()

FORM_VALIDATION_SQL = _V + "SELECT seq, kind, v_reason IS NULL AS valid, v_reason AS reason FROM v"

REFERRAL_RESOLUTION_SQL = _V + """
SELECT v.seq, v.f_ref AS ref, refs.promoter_id, refs.promoter_name
FROM v LEFT JOIN refs ON refs.seq = v.seq WHERE v.kind IN ('booking', 'reservation', 'preference')
"""

BOOKING_PRICING_SQL = _V + """,
b AS (SELECT seq, TRY_CAST(regexp_extract(f_event_id, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) AS event_id,
             """ + _LEADING_INT.format("f_quantity") + """ AS q
      FROM v WHERE kind = 'booking' AND v_reason IS NULL),
c AS (SELECT seq, event_id,
             CAST(greatest(1, least(20, CASE WHEN q IS NULL OR q = 0 THEN 1 ELSE q END)) AS INTEGER) AS quantity
      FROM b)
SELECT c.seq, c.event_id, c.quantity,
       CASE WHEN e.id IS NULL THEN 'rejected' ELSE 'accepted' END AS outcome,
       CASE WHEN e.id IS NULL THEN 'event_not_found' END AS reason,
       CAST(e.ticket_price_cents * c.quantity AS BIGINT) AS total_cents,
       CASE WHEN e.id IS NOT NULL THEN 'confirmed' END AS status
FROM c LEFT JOIN crm_events e ON e.id = c.event_id AND e.status = 'active'
"""

RESERVATION_INGEST_SQL = _V + """,
x AS (SELECT v.*, """ + _LEADING_INT.format("f_party_size") + """ AS q,
             CASE WHEN regexp_matches(f_reservation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN TRY_CAST(f_reservation_date AS DATE) END AS d
      FROM v WHERE kind = 'reservation' AND v_reason IS NULL)
SELECT x.seq, CASE WHEN d IS NULL THEN 'rejected' ELSE 'accepted' END AS outcome,
       CASE WHEN d IS NULL THEN 'invalid_date' END AS reason,
       f_full_name AS full_name, f_email AS email, NULLIF(f_phone, '') AS phone,
       CAST(greatest(1, least(20, CASE WHEN q IS NULL OR q = 0 THEN 2 ELSE q END)) AS INTEGER) AS party_size,
       d AS reservation_date, NULLIF(f_reservation_time, '') AS reservation_time,
       CASE WHEN f_table_type IN ('standard', 'premium', 'vip') THEN f_table_type ELSE 'standard' END AS table_type,
       NULLIF(f_special_requests, '') AS special_requests, 'pending' AS status, refs.promoter_id
FROM x LEFT JOIN refs ON refs.seq = x.seq
"""

CONTACT_MESSAGE_INGEST_SQL = _V + """
SELECT seq, f_name AS name, f_email AS email, NULLIF(f_phone, '') AS phone,
       NULLIF(f_social_handles, '') AS social_handles, NULLIF(f_subject, '') AS subject, f_message AS message,
       'unread' AS status, received_at AS created_at
FROM v WHERE kind = 'contact' AND v_reason IS NULL
"""

SUBSCRIBER_INGEST_SQL = _V + """
SELECT f_email AS email, arg_min(received_at, seq) AS subscribed_at, TRUE AS active
FROM v WHERE kind = 'subscribe' AND v_reason IS NULL GROUP BY f_email
"""

_PREF_FIELDS = ("preferred_drinks", "preferred_party_types", "preferred_music", "preferred_venue_types")


def _answer_sql(name: str) -> str:
    lst = f"json_extract_string(body, '$.\"{name}\"[*]')"
    return (f"CASE WHEN is_json AND json_type(body, '$.\"{name}\"') = 'ARRAY' "
            f"THEN array_to_string(list_transform(list_slice({lst}, 1, 20), lambda x: coalesce(x, '')), ', ') "
            f"WHEN f_{name} IS NOT NULL THEN substring(f_{name}, 1, 500) ELSE '' END")


PREFERENCE_INGEST_SQL = ("WITH " + decoded_requests_sql(
    _FORM_FIELDS + list(_PREF_FIELDS), "path = '/api/preference-game'") + """,
v AS (SELECT * FROM decoded WHERE reason IS NULL AND coalesce(f_full_name, '') <> '' AND coalesce(f_email, '') <> '')
SELECT seq, f_full_name AS full_name, f_email AS email, f_phone AS phone, f_social_handles AS social_handles, """
                         + ", ".join(f"{_answer_sql(n)} AS {n}" for n in _PREF_FIELDS)
                         + ", received_at AS created_at FROM v")

PREFERENCE_APPLY_SQL = """
WITH p AS (""" + PREFERENCE_INGEST_SQL + """),
l AS (SELECT email, arg_max(preferred_drinks, seq) AS preferred_drinks,
             arg_max(preferred_party_types, seq) AS preferred_party_types,
             arg_max(preferred_music, seq) AS preferred_music,
             arg_max(preferred_venue_types, seq) AS preferred_venue_types
      FROM p GROUP BY email)
SELECT *, trim(CASE WHEN preferred_party_types <> '' AND preferred_venue_types <> ''
                    THEN preferred_party_types || ', ' || preferred_venue_types
                    WHEN preferred_party_types <> '' THEN preferred_party_types
                    ELSE preferred_venue_types END) AS preferred_event_types
FROM l
"""


_WHITE = "[\\s\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"

CUSTOMER_UPSERT_SQL = _V + """,
bk AS (SELECT seq, TRY_CAST(regexp_extract(f_event_id, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) AS event_id
       FROM v WHERE kind = 'booking' AND v_reason IS NULL),
src AS (
  SELECT v.seq, v.received_at, v.f_email AS email, v.f_full_name AS full_name, v.f_phone AS phone,
         CASE WHEN v.kind = 'preference' THEN v.f_social_handles END AS handles
  FROM v LEFT JOIN bk ON bk.seq = v.seq LEFT JOIN crm_events e ON e.id = bk.event_id AND e.status = 'active'
  WHERE v.v_reason IS NULL AND (
        (v.kind = 'booking' AND e.id IS NOT NULL)
     OR (v.kind = 'reservation' AND regexp_matches(v.f_reservation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         AND TRY_CAST(v.f_reservation_date AS DATE) IS NOT NULL)
     OR v.kind = 'preference')),
per AS (SELECT email, arg_min(full_name, seq) AS first_name_text,
               arg_max(phone, seq) FILTER (WHERE phone IS NOT NULL AND phone <> '') AS new_phone,
               arg_max(handles, seq) FILTER (WHERE handles IS NOT NULL AND handles <> '') AS new_handles
        FROM src GROUP BY email),
words AS (SELECT email, new_phone, new_handles,
                 list_filter(regexp_split_to_array(first_name_text, '""" + _WHITE + """'), lambda w: w <> '') AS w
          FROM per)
SELECT COALESCE(c.email, w.email) AS email, c.email IS NOT NULL AS existed,
       CASE WHEN c.email IS NOT NULL THEN c.first_name WHEN len(w.w) > 0 THEN w.w[1] ELSE 'Guest' END AS first_name,
       CASE WHEN c.email IS NOT NULL THEN c.last_name WHEN len(w.w) > 1 THEN array_to_string(w.w[2:], ' ')
            ELSE '' END AS last_name,
       COALESCE(w.new_phone, c.phone) AS phone, COALESCE(w.new_handles, c.social_handles) AS social_handles
FROM crm_customers c FULL OUTER JOIN words w ON w.email = c.email
"""
