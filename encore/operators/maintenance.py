"""Admin changes applied as change feeds: (snapshot, changes) -> new snapshot.

The admin pages create and edit customers, shows and promoters, set booking and
reservation statuses and delete rows. Each request of the log is one change with a
`seq`; applying a batch of changes is a set operation:

* inserts of a batch come first and get ids derived from their `seq`;
* for each key the change with the highest `seq` wins (`max_by` over a struct);
* an update to an unknown key does nothing;
* a change that would give a row an email held by another row at that point of the log
  is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.columns import empty_to_null, json_true, leading_decimal, leading_integer, non_empty
from encore.sources.requests import distinct_requests, json_flag, with_body_fields
from encore.sources.tables import TableSet, ensure_checkpoint_dir

ADMIN_PREFIX = "/admin/api/"
EDITABLE_TARGETS = ("customers", "events", "promoters")
STATUS_TARGETS = ("bookings", "reservations", "messages")

EVENT_STATUSES = ("active", "cancelled", "completed")
STATUS_DOMAINS = {
    "bookings": (("confirmed", "cancelled", "refunded"), "confirmed"),
    "reservations": (("pending", "confirmed", "cancelled"), "pending"),
    "messages": (("unread", "read", "replied"), "unread"),
}
REQUIRED_FIELDS = {"customers": ("first_name", "email"), "events": ("title", "event_date"),
                   "promoters": ("name", "email")}
DEFAULT_CAPACITY = 100
DEFAULT_COMMISSION = 10.0

# changed rows get this offset plus the seq of the request that created them
NEW_ROW_ID_BASE = 1_000_000_000_000


def field(name: str) -> Column:
    return F.col("fields").getItem(name)


def admin_changes(requests: DataFrame) -> DataFrame:
    """Classify admin requests into (target, op, key_id) and decode their bodies.

    POST /admin/api/{customers,events,promoters} is an insert, PUT .../{id} an update and
    PUT /admin/api/{bookings,reservations,messages}/{id}/status a status change.
    """
    edit = r"^/admin/api/(customers|events|promoters)(/([0-9]+))?$"
    status = r"^/admin/api/(bookings|reservations|messages)/([0-9]+)/status$"
    reqs = distinct_requests(requests.filter(F.col("path").startswith(ADMIN_PREFIX)))
    is_insert = (F.col("method") == "POST") & F.col("path").rlike(r"^/admin/api/(customers|events|promoters)$")
    is_update = (F.col("method") == "PUT") & F.col("path").rlike(r"^/admin/api/(customers|events|promoters)/[0-9]+$")
    is_status = (F.col("method") == "PUT") & F.col("path").rlike(status)
    classified = with_body_fields(reqs.filter(is_insert | is_update | is_status)).select(
        "seq", "received_at", "fields", json_flag("body", "vip_status").alias("vip"),
        F.when(is_status, F.regexp_extract("path", status, 1)).otherwise(F.regexp_extract("path", edit, 1)).alias(
            "target"),
        F.when(is_insert, F.lit("insert")).when(is_update, F.lit("update")).otherwise(F.lit("status")).alias("op"),
        F.when(is_status, F.regexp_extract("path", status, 2)).when(is_update, F.regexp_extract("path", edit, 3))
        .try_cast("long").alias("key_id"),
    )
    missing = F.lit(False)
    for target, names in REQUIRED_FIELDS.items():
        for name in names:
            missing = missing | ((F.col("target") == target) & ~non_empty(field(name)))
    return classified.withColumn("decoded", F.col("fields").isNotNull()).withColumn(
        "complete", F.col("decoded") & ~missing)


# ---------------------------------------------------------------- parsed values


def _bool_default_true(name: str) -> Column:
    """Opt-ins are off only for JSON false or the text 'false'."""
    v = field(name)
    return ~F.coalesce(v == "false", F.lit(False))


def customer_values(changes: DataFrame) -> DataFrame:
    return changes.withColumns({
        "first_name": field("first_name"),
        "last_name": F.coalesce(field("last_name"), F.lit("")),
        "email": field("email"),
        "phone": empty_to_null(field("phone")),
        "social_handles": empty_to_null(field("social_handles")),
        "preferred_event_types": empty_to_null(field("preferred_event_types")),
        "preferred_drinks": empty_to_null(field("preferred_drinks")),
        "preferred_party_types": empty_to_null(field("preferred_party_types")),
        "preferred_music": empty_to_null(field("preferred_music")),
        "preferred_venue_types": empty_to_null(field("preferred_venue_types")),
        "email_opt_in": _bool_default_true("email_opt_in"),
        "sms_opt_in": _bool_default_true("sms_opt_in"),
        "social_opt_in": _bool_default_true("social_opt_in"),
        "vip_status": F.col("vip"),
        "notes": empty_to_null(field("notes")),
    })


CUSTOMER_EDITABLE = ("first_name", "last_name", "email", "phone", "social_handles", "preferred_event_types",
                     "preferred_drinks", "preferred_party_types", "preferred_music", "preferred_venue_types",
                     "email_opt_in", "sms_opt_in", "social_opt_in", "vip_status", "notes")


def event_values(changes: DataFrame) -> DataFrame:
    """Show fields with defaults: bad status is active, missing price 0, missing or 0 capacity 100."""
    status = field("status")
    dollars = leading_decimal(field("ticket_price"))
    cents = F.when(dollars.isNull(), F.lit(0).cast("long")).otherwise(
        F.round(dollars * 100, 0).cast("long"))
    cap = leading_integer(field("capacity"))
    date_text = field("event_date")
    return changes.withColumns({
        "title": field("title"),
        "event_date_text": date_text,
        "event_date": F.try_to_date(date_text, "yyyy-MM-dd"),
        "event_time": empty_to_null(field("event_time")),
        "genre": empty_to_null(field("genre")),
        "venue": empty_to_null(field("venue")),
        "description": empty_to_null(field("description")),
        "image_url": empty_to_null(field("image_url")),
        "ticket_price_cents": cents,
        "capacity": F.when(cap.isNull() | (cap == 0), F.lit(DEFAULT_CAPACITY)).otherwise(
            F.least(F.lit(2147483647.0), F.greatest(F.lit(-2147483648.0), cap))).cast("int"),
        "status": F.when(status.isin(*EVENT_STATUSES), status).otherwise(F.lit("active")),
    })


EVENT_EDITABLE = ("title", "genre", "description", "event_date", "event_time", "venue", "image_url",
                  "ticket_price_cents", "capacity", "status")


def promoter_values(changes: DataFrame) -> DataFrame:
    """Promoter fields: commission 0 or unparsable gives 10.0; an omitted `active` is false on
    updates and true on inserts."""
    rate = field("commission_rate").try_cast("decimal(38,10)").cast("double")
    active = field("active")
    return changes.withColumns({
        "name": field("name"),
        "email": field("email"),
        "phone": empty_to_null(field("phone")),
        "instagram_handle": empty_to_null(field("instagram_handle")),
        "twitter_handle": empty_to_null(field("twitter_handle")),
        "notes": empty_to_null(field("notes")),
        "commission_rate": F.when(rate.isNull() | (rate == 0) | F.isnan(rate), F.lit(DEFAULT_COMMISSION)).otherwise(rate),
        "active": F.when(active.isNull(), F.col("op") == "insert").otherwise(json_true(active)),
    })


PROMOTER_EDITABLE = ("name", "email", "phone", "instagram_handle", "twitter_handle", "commission_rate", "active",
                     "notes")


# ---------------------------------------------------------------- applying changes


def taken_emails(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The `seq` of every change that would give its row an email which another row holds by then.

    `changes` has seq, id and email. Who holds an email follows from the earlier changes that were
    applied. So all are first taken as applied and then judged by the holders this implies, again and
    again until no judgement changes. Each pass settles at least the earliest change still in doubt,
    in practice all of them within a few passes, and reads only rows that the changes concern.
    """
    ensure_checkpoint_dir(table.sparkSession)
    edits = changes.select("seq", "id", "email", F.lit(True).alias("applied")).checkpoint()
    rows = table.select(F.lit(None).cast("long").alias("seq"), "id", "email", F.lit(True).alias("applied"))
    stored = rows.join(edits.select("id"), "id", "left_semi").unionByName(
        rows.join(edits.select("email"), "email", "left_semi")).distinct().checkpoint()
    before = (Window.unboundedPreceding, -1)
    of_row = Window.partitionBy("id").orderBy(F.asc_nulls_first("seq")).rowsBetween(*before)
    of_email = Window.partitionBy("move.email").orderBy(F.asc_nulls_first("seq"), F.desc("move.holders")).rowsBetween(*before)
    while True:
        # an applied change adds a holder to its email and takes one from the email its row had
        moves = stored.unionByName(edits).withColumn(
            "had", F.last(F.when(F.col("applied"), F.col("email")), ignorenulls=True).over(of_row)).withColumn(
            "move", F.explode(F.array(F.struct("email", F.lit(1).alias("holders")),
                                      F.struct(F.col("had").alias("email"), F.lit(-1).alias("holders")))))
        holders = F.coalesce(F.sum(F.when(F.col("applied"), F.col("move.holders"))).over(of_email), F.lit(0))
        others = holders - F.col("had").eqNullSafe(F.col("email")).cast("int")
        judged = moves.filter(F.col("move.email").isNotNull()).withColumn("free", others == 0).filter(
            F.col("seq").isNotNull() & (F.col("move.holders") == 1)).select("seq", "id", "email", "applied", "free").checkpoint()
        if judged.filter(F.col("free") != F.col("applied")).isEmpty():
            return judged.filter(~F.col("free")).select("seq")
        edits = judged.select("seq", "id", "email", F.col("free").alias("applied"))


def apply_changes(table: DataFrame, changes: DataFrame, editable: tuple, unique_email: bool,
                  keep_on_update: tuple = ("created_at",), new_id_base: int = NEW_ROW_ID_BASE,
                  insert_defaults: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply decoded insert/update changes to a keyed table.

    Returns (new table with `_seq` of the last applied change or null, outcome per change).
    Outcomes: rejected (undecodable, incomplete or duplicate email), unknown_key (update of
    an id not in the table), applied.
    """
    ids = table.select(F.col("id").alias("key_id"), F.lit(True).alias("_known"))
    ch = changes.join(ids, "key_id", "left")
    ch = ch.withColumn("id", F.when(F.col("op") == "insert", F.lit(new_id_base) + F.col("seq")).otherwise(F.col("key_id")))
    if unique_email:
        possible = ch.filter(F.col("complete") & ((F.col("op") == "insert") | F.col("_known")))
        ch = ch.join(taken_emails(table, possible).withColumn("_dup_email", F.lit(True)), "seq", "left")
    else:
        ch = ch.withColumn("_dup_email", F.lit(False))
    outcome = (
        F.when(~F.col("complete"), F.lit("rejected"))
        .when((F.col("op") == "update") & F.col("_known").isNull(), F.lit("unknown_key"))
        .when(F.coalesce(F.col("_dup_email"), F.lit(False)), F.lit("rejected"))
        .otherwise(F.lit("applied"))
    )
    ch = ch.withColumn("outcome", outcome)
    outcomes = ch.select("seq", "target", "op", "key_id", "outcome")

    applied = ch.filter(F.col("outcome") == "applied")
    last = applied.groupBy("id").agg(F.max_by(F.struct("seq", "received_at", *editable), "seq").alias("_c"))

    defaults = insert_defaults or {}
    merged = table.withColumn("_stored", F.lit(True)).join(last, "id", "full_outer")
    hit = F.col("_c").isNotNull()
    cols = []
    for c in table.columns:
        if c == "id":
            cols.append(F.col("id"))
        elif c in editable:
            cols.append(F.when(hit, F.col("_c." + c)).otherwise(F.col(c)).alias(c))
        elif c in keep_on_update:
            cols.append(F.when(F.col("_stored").isNull(), F.col("_c.received_at")).otherwise(F.col(c)).alias(c))
        elif c in defaults:
            cols.append(F.when(F.col("_stored").isNull(), defaults[c]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    new_table = merged.select(*cols, F.col("_c.seq").alias("_seq"))
    return new_table, outcomes


def apply_customer_changes(customers: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    ch = customer_values(changes.filter(F.col("target") == "customers"))
    return apply_changes(customers, ch, CUSTOMER_EDITABLE, unique_email=True,
                         insert_defaults={"total_spent_cents": F.lit(0).cast("long")})


def apply_event_changes(events: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    ch = event_values(changes.filter(F.col("target") == "events"))
    return apply_changes(events, ch, EVENT_EDITABLE, unique_email=False)


def new_token() -> Column:
    """A random 32-hex referral token."""
    return F.regexp_replace(F.expr("uuid()"), "-", "")


def apply_promoter_changes(promoters: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Promoter creates and edits; a new promoter gets a fresh random referral token."""
    ch = promoter_values(changes.filter(F.col("target") == "promoters"))
    table, outcomes = apply_changes(promoters, ch, PROMOTER_EDITABLE, unique_email=True,
                                    insert_defaults={"qr_token": new_token()})
    return table, outcomes


def apply_status_changes(table: DataFrame, changes: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Set statuses by id; a value outside the domain stores the default and is flagged `coerced`.

    The change with the highest seq per id wins; ids not in the table change nothing.
    """
    domain, default = STATUS_DOMAINS[target]
    posted = field("status")
    ch = changes.filter((F.col("target") == target) & F.col("decoded")).select(
        "seq", F.col("key_id").alias("id"),
        F.when(posted.isin(*domain), posted).otherwise(F.lit(default)).alias("status"),
        (~F.coalesce(posted.isin(*domain), F.lit(False))).alias("coerced"),
    )
    last = ch.groupBy("id").agg(F.max_by(F.struct("seq", "status", "coerced"), "seq").alias("_c"))
    ids = table.select("id").distinct()
    changed = last.join(ids, "id", "left_semi").select(
        F.lit(target).alias("target"), "id", F.col("_c.status").alias("status"), F.col("_c.coerced").alias("coerced"),
        F.col("_c.seq").alias("seq"))
    new_table = table.join(changed.select("id", F.col("status").alias("_new")), "id", "left").withColumn(
        "status", F.coalesce("_new", "status")).drop("_new").select(*table.columns)
    return new_table, changed


# ---------------------------------------------------------------- deletes and tokens


def delete_rows(table: DataFrame, keys: DataFrame, children: list[tuple[DataFrame, str]],
                table_name: str) -> tuple[DataFrame, DataFrame]:
    """Delete rows by id unless a child row still references them through a declared foreign key.

    `children` lists (child table, referencing column). Returns (remaining rows, outcome per key).
    """
    requested = keys.select(F.col("id")).distinct().join(table.select("id"), "id", "left_semi")
    refs = None
    for child, column in children:
        r = child.select(F.col(column).alias("id")).filter(F.col("id").isNotNull())
        refs = r if refs is None else refs.unionByName(r)
    blocked = requested.join(refs, "id", "left_semi") if refs is not None else requested.limit(0)
    outcome = requested.join(blocked.withColumn("_blocked", F.lit(True)), "id", "left").select(
        F.lit(table_name).alias("table_name"), "id",
        F.when(F.col("_blocked"), F.lit("blocked")).otherwise(F.lit("deleted")).alias("outcome"))
    deleted = outcome.filter(F.col("outcome") == "deleted").select("id")
    return table.join(deleted, "id", "left_anti"), outcome


def rotate_referral_tokens(promoters: DataFrame, keys: DataFrame) -> DataFrame:
    """Give the chosen promoters new random tokens; others keep theirs.

    Tokens are random, so write the result once before the tokens are handed out.
    """
    chosen = keys.select(F.col("id"), F.lit(True).alias("rotated")).distinct()
    out = promoters.join(chosen, "id", "left").withColumn("rotated", F.coalesce("rotated", F.lit(False)))
    out = out.withColumn("_old", F.col("qr_token")).withColumn(
        "qr_token", F.when(F.col("rotated"), new_token()).otherwise(F.col("qr_token")))
    return out.withColumn("changed", F.col("qr_token") != F.col("_old")).drop("_old")


def referral_links(promoters: DataFrame, base: str = "https://tickets.example.org") -> DataFrame:
    """Each promoter's referral booking link, active or not."""
    return promoters.select("id", "name", "active",
                            F.concat(F.lit(base.rstrip("/") + "/book?ref="), F.col("qr_token")).alias("link"))


PROMOTER_REFERRAL_LINKS_SQL = """
SELECT id, name, active, 'https://tickets.example.org/book?ref=' || qr_token AS link FROM crm_promoters
"""


# ---------------------------------------------------------------- automation settings

SETTINGS_KEY = "autopilot_mode"
DEFAULT_ENABLED = False
DEFAULT_MIN_CONFIDENCE = 0.82


def settings_changes(requests: DataFrame) -> DataFrame:
    """Automation mode posts with a validity flag: a boolean `enabled` and `min_confidence` in 0..1."""
    from encore.sources.requests import json_fields
    reqs = distinct_requests(requests.filter((F.col("method") == "POST") & (F.col("path") == "/autopilot")))
    parsed = reqs.select("seq", "received_at", F.expr("try_parse_json(body)").alias("_v"),
                         json_fields(F.col("body")).alias("fields"))
    enabled_type = F.expr("schema_of_variant(try_variant_get(_v, '$.enabled', 'variant'))")
    conf_type = F.expr("schema_of_variant(try_variant_get(_v, '$.min_confidence', 'variant'))")
    conf = F.expr("try_variant_get(_v, '$.min_confidence', 'double')")
    valid = (F.col("fields").isNotNull() & F.coalesce(enabled_type == "BOOLEAN", F.lit(False))
             & F.coalesce(conf_type.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"), F.lit(False))
             & F.coalesce(conf.between(0.0, 1.0), F.lit(False)))
    return parsed.select(
        "seq", "received_at",
        F.expr("try_variant_get(_v, '$.enabled', 'boolean')").alias("enabled"),
        conf.alias("min_confidence"),
        valid.alias("valid"),
    )


def upsert_settings(changes: DataFrame, settings: DataFrame | None = None) -> DataFrame:
    """Last valid write per key wins; the default row is present when no write was made."""
    valid = changes.filter(F.col("valid")).select(
        F.lit(SETTINGS_KEY).alias("key"), "seq", "enabled", "min_confidence",
        F.col("received_at").alias("updated_at"))
    spark = changes.sparkSession
    defaults = spark.createDataFrame(
        [(SETTINGS_KEY, -1, DEFAULT_ENABLED, DEFAULT_MIN_CONFIDENCE, None)],
        "key string, seq long, enabled boolean, min_confidence double, updated_at timestamp")
    base = defaults if settings is None else settings.select(
        "key", F.lit(-1).cast("long").alias("seq"), "enabled", "min_confidence", "updated_at")
    return base.unionByName(valid).groupBy("key").agg(
        F.max_by(F.struct("enabled", "min_confidence", "updated_at"), "seq").alias("_s")).select("key", "_s.*")


def automation_mode(settings: DataFrame) -> DataFrame:
    """The current automation mode as exactly one row; missing values fall back to off at 0.82."""
    row = settings.filter(F.col("key") == SETTINGS_KEY).agg(
        F.max("enabled").alias("enabled"), F.max("min_confidence").alias("min_confidence"))
    return row.select(F.coalesce("enabled", F.lit(DEFAULT_ENABLED)).alias("enabled"),
                      F.coalesce("min_confidence", F.lit(DEFAULT_MIN_CONFIDENCE)).cast("double").alias(
                          "min_confidence"))


# ---------------------------------------------------------------- entry points over a location


def _changes(t: TableSet) -> DataFrame:
    return admin_changes(t["api_requests"])


def run_customer_changes(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    table, _ = apply_customer_changes(t["crm_customers"], _changes(t))
    return table.filter(F.col("_seq").isNotNull()).select(
        "id", "email", "first_name", "last_name", "phone", "vip_status", "email_opt_in", "sms_opt_in", "notes",
        "total_spent_cents")


def run_event_changes(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    table, _ = apply_event_changes(t["crm_events"], _changes(t))
    return table.filter(F.col("_seq").isNotNull()).select(
        F.col("_seq").alias("seq"), "title", "event_date", "status", "ticket_price_cents", "capacity", "genre",
        "venue")


def run_promoter_changes(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    table, _ = apply_promoter_changes(t["crm_promoters"], _changes(t))
    return table.filter(F.col("_seq").isNotNull()).select(
        F.col("_seq").alias("seq"), "name", "email", "commission_rate", "active", "qr_token")


def run_status_changes(spark, location: str) -> DataFrame:
    t = TableSet(spark, location)
    ch = _changes(t)
    from encore.operators.reports import distinct_bookings
    _, b = apply_status_changes(distinct_bookings(t["crm_bookings"]), ch, "bookings")
    _, r = apply_status_changes(t["crm_reservations"], ch, "reservations")
    return b.unionByName(r)


def run_admin_change_apply(spark, location: str) -> DataFrame:
    """Outcome of every admin create, edit and status request of the log."""
    t = TableSet(spark, location)
    ch = _changes(t)
    _, cust = apply_customer_changes(t["crm_customers"], ch)
    _, ev = apply_event_changes(t["crm_events"], ch)
    _, pr = apply_promoter_changes(t["crm_promoters"], ch)
    status = ch.filter(F.col("op") == "status")
    from encore.operators.reports import distinct_bookings
    known = (distinct_bookings(t["crm_bookings"]).select("id", F.lit("bookings").alias("target"))
             .unionByName(t["crm_reservations"].select("id", F.lit("reservations").alias("target"))))
    st = status.join(known.withColumnRenamed("id", "key_id").withColumn("_known", F.lit(True)),
                     ["target", "key_id"], "left").select(
        "seq", "target", "op", "key_id",
        F.when(~F.col("decoded"), F.lit("rejected")).when(F.col("_known").isNull(), F.lit("unknown_key"))
        .otherwise(F.lit("applied")).alias("outcome"))
    return cust.unionByName(ev).unionByName(pr).unionByName(st)


def run_promoter_referral_links(spark, location: str) -> DataFrame:
    return referral_links(TableSet(spark, location)["crm_promoters"])


def run_settings_upsert(spark, location: str) -> DataFrame:
    return upsert_settings(settings_changes(TableSet(spark, location)["api_requests"]))


def run_automation_mode(spark, location: str) -> DataFrame:
    return automation_mode(upsert_settings(settings_changes(TableSet(spark, location)["api_requests"])))


_SETTINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_requests WHERE method = 'POST' AND path = '/autopilot'),
j AS (SELECT seq, received_at, body FROM r WHERE json_valid(body)),
t AS (SELECT seq, received_at, body, json_type(body) AS top,
             CASE WHEN json_type(body) = 'OBJECT' THEN json_type(body, '$.enabled') END AS e_type,
             CASE WHEN json_type(body) = 'OBJECT' THEN json_type(body, '$.min_confidence') END AS c_type
      FROM j),
v AS (SELECT seq, received_at, CAST(json_extract(body, '$.enabled') AS BOOLEAN) AS enabled,
             CAST(json_extract(body, '$.min_confidence') AS DOUBLE) AS min_confidence
      FROM t WHERE e_type = 'BOOLEAN' AND c_type IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
last AS (SELECT * FROM v WHERE min_confidence BETWEEN 0 AND 1 ORDER BY seq DESC LIMIT 1)
"""

SETTINGS_UPSERT_SQL = _SETTINGS_SQL + """
SELECT 'autopilot_mode' AS key, COALESCE((SELECT enabled FROM last), FALSE) AS enabled,
       COALESCE((SELECT min_confidence FROM last), 0.82) AS min_confidence,
       (SELECT received_at FROM last) AS updated_at
"""

AUTOMATION_MODE_SQL = _SETTINGS_SQL + """
SELECT COALESCE((SELECT enabled FROM last), FALSE) AS enabled,
       COALESCE((SELECT min_confidence FROM last), 0.82) AS min_confidence
"""
