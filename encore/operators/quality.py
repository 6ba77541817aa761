"""Schema evolution and constraint checks for the domain tables.

`evolve_customers` brings customer exports made before the opt-in columns existed to the
current schema. `constraint_violations` checks every table against its declared rules
(not-null, unique, foreign keys, value domains) and lists each offending row once per rule.
Uniqueness is a `groupBy(key).count()` joined back, foreign keys are `left_anti` joins
against the parent's keys; nulls never collide and a null reference passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from encore.sources.tables import TableSet

OPT_IN_COLUMNS = ("email_opt_in", "sms_opt_in", "social_opt_in")

# columns added to customer rows after the first release, with the value old rows take
LATER_CUSTOMER_COLUMNS = {
    "social_handles": None, "preferred_event_types": None, "preferred_drinks": None,
    "preferred_party_types": None, "preferred_music": None, "preferred_venue_types": None,
    "email_opt_in": True, "sms_opt_in": True, "social_opt_in": True, "vip_status": None, "notes": None,
    "total_spent_cents": None, "phone": None,
}


def evolve_customers(customers: DataFrame) -> DataFrame:
    """Add columns an old export lacks and backfill null opt-ins to true; idempotent."""
    from encore.sources.schemas import CRM_CUSTOMERS
    out = customers
    for f in CRM_CUSTOMERS.fields:
        if f.name not in out.columns:
            default = LATER_CUSTOMER_COLUMNS.get(f.name)
            out = out.withColumn(f.name, F.lit(default).cast(f.dataType))
    for c in OPT_IN_COLUMNS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(True)))
    return out.select(*[f.name for f in CRM_CUSTOMERS.fields])


# declared rules per table: filled columns, unique keys, foreign keys and value domains
FILLED = {
    "crm_customers": ("email", "first_name", "id", "last_name"),
    "crm_events": ("event_date", "id", "title"),
    "crm_bookings": ("id",),
    "crm_reservations": ("email", "full_name", "id", "reservation_date"),
    "crm_promoters": ("email", "id", "name", "qr_token"),
    "crm_agent_outreach": ("channel", "customer_id", "id"),
    "ap_contacts": ("average_spend_cents", "created_at", "email_opt_in", "first_name", "id", "lifetime_spend_cents",
                    "preferred_drinks", "preferred_genres", "preferred_subgenres", "preferred_venue_types",
                    "sms_opt_in", "social_handles", "social_opt_in", "spend_tier", "tags", "updated_at"),
    "ap_events": ("capacity", "created_at", "genre_tags", "id", "starts_at", "status", "subgenre_tags",
                  "ticket_base_price_cents", "title", "updated_at", "vibe_tags", "vip_table_base_price_cents"),
    "ap_venue_tables": ("active", "event_id", "id", "label", "max_party_size", "min_party_size", "price_cents",
                        "table_type"),
    "ap_bookings": ("amount_cents", "contact_id", "created_at", "event_id", "id", "quantity", "status",
                    "updated_at"),
    "ap_outreach_messages": ("body", "channel", "created_at", "direction", "id", "metadata", "status"),
}

UNIQUE = [
    ("crm_customers", ("email",), False),
    ("crm_promoters", ("email",), False),
    ("crm_promoters", ("qr_token",), False),
    ("ap_contacts", ("email",), True),
    ("ap_contacts", ("phone_e164",), False),
    ("ap_venue_tables", ("event_id", "label"), False),
]

FOREIGN = [
    ("crm_bookings", "customer_id", "crm_customers"),
    ("crm_reservations", "customer_id", "crm_customers"),
    ("crm_bookings", "event_id", "crm_events"),
    ("crm_agent_outreach", "customer_id", "crm_customers"),
    ("ap_venue_tables", "event_id", "ap_events"),
    ("ap_bookings", "event_id", "ap_events"),
    ("ap_bookings", "contact_id", "ap_contacts"),
    ("ap_bookings", "venue_table_id", "ap_venue_tables"),
]

DOMAINS = [
    ("crm_events", "status", ("active", "cancelled", "completed")),
    ("crm_bookings", "status", ("confirmed", "cancelled", "refunded")),
    ("crm_reservations", "status", ("pending", "confirmed", "cancelled")),
    ("crm_agent_outreach", "channel", ("email", "sms", "social_dm")),
    ("crm_agent_outreach", "status", ("sent", "failed", "queued")),
    ("ap_contacts", "spend_tier", ("general", "premium", "vip", "whale")),
    ("ap_events", "status", ("active", "cancelled", "completed", "draft")),
    ("ap_bookings", "status", ("hold", "pending_payment", "paid", "confirmed", "cancelled", "refunded", "expired")),
    ("ap_outreach_messages", "channel", ("sms", "email", "social_dm", "voice")),
    ("ap_outreach_messages", "direction", ("outbound", "inbound")),
]


def _violations(df: DataFrame, table: str, rule: str, columns: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").cast("string").alias("row_key"),
                     F.lit(rule).alias("rule"), F.lit(columns).alias("columns"))


def constraint_violations(tables: TableSet) -> DataFrame:
    """Every row breaking a declared rule, once per (table, row, rule, columns).

    Each table is scanned once for its row rules (not-null and value domains, evaluated
    together into an array of broken rules and exploded), once for ids whose rows differ
    (one aggregate per id over a hash of the whole row) and once for its unique keys (all
    keys of a table stacked into one aggregate). Foreign keys are anti joins against the
    parent's ids. No table is de-duplicated as a whole: repeated identical rows collapse in
    the final `distinct` over the violation rows.
    """
    parts = []
    domains: dict[str, list] = {}
    for name, column, allowed in DOMAINS:
        domains.setdefault(name, []).append((column, allowed))
    for name, cols in FILLED.items():
        df = tables[name]
        checks = [F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("columns")))
                  for c in cols]
        checks += [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed),
                          F.struct(F.lit("domain").alias("rule"), F.lit(c).alias("columns")))
                   for c, allowed in domains.get(name, [])]
        broken = df.select("id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_v"))
        parts.append(broken.select(F.lit(name).alias("table_name"), F.col("id").cast("string").alias("row_key"),
                                   F.col("_v.rule").alias("rule"), F.col("_v.columns").alias("columns")))
        values = F.struct(*[_comparable(df, c).alias(c) for c in df.columns])
        row_hash = F.xxhash64(F.to_json(values, {"ignoreNullFields": "false"}))  # hashing columns would skip nulls
        differing = df.groupBy("id").agg(F.count_distinct(row_hash).alias("_n")).filter(F.col("_n") > 1)
        parts.append(_violations(differing.filter(F.col("id").isNotNull()), name, "unique", "id"))
    by_table: dict[str, list] = {}
    for name, cols, fold_case in UNIQUE:
        by_table.setdefault(name, []).append((cols, fold_case))
    for name, keys in by_table.items():
        df = tables[name]
        entries = []
        for cols, fold_case in keys:
            values = [(F.lower(F.col(c)) if fold_case else F.col(c)).cast("string") for c in cols]
            present = F.lit(True)
            for v in values:
                present = present & v.isNotNull()
            entries.append(F.when(present, F.struct(F.lit(",".join(cols)).alias("columns"),
                                                    F.to_json(F.array(*values)).alias("value"))))
        stacked = df.select("id", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("_u")).select(
            "id", "_u.columns", "_u.value")
        shared = stacked.groupBy("columns", "value").agg(F.count_distinct("id").alias("_n")).filter(F.col("_n") > 1)
        hits = stacked.join(shared, ["columns", "value"], "left_semi")
        parts.append(hits.select(F.lit(name).alias("table_name"), F.col("id").cast("string").alias("row_key"),
                                 F.lit("unique").alias("rule"), "columns"))
    for name, column, parent in FOREIGN:
        child = tables[name].select("id", column).filter(F.col(column).isNotNull())
        missing = child.join(tables[parent].select(F.col("id").alias(column)), column, "left_anti")
        parts.append(_violations(missing, name, "foreign_key", column))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _comparable(df: DataFrame, name: str):
    """Map columns hash by their sorted entries, so equal maps hash alike."""
    if isinstance(df.schema[name].dataType, MapType):
        return F.to_json(F.array_sort(F.map_entries(name)))
    return F.col(name)


def _violations_sql() -> str:
    """The same rules as plain SQL over the tables (join-free where possible), for checking."""
    q = []
    for name, cols in FILLED.items():
        for c in cols:
            q.append(f"SELECT '{name}' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null' AS rule, "
                     f"'{c}' AS columns FROM {name} WHERE {c} IS NULL")
        q.append(f"SELECT '{name}', CAST(id AS VARCHAR), 'unique', 'id' FROM (SELECT DISTINCT * FROM {name}) "
                 f"WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1")
    for name, cols, fold_case in UNIQUE:
        exprs = [f"lower({c})" if fold_case else c for c in cols]
        key = ", ".join(exprs)
        present = " AND ".join(f"{e} IS NOT NULL" for e in exprs)
        q.append(f"SELECT '{name}', CAST(id AS VARCHAR), 'unique', '{','.join(cols)}' FROM {name} "
                 f"WHERE {present} AND ({key}) IN (SELECT ({key}) FROM {name} WHERE {present} "
                 f"GROUP BY {key} HAVING COUNT(DISTINCT id) > 1)")
    for name, column, parent in FOREIGN:
        q.append(f"SELECT '{name}', CAST(c.id AS VARCHAR), 'foreign_key', '{column}' FROM {name} c "
                 f"WHERE c.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{column})")
    for name, column, allowed in DOMAINS:
        values = ", ".join(f"'{v}'" for v in allowed)
        q.append(f"SELECT '{name}', CAST(id AS VARCHAR), 'domain', '{column}' FROM {name} "
                 f"WHERE {column} IS NOT NULL AND {column} NOT IN ({values})")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(q) + "\n)"


CONSTRAINT_VIOLATIONS_SQL = _violations_sql()

CUSTOMER_SCHEMA_BACKFILL_SQL = """
SELECT id, COALESCE(email_opt_in, TRUE) AS email_opt_in, COALESCE(sms_opt_in, TRUE) AS sms_opt_in,
       COALESCE(social_opt_in, TRUE) AS social_opt_in
FROM crm_customers
"""


def run_customer_schema_backfill(spark, location: str) -> DataFrame:
    return evolve_customers(TableSet(spark, location)["crm_customers"]).select("id", *OPT_IN_COLUMNS)


def run_constraint_violations(spark, location: str) -> DataFrame:
    return constraint_violations(TableSet(spark, location))
