"""The review queue: listing tasks, applying the reviewers' decisions and carrying out what they approved."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import DEFAULT_NOW, non_empty, ts_lit
from encore.operators.contacts import as_table, stable_id
from encore.sources.requests import distinct_requests, json_fields
from encore.sources.schemas import AP_OUTREACH_MESSAGES
from encore.sources.tables import TableSet, ensure_checkpoint_dir, work_dir, write_parquet

PENDING = "pending_approval"
PAGE = 200
DECISION_PATH = r"^/hitl/tasks/([^/]+)/(approve|reject)$"


def review_queue(tasks: DataFrame, status: str = PENDING, limit: int | None = PAGE) -> DataFrame:
    """The newest tasks of a status, newest first; a limit of None lists them all."""
    found = tasks.filter(F.col("status") == status).select(
        "id", "agent_name", "task_type", "status", "channel", "draft_subject", "draft_body", "confidence", "reason",
        "payload", "created_at").orderBy(F.desc("created_at"), "id")
    return found if limit is None else found.limit(limit)


REVIEW_QUEUE_SQL = """
SELECT id, agent_name, task_type, status, channel, draft_subject, draft_body, confidence, reason, payload, created_at
FROM ap_agent_tasks WHERE status = 'pending_approval' ORDER BY created_at DESC, id LIMIT 200
"""


def decide(tasks: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per approve or reject request with its outcome.

    A task takes one decision: of the valid requests for a pending task the one with the lowest `seq`
    is applied, whenever it was received. An approval must name its reviewer as a text, which may be
    empty. Task ids are compared without regard to case.
    """
    posted = distinct_requests(requests.filter((F.col("method") == "POST") & F.col("path").rlike(DECISION_PATH)))
    reviewer = F.try_variant_get(F.try_parse_json("body"), "$.approved_by", "variant")
    decisions = posted.select(
        "seq", "received_at", F.lower(F.regexp_extract("path", DECISION_PATH, 1)).alias("task_id"),
        F.regexp_extract("path", DECISION_PATH, 2).alias("decision"),
        F.when(json_fields(F.col("body")).isNotNull() & (F.schema_of_variant(reviewer) == "STRING"),
               F.try_variant_get(reviewer, "$", "string")).alias("reviewer"),
    ).withColumn("valid", (F.col("decision") == "reject") | F.col("reviewer").isNotNull())
    queue = tasks.groupBy(F.lower("id").alias("task_id")).agg(F.max(F.col("status") == PENDING).alias("pending"))
    known = decisions.join(queue, "task_id", "left")
    first = known.filter(F.col("valid") & F.col("pending")).groupBy("task_id").agg(F.min("seq").alias("first"))
    applied = F.coalesce(F.col("seq") == F.col("first"), F.lit(False))
    approved = applied & (F.col("decision") == "approve")
    return known.join(first, "task_id", "left").select(
        "seq", "task_id", "decision",
        F.when(~F.col("valid"), "invalid").when(F.col("pending").isNull(), "unknown")
        .when(applied, "applied").otherwise("not_pending").alias("outcome"),
        F.when(approved, F.col("reviewer")).alias("approved_by"),
        F.when(approved, F.col("received_at")).alias("approved_at"), "received_at")


def decided_tasks(tasks: DataFrame, decisions: DataFrame) -> DataFrame:
    """The task queue after the applied decisions, with the columns of `tasks`."""
    applied = decisions.filter("outcome = 'applied'").select(
        F.col("task_id").alias("_task"), F.when(F.col("decision") == "approve", "approved").otherwise("rejected").alias("_status"),
        F.col("approved_by").alias("_by"), F.col("approved_at").alias("_approved"), F.col("received_at").alias("_at"))
    return tasks.join(applied, F.lower("id") == F.col("_task"), "left").withColumns({
        "status": F.coalesce("_status", "status"), "approved_by": F.coalesce("_by", "approved_by"),
        "approved_at": F.coalesce("_approved", "approved_at"), "updated_at": F.coalesce("_at", "updated_at"),
    }).select(*tasks.columns)


def dispatch(tasks: DataFrame, contacts: DataFrame) -> DataFrame:
    """What becomes of every approved task: SMS are sent or fail with a reason, all others are queued.

    A reply goes to the number that wrote, any other SMS to its contact's phone, and only with consent.
    """
    approved = tasks.filter(F.col("status") == "approved")
    people = contacts.select(F.col("id").alias("contact_id"), "phone_e164", "sms_opt_in")
    is_reply = F.coalesce(F.col("task_type") == "inbound_sms_reply", F.lit(False))
    sender = F.try_variant_get(F.try_parse_json("payload"), "$.from", "string")
    recipient = F.when(is_reply, sender).otherwise(F.col("phone_e164"))
    reason = F.when(~(non_empty(recipient) & non_empty("draft_body")), "incomplete").when(
        ~is_reply & ~F.coalesce("sms_opt_in", F.lit(False)), "opted_out")
    is_sms = F.coalesce(F.col("channel") == "sms", F.lit(False))
    judged = approved.join(people, "contact_id", "left").select(
        F.col("id").alias("task_id"), F.when(~is_sms, "queued").when(reason.isNotNull(), "failed").otherwise("sent").alias("status"),
        F.when(is_sms, reason).alias("reason"), recipient.alias("recipient"), F.col("draft_body").alias("body"), "contact_id",
        "event_id")
    sent = F.col("status") == "sent"
    return judged.withColumns({"recipient": F.when(sent, F.col("recipient")), "body": F.when(sent, F.col("body"))})


def dispatched_tasks(tasks: DataFrame, results: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The task queue with the outcome of every dispatched task, so that a second run finds none of them."""
    done = results.select(F.col("task_id").alias("_task"), F.col("status").alias("_status"), F.col("reason").alias("_reason"))
    return tasks.join(done, F.col("id") == F.col("_task"), "left").withColumns({
        "status": F.coalesce("_status", "status"), "reason": F.coalesce("_reason", "reason"),
        "updated_at": F.when(F.col("_task").isNotNull(), ts_lit(now)).otherwise(F.col("updated_at"))}).select(*tasks.columns)


def sent_messages(results: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """One outbound row for the message log per sent task; its id follows from the task's."""
    return as_table(results.filter(F.col("status") == "sent").withColumns({
        "id": stable_id(F.lit("outbound"), "task_id"), "channel": F.lit("sms"), "direction": F.lit("outbound"),
        "metadata": F.to_json(F.struct(F.col("task_id").alias("agent_task_id"), F.col("recipient").alias("to"))),
        "created_at": ts_lit(now)}), AP_OUTREACH_MESSAGES)


def run_review_queue(spark: SparkSession, location: str) -> DataFrame:
    return review_queue(TableSet(spark, location)["ap_agent_tasks"])


def run_review_decisions(spark: SparkSession, location: str) -> DataFrame:
    """Decide all requests of both logs, write the new task queue and return the decisions."""
    t = TableSet(spark, location)
    ensure_checkpoint_dir(spark)
    decisions = decide(t["ap_agent_tasks"], t["api_requests"].unionByName(t["ap_review_requests"])).checkpoint()
    write_parquet(decided_tasks(t["ap_agent_tasks"], decisions), work_dir(spark, "review_queue"))
    return decisions.drop("received_at")


def run_approved_task_dispatch(spark: SparkSession, location: str) -> DataFrame:
    """Carry out the approved tasks, write the new task queue and message log, and return the outcomes."""
    t = TableSet(spark, location)
    ensure_checkpoint_dir(spark)
    decisions = decide(t["ap_agent_tasks"], t["api_requests"].unionByName(t["ap_review_requests"]))
    tasks = decided_tasks(t["ap_agent_tasks"], decisions).checkpoint()
    results = dispatch(tasks, t["ap_contacts"]).checkpoint()
    folder = work_dir(spark, "approved_task_dispatch")
    write_parquet(dispatched_tasks(tasks, results), f"{folder}/tasks")
    write_parquet(t["ap_outreach_messages"].unionByName(sent_messages(results)), f"{folder}/messages")
    return results.drop("contact_id", "event_id")
