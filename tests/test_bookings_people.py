"""Settling, seating, matching people and their messages: against SQL, and against plain versions where SQL states them badly."""

import json
import os
import re
import shutil
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from encore.operators import bookings, messages, people
from encore.sources.tables import TableSet
from tests.conftest import data_root
FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])
NOW = datetime(2026, 10, 1, tzinfo=timezone.utc)


def rows(spark, folder, name):
    return [r.asDict() for r in TableSet(spark, os.path.join(data_root(), folder))[name].collect()]


@FOLDERS
def test_person_matching(spark, folder):
    parent, keys = {}, defaultdict(list)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    records = [(f"crm:{r['id']}", r["email"], r["phone"]) for r in rows(spark, folder, "crm_customers")]
    records += [(f"ap:{r['id']}", r["email"], r["phone_e164"]) for r in rows(spark, folder, "ap_contacts")]
    for record, email, phone in records:
        parent[record] = record
        digits = re.sub("[^0-9]", "", phone or "")
        if (email or "").strip():
            keys["email", email.strip().lower()].append(record)
        if len(digits) >= 10:
            keys["phone", "1" + digits if len(digits) == 10 else digits].append(record)
    for linked in keys.values():
        for record in linked:
            low, high = sorted((root(linked[0]), root(record)))
            parent[high] = low
    size = defaultdict(int)
    for record in parent:
        size[root(record)] += 1
    got = people.run_person_matching(spark, os.path.join(data_root(), folder)).collect()
    assert len(got) == len(records) and {tuple(r) for r in got} == {(x, root(x), size[root(x)]) for x in parent}


def plain_reseating(all_bookings, tables, events, now):
    shows = {e["id"] for e in events if e["starts_at"].replace(tzinfo=timezone.utc) > now}
    offered = {t["id"]: t for t in tables if t["event_id"] in shows}
    live = [b for b in all_bookings if b["venue_table_id"] in offered and (
        b["status"] in ("paid", "confirmed") or b["status"] in ("hold", "pending_payment") and not (
            b["hold_expires_at"] and b["hold_expires_at"].replace(tzinfo=timezone.utc) <= now))]
    live.sort(key=lambda b: (b["status"] not in ("paid", "confirmed"), b["created_at"], b["id"]))
    used, taken, moves = {b["venue_table_id"] for b in live}, set(), []
    for b in live:
        if b["venue_table_id"] not in taken:
            taken.add(b["venue_table_id"])
            continue
        event, party = offered[b["venue_table_id"]]["event_id"], 2 if b["party_size"] is None else b["party_size"]
        fits = sorted((t["price_cents"], t["id"]) for t in offered.values() if t["event_id"] == event and t["active"]
                      and t["id"] not in used and t["min_party_size"] <= party <= t["max_party_size"])
        new = fits[0][1] if fits else None
        used.add(new)
        moves.append((b["id"], event, b["venue_table_id"], new))
    return moves


@FOLDERS
def test_table_reseating(spark, folder):
    want = plain_reseating(*[rows(spark, folder, name) for name in ("ap_bookings", "ap_venue_tables", "ap_events")], bookings.SEATING_NOW)
    got = bookings.run_table_reseating(spark, os.path.join(data_root(), folder)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


@FOLDERS
def test_campaigns_suit_their_contacts(spark, folder):
    t = TableSet(spark, os.path.join(data_root(), folder))
    opted_out = spark.createDataFrame([], "contact_id string")
    tasks = t["ap_agent_tasks"].replace("pending_approval", "queued", "status")  # more campaigns than the table has queued
    campaigns = messages.queued_campaigns(tasks, t["ap_events"])
    audience = messages.reachable(t["ap_contacts"], opted_out, t["ap_outreach_messages"])
    recent = {m["contact_id"] for m in rows(spark, folder, "ap_outreach_messages") if m["channel"] == "sms" and m["direction"] == "outbound"
              and m["created_at"].replace(tzinfo=timezone.utc) > NOW - timedelta(days=7)}

    def genres(tags):
        return {g.lower() for g in tags or [] if g is not None}

    offers, want = campaigns.collect(), set()
    for c in rows(spark, folder, "ap_contacts"):
        by_sms = c["phone_e164"] and c["sms_opt_in"] and c["id"] not in recent
        if offers and (by_sms or c["email"] and c["email_opt_in"]):
            best = min(offers, key=lambda o: (-len(genres(c["preferred_genres"]) & genres(o.genre_tags)), o.starts_at is None, o.starts_at or NOW, o.task_id))
            want.add((c["id"], best.task_id, "sms" if by_sms else "email", c["phone_e164"] if by_sms else c["email"]))
    got = messages.suit_campaigns(audience, campaigns).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want and (want or folder == "odd")
    assert messages.suit_campaigns(audience, campaigns.limit(0)).count() == 0
    assert messages.campaign_messages(messages.suit_campaigns(audience, campaigns), campaigns).count() == len(want)
