"""Decoding of request bodies. All bodies are made up."""

import json

import pytest

from encore.sources import requests
from tests.helpers import request, requests_df

NUMBERS = '{"a": 1.50, "b": 1e3, "c": -7, "d": "call 1.50 or \\"2.0\\" now", "e": [1.50, "2", {"f": 0.10}], "g": {"h": 12345678901234567890.10}, "i": "7", "j": true, "k": null, "l": 0}'
EXPECTED = {"a": "1.50", "b": "1e3", "c": "-7", "d": 'call 1.50 or "2.0" now', "e": '[1.50,"2",{"f":0.10}]',
            "g": '{"h":12345678901234567890.10}', "i": "7", "j": "true", "l": "0"}
MALFORMED = ['{"a": 01}', '{"a": 1.}', '{1: 2}', '{"a": 1.2.3}', '{"a": 1 2}', '{"a": -}', '{"a": "x"1}', '{"a": 1} 2', '[1]', "7", '{"a": 1', '{"a": tru1}']


def decoded(spark, bodies):
    rows = [request(i, "/other", body) for i, body in enumerate(bodies)]
    return {r.seq: r for r in requests.request_decode(requests_df(spark, rows)).collect()}


def test_numbers_as_posted(spark):
    long_text = json.dumps({"text": "x1 \\ \" " * 30000, "n": 2.0})
    marked = '{"a": "", "b": 2}'
    got = decoded(spark, [NUMBERS, long_text, marked, "{}"])
    assert got[0].fields == EXPECTED
    assert got[1].fields == {"text": "x1 \\ \" " * 30000, "n": "2.0"}
    assert got[2].fields == {"a": "", "b": "2"} and got[3].fields == {}


@pytest.mark.parametrize("body", [MALFORMED])
def test_malformed_numbers_are_rejected(spark, body):
    assert {i: r.reason for i, r in decoded(spark, body).items()} == dict.fromkeys(range(len(body)), "malformed")


def test_metadata_equals_plain_json(spark, sf001):
    """Every message's metadata against Python's parser; 1.50 and the like are covered above."""
    def text(value):
        return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    raw = {r.id: r.metadata for r in spark.read.parquet(f"{sf001}/ap_outreach_messages.parquet").select("id", "metadata").collect()}
    got = requests.run_automation_json_decode(spark, sf001).collect()
    assert len(got) == len(raw)
    for r in got:
        want = json.loads(raw[r.id]) if raw[r.id].strip() else {}
        assert r.valid and r.metadata == {k: text(v) for k, v in want.items() if v is not None}
