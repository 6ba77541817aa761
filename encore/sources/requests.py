"""Decoding the HTTP request log into typed submissions.

Every form post, admin change, webhook call and automation request is one row of the
request log. Decoding turns its raw body into a `map<string,string>` of top-level fields,
so every later step is a plain column expression over `fields['name']`:

* JSON bodies go through `from_json` (numbers and booleans become their JSON text, 1.50 as it
  was posted, lists and objects compact JSON, JSON nulls are dropped);
* URL-encoded bodies are split on `&` and `=` and each part is `try_url_decode`d
  (`+` is a space, `%XX` is UTF-8); a bad escape makes the body malformed.

A row of the log may be delivered twice with the same `seq`; decoding keeps one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BODY_BYTES = 10240  # public and admin bodies above 10 KB are refused

# request kind by exact path of the public site and the SMS webhook
KIND_BY_PATH = {
    "/api/bookings": "booking",
    "/api/reservations": "reservation",
    "/api/contact": "contact",
    "/api/subscribe": "subscribe",
    "/api/preference-game": "preference",
    "/webhooks/sms": "sms",
}

SMS_FIELDS = ("From", "To", "Body")

JSON_FIELDS = "map<string,string>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per `seq`; a repeated row of the log is an identical copy."""
    return requests.dropDuplicates(["seq"])


def request_kind(path) -> Column:
    path = F.col(path) if isinstance(path, str) else path
    expr = F.lit("other")
    for p, kind in reversed(list(KIND_BY_PATH.items())):
        expr = F.when(path == p, F.lit(kind)).otherwise(expr)
    return expr


#: A number in JSON text, after everything since the last one: other signs and whole strings.
_JSON_NUMBER = (r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-]|\s*+:)')
#: Stands around numbers while they are parsed as strings; a character that Unicode leaves without meaning.
_MARK = "\ue000"


def json_fields(body) -> Column:
    """Top-level fields of a JSON object as text; null unless the text is a JSON object and no more.

    Spark's parser rewrites numbers, so they are parsed as marked strings. It also stops at the closing
    brace: as the first of two elements of a list, an object with anything after it breaks the list or
    changes its length.
    """
    free = F.instr(body, _MARK) == 0
    marked = F.when(free, F.regexp_replace(body, F.lit(_JSON_NUMBER), F.lit(f'$1"{_MARK}$2{_MARK}"'))).otherwise(body)
    parsed = F.from_json(F.concat(F.lit("["), marked, F.lit(",{}]")), f"array<{JSON_FIELDS}>", STRICT_JSON)
    fields = F.map_filter(parsed[0], lambda k, v: v.isNotNull())
    as_posted = F.transform_values(fields, lambda k, v: F.when(free, F.regexp_replace(v, f'"?{_MARK}"?', "")).otherwise(v))
    return F.when(F.size(parsed) == 2, as_posted)


def json_flag(body, name: str) -> Column:
    """Whether the JSON field `name` is true or the number 1; texts never count."""
    value = F.try_variant_get(F.try_parse_json(body), f"$.{name}", "variant")
    return F.coalesce((F.schema_of_variant(value) != "STRING") & F.try_variant_get(value, "$", "string").isin("true", "1"),
                      F.lit(False))


def form_entries(body) -> Column:
    """(key, value) pairs of a URL-encoded body, each part decoded; null parts mark bad escapes."""
    parts = F.filter(F.split(body, "&"), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            F.try_url_decode(F.substring_index(p, "=", 1)).alias("key"),
            F.when(F.instr(p, "=") > 0, F.try_url_decode(F.regexp_extract(p, r"(?s)^[^=]*=(.*)$", 1)))
            .otherwise(F.lit("")).alias("value"),
        ),
    )


def entries_to_fields(entries) -> Column:
    """A field map from decoded pairs; null when a part did not decode. The first occurrence
    of a repeated name wins."""
    entries = F.col(entries) if isinstance(entries, str) else entries
    decoded_ok = F.forall(entries, lambda e: e["key"].isNotNull() & e["value"].isNotNull())
    firsts = F.filter(
        entries,
        lambda e, i: (e["key"] != "") & ~F.exists(F.slice(entries, 1, i), lambda prev: prev["key"] == e["key"]),
    )
    return F.when(decoded_ok, F.map_from_entries(firsts))


def form_fields(body) -> Column:
    """Fields of a URL-encoded body; null when an escape does not decode."""
    return entries_to_fields(form_entries(body))


def body_fields(body, content_type) -> Column:
    body = F.col(body) if isinstance(body, str) else body
    content_type = F.col(content_type) if isinstance(content_type, str) else content_type
    is_json = F.coalesce(F.lower(content_type).startswith("application/json"), F.lit(False))
    return F.when(is_json, json_fields(body)).otherwise(form_fields(body))


def with_body_fields(df: DataFrame, name: str = "fields") -> DataFrame:
    """Add the decoded field map as `name`, parsing each body once."""
    is_json = F.coalesce(F.lower(F.col("content_type")).startswith("application/json"), F.lit(False))
    staged = df.withColumn("_entries", F.when(~is_json, form_entries(F.col("body"))))
    return staged.withColumn(
        name, F.when(is_json, json_fields(F.col("body"))).otherwise(entries_to_fields("_entries"))).drop("_entries")


def decode_requests(requests: DataFrame, *kinds: str) -> DataFrame:
    """Decode every distinct request, or only those of some kinds, as `decode_rows` does.

    Name the kinds where that is possible: the filter on their paths then reaches the scan, and no
    other bodies are read.
    """
    if kinds:
        requests = requests.filter(F.col("path").isin([path for path, kind in KIND_BY_PATH.items() if kind in kinds]))
    return decode_rows(distinct_requests(requests))


def decode_rows(requests: DataFrame) -> DataFrame:
    """Add kind, outcome, reject reason and field map to requests.

    Rejections, in order: `too_large` (non-SMS public bodies over 10 KB), `malformed` (the
    body is not an object), `missing_field` (an SMS without From, To or Body).
    """
    reqs = with_body_fields(requests.withColumn("kind", request_kind("path")), "_fields")
    too_large = ~F.col("kind").isin("sms", "other") & (F.octet_length("body") > MAX_BODY_BYTES)
    sms_incomplete = (F.col("kind") == "sms") & ~F.forall(
        F.array(*[F.lit(f) for f in SMS_FIELDS]), lambda f: F.array_contains(F.map_keys("_fields"), f)
    )
    reason = (
        F.when(too_large, F.lit("too_large"))
        .when(F.col("_fields").isNull(), F.lit("malformed"))
        .when(sms_incomplete, F.lit("missing_field"))
    )
    return (
        reqs.withColumn("reason", reason)
        .withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))
        .withColumn("fields", F.when(F.col("reason").isNull(), F.col("_fields")))
        .drop("_fields")
    )


def decode_once(requests: DataFrame, *kinds: str) -> DataFrame:
    """Decoded requests written once to the checkpoint folder, for jobs that read them many times.

    Parsing bodies is the costly part of every request job; checkpointing it cuts the
    lineage so that each later branch scans decoded rows instead of parsing again, and a
    lost executor does not force a re-parse.
    """
    from encore.sources.tables import ensure_checkpoint_dir
    ensure_checkpoint_dir(requests.sparkSession)
    return decode_requests(requests, *kinds).checkpoint(eager=True)


def request_decode(requests: DataFrame) -> DataFrame:
    return decode_requests(requests).select("seq", "kind", "outcome", "reason", "fields")


def accepted(decoded: DataFrame, *kinds: str) -> DataFrame:
    return decoded.filter((F.col("outcome") == "accepted") & F.col("kind").isin(*kinds))


def json_value_list(body, name: str) -> Column:
    """The top-level JSON field `name` as a list of texts, or null when it is not a list."""
    return F.expr(f"try_variant_get(try_parse_json({body}), '$.{name}', 'array<string>')")


def decode_metadata(messages: DataFrame) -> DataFrame:
    """Parse automation message metadata into maps; empty or blank text is an empty object."""
    blank = F.col("metadata").isNull() | F.col("metadata").rlike(r"^\s*$")
    parsed = F.when(blank, F.create_map().cast(JSON_FIELDS)).otherwise(json_fields(F.col("metadata")))
    return messages.select("id", parsed.alias("metadata")).withColumn("valid", F.col("metadata").isNotNull())


def run_request_decode(spark, location: str) -> DataFrame:
    from encore.sources.tables import TableSet
    return request_decode(TableSet(spark, location)["api_requests"])


def run_automation_json_decode(spark, location: str) -> DataFrame:
    from encore.sources.tables import TableSet
    return decode_metadata(TableSet(spark, location)["ap_outreach_messages"])


def decoded_requests_sql(fields: list[str], where: str = "TRUE") -> str:
    """SQL (DuckDB dialect) for the decoding rules, one column `f_<name>` per wanted field;
    used to check the Spark decoding against plain SQL. Defines the CTE `decoded`."""
    kind = "CASE " + " ".join(f"WHEN path = '{p}' THEN '{k}'" for p, k in KIND_BY_PATH.items()) + " ELSE 'other' END"
    cols = []
    for name in fields:
        js = (f"CASE WHEN json_type(body, '$.\"{name}\"') IN ('OBJECT', 'ARRAY') "
              f"THEN json_extract(body, '$.\"{name}\"')::VARCHAR ELSE json_extract_string(body, '$.\"{name}\"') END")
        present = f"regexp_matches(body, '(^|&){name}(=|&|$)')"
        form = f"url_decode(replace(regexp_extract(body, '(?:^|&){name}=([^&]*)', 1), '+', ' '))"
        cols.append(f"CASE WHEN NOT ok THEN NULL WHEN is_json THEN {js} WHEN {present} THEN {form} END AS f_{name}")
    return f"""
r AS (SELECT DISTINCT * FROM api_requests WHERE {where}),
k AS (SELECT *, {kind} AS kind, coalesce(starts_with(lower(content_type), 'application/json'), FALSE) AS is_json
      FROM r),
o AS (SELECT *, CASE WHEN is_json THEN (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END)
                     ELSE NOT regexp_matches(body, '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)') END AS parsed,
             kind NOT IN ('sms', 'other') AND strlen(body) > {MAX_BODY_BYTES} AS too_large
      FROM k),
p AS (SELECT *, parsed AND NOT too_large AS ok FROM o),
f AS (SELECT seq, received_at, kind, body, content_type, is_json, too_large, parsed, ok,
             {", ".join(cols) if cols else "NULL AS f_none"} FROM p),
decoded AS (SELECT *, CASE WHEN too_large THEN 'too_large' WHEN NOT parsed THEN 'malformed' END AS reason FROM f)
"""
