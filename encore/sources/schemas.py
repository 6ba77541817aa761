"""Declared schemas of the domain tables.

Tables are read with these schemas instead of inferring them, so a file with a missing
column reads as nulls and a renamed column is caught early. Money is integer cents, ids
of the CRM are 64-bit integers and ids of the automation service are UUID text.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, I, B, D, T, F = StringType(), LongType(), IntegerType(), BooleanType(), DateType(), TimestampType(), DoubleType()
STR_ARRAY = ArrayType(StringType())
STR_MAP = MapType(StringType(), StringType())


def _struct(*cols):
    return StructType([StructField(name, typ, True) for name, typ in cols])


CRM_CUSTOMERS = _struct(
    ("id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S), ("social_handles", S),
    ("preferred_event_types", S), ("preferred_drinks", S), ("preferred_party_types", S),
    ("preferred_music", S), ("preferred_venue_types", S), ("email_opt_in", B), ("sms_opt_in", B),
    ("social_opt_in", B), ("vip_status", B), ("notes", S), ("total_spent_cents", L), ("created_at", T),
)

CRM_EVENTS = _struct(
    ("id", L), ("title", S), ("genre", S), ("description", S), ("event_date", D), ("event_time", S),
    ("venue", S), ("image_url", S), ("ticket_price_cents", L), ("capacity", I), ("status", S),
    ("created_at", T),
)

CRM_BOOKINGS = _struct(
    ("id", L), ("customer_id", L), ("event_id", L), ("quantity", I), ("total_cents", L), ("status", S),
    ("booking_date", T), ("promoter_id", L),
)

CRM_RESERVATIONS = _struct(
    ("id", L), ("customer_id", L), ("full_name", S), ("email", S), ("phone", S), ("party_size", I),
    ("reservation_date", D), ("reservation_time", S), ("table_type", S), ("special_requests", S),
    ("status", S), ("created_at", T), ("promoter_id", L),
)

CRM_PROMOTERS = _struct(
    ("id", L), ("name", S), ("email", S), ("phone", S), ("instagram_handle", S), ("twitter_handle", S),
    ("qr_token", S), ("commission_rate", F), ("active", B), ("notes", S), ("created_at", T),
)

CRM_AGENT_OUTREACH = _struct(
    ("id", L), ("customer_id", L), ("channel", S), ("status", S), ("message_preview", S),
    ("error_message", S), ("sent_at", T),
)

AP_CONTACTS = _struct(
    ("id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone_e164", S),
    ("social_handles", STR_MAP), ("preferred_genres", STR_ARRAY), ("preferred_subgenres", STR_ARRAY),
    ("preferred_venue_types", STR_ARRAY), ("preferred_drinks", STR_ARRAY), ("spend_tier", S),
    ("average_spend_cents", L), ("lifetime_spend_cents", L), ("last_attended_date", D),
    ("sms_opt_in", B), ("email_opt_in", B), ("social_opt_in", B), ("tags", STR_ARRAY), ("notes", S),
    ("created_at", T), ("updated_at", T),
)

AP_EVENTS = _struct(
    ("id", S), ("title", S), ("description", S), ("venue_name", S), ("venue_type", S), ("starts_at", T),
    ("ends_at", T), ("genre_tags", STR_ARRAY), ("subgenre_tags", STR_ARRAY), ("vibe_tags", STR_ARRAY),
    ("ticket_base_price_cents", L), ("vip_table_base_price_cents", L), ("capacity", I), ("status", S),
    ("asset_url", S), ("booking_url", S), ("created_at", T), ("updated_at", T),
)

AP_VENUE_TABLES = _struct(
    ("id", S), ("event_id", S), ("label", S), ("table_type", S), ("min_party_size", I),
    ("max_party_size", I), ("price_cents", L), ("active", B),
)

AP_BOOKINGS = _struct(
    ("id", S), ("contact_id", S), ("event_id", S), ("promoter_id", S), ("venue_table_id", S),
    ("quantity", I), ("party_size", I), ("amount_cents", L), ("status", S), ("payment_provider", S),
    ("payment_link_url", S), ("payment_intent_id", S), ("hold_expires_at", T), ("confirmed_at", T),
    ("created_at", T), ("updated_at", T),
)

AP_OUTREACH_MESSAGES = _struct(
    ("id", S), ("contact_id", S), ("event_id", S), ("booking_id", S), ("channel", S), ("direction", S),
    ("body", S), ("provider_message_id", S), ("status", S), ("metadata", S), ("created_at", T),
)

AP_PAYMENT_EVENTS = _struct(
    ("id", S), ("event_type", S), ("booking_id", S), ("payment_intent_id", S), ("amount_cents", L), ("occurred_at", T),
    ("received_at", T),
)

AP_DELIVERY_RECEIPTS = _struct(
    ("seq", L), ("provider_message_id", S), ("status", S), ("error_message", S), ("occurred_at", T), ("received_at", T),
)

API_REQUESTS = _struct(
    ("seq", L), ("received_at", T), ("method", S), ("path", S), ("client_key", S), ("content_type", S),
    ("body", S),
)

SCHEMAS = {
    "ap_payment_events": AP_PAYMENT_EVENTS,
    "ap_delivery_receipts": AP_DELIVERY_RECEIPTS,
    "crm_customers": CRM_CUSTOMERS,
    "crm_events": CRM_EVENTS,
    "crm_bookings": CRM_BOOKINGS,
    "crm_reservations": CRM_RESERVATIONS,
    "crm_promoters": CRM_PROMOTERS,
    "crm_agent_outreach": CRM_AGENT_OUTREACH,
    "ap_contacts": AP_CONTACTS,
    "ap_events": AP_EVENTS,
    "ap_venue_tables": AP_VENUE_TABLES,
    "ap_bookings": AP_BOOKINGS,
    "ap_outreach_messages": AP_OUTREACH_MESSAGES,
    "api_requests": API_REQUESTS,
}
