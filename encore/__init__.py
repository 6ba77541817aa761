"""encore: Spark jobs for an event-ticketing CRM and its messaging automation service.

The package turns raw table exports and the HTTP request log of a ticketing business into
reports, cleaned tables, campaign outboxes and reviewable message drafts. Every job is a
DataFrame-to-DataFrame function, so Catalyst plans the scans, joins and shuffles.

Layout:
    sources    table schemas, loading, request-body decoding, JSON sinks
    functions  Column expressions shared by the operators (parsing, rounding, positions)
    operators  the per-table computations: reports, listings, ingest, maintenance,
               campaigns, drafts, data quality
    plans      multi-step jobs that chain operators (daily runs, form ingest, exports)
    streaming  Structured Streaming versions of the request-driven flows
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
