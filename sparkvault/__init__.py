"""sparkvault: a Data Vault warehouse for a social network, built on Spark DataFrames.

The package ingests delimited feed files into typed staging tables (setting refused
lines aside), loads hash-keyed hubs, links and satellites from a declarative model,
lays the tables out by bucket and date, audits keys and constraints, and answers the
analytical questions asked of the vault, led by the writers-to-added conversion
report over the oldest groups.

Sub-packages:

- ``functions``: column expressions (hash keys, calendar tiers, audit stamps, CSV fields).
- ``sources``: feed readers and parsers, staging table readers, the table store.
- ``operators``: vault loaders, integrity audits, sketches and graph operators.
- ``plans``: the social-network model and the jobs and reports built from it.
- ``streaming``: Structured Streaming versions of ingest, counts and the report.
"""

__version__ = "0.1.0"
