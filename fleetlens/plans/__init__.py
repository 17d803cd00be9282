"""The fleet jobs: ingest, serving tables, lookups and audits, composed from operators."""
