"""Membership analytics on Spark: reports, renewals and billing, integrity rules,
validated loads and updates, streaming ingest and models for a subscription club.

Start with `clubhouse.jobs` (one function per job, taking a Spark session and the
folder of tables) or the operators in `clubhouse.operators`.
"""
