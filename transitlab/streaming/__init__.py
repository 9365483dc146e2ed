"""Structured Streaming jobs: cleaning and scoring arrivals, and running vetting state.

Every job checkpoints its progress, so a stopped job restarts where it left off.
Appended results go to Parquet through Spark's file sink, which commits each
micro-batch exactly once. Running aggregates are kept in Spark's state store
and written whole after each batch (see ``results``).
"""
