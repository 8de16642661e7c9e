"""Ingest, store and analyse reports of industry payments to physicians using Spark."""
