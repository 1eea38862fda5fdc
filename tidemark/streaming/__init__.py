"""Structured Streaming forms of the jobs.

The batch jobs in :mod:`tidemark.plans` read whole tables; the functions here
take streaming DataFrames (files arriving in a folder, or a Kafka topic via
:func:`tidemark.sources.messages.read_topic`) and start queries whose state
and progress live under a checkpoint folder, so a restarted query resumes
without counting anything twice.
"""
