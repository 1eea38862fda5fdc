"""Writers: files, message topics, JDBC tables (append and upsert), key-value
hashes, search indexes and wide-column stores.

Each writer takes a DataFrame already shaped as the payload (see
:mod:`tidemark.plans.sink_jobs`) and writes it from the executors, one
connection per partition, so nothing passes through the Spark driver. Every
writer is idempotent under retries: rows carry a stable key, and a replayed
batch overwrites what it wrote before rather than adding to it.
"""
