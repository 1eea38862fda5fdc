"""Jobs over socket text lines and profile message topics.

``raw_lines`` holds lines of several feeds (``words``, ``clicks``, ``ticks``,
``users``, ``cities``) with their arrival ``seq``; ``topic_messages`` holds
JSON records of the ``user_info`` and ``city_info`` topics. Parsers return the
accepted rows; the rejected lines are available from the ``*_rejects``
functions for quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.asof import as_of_join
from tidemark.operators.joins import lookup_static
from tidemark.operators.scan import Measure, prefix_scan
from tidemark.sources import lines as L
from tidemark.sources.messages import parse_profile_messages as _parse_profiles
from tidemark.sources.tables import read_table


def _feed(spark: SparkSession, tables: str, feed: str) -> DataFrame:
    return read_table(spark, tables, "raw_lines").where(F.col("feed") == feed)


def parse_click_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Typed clicks ``(seq, user, url, ts)`` from ``user, url, millis`` lines."""
    return L.parse_clicks(_feed(spark, tables, "clicks").select("seq", "line"))[0]


def click_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine of the click lines: ``(seq, line)`` of malformed lines."""
    return L.parse_clicks(_feed(spark, tables, "clicks").select("seq", "line"))[1]


def parse_tick_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Typed ticks ``(seq, key, ts)`` from ``key seconds`` lines, ts in ms."""
    return L.parse_ticks(_feed(spark, tables, "ticks").select("seq", "line"))[0]


def tick_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine of the tick lines: ``(seq, line)`` of malformed lines."""
    return L.parse_ticks(_feed(spark, tables, "ticks").select("seq", "line"))[1]


def parse_profile_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Typed user and city records from the two profile topics."""
    return _parse_profiles(read_table(spark, tables, "topic_messages"))[0]


def profile_message_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine of the profile topics, with topic, partition, offset and value."""
    return _parse_profiles(read_table(spark, tables, "topic_messages"))[1]


def user_city_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """Each user message with the city name valid at its event time: the city
    version of the same id with the largest ``ts`` not above the user's (then
    the largest ``seq``). Users without such a version are left out."""
    profiles = parse_profile_messages(spark, tables)
    users = profiles.where(F.col("topic") == "user_info").select("seq", "user_name", "city_id", "ts")
    cities = profiles.where(F.col("topic") == "city_info").select(
        "city_id", F.col("ts").alias("v_ts"), F.col("seq").alias("v_seq"), "city_name"
    )
    return as_of_join(
        users, cities, ["city_id"], "ts", "v_ts", "v_seq", ["city_name"], fact_tiebreak="seq", how="inner", materialize=True
    )


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each space-separated token over all word lines."""
    tokens = L.words(_feed(spark, tables, "words").select("seq", "line"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_of_text(spark: SparkSession, path: str) -> DataFrame:
    """Word counts over the lines of a text file or folder, tokens as in
    :func:`word_count`."""
    lines = L.read_lines(spark, path).select(F.monotonically_increasing_id().alias("seq"), F.col("value").alias("line"))
    return L.words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """A count after every occurrence of a word, in (seq, position) order."""
    tokens = L.words(_feed(spark, tables, "words").select("seq", "line"))
    out = prefix_scan(tokens, [Measure("count_so_far", "count", F.lit(1))], ["seq", "pos"], ["word"])
    return out.select("seq", "pos", "word", "count_so_far")


def _users_and_cities(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    users = L.parse_users(_feed(spark, tables, "users").select("seq", "line", "arrival_ts"))[0]
    cities = L.parse_cities(_feed(spark, tables, "cities").select("seq", "line", "arrival_ts"))[0]
    return users, cities


def city_lookup_static(spark: SparkSession, tables: str) -> DataFrame:
    """User lines with the city name of a dimension loaded once (each city's
    earliest line); a missing city gives ''."""
    users, cities = _users_and_cities(spark, tables)
    dim = cities.groupBy("city_id").agg(F.min_by("city_name", "seq").alias("city_name"))
    out = lookup_static(users.select("seq", "name", "city_id"), dim, ["city_id"], "", ["city_name"])
    return out.select("seq", "name", "city_id", "city_name")


def city_lookup_latest(spark: SparkSession, tables: str) -> DataFrame:
    """User lines with the latest city name that arrived before them; misses
    give ''. Later city lines never revise an earlier output."""
    users, cities = _users_and_cities(spark, tables)
    out = as_of_join(
        users.select("seq", "name", "city_id"),
        cities.select("city_id", F.col("seq").alias("v_seq"), "city_name"),
        ["city_id"],
        "seq",
        "v_seq",
        "v_seq",
        ["city_name"],
        strict=True,
    )
    return out.select("seq", "name", "city_id", F.coalesce("city_name", F.lit("")).alias("city_name"))


def city_join_arrival_time(spark: SparkSession, tables: str) -> DataFrame:
    """User lines joined with the city version current at their arrival, in
    arrival order ``(arrival_ts, seq)``; users without one are dropped."""
    users, cities = _users_and_cities(spark, tables)
    # Lines are numbered as they arrive: an earlier ``seq`` never arrives later.
    c = cities.select("city_id", F.col("seq").alias("v_seq"), "city_name")
    out = as_of_join(
        users.select("seq", "name", "city_id"), c, ["city_id"], "seq", "v_seq", "v_seq", ["city_name"], how="inner", strict=True
    )
    return out.select("seq", "name", "city_id", "city_name")


def city_lookup_refreshing(spark: SparkSession, tables: str, ttl_ms: int = 600_000) -> DataFrame:
    """User lines enriched through a cache of city names reloaded from the
    store every ``ttl_ms``: a line arriving at ``a`` sees the store as it was
    at the last reload, ``floor(a / ttl) * ttl``. Misses give ''.

    Names are at most ``ttl_ms`` stale, as with a cache whose entries expire
    that long after each load.
    """
    users, cities = _users_and_cities(spark, tables)
    u = users.select(
        "seq", "name", "city_id", (F.floor(F.unix_millis("arrival_ts") / F.lit(ttl_ms)) * F.lit(ttl_ms)).cast("long").alias("__load")
    )
    c = cities.select("city_id", F.unix_millis("arrival_ts").alias("__varr"), F.col("seq").alias("v_seq"), "city_name")
    out = as_of_join(u, c, ["city_id"], "__load", "__varr", "v_seq", ["city_name"])
    return out.select("seq", "name", "city_id", F.coalesce("city_name", F.lit("")).alias("city_name"))


def city_lookup_external(spark: SparkSession, tables: str) -> DataFrame:
    """User lines enriched by a point query per line to the store of city
    lines: the first stored row of the id (its earliest line) if it was stored
    before the user line, else null.

    Instead of one query per row, the lookup is one set-based join per batch
    against the store's first row per id.
    """
    users, cities = _users_and_cities(spark, tables)
    first = cities.groupBy("city_id").agg(F.min(F.struct("seq", "city_name")).alias("__first"))
    joined = users.select("seq", "name", "city_id").join(first, ["city_id"], "left")
    return joined.select(
        "seq", "name", "city_id", F.when(F.col("__first.seq") < F.col("seq"), F.col("__first.city_name")).alias("city_name")
    )
