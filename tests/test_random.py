"""Randomised checks of the order-dependent operators against plain Python
simulations of their rules. Inputs are small made-up streams with ties,
nulls and out-of-order times."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import alerts, lateness
from tidemark.operators.scan import Measure, prefix_scan

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

rows_st = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=40
)


@SETTINGS
@given(rows=rows_st, buckets=st.integers(1, 9), inclusive=st.booleans())
def test_prefix_scan_matches_sequential(spark, rows, buckets, inclusive):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, k string, v long")
    out = prefix_scan(
        df,
        [Measure("s", "sum", F.col("v")), Measure("c", "count", F.lit(1)), Measure("m", "max", F.col("v"))],
        ["seq"],
        ["k"],
        inclusive=inclusive,
        buckets=buckets,
    )
    got = {r.seq: (r.s, r.c, r.m) for r in out.collect()}
    seen = defaultdict(list)
    for i, (k, v) in enumerate(rows):
        prior = seen[k] + ([v] if inclusive else [])
        vals = [x for x in prior if x is not None]
        assert got[i] == (sum(vals) if vals else None, len(prior), max(vals) if vals else None)
        seen[k].append(v)


readings_st = st.lists(
    st.tuples(st.integers(0, 30), st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.0]))), min_size=1, max_size=30
)


def _rise_reference(readings, hold):
    prev, due, out = None, None, []
    for t, v in readings:
        if v is None:
            continue
        if due is not None and t >= due:
            out.append(due)
            due = None
        if prev is not None:
            if v > prev and due is None:
                due = t + hold
            elif v < prev:
                due = None
        prev = v
    if due is not None:
        out.append(due)
    return sorted(out)


@SETTINGS
@given(readings=readings_st)
def test_rise_alerts_match_sequential(spark, readings):
    rows = [(i, "s", t * 100, v) for i, (t, v) in enumerate(readings)]
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts long, temperature double")
    got = sorted(r.alert_ts for r in alerts.sustained_rise_alerts(df, "sensor_id", "temperature", "ts", "seq", 1000).collect())
    assert got == _rise_reference([(t * 100, v) for t, v in readings], 1000)


@SETTINGS
@given(
    commands=st.lists(st.tuples(st.integers(0, 20), st.sampled_from([0, 3, 5])), max_size=5),
    readings=st.lists(st.integers(0, 30), min_size=1, max_size=15),
)
def test_gates_match_sequential(spark, commands, readings):
    cmds = spark.createDataFrame([("s", t, d) for t, d in commands] or [("x", 0, 0)], "sensor_id string, ts long, duration_ms long")
    reads = spark.createDataFrame([(i, "s", t, 1.0) for i, t in enumerate(readings)], "seq long, sensor_id string, ts long, temperature double")
    got = sorted(r.seq for r in alerts.gate_by_control(reads, cmds, "sensor_id", "ts", "duration_ms", "seq").collect())
    events = sorted([(t, 0) for t, _ in commands] + [(t + d, 1) for t, d in commands])
    want = []
    for i, t in enumerate(readings):
        last = [e for e in events if e[0] <= t]
        if last and last[-1][1] == 0:
            want.append(i)
    assert got == want


@SETTINGS
@given(ts=st.lists(st.integers(0, 60), min_size=1, max_size=30), keys=st.lists(st.sampled_from(["u", "v"]), min_size=30, max_size=30))
def test_late_revisions_match_sequential(spark, ts, keys):
    size, delay, lateness_ms = 10, 2, 15
    rows = [(i, keys[i], t) for i, t in enumerate(ts)]
    df = spark.createDataFrame(rows, "seq long, k string, ts long")
    classified = lateness.classify(df, "ts", "seq", size, delay, lateness_ms)
    got = sorted((r.k, r.window_start, r["count"], r.is_update) for r in lateness.window_revisions(classified, ["k"], "seq").collect())
    m, on_time, late = None, defaultdict(int), defaultdict(list)
    for i, k, t in rows:
        start = t - t % size
        end = start + size
        if m is None or m < end + delay:
            on_time[(k, start)] += 1
        elif m < end + delay + lateness_ms:
            late[(k, start)].append(i)
        m = t if m is None else max(m, t)
    want = []
    for key in set(on_time) | set(late):
        base = on_time.get(key, 0)
        if base:
            want.append((key[0], key[1], base, False))
        for rank, _ in enumerate(late.get(key, []), start=1):
            want.append((key[0], key[1], base + rank, base > 0 or rank > 1))
    assert got == sorted(want)


@SETTINGS
@given(
    facts=st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(0, 20)), min_size=1, max_size=15),
    versions=st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.integers(0, 20), st.sampled_from(["x", "y", None])), max_size=15),
)
def test_as_of_join_matches_brute_force(spark, facts, versions):
    from tidemark.operators.asof import as_of_join

    f = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(facts)], "seq long, k int, ts long")
    v = spark.createDataFrame([(k, t, 100 + j, n) for j, (k, t, n) in enumerate(versions)] or [(9, 0, 0, None)], "k int, v_ts long, v_seq long, name string")
    got = {r.seq: r.name for r in as_of_join(f, v, ["k"], "ts", "v_ts", "v_seq", ["name"]).collect()}
    for i, (k, t) in enumerate(facts):
        cands = [(vt, 100 + j, n) for j, (vk, vt, n) in enumerate(versions) if vk == k and vt <= t]
        assert got[i] == (max(cands)[2] if cands else None)


@SETTINGS
@given(
    left=st.lists(st.tuples(st.sampled_from(["u", "v"]), st.integers(0, 3000)), min_size=1, max_size=12),
    right=st.lists(st.tuples(st.sampled_from(["u", "v"]), st.integers(0, 3000)), min_size=1, max_size=12),
)
def test_interval_join_matches_brute_force(spark, left, right):
    from tidemark.operators.joins import join_interval

    l = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(left)], "l long, user string, lt long")
    r = spark.createDataFrame([(j, k, t) for j, (k, t) in enumerate(right)], "r long, user string, rt long")
    got = sorted((x.l, x.r) for x in join_interval(l, r, ["user"], "lt", "rt", -700, 0).collect())
    want = sorted((i, j) for i, (k, t) in enumerate(left) for j, (k2, t2) in enumerate(right) if k == k2 and t - 700 <= t2 <= t)
    assert got == want


json_values = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-1000, 1000), st.text(alphabet="ab.[]\"é ", max_size=4)),
    lambda children: st.one_of(
        st.lists(children, max_size=3), st.dictionaries(st.text(alphabet="ab.[]\"k ", min_size=1, max_size=3), children, max_size=3)
    ),
    max_leaves=12,
)


@SETTINGS
@given(docs=st.lists(st.dictionaries(st.text(alphabet="abk.", min_size=1, max_size=3), json_values, min_size=1, max_size=3), min_size=1, max_size=4))
def test_flatten_then_unflatten_restores_documents(spark, docs):
    import json

    from tidemark.operators import documents as D
    from tidemark.plans.document_jobs import unflatten

    # Made-up JSON documents whose keys include dots, brackets and quotes.
    raw = spark.createDataFrame([(i, json.dumps(d)) for i, d in enumerate(docs)], "doc_id long, body string")
    parsed = D.parse_documents(raw, "doc_id", "body")[0]
    rows = D.all_leaves(parsed).select("doc_id", D.render_key(F.col("path")).alias("key"), "value")
    got = {r.doc_id: json.loads(r.doc) for r in unflatten(rows).collect()}
    has_leaves = {r.doc_id for r in rows.select("doc_id").distinct().collect()}
    assert got == {i: d for i, d in enumerate(docs) if i in has_leaves}


@SETTINGS
@given(edges=st.lists(st.tuples(st.sampled_from(list("abcdef")), st.one_of(st.none(), st.sampled_from(list("abcdef") + [""]))), max_size=10))
def test_hierarchy_matches_breadth_first_walk(spark, edges):
    import pytest

    from tidemark.operators.hierarchy import build_hierarchy

    pairs = {(n, p) for n, p in edges}
    children = defaultdict(set)
    for n, p in pairs:
        if p is not None:
            children[p].add(n)
    frontier = [(n,) for n in {n for n, p in pairs if p is None}]
    want, too_deep = set(), False
    while frontier and not too_deep:
        nxt = []
        for path in frontier:
            if len(path) - 1 > 6:
                too_deep = True
                break
            want.add(path)
            nxt.extend(path + (c,) for c in children.get(path[-1], ()))
        frontier = nxt
    df = spark.createDataFrame([(i, n, p) for i, (n, p) in enumerate(edges)] or [(0, None, None)], "seq long, name string, parent string")
    if too_deep:
        with pytest.raises(Exception, match="max_depth 6"):
            build_hierarchy(df, max_depth=6).collect()
    else:
        got = {tuple(r.path) for r in build_hierarchy(df, max_depth=6).collect()}
        assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["p", "q"]), st.integers(-3000, 25_000)), min_size=1, max_size=25))
def test_step_window_reports_match_brute_force(spark, rows):
    from tidemark.operators.windows import cumulative_window, early_and_final

    df = spark.createDataFrame(rows, "url string, ts long")
    cum = sorted((r.url, r.window_start, r.step_end, r["count"]) for r in cumulative_window(df, "url", "ts", 10_000, 1_000).collect())
    want_cum = []
    for url, ws in {(u, t - t % 10_000) for u, t in rows}:
        ts = [t for u, t in rows if u == url and ws <= t < ws + 10_000]
        for j in range(1, 11):
            end = ws + 1000 * j
            if end > min(ts):
                want_cum.append((url, ws, end, sum(1 for t in ts if t < end)))
    assert cum == sorted(want_cum)

    ef = sorted((r.url, r.window_start, r.step_end, r["count"], r.is_final) for r in early_and_final(df, "url", "ts", 5_000, 1_000).collect())
    want_ef = []
    for url, ws in {(u, t - t % 5_000) for u, t in rows}:
        ts = [t for u, t in rows if u == url and ws <= t < ws + 5_000]
        for j in range(1, 5):
            end = ws + 1000 * j
            if any(end - 1000 <= t < end for t in ts):
                want_ef.append((url, ws, end, sum(1 for t in ts if t < end), False))
        want_ef.append((url, ws, ws + 5_000, len(ts), True))
    assert ef == sorted(want_ef)
