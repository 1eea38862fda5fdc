"""Document and hierarchy jobs against brute-force Python walks of the same tables."""

import json
import os
import re
from collections import Counter

import pandas as pd
import pytest

from tidemark.operators import documents as D
from tidemark.plans import document_jobs as J


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _bodies(tables):
    df = pd.read_parquet(os.path.join(tables, "api_docs.parquet"))
    out = {}
    for doc_id, body in zip(df.doc_id, df.body):
        try:
            v = json.loads(body)
        except ValueError:
            continue
        out[int(doc_id)] = v
    return out


def _objects(tables):
    return {k: v for k, v in _bodies(tables).items() if isinstance(v, dict)}


def _canon(text):
    return json.dumps(json.loads(text), sort_keys=True)


def _object_leaves(v, path=()):
    for k, x in v.items():
        if isinstance(x, dict):
            yield from _object_leaves(x, path + (k,))
        else:
            yield path + (k,), x


def _key(segs):
    out = ""
    for i, s in enumerate(segs):
        if isinstance(s, int):
            out += f"[{s}]"
        elif re.search(r'[.\[\]"]', s):
            out += "[" + json.dumps(s, ensure_ascii=False) + "]"
        else:
            out += s if i == 0 else "." + s
    return out


def _all_leaves(v, path=()):
    if isinstance(v, dict) and v:
        for k, x in v.items():
            yield from _all_leaves(x, path + (k,))
    elif isinstance(v, list) and v:
        for i, x in enumerate(v):
            yield from _all_leaves(x, path + (i,))
    elif path:
        yield path, v


def _keep_arrays(v):
    out = {}

    def walk(x, prefix):
        for k, y in x.items():
            key = f"{prefix}.{k}" if prefix else k
            if isinstance(y, dict):
                walk(y, key)
            else:
                out[key] = _keep_list(y) if isinstance(y, list) else y

    walk(v, "")
    return out


def _keep_list(xs):
    return [_keep_arrays(x) if isinstance(x, dict) else (_keep_list(x) if isinstance(x, list) else x) for x in xs]


def test_flatten_api_objects(spark, tables):
    got = Counter((r.doc_id, tuple(r.path), _canon(r.value)) for r in J.flatten_api_objects(spark, tables).collect())
    want = Counter(
        (d, p, json.dumps(x, sort_keys=True)) for d, v in _objects(tables).items() for p, x in _object_leaves(v)
    )
    assert got == want


def test_flatten_api_indexed(spark, tables):
    got = Counter((r.doc_id, r.key, _canon(r.value)) for r in J.flatten_api_indexed(spark, tables).collect())
    want = Counter((d, _key(p), json.dumps(x, sort_keys=True)) for d, v in _objects(tables).items() for p, x in _all_leaves(v))
    assert got == want


def test_flatten_keep_arrays(spark, tables):
    got = {r.doc_id: json.loads(r.flat) for r in J.flatten_keep_arrays(spark, tables).collect()}
    want = {d: _keep_arrays(v if isinstance(v, dict) else {"root": v}) for d, v in _bodies(tables).items()}
    assert got == want


def test_unflatten_restores_documents(spark, tables):
    got = {r.doc_id: json.loads(r.doc) for r in J.unflatten_api_docs(spark, tables).collect()}
    assert got == _objects(tables)


def test_api_key_tree_edges(spark, tables):
    got = {(tuple(r.node_path), r.name, tuple(r.parent_path) if r.parent_path else None) for r in J.api_key_tree_edges(spark, tables).collect()}
    want = set()
    for v in _objects(tables).values():
        for p, _ in _all_leaves(v):
            keys = tuple(s for s in p if isinstance(s, str))
            for i in range(1, len(keys) + 1):
                want.add((keys[:i], keys[i - 1], keys[: i - 1] or None))
    assert got == want


def test_api_key_hierarchy_json(spark, tables):
    nodes = {tuple(r.node_path) for r in J.api_key_tree_edges(spark, tables).collect()}

    def render(path):
        kids = sorted((n for n in nodes if len(n) == len(path) + 1 and n[: len(path)] == path), key=lambda n: n[-1].encode())
        return {"name": path[-1], "children": [render(k) for k in kids]}

    got = {r.root: json.loads(r.doc) for r in J.api_key_hierarchy_json(spark, tables).collect()}
    assert got == {n[0]: render(n) for n in nodes if len(n) == 1}


def _edges(tables):
    return pd.read_parquet(os.path.join(tables, "node_edges.parquet"))


def _reachable(edges, max_depth=64):
    pairs = {(n, p) for n, p in zip(edges.name, edges.parent) if n is not None}
    children = {}
    for n, p in pairs:
        if p is not None:
            children.setdefault(p, set()).add(n)
    roots = {n for n, p in pairs if p is None}
    out, frontier = set(), [(r,) for r in roots]
    while frontier:
        nxt = []
        for path in frontier:
            assert len(path) - 1 <= max_depth
            out.add(path)
            for c in children.get(path[-1], ()):
                nxt.append(path + (c,))
        frontier = nxt
    return out


def test_build_hierarchy(spark, tables):
    got = Counter((tuple(r.path), r.node, r.root, r.depth) for r in J.build_hierarchy(spark, tables).collect())
    want = Counter((p, p[-1], p[0], len(p) - 1) for p in _reachable(_edges(tables)))
    assert got == want


def test_hierarchy_json(spark, tables):
    edges = _edges(tables)
    first = {}
    for s, n, p in zip(edges.seq, edges.name, edges.parent):
        if n is not None:
            key = (n, None if p is None or (isinstance(p, float)) else p)
            first[key] = min(first.get(key, s), s)
    paths = _reachable(edges)

    def render(path):
        kids = [p for p in paths if len(p) == len(path) + 1 and p[: len(path)] == path]
        kids.sort(key=lambda k: (first[(k[-1], k[-2])], k[-1]))
        return {"name": path[-1], "children": [render(k) for k in kids]}

    got = {r.root: json.loads(r.doc) for r in J.hierarchy_json(spark, tables).collect()}
    assert got == {p[0]: render(p) for p in paths if len(p) == 1}


def test_hierarchy_depth_limit_fails_clearly(spark):
    # A made-up chain of 5 edges checked against a limit of 3.
    edges = spark.createDataFrame(
        [(1, "a", None), (2, "b", "a"), (3, "c", "b"), (4, "d", "c"), (5, "e", "d")], "seq long, name string, parent string"
    )
    from tidemark.operators.hierarchy import build_hierarchy

    with pytest.raises(Exception, match="max_depth 3"):
        build_hierarchy(edges, max_depth=3).collect()


def test_depth_costs_no_shuffles(spark):
    """Documents of 150 levels are rebuilt in one shuffle, like shallow ones."""
    deep = value = {}
    for level in range(150):
        value["b"] = [level, {"a.c": None}, {}] if level % 3 else {"x": "é"}
        value = value["b"][2] if level % 3 else value["b"]
    docs = spark.createDataFrame([(1, json.dumps(deep)), (2, "{}"), (3, '{"a": {"b": []}}')], "doc_id long, body string")
    accepted = D.parse_documents(docs, "doc_id", "body")[0]
    leaves = D.all_leaves(accepted)
    rebuilt = D.assemble(leaves)
    plan = rebuilt._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert {r["doc_id"]: json.loads(r["doc"]) for r in rebuilt.collect()} == {1: deep, 3: {"a": {"b": []}}}
    whole = D.with_empty_documents(rebuilt, accepted)
    assert {r["doc_id"]: r["doc"] for r in whole.where("doc_id > 1").collect()} == {2: "{}", 3: '{"a":{"b":[]}}'}
