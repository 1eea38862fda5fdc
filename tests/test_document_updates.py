"""Updates between versions of a document, on made-up responses."""

import json
from decimal import Decimal
from functools import partial

from tidemark.plans.document_jobs import updates_of


parse = partial(json.loads, parse_int=Decimal, parse_float=Decimal)


def leaves(value, path=()):
    """Leaves of a parsed document by dotted key; the top is none itself."""
    inner = value.items() if isinstance(value, dict) else list(enumerate(value)) if isinstance(value, list) else ()
    if path and not inner:
        return {".".join(path): value}
    return {k: v for name, x in inner for k, v in leaves(x, (*path, str(name))).items()}


def test_small_changes(spark):
    bodies = [
        (1, "/a", '{"n":1.50,"s":"7","l":[],"x":{"y":{}},"gone":null,"big":1e3}'),
        (2, "/a", '{"a.b":1}'),
        (3, "/b", "{}"),
        (4, "/a", "[1]"),
        (5, "/a", '{"n":1.5,"s":7,"l":[{"k":"q\\"\\u00e9"}],"x":{"y":{}},"big":1000}'),
        (6, "/a", '{"n":1.5,"s":7.0,"l":[{"k":"q\\"\\u00e9"}],"x":{"y":{}},"big":1000}'),
        (7, None, '{"t":true,"z":0.10}'),
        (8, "/b", '{"a":1,"a":2}'),
    ]
    got = {r.doc_id: r[1:] for r in updates_of(spark.createDataFrame(bodies, "doc_id long, endpoint string, body string")).collect()}
    assert got == {
        1: ("/a", None, {"n": "1.5", "s": "7", "l": "[]", "x.y": "{}", "gone": None, "big": "1000"}, []),
        3: ("/b", None, {}, []),
        5: ("/a", 1, {"s": "7", "l.0.k": 'q"é'}, ["gone", "l"]),
        6: ("/a", 5, {}, []),
        7: (None, None, {"t": "true", "z": "0.1"}, []),
    }


def test_numbers_with_exponents_are_written_out(spark):
    numbers = ["1.5e-12", "2.5e-12", "1.2345678901234e-4", "-1.25e28", "1e30", "6.02214076e23", "1.2345678e4", "0e5", "-7.5E+1"]
    rows = [(i, "/a", f'{{"n":{n}}}') for i, n in enumerate(numbers)]
    got = updates_of(spark.createDataFrame(rows, "doc_id long, endpoint string, body string")).orderBy("doc_id").collect()
    assert [r.set_fields["n"] for r in got] == [
        "0.0000000000015", "0.0000000000025", "0.00012345678901234", "-12500000000000000000000000000", "1" + 30 * "0",
        "602214076000000000000000", "12345.678", "0", "-75",
    ]


def test_updates_lead_to_the_next_response(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/api_docs.parquet").where("endpoint is not null")
    bodies = {r.doc_id: r.body for r in rows.collect()}
    updates = updates_of(rows).collect()
    assert updates
    for row in updates:
        before = leaves(parse(bodies[row.previous_id])) if row.previous_id is not None else {}
        after = leaves(parse(bodies[row.doc_id]))
        same = lambda k: k in before and type(before[k]) is type(after[k]) and before[k] == after[k]
        assert set(row.set_fields) == {k for k in after if not same(k)}
        assert row.unset_fields == sorted(set(before) - set(after))
