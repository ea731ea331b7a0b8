"""Redelivered documents and field profiles, on documents made up for the tests."""

import json

from matchlake.sources.documents import field_profile


def document(key, updated=None, teams=(), name="Euro 2024", **more):
    doc = {"_id": {"$oid": key}, "name": name, "matches": [{"team1": a, "team2": b} for a, b in teams], **more}
    return json.dumps(doc | ({"updated": {"$date": updated}} if updated else {}))


def test_field_profile(spark):
    docs = ['{"a": {"$x": 1, "y": []}, "m": [{"s": [1, 2.0, "3", null]}, {"s": [true, 1e3]}, {}], "e": {}}', '{"a": null, "m": [7]}',
            '{"m": [7], "a": null}', None]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in field_profile(spark.createDataFrame([(d,) for d in docs], "doc string").repartition(2)).collect()}
    assert found == {
        ("a", "object"): (1, 1), ("a", "null"): (2, 2), ("a.$x", "integer"): (1, 1), ("a.y", "array"): (1, 1), ("e", "object"): (1, 1),
        ("m", "array"): (3, 3), ("m[]", "object"): (3, 1), ("m[]", "integer"): (2, 2), ("m[].s", "array"): (2, 1),
        ("m[].s[]", "integer"): (1, 1), ("m[].s[]", "number"): (2, 1), ("m[].s[]", "string"): (1, 1), ("m[].s[]", "null"): (1, 1),
        ("m[].s[]", "boolean"): (1, 1)}
