"""Expected subcategories: accuracy on names that no model has seen, and small inputs."""

from __future__ import annotations

from collections import defaultdict

from souklake.jobs.models import expected_subcategories, misplaced_products

SCHEMA = "product_name string, subcategory string"


def test_names_tell_their_subcategory(spark, mid_dir):
    rows = misplaced_products(spark, mid_dir).collect()
    listed, expected = defaultdict(set), defaultdict(set)
    for r in rows:
        listed[r.product_name].add(r.subcategory)
        expected[r.product_name].add(r.expected_subcategory)
        assert r.misplaced == (r.subcategory != r.expected_subcategory)
    assert all(len(e) == 1 for e in expected.values()) and len(rows) == len({(r.product_name, r.subcategory) for r in rows})
    single = [n for n, s in listed.items() if len(s) == 1]
    assert sum(listed[n] == expected[n] for n in single) >= 0.9 * len(single)


def test_small_and_odd_lists(spark):
    one = spark.createDataFrame([("Phone X", "Phones")], SCHEMA)
    assert [r.expected_subcategory for r in expected_subcategories(one).collect()] == ["Phones"]
    assert expected_subcategories(one.limit(0)).collect() == []
    same = spark.createDataFrame([(f"Phone {k}", "Phones") for k in range(9)], SCHEMA)
    assert [r.expected_subcategory for r in expected_subcategories(same).collect()] == ["Phones"] * 9
    odd = [(f"Phone {k}", "Phones") for k in range(9)] + [(f"Cable {k}", "Cables") for k in range(9)] + [("Cable new", None), (None, "Cables"), ("", "Phones")]
    found = {r.product_name: r.expected_subcategory for r in expected_subcategories(spark.createDataFrame(odd, SCHEMA)).collect()}
    assert found["Cable new"] == "Cables" and found["Phone 3"] == "Phones" and None not in found.values()
