"""Column profiles don't gather the values of a column in one task; all rows are made up for the tests."""

from __future__ import annotations

import pyarrow as pa

from roadlens.operators import profile as PR


def test_smallest_rows_of_a_part_are_few():
    def batch(values):
        return pa.RecordBatch.from_pylist([{"g": "a" if i % 2 else None, "v": v} for i, v in enumerate(values)],
                                          pa.schema({"g": pa.string(), "v": pa.int64()}))

    kept = pa.Table.from_batches(PR._smallest_rows([batch(list(range(100, 0, -1))), batch([]), batch([3, None, 50])],
                                                   "g", ["v"], 2))
    assert kept.to_pylist() == [{"g": None, "v": 2}, {"g": None, "v": 3}, {"g": "a", "v": None}, {"g": "a", "v": 1}]


def test_nan_is_the_largest_number(spark):
    rows = spark.createDataFrame([("g", v) for v in (float("nan"), 2.0, None, 1.0)], "g string, v double")
    assert [r.v for r in PR.bottom_k(rows, "g", "v", 3).orderBy("v").collect()] == [None, 1.0, 2.0]


def test_profile_doesn_t_move_values_by_column(spark, capsys):
    table = spark.createDataFrame([("b", 1), ("a", 2)], "name string, n int")
    profile = PR.column_profile({"t": table}, samples=1)
    profile.explain()
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan and not any("SortMergeJoin" in line and "LeftSemi" in line for line in plan.splitlines())
    assert {r["column"]: r.samples for r in profile.collect()} == {"name": ["a"], "n": None}


def test_counted_values_carry_no_names(spark):
    """A task holds every distinct value that it counts, so names, which repeat, aren't beside each."""
    table = spark.createDataFrame([("b", 1)], "name string, n int")
    rows = PR._stacked_values({"first": table, "second": table}).collect()
    assert sorted(tuple(r) for r in rows) == [(0, "b"), (1, "1"), (2, "b"), (3, "1")]


def test_profile_of_every_kind_of_number_and_of_missing_values(spark):
    rows = [(0.1, 2 ** 53 + 1, "1.50", -0.0, None, "7"), (0.1, 2 ** 53 + 1, "1.50", -0.0, None, "7"), (None, None, None, 1e300, None, None), (2.5, 3, "-2.25", 1.5, None, "")]
    table = (spark.createDataFrame(rows, "f float, l long, d string, x double, none int, s string")
             .selectExpr("f", "l", "cast(d as decimal(10, 2)) d", "x", "none", "s"))
    profile = {(r.table, r.column): r for r in PR.column_profile({"t": table, "u": table.where("false")}).collect()}
    for name in ("f", "l", "d", "x", "none"):
        # over the numbers themselves
        low, high, mean = table.selectExpr(f"min(cast({name} as double))", f"max(cast({name} as double))", f"avg(cast({name} as double))").first()
        found = profile["t", name]
        assert (found.min, found.max) == (low, high) and (found.mean == mean or abs(found.mean - mean) <= 1e-12 * abs(mean)) and found.samples is None
    assert [(r.non_null, r.nulls, r.distinct_values) for r in (profile["t", name] for name in ("f", "x", "none", "s"))] == [
        (3, 1, 2), (4, 0, 3), (0, 4, 0), (3, 1, 2)]
    assert profile["t", "s"].samples == ["", "7"] and profile["t", "s"].mean is None
    assert all(r.non_null == r.nulls == r.distinct_values == 0 for (name, _), r in profile.items() if name == "u")
    assert profile["u", "s"].samples == []
