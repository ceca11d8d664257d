"""Dimension history on a hand-made change log of one key.

Changes A at t1, A at t2, NULL at t3 and A at t4: a repeat opens no version,
NULL differs from A, and the staged row opens the log.
"""

from __future__ import annotations

import datetime as dt

from starmart.operators import history as H

T0 = dt.datetime(2019, 1, 1)
T1, T2, T3, T4 = (dt.datetime(2020, 1, d) for d in (1, 2, 3, 4))


def _changes(spark):
    rows = [(11, 7, T1, "A"), (12, 7, T2, "A"), (13, 7, T3, None), (14, 7, T4, "A"),
            (14, 7, T4, "A"),  # delivered twice
            (21, 8, T2, "B")]
    return spark.createDataFrame(rows, "change_id long, k long, changed_at timestamp_ntz, v string")


def test_versions_open_on_real_changes(spark):
    base = spark.createDataFrame([(7, "A")], "k long, v string")
    hist = H.version_history(base, _changes(spark), "k", ["v"]).orderBy("k", "version").collect()
    got = [(r.k, r.version, r.valid_from, r.valid_to, r.is_current, r.v) for r in hist]
    assert got == [
        (7, 1, T0, T3, False, "A"),
        (7, 2, T3, T4, False, None),
        (7, 3, T4, None, True, "A"),
        (8, 1, T2, None, True, "B"),
    ]


def test_lookup_takes_the_version_in_force(spark):
    base = spark.createDataFrame([(7, "A")], "k long, v string")
    hist = H.version_history(base, _changes(spark), "k", ["v"])
    facts = spark.createDataFrame([(1, 7, T3), (2, 7, dt.datetime(2018, 1, 1)), (3, 9, T3), (4, 7, T4)],
                                  "id long, k long, ts timestamp_ntz")
    got = {r.id: r._h_version for r in H.in_force(facts, hist, "k", "ts", True, ["version"]).collect()}
    assert got == {1: 2, 2: None, 3: None, 4: 3}


def test_upsert_keeps_the_latest_change(spark):
    dim = spark.createDataFrame([(7, "old"), (9, "keep")], "k long, v string")
    out = {r.k: r.v for r in H.upsert_latest(dim, _changes(spark), "k", ["v"]).collect()}
    assert out == {7: "A", 8: "B", 9: "keep"}


def test_late_change_is_ordered_by_time_not_arrival(spark):
    dim = spark.createDataFrame([(7, "old")], "k long, v string")
    changes = spark.createDataFrame([(30, 7, T4, "late-but-newest"), (31, 7, T1, "arrived-last")],
                                    "change_id long, k long, changed_at timestamp_ntz, v string")
    out = {r.k: r.v for r in H.upsert_latest(dim, changes, "k", ["v"]).collect()}
    assert out == {7: "late-but-newest"}


def test_scan_agrees_with_the_lookup_for_a_key_with_many_versions(spark):
    """Key 1 has 3,000 versions, key 2 ends, key 3 has a version of no duration; rows sit on and between the changes."""
    day = lambda n: T0 + dt.timedelta(hours=n)
    hist = [(1, i + 1, day(i), day(i + 1) if i < 2999 else None, f"v{i}") for i in range(3000)]
    hist += [(2, 1, day(5), day(9), "a"), (3, 1, day(1), day(2), "b"), (3, 2, day(2), day(2), "c"), (3, 3, day(2), None, None)]
    hist = spark.createDataFrame(hist, "k long, version long, valid_from timestamp_ntz, valid_to timestamp_ntz, v string")
    rows = [(k, day(n / 2)) for k in (0, 1, 2, 3, 4) for n in range(-2, 40)] + [(1, day(n)) for n in range(0, 3100, 7)]
    rows += [(None, day(3)), (1, None), (None, None), (1, day(3)), (1, day(3))]
    facts = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, k long, ts timestamp_ntz")
    want = H.in_force(facts, hist, "k", "ts", True, ["version", "v"])
    got = H.in_force_by_scan(facts, hist, "k", "ts", ["version", "v"])
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert "_kind" not in want.columns and got.where("_h_version > 2000").count() > 100


def test_rows_meet_few_versions_of_a_key_with_a_long_history(spark):
    # Key 1 has 400 versions, one a minute but for a long gap; key 2 has one. Times before and after all of them too.
    minute = "timestampadd(MINUTE, {}, timestamp_ntz'2024-01-01 00:00:00')"
    history = spark.range(400).selectExpr(
        "1L AS k", "id + 1 AS version", minute.format("id + IF(id < 300, 0, 90000)") + " AS valid_from",
        "IF(id < 399, " + minute.format("id + 1 + IF(id + 1 < 300, 0, 90000)") + ", NULL) AS valid_to")
    history = history.unionAll(spark.sql("SELECT 2L, 1L, timestamp_ntz'2024-01-01 00:00:00', CAST(NULL AS timestamp_ntz)"))
    rows = spark.range(-50, 450).selectExpr("id", "explode(array(1L, 2L, 3L, NULL)) AS k", minute.format("id + IF(id < 310, 0, 90000)") + " AS at")
    got = H.in_force(rows, history, "k", "at", True, ["version"]).select("id", "k", "_h_version").collect()
    version = lambda i, k: {1: min(i, 299 if i < 310 else 399) + 1, 2: 1}.get(k) if i >= 0 else None
    assert {(r.id, r.k): r._h_version for r in got} == {(i, k): version(i, k) for i in range(-50, 450) for k in (1, 2, 3, None)}
    assert len(got) == 2000
    placed, listed = H.with_spans(rows, history, "k", "at")
    assert placed.join(listed, ["k", "_span"]).where("k = 1").count() < 500 * 400 / 2
    assert listed.count() <= 2 * history.count()


def test_long_histories_are_put_in_order_once(spark, monkeypatch):
    """Keys whose versions reach over several blocks, from a single ordering of the log."""
    from starmart.operators import history, sequence

    calls, assign = [], sequence.assign_blocks
    monkeypatch.setattr(sequence, "assign_blocks", lambda df, keys, n=None: calls.append(1) or assign(df, keys, 7))
    log = spark.sql("""SELECT if(id < 900, 5, id % 4) AS k, timestamp_ntz '2020-01-01' + make_dt_interval(0, id) AS changed_at,
                       1 AS _src, id AS change_id, id DIV 3 % 2 AS v FROM range(1000)""")
    want, last = {}, {}
    for r in sorted(log.collect(), key=lambda r: r["change_id"]):
        if last.get(r["k"]) != r["v"]:
            want.setdefault(r["k"], []).append(r["changed_at"])
        last[r["k"]] = r["v"]
    got = {(r["k"], r["version"]): (r["valid_from"], r["valid_to"], r["is_current"]) for r in history.versions(log, "k", ["v"]).collect()}
    assert got == {(k, i + 1): (at, ([*starts, None])[i + 1], i + 1 == len(starts))
                   for k, starts in want.items() for i, at in enumerate(starts)}
    assert len(calls) == 1


def test_customer_versions_are_looked_up_once_per_order(spark, monkeypatch):
    from starmart.operators import history
    from starmart.plans import jobs
    from tests.conftest import data_dir

    looked_up, plain = {}, history.in_force

    def in_force(rows, hist, key, *rest):
        looked_up[key] = rows.count()
        return plain(rows, hist, key, *rest)

    monkeypatch.setattr(history, "in_force", in_force)
    lines = jobs.versioned_order_fact(spark, data_dir("sf0.001")).count()
    assert looked_up["customer_id"] < lines / 2 and looked_up["product_id"] == lines
