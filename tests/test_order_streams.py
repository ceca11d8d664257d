"""Lines matched with late orders, and sessions that late orders extend, open or join, on invented orders."""

from __future__ import annotations

import datetime as dt

from starmart import schemas as S
from starmart.streaming.orders import SESSION, append_matches, join_sessions, read_matches, read_stream

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1)


def test_a_late_order_joins_two_sessions(spark):
    at = lambda d: START + d * DAY
    tick = dt.timedelta(microseconds=1)
    rows = [(1, at(0), at(10), 3), (1, at(50), at(60), 2), (1, at(35), at(35), 1),  # joined by the order of day 35
            (2, at(0), at(0), 1), (2, at(30), at(30), 1), (2, at(60) + tick, at(61), 4),  # 30 days continue, more don't
            (3, at(0), at(90), 9), (3, at(5), at(5), 1), (3, at(119), at(119), 1), (3, at(5), at(5), 1)]
    got = join_sessions(spark.createDataFrame(rows, SESSION)).select("customer_id", "session_start", "session_end", "orders")
    assert sorted(map(tuple, got.collect())) == [
        (1, at(0), at(60), 6), (2, at(0), at(30), 2), (2, at(60) + tick, at(61), 4), (3, at(0), at(119), 12)]


def test_matches_need_no_rows_in_memory_and_survive_a_repeated_batch(spark, tmp_path):
    # Lines and orders invented for the test; line 1 comes twice, and so does order 10.
    def land(spec, batch, rows):
        spark.createDataFrame(rows, spec.schema).coalesce(1).write.parquet(f"{tmp_path}/{spec.name}/{batch}")

    def run():
        lines, orders = (read_stream(spark, f"{tmp_path}/{s.name}/*", s, 1) for s in (S.ORDER_DETAILS, S.ORDERS))
        query = append_matches(lines, orders, f"{tmp_path}/matches", f"{tmp_path}/checkpoint")
        query.awaitTermination()
        matches = read_matches(spark, f"{tmp_path}/matches").select("order_detail_id", "order_id", "customer_id")
        return query, sorted(tuple(r) for r in matches.collect())

    header = lambda i: tuple({"order_id": i, "customer_id": 7}.get(n) for n in S.ORDERS.names)
    land(S.ORDER_DETAILS, 0, [(1, 10, 5, 1), (2, 11, 5, 1), (3, None, 5, 1)])
    land(S.ORDERS, 0, [header(10)])
    query, got = run()
    assert got == [(1, 10, 7)]
    assert not any(p["stateOperators"] for p in query.recentProgress)
    land(S.ORDER_DETAILS, 1, [(1, 10, 5, 1), (4, 10, 5, 1)])
    land(S.ORDERS, 1, [header(10), header(11)])
    assert run()[1] == [(1, 10, 7), (2, 11, 7), (4, 10, 7)]
    last = max((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda f: int(f.name))
    for mark in (last, last.with_name(f".{last.name}.crc")):  # as after a stop before the batch was marked as done
        mark.unlink()
    assert run()[1] == [(1, 10, 7), (2, 11, 7), (4, 10, 7)]
