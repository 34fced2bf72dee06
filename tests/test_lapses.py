"""Lapse alerts over several deliveries, with a restart between them."""

from __future__ import annotations

from decimal import Decimal

from dispensary.session import fresh_folder
from dispensary.streaming.lapses import stream_lapse_alerts
from tests.helpers import sale, star_of, ts


def test_each_lapse_gives_one_alert(spark):
    landing, state = fresh_folder(spark, "landing"), fresh_folder(spark, "lapses")
    deliveries = [
        # Customer 1 buys twice at one time, customer 2 exactly 90 days later, customer 3 only once.
        [sale(1, "2024-01-01 10:00", 1, 1, "5"), sale(2, "2024-01-01 10:00", 2, 1, "1"), sale(3, "2024-01-01 10:00", 1, 2, None),
         sale(4, "2024-01-02 10:00", 1, 3, "7")],
        [sale(5, "2024-03-31 10:00", 1, 2, "3"), sale(6, "2024-03-31 10:01", 1, 4, "1")],
        [sale(7, "2024-04-01 10:00", 1, 4, "1")],  # exactly when customer 3 is due: not yet past
        [sale(8, "2024-12-01 10:00", 1, 1, "2"), sale(9, "2023-12-30 10:00", 1, 1, "100")],  # and one that comes late
        [sale(10, "2025-06-01 10:00", 1, 9, "1")],
    ]
    first = (1, ts("2024-01-01 10:00"), ts("2024-03-31 10:00"), Decimal(6))
    third = (3, ts("2024-01-02 10:00"), ts("2024-04-01 10:00"), Decimal(7))
    want = [[], [first], [first], None, None]
    for k, rows in enumerate(deliveries):
        star_of(spark, rows).sales.coalesce(1).write.parquet(f"{landing}/{k}")
        got = sorted(tuple(r) for r in stream_lapse_alerts(spark, f"{landing}/*", state).collect())
        assert want[k] is None or got == want[k]
    assert got == sorted([
        first, third,
        (2, ts("2024-03-31 10:00"), ts("2024-06-29 10:00"), Decimal(3)),
        (4, ts("2024-04-01 10:00"), ts("2024-06-30 10:00"), Decimal(2)),
        (1, ts("2024-12-01 10:00"), ts("2025-03-01 10:00"), Decimal(108)),
    ])
    assert stream_lapse_alerts(spark, f"{landing}/*", state).count() == len(got)
