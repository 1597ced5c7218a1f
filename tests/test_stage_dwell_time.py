"""Stage dwell time on a hand-built feed, worked out by hand."""

import datetime as dt
from decimal import Decimal

from pipelens.plans.feed_history import stage_dwell_time


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def test_stays_copies_nulls_and_reentry(spark):
    rows = [
        # A: Prospecting (copied export) for 2 days, Engaging 2.5 days -> 2 whole days, then Won and still there.
        ("A", ts(1), "Prospecting"),
        ("A", ts(1), "Prospecting"),
        ("A", ts(2), "Prospecting"),
        ("A", ts(3), "Engaging"),
        ("A", ts(5, 12), "Won"),
        # B: no stage for 1 day, Engaging 4 days, back to no stage and still there.
        ("B", ts(1), None),
        ("B", ts(2), "Engaging"),
        ("B", ts(6), None),
        # C: Engaging 1 day, Prospecting 1 day, Engaging again 6 days, then Lost.
        ("C", ts(1), "Engaging"),
        ("C", ts(2), "Prospecting"),
        ("C", ts(3), "Engaging"),
        ("C", ts(9), "Lost"),
        # D: seen once.
        ("D", ts(4), "Lost"),
    ]
    feed = spark.createDataFrame(rows, "opportunity_id string, extract_ts timestamp, deal_stage string")
    got = {r["Stage"]: tuple(r)[1:] for r in stage_dwell_time(feed).collect()}
    assert got == {
        "Prospecting": (2, 0, Decimal("1.5"), Decimal("1.5")),
        "Engaging": (4, 0, Decimal("3.3"), Decimal("3.0")),
        "Won": (0, 1, None, None),
        "Lost": (0, 2, None, None),
        None: (1, 1, Decimal("1.0"), Decimal("1.0")),
    }
