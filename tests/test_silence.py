"""Hosts that stop reporting."""

import datetime as dt
import itertools
from quayside.streaming.silence import merge_spans


def test_spans_merge_in_any_order():
    for ticks in itertools.permutations([0, 5, 10, 21, 30]):
        spans = []
        for tick in ticks:
            spans = merge_spans(spans + [(tick, tick)], 10)
        assert spans == [(0, 10), (21, 30)]


def _expected(readings, seconds=1200):
    """Silences by a plain walk over every host's ticks."""
    ticks = {}
    for r in readings.select("host", "tick").distinct().collect():
        ticks.setdefault(r.host, []).append(r.tick)
    latest = max(max(t) for t in ticks.values())
    found = set()
    for host, times in ticks.items():
        times.sort()
        for last, back in zip(times, times[1:] + [None]):
            gap = int(((back or latest) - last).total_seconds())
            if gap > seconds:
                found.add((host, last, back, gap))
    return found
