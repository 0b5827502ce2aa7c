import random

from quayside.operators.arrival import lateness
from tests.helpers import at, messages


def test_lateness_matches_brute_force_across_blocks(spark):
    # Arrival times made up for the test, some pushed back on purpose.
    rnd = random.Random(7)
    rows = []
    for part in range(3):
        clock = 0.0
        for offset in range(40):
            clock += rnd.uniform(0, 5)
            jitter = -rnd.uniform(0, 60) if rnd.random() < 0.3 else 0.0
            rows.append((clock + jitter, "{}", part, offset))
    df = messages(spark, rows)
    got = {(r.kafka_partition, r.kafka_offset): r.late_seconds for r in lateness(df, block=7).collect()}
    for part in range(3):
        seen = None
        for seconds, _, p, offset in sorted((r for r in rows if r[2] == part), key=lambda r: r[3]):
            ts = at(seconds)
            want = 0.0 if seen is None or seen <= ts else (seen - ts).total_seconds()
            assert abs(got[(p, offset)] - want) < 1e-6
            seen = ts if seen is None or ts > seen else seen
