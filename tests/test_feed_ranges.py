"""How a feed is cut into ranges for the workers."""

import random

from rillflow.sources.feed import FeedStreamReader, feed_ranges
from tests.streams import write_part


def test_gaps_between_positions_make_no_ranges(scratch):
    for part in range(3):
        write_part(scratch, "sensor_reading", [("s", 0, 1.0, part * 10**12 + n) for n in range(10)], part)
    reader = FeedStreamReader(None, {"path": f"{scratch}/sensor_reading.parquet", "range_rows": "5"})
    ranges = [(r.start, r.end) for r in reader.partitions(reader.initialOffset(), reader.latestOffset())]
    assert ranges == [(p * 10**12 + n, p * 10**12 + n + 5) for p in range(3) for n in (0, 5)]


def test_every_position_lies_in_one_range():
    luck = random.Random(5)
    for _ in range(300):
        groups = []
        for _ in range(luck.randint(1, 6)):
            low = luck.randint(0, 200)
            groups.append((low, low + luck.randint(0, 60), luck.randint(1, 100)))
        start, end = luck.randint(0, 50), luck.randint(100, 270)
        ranges = feed_ranges(groups, start, end, luck.randint(1, 50))
        covered = [p for a, b in ranges for p in range(a, b)]
        held = {p for low, high, _ in groups for p in range(max(low, start), min(high + 1, end))}
        assert len(covered) == len(set(covered)) and set(covered) == held
