"""Topic jobs over records that lie in a folder of several files."""

from datetime import datetime, timezone

import pytest

from rillflow.plans import topics
from tests.streams import write_part

AT = datetime(2024, 1, 1, tzinfo=timezone.utc)


@pytest.fixture
def folder(scratch):
    # Made-up messages and readings; the third message is broken.
    values = [b"sensor_1,100,1.5", b"sensor_2,100,2.5", b"sensor_1,?", b"sensor_1,200,4.0"]
    for n, value in enumerate(values):
        write_part(scratch, "sensor_message", [("sensor-readings", 0, n, None, value, AT, 0)], n)
    write_part(scratch, "sensor_reading", [("sensor_1", 101, 1.0, 0), ("sensor_2", 100, 2.5, 1)], 0)
    return scratch


@pytest.mark.parametrize("job, columns, expected", [
    (topics.kafka_csv_relay, ["source_offset", "value"], [(0, "sensor_1,1.5"), (3, "sensor_1,4.0")]),
    (topics.kafka_string_source, ["offset", "value"],
     [(0, "sensor_1,100,1.5"), (1, "sensor_2,100,2.5"), (2, "sensor_1,?"), (3, "sensor_1,200,4.0")]),
    (topics.sensor_input_drift, ["id", "readings", "compared", "median_difference", "greatest_difference"],
     [("sensor_1", 2, 2, 1.75, 3.0), ("sensor_2", 1, 1, 0.0, 0.0)]),
    (topics.sensor_message_ingest, ["id", "temperature", "offset"],
     [("sensor_1", 1.5, 0), ("sensor_1", 4.0, 3), ("sensor_2", 2.5, 1)]),
    (topics.sensor_message_quarantine, ["offset", "raw_value", "reason"], [(2, "sensor_1,?", "unparsable")]),
])
def test_records_of_all_files_are_read(spark, folder, job, columns, expected):
    assert sorted(tuple(r) for r in job(spark, folder).select(*columns).collect()) == expected
