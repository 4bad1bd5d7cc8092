"""Live lag from a streaming query's progress report."""

from __future__ import annotations

from barlake.streaming.monitor import progress_lag


def test_lag_per_partition():
    # A made-up progress report in the shape a Kafka source gives.
    progress = {"sources": [{"description": "KafkaV2[Subscribe[md.bars.eod]]",
                             "endOffset": '{"md.bars.eod":{"0":120,"1":95}}',
                             "latestOffset": '{"md.bars.eod":{"0":150,"1":95,"2":7}}'}]}
    rows = progress_lag(progress)
    assert [(r["partition"], r["end_offset"], r["latest_offset"], r["lag"]) for r in rows] == \
        [(0, 120, 150, 30), (1, 95, 95, 0), (2, None, 7, None)]


def test_no_progress_yet_or_file_source():
    assert progress_lag(None) == []
    assert progress_lag({"sources": [{"description": "FileStreamSource", "endOffset": '{"logOffset":3}',
                                      "latestOffset": None}]}) == []
