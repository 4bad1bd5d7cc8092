"""Lag of a running streaming query, read from its own progress reports.

Kafka sources report, per micro-batch, the offsets processed up to (``endOffset``)
and the newest offsets available (``latestOffset``), per topic and partition. The
difference is how many messages the query still has to read: the live counterpart of
the commit-log based ``consumer_lag`` job.
"""

from __future__ import annotations

import json


def _offsets(value) -> dict:
    if value is None:
        return {}
    return json.loads(value) if isinstance(value, str) else dict(value)


def progress_lag(progress: dict | None) -> list[dict]:
    """Rows of (source, topic, partition, end_offset, latest_offset, lag) from one
    progress report (``StreamingQuery.lastProgress``); empty before the first batch or
    for sources that do not report offsets per partition."""
    rows = []
    for source in (progress or {}).get("sources", []):
        end, latest = _offsets(source.get("endOffset")), _offsets(source.get("latestOffset"))
        for topic, partitions in latest.items():
            if not isinstance(partitions, dict):
                continue
            done = end.get(topic, {}) if isinstance(end.get(topic), dict) else {}
            for partition, newest in partitions.items():
                processed = done.get(partition)
                rows.append({"source": source.get("description"), "topic": topic, "partition": int(partition),
                             "end_offset": processed, "latest_offset": newest,
                             "lag": None if processed is None else newest - processed})
    return sorted(rows, key=lambda r: (r["topic"], r["partition"]))


def query_lag(query) -> list[dict]:
    """:func:`progress_lag` of a running query's latest progress."""
    return progress_lag(query.lastProgress)
