"""Sequential reference implementations for testing job logic that SQL cannot express."""

import csv
import io
import re
from collections import defaultdict
from datetime import timedelta
from operator import itemgetter

from tests.rows import ADMISSION_FIELDS

_FILE_VERSION_KEY = itemgetter("file_path", "modified_at", "size_bytes", "sha256")


def column_name(raw_name: str) -> str:
    return "_".join(re.findall("[a-z0-9]+", raw_name.lower()))


def read_file(
    path: str, content: bytes
) -> tuple[str, list[str] | None, list[list[str]] | None]:
    """Parse a landing file and return its status, header and data records."""
    if "/" in path or len(path) < 5 or path[-4:].lower() != ".csv":
        return "ignored", None, None
    if not content:
        return "empty", None, None
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "malformed", None, None
    # Append a sentinel line to detect an unclosed quote, which would consume it as part of a field.
    *parsed, last_row = filter(
        None, csv.reader(io.StringIO(text + "\nEND", newline=""))
    )
    header, *records = parsed or [[]]
    if last_row != ["END"] or any(len(record) > len(header) for record in records):
        return "malformed", None, None
    names = set(map(column_name, header))
    checks = {
        "no_rows": not records,
        "duplicate_columns": len(names) < len(header),
        "too_many_columns": len(header) > 200,
        "missing_columns": not names >= set(ADMISSION_FIELDS),
    }
    return (
        next((status for status, failed in checks.items() if failed), "ok"),
        header,
        records,
    )


def parse_landing_records(files: list[dict]) -> list[dict]:
    result = []
    for file in files:
        status, header, records = read_file(file["file_path"], file["file_bytes"])
        for record_no, record in enumerate(records if status == "ok" else [], start=1):
            non_empty_values = {
                column_name(name): value for name, value in zip(header, record) if value
            }
            fields = {
                name: non_empty_values.pop(name, None) for name in ADMISSION_FIELDS
            }
            record_key = {"file_path": file["file_path"], "record_no": record_no}
            result.append(record_key | fields | {"extra_values": len(non_empty_values)})
    return result


def _group_events(events: list[dict], key, time_col: str) -> list[list[dict]]:
    groups = defaultdict(list)
    for event in sorted(events, key=itemgetter(time_col, "event_id")):
        groups[key(event)].append(event)
    return list(groups.values())


def arrivals(events: list[dict]) -> list[dict]:
    arrivals_by_id = {}
    for event in events:
        path = event["dest_path" if event["event_type"] == "moved" else "src_path"]
        is_arrival = event["event_type"] in ("created", "modified", "moved")
        is_file_arrival = is_arrival and not event["is_directory"]
        if is_file_arrival and path and re.fullmatch(r"[^/]+\.csv", path.lower()):
            arrivals_by_id[event["event_id"]] = event | {"file_path": path}
    return list(arrivals_by_id.values())


def debounce(
    events: list[dict], quiet_seconds: float = 2, min_age_seconds: float = 15
) -> list[dict]:
    releases = []
    for group in _group_events(events, itemgetter("file_path"), "seen_at"):
        pending_times = []
        for event, next_event in zip(group, [*group[1:], None]):
            pending_times.append(event["seen_at"])
            if event["modified_at"] is None:
                continue
            due_at = max(
                event["seen_at"] + timedelta(seconds=quiet_seconds),
                event["modified_at"] + timedelta(seconds=min_age_seconds),
            )
            if next_event is None or next_event["seen_at"] >= due_at:
                merge_stats = {
                    "merged_events": len(pending_times),
                    "waiting_since": pending_times[0],
                }
                releases.append(event | merge_stats | {"released_at": due_at})
                pending_times = []
    return releases


def throttle(
    events: list[dict], time_col: str, window_seconds: float = 30, key=_FILE_VERSION_KEY
) -> list[dict]:
    accepted = []
    for group in _group_events(events, key, time_col):
        for index, event in enumerate(group):
            if index and event[time_col] - accepted[-1][time_col] < timedelta(
                seconds=window_seconds
            ):
                accepted[-1]["suppressed_events"] += 1
            else:
                accepted.append(event | {"suppressed_events": 0})
    return accepted
