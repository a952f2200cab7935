"""Writing small landed CSV files for tests."""

from __future__ import annotations

import calendar
import datetime as dt
import os

CALLOUT_HEADER = ",Date,Shift,Unit,Number_Needed,Reason,Facility,Filled"
STAFF_HEADER = ",FName,LName,Credentials,DateAvailable,Shift,Unit,Phone,SSN,HrsThisYear,AvgWeeklyHrs"


def land(root: str, relative: str, lines: list[str], when: dt.datetime, crlf: bool = False) -> str:
    """Write ``lines`` as file ``root/relative`` with modification time ``when`` (UTC)."""
    path = os.path.join(root, relative)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as handle:
        handle.write(("\r\n" if crlf else "\n").join(lines))
    stamp = calendar.timegm(when.timetuple()) + when.microsecond / 1e6
    os.utime(path, (stamp, stamp))
    return path


def staff_line(index: int, ssn: str, hours, weekly=40, unit="ICU", shift="Day", first="Ann") -> str:
    # Made-up person; only the fields the tests look at vary.
    h = "" if hours is None else str(hours)
    return f"{index},{first},Tester,RN,2024-01-05,{shift},{unit},(555) 555-0100,{ssn},{h},{weekly}"
