"""Reporting periods: whole UTC days and a slot width in minutes."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Period:
    """Days ``start`` to ``until``, both included, cut into ``minutes``-wide slots."""

    start: dt.date
    until: dt.date
    minutes: int = 15

    def __post_init__(self):
        if self.minutes < 1:
            raise ValueError("slot width must be at least one minute")
        if self.until < self.start:
            raise ValueError(f"until ({self.until}) is before start ({self.start})")

    @property
    def days(self) -> int:
        return (self.until - self.start).days + 1

    @property
    def end(self) -> dt.date:
        """The day after ``until``: its midnight closes the period."""
        return self.until + dt.timedelta(days=1)

    def each_day(self):
        for i in range(self.days):
            yield self.start + dt.timedelta(days=i)


def parse_date(text: str | dt.date) -> dt.date:
    return text if isinstance(text, dt.date) else dt.date.fromisoformat(text)
