"""Cloud-specific configuration for the named queries.

A named query takes only a session and a data directory. It reads the sites, salt and dates it
needs from the profile that the application has activated with `use_profile`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from tracekiln.options import Sites, TraceOptions, parse_time, require_choice

DATES = {
    "period_start": "the start of a trace of one period",
    "period_end": "the end of that period",
    "release": "the run date of a release",
    "previous_release": "when the release before it was made",
    "training_end": "the time before which models learn",
    "history_start": "the time from which the demand forecast learns",
    "forecast_start": "the first hour of that forecast",
}


@dataclass(frozen=True)
class Profile:
    """Configuration for one cloud: its `sites`, trace `options` and any of the `DATES`."""

    sites: Sites = field(default_factory=dict)
    options: TraceOptions = field(default_factory=TraceOptions)
    dates: Mapping[str, datetime | str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in self.dates:
            self.date(require_choice(name, DATES, "date"))

    def date(self, name: str) -> datetime:
        if name not in self.dates:
            raise ValueError(f"this query needs the date {name}: {DATES[name]}")
        return parse_time(self.dates[name], name)


_chosen = Profile()


def use_profile(profile: Profile) -> Profile:
    """Activate `profile` for all subsequent named queries and return the previous profile."""
    global _chosen
    previous, _chosen = _chosen, profile
    return previous


def current_profile() -> Profile:
    """Return the active profile. The default has a secret random salt and no sites or dates."""
    return _chosen
