"""The run time of a job: what the caller names, else the present."""

from __future__ import annotations

from datetime import datetime, timezone

from ledgerline.functions.timestamps import utc

_held: datetime | None = None


def run_time(given: datetime | None = None) -> datetime:
    """``given`` as UTC, or the held time, or the present."""
    return utc(given or _held or datetime.now(timezone.utc))


def hold_run_time(at: datetime | None) -> None:
    """Let every run that names no time count as run at ``at``, so that repeated runs give equal output; None ends it."""
    global _held
    _held = at
