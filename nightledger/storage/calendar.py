"""Nightly run metadata stored in the warehouse, with environment variable fallbacks for plain tables."""

import os
from dataclasses import asdict, dataclass
from datetime import date, datetime

from nightledger.model import LoadRefused
from nightledger.storage.warehouse import Draft, Snapshot

# Plain tables have no run metadata. These environment variables supply the timestamps in ISO format.
WATERMARK_ENV_VAR = "NIGHTLEDGER_WATERMARK"
RUN_TIME_ENV_VAR = "NIGHTLEDGER_RUN_TIME"
COMPARISON_TIME_ENV_VAR = "NIGHTLEDGER_COMPARISON_TIME"
RETENTION_CUTOFF_ENV_VAR = "NIGHTLEDGER_RETENTION_CUTOFF"

# Keys in ``Snapshot.notes`` for the last loaded day, its run time, and the run history.
LOADED_DAY = "loaded_day"
LOADED_RUN_TIME = "run_time"
RUNS = "runs"


@dataclass(frozen=True)
class RecordedRun:
    """The last day loaded by the end of a run, with warehouse bookmarks from before and after it."""

    day: str
    before: str
    after: str


def get_env_timestamp(env_var: str) -> datetime:
    """Read a timestamp from an environment variable. Raise if it is unset rather than use a default."""
    if env_var not in os.environ:
        raise LoadRefused(
            f"the tables do not tell this time; pass it, or set {env_var}"
        )
    return datetime.fromisoformat(os.environ[env_var])


def get_last_run_time(tables: object) -> datetime:
    """Return the run time of the latest nightly load, falling back to the environment variable."""
    stored_run_time = isinstance(tables, Snapshot) and tables.notes.get(LOADED_RUN_TIME)
    return (
        datetime.fromisoformat(stored_run_time)
        if stored_run_time
        else get_env_timestamp(RUN_TIME_ENV_VAR)
    )


def get_last_loaded_day(snapshot: Snapshot) -> date:
    """Return the last loaded day, or ``date.min`` if nothing has been loaded."""
    return date.fromisoformat(snapshot.notes.get(LOADED_DAY) or date.min.isoformat())


def record_night(draft: Draft, day: date, run_time: datetime) -> None:
    draft.notes |= {LOADED_DAY: day.isoformat(), LOADED_RUN_TIME: run_time.isoformat()}


def record_run(draft: Draft, start_bookmark: str) -> None:
    """Append a completed run that started from ``start_bookmark`` to the run history."""
    run = RecordedRun(draft.notes[LOADED_DAY], start_bookmark, draft.bookmark())
    draft.notes[RUNS] = [
        asdict(recorded) for recorded in (*get_recorded_runs(draft), run)
    ]


def get_recorded_runs(snapshot: Snapshot) -> list[RecordedRun]:
    return [RecordedRun(**run) for run in snapshot.notes.get(RUNS) or ()]


def get_recorded_nights(snapshot: Snapshot) -> dict[date, RecordedRun]:
    """Map each day to the run that loaded it, oldest first. Exclude runs that only loaded late files."""
    runs_by_day: dict[date, RecordedRun] = {}
    for run in get_recorded_runs(snapshot):
        runs_by_day.setdefault(date.fromisoformat(run.day), run)
    return runs_by_day


def get_recorded_night(snapshot: Snapshot, day: date) -> RecordedRun:
    runs_by_day = get_recorded_nights(snapshot)
    if day not in runs_by_day:
        raise LoadRefused(f"the warehouse holds no night of {day}")
    return runs_by_day[day]
