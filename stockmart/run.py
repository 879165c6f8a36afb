"""Run context for a load. The actor and clock are a job's only non-table inputs."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the tables' timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """The actor and clock used to populate a load's audit columns.

    Pass a fixed clock to make a load reproducible.
    """

    actor: str
    clock: Callable[[], datetime] = utc_now

    @property
    def today(self) -> date:
        return self.clock().date()
