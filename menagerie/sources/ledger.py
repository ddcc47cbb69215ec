"""Per-entity ledger: the full history of loaded lines, with their source file and load time."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from menagerie.functions.times import as_utc, is_between
from menagerie.operators.frames import union_all
from menagerie.sources.commits import CommitLog
from menagerie.sources.inputs import LEDGER_SCHEMA
from menagerie.sources.lake import has_label
from menagerie.sources.location import Location
from menagerie.sources.parquet import read_folders, select_from_folders


@dataclass(frozen=True)
class Load:
    """Metadata for one load: the Parquet directories of its rows and their ``source_file`` values.

    ``newest``, if known, is an upper bound on ``loaded_at``. ``batch`` is the streaming batch name,
    and ``own_label`` identifies the files extracted by the run that loaded them. Rows loaded on
    ``withdrawn_days`` are soft-deleted: they remain in storage but are excluded from the ledger.
    """

    rows: str
    files: str
    newest: str | None = None
    batch: str | None = None
    is_adopted: bool = False
    own_label: str | None = None
    withdrawn_days: Sequence[str] = field(default_factory=list)

    @property
    def in_force(self) -> str:
        """SQL predicate that excludes soft-deleted rows."""
        return " AND ".join(
            ["true", *(f"date(loaded_at) != '{d}'" for d in self.withdrawn_days)]
        )

    def ends_by(self, cutoff: datetime | None) -> bool:
        """Return whether all rows are known to have been loaded at or before ``cutoff``."""
        if cutoff is None or self.newest is None:
            return False
        return datetime.fromisoformat(self.newest) <= as_utc(cutoff)


class Ledger:
    """A snapshot of the ledger taken at construction, plus changes made through this instance.

    Commits use optimistic concurrency control: they fail if another writer has committed in the
    meantime, so concurrent loads cannot both append the same file.
    """

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self._log = CommitLog(folder)
        self._version, state = self._log.latest()
        self.loads = [Load(**entry) for entry in state.get("loads", [])]

    def read(
        self, after: datetime | None = None, before: datetime | None = None
    ) -> DataFrame:
        """Read the rows loaded between ``after`` and ``before``, both exclusive and optional.

        Earlier loads are pruned before file listing, so daily runs stay fast as the ledger grows.
        """
        df = self._in_force(load for load in self.loads if not load.ends_by(after))
        return df.filter(is_between("loaded_at", after, before))

    def versions(
        self, after: datetime | None = None, before: datetime | None = None
    ) -> DataFrame:
        """Read rows for staging. If a run loaded its own extract, ``is_own`` flags those rows."""
        return _with_is_own_flag(self.read(after, before), self.own_labels(after))

    def watch(self) -> DataFrame:
        """Stream the ``position`` of each committed load, with at-least-once delivery."""
        position_expr = (
            "json_array_length(get_json_object(state, '$.loads')) - 1 AS position"
        )
        return self._log.watch().selectExpr(position_expr).filter("position >= 0")

    def versions_at(self, positions: Iterable[int]) -> DataFrame:
        """Return ``versions`` for the loads at the given positions."""
        loads = [self.loads[position] for position in positions]
        labels = [load.own_label for load in loads if load.own_label]
        return _with_is_own_flag(self._in_force(loads), labels)

    def own_labels(self, after: datetime | None = None) -> list[str]:
        """Return each load's ``own_label``, if set, skipping loads that end by ``after``."""
        return [
            load.own_label
            for load in self.loads
            if load.own_label and not load.ends_by(after)
        ]

    def withdraw(self, load_date: date) -> DataFrame:
        """Soft-delete the rows loaded on ``load_date`` and return them, even on repeated calls.

        Their source files remain marked as loaded, and later loads on that date are unaffected.
        """

        def mark_withdrawn(load: Load) -> Load:
            if (
                load.newest and not load.newest.startswith(day)
            ) or day in load.withdrawn_days:
                return load
            return replace(load, withdrawn_days=[*load.withdrawn_days, day])

        day = load_date.isoformat()
        if (loads := list(map(mark_withdrawn, self.loads))) != self.loads:
            self.commit(loads)
        df = self.read_loads(load for load in loads if day in load.withdrawn_days)
        return df.filter(df.loaded_at.cast("date") == load_date)

    def read_loads(self, loads: Iterable[Load]) -> DataFrame:
        """Read all rows of the given loads, whether or not they are committed."""
        return read_folders(self.folder, [load.rows for load in loads], LEDGER_SCHEMA)

    def last_load_time(self) -> datetime | None:
        """Return the latest load time or None, ignoring adopted tables and withdrawn loads."""
        load_times = (
            load.newest
            for load in self.loads
            if load.newest and not load.withdrawn_days
        )
        return max(map(datetime.fromisoformat, load_times), default=None)

    def loaded_files(self) -> DataFrame:
        """Return the ``source_file`` of every loaded file. The result may contain duplicates."""
        return read_folders(
            self.folder, [load.files for load in self.loads], "source_file string"
        )

    def select_statement(self) -> str:
        """Build a SQL query over the ledger's rows, for use in a catalog view definition."""
        scans = {
            cond: select_from_folders(
                self.folder, [load.rows for load in loads], LEDGER_SCHEMA
            )
            for cond, loads in _group_loads_by_condition(self.loads).items()
        }
        selects = (
            f"SELECT * FROM ({scan}) WHERE {cond}" for cond, scan in scans.items()
        )
        return " UNION ALL ".join(selects)

    def create(self) -> None:
        """Create an empty ledger if it does not exist."""
        if not self._version:
            self.commit([])

    def adopt(self, external_table: Location) -> None:
        """Initialize the ledger from a Parquet table, which is read in place and never modified."""
        if self.loads:
            raise FileExistsError(f"the ledger {self.folder} already holds rows")
        self.append(Load(external_table.uri, external_table.uri, is_adopted=True))

    def new_data_path(self) -> str:
        """Return an output path for the next load, relative to ``folder``."""
        return self._log.new_data_path()

    def append(self, load: Load) -> None:
        """Atomically commit a load whose data has already been written."""
        self.commit([*self.loads, load])

    def commit(self, loads: Sequence[Load]) -> None:
        """Commit a new ledger version containing exactly the given loads."""
        self._log.publish(
            {"loads": [asdict(load) for load in loads]}, after=self._version
        )
        self._version, self.loads = self._version + 1, list(loads)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by interrupted loads. The ledger never deletes them."""
        return self._log.unused_folders(
            p for load in self.loads for p in (load.rows, load.files)
        )

    def _in_force(self, loads: Iterable[Load]) -> DataFrame:
        groups = _group_loads_by_condition(loads)
        return union_all(
            self.read_loads(group).filter(cond) for cond, group in groups.items()
        )


def _with_is_own_flag(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    return df.withColumn("is_own", has_label(df.source_file, labels)) if labels else df


def _group_loads_by_condition(loads: Iterable[Load]) -> dict[str, list[Load]]:
    """Group loads by ``in_force`` predicate so they can share a scan. Return at least one group."""
    groups: dict[str, list[Load]] = {}
    for load in loads:
        groups.setdefault(load.in_force, []).append(load)
    return groups or {"true": []}
