"""Parquet tables with atomic commits.

Spark cannot merge into plain Parquet, and a failed overwrite loses the table. Each write therefore
goes to a new directory, a *segment*, and then commits the list of active segments. Upserts are
merge-on-read: only the incoming batch is written, and superseded rows are dropped by an anti join
at read time. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import collect_list, expr, struct
from pyspark.sql.types import StructType

from menagerie.sources.commits import CommitLog
from menagerie.sources.location import Location
from menagerie.sources.parquet import read_folders, select_from_folders

# Column recording the table version that wrote each row or delete key.
VERSION = "_version"

Notes = Mapping[str, str]


@dataclass(frozen=True)
class Segment:
    """A data directory; ``replaces`` is a directory of keys whose earlier rows are deleted."""

    rows: str
    row_count: int
    replaces: str | None = None


@dataclass(frozen=True)
class State:
    """Table state after ``version`` commits. ``notes`` is metadata that tracks writer progress."""

    version: int
    schema: str | None
    keys: Sequence[str] = ()
    segments: Sequence[Segment] = ()
    notes: Notes = field(default_factory=dict)

    @property
    def row_paths(self) -> list[str]:
        return [segment.rows for segment in self.segments]

    @property
    def key_paths(self) -> list[str]:
        return [segment.replaces for segment in self.segments if segment.replaces]

    @property
    def row_schema(self) -> str:
        return f"{self.schema}, {VERSION} int"

    @property
    def key_schema(self) -> str:
        key_fields = [f for f in StructType.fromDDL(self.schema) if f.name in self.keys]
        return f"{StructType(key_fields).toDDL()}, {VERSION} int"

    @property
    def is_replaced(self) -> str:
        """SQL join condition matching a row (``stored``) to a newer delete key (``ended``)."""
        keys_match = " AND ".join(
            f"stored.`{key}` = ended.`{key}`" for key in self.keys
        )
        return f"{keys_match} AND stored.{VERSION} < ended.{VERSION}"


class Table:
    """A versioned Parquet table. With a declared schema, it reads as empty until first written."""

    def __init__(self, folder: Location, schema: str | None = None) -> None:
        self.folder = folder
        self._log = CommitLog(folder)
        self._declared_schema = schema

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even if it has no rows."""
        return self._state().version > 0

    def note(self, key: str) -> str | None:
        """Return the latest metadata value for ``key``. Notes are committed with the data."""
        return self._state().notes.get(key)

    def columns(self) -> list[str]:
        """Return the column names."""
        return StructType.fromDDL(self._readable_state().schema).names

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        return self._rows(self._readable_state())

    def read_with_replaced(self) -> DataFrame:
        """Scan the table without the anti join. The result may include superseded rows."""
        state = self._readable_state()
        return read_folders(self.folder, state.row_paths, state.schema)

    def select_statement(self) -> str:
        """Build the SQL equivalent of ``read``, for use in a catalog view definition."""
        state = self._readable_state()
        sql = f"({select_from_folders(self.folder, state.row_paths, state.row_schema)}) AS stored"
        if state.key_paths:
            deletes_sql = select_from_folders(
                self.folder, state.key_paths, state.key_schema
            )
            sql += f" ANTI JOIN ({deletes_sql}) AS ended ON {state.is_replaced}"
        return f"SELECT * EXCEPT ({VERSION}) FROM {sql}"

    def append(self, df: DataFrame, notes: Notes | None = None) -> int:
        """Append ``df`` and return the number of rows written."""
        state = self._state_for(df)
        segment = self._write(df, state)
        self._commit(state, [segment] if segment.row_count else [], notes)
        return segment.row_count

    def overwrite(self, df: DataFrame, notes: Notes | None = None) -> int:
        """Replace the table's data, schema and notes, and return the number of rows written."""
        state = State(self._state().version, _schema_ddl(df))
        segment = self._write(df, state)
        self._commit(state, [segment] if segment.row_count else [], notes)
        return segment.row_count

    def overwrite_and_collect(self, df: DataFrame) -> list[Row]:
        """Overwrite with a small DataFrame (e.g. test results), collecting it during the write."""
        observation = Observation()
        self.overwrite(
            df.observe(observation, collect_list(struct(*df.columns)).alias("rows"))
        )
        return observation.get["rows"]

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        replaces: DataFrame | None = None,
        notes: Notes | None = None,
    ) -> int:
        """Delete existing rows whose key appears in ``replaces``, and insert all rows of ``df``.

        ``replaces`` defaults to ``df``; pass deduplicated keys if many rows share a key. Keys
        containing a null never match. Returns the number of rows inserted.
        """
        state = self._state_for(df)
        if state.key_paths and list(state.keys) != list(keys):
            self.compact()
            state = self._state()
        segment = self._write(df, state)
        if state.segments:
            deletes = (
                segment
                if replaces is None
                else self._write(replaces.select(*keys), state)
            )
            segment = replace(
                segment, replaces=deletes.rows if deletes.row_count else None
            )
        has_changes = segment.row_count or segment.replaces
        self._commit(replace(state, keys=keys), [segment] if has_changes else [], notes)
        return segment.row_count

    def compact(self, above: int = 1) -> None:
        """Merge the segments into one if there are more than ``above``, so reads need no join."""
        state = self._state()
        if len(state.segments) > above:
            self._commit(
                replace(state, segments=()), [self._write(self._rows(state), state)]
            )

    def unused_folders(self) -> list[str]:
        """List directories that are no longer referenced. The table never deletes them."""
        state = self._state()
        return self._log.unused_folders(state.row_paths + state.key_paths)

    def _state(self) -> State:
        version, metadata = self._log.latest()
        if not version:
            return State(0, self._declared_schema)
        return State(
            **{**metadata, "segments": [Segment(**seg) for seg in metadata["segments"]]}
        )

    def _readable_state(self) -> State:
        state = self._state()
        if state.schema is None:
            raise FileNotFoundError(f"the table {self.folder} has not been written yet")
        return state

    def _state_for(self, df: DataFrame) -> State:
        state = self._state()
        if state.schema is None:
            return replace(state, schema=_schema_ddl(df))
        expected = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(state.schema)
        }
        if dict(df.dtypes) != expected:
            raise ValueError(
                f"{self.folder} holds ({state.schema}), not ({_schema_ddl(df)})"
            )
        return state

    def _commit(
        self, state: State, added: Sequence[Segment], notes: Notes | None = None
    ) -> None:
        notes = {**state.notes, **(notes or {})}
        state = replace(state, segments=[*state.segments, *added], notes=notes)
        self._log.publish(
            asdict(replace(state, version=state.version + 1)), after=state.version
        )

    def _write(self, df: DataFrame, state: State) -> Segment:
        path = self._log.new_data_path()
        metrics = Observation()
        versioned = df.selectExpr("*", f"{state.version + 1} AS {VERSION}")
        versioned.observe(metrics, expr("count(*) AS n")).write.parquet(
            (self.folder / path).uri
        )
        return Segment(path, metrics.get["n"])

    def _rows(self, state: State) -> DataFrame:
        if not state.key_paths:
            return read_folders(self.folder, state.row_paths, state.schema)
        stored_df = read_folders(self.folder, state.row_paths, state.row_schema).alias(
            "stored"
        )
        deletes_df = self._ended_keys(state).alias("ended")
        return stored_df.join(deletes_df, expr(state.is_replaced), "left_anti").drop(
            VERSION
        )

    def _ended_keys(self, state: State) -> DataFrame:
        return read_folders(self.folder, state.key_paths, state.key_schema)


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
