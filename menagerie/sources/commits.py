"""Commit log for atomically adding newly written Parquet directories to a table."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame

from menagerie.sources.inputs import MAX_FILE_AGE
from menagerie.sources.location import Location


class CommitLog:
    """A log of numbered JSON commit files that track a table's active paths under ``data/``.

    Each commit stores the full table state, and the highest version is the current one.
    """

    def __init__(self, table_dir: Location) -> None:
        self._folder = table_dir

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its state, or ``(0, {})`` if there are no commits."""
        upper = 1
        while self._file(upper).exists():
            upper *= 2
        # Streams commit so often that a binary search is faster than listing the directory.
        version = bisect_left(
            range(1, upper),
            True,
            lo=upper // 2,
            key=lambda n: not self._file(n).exists(),
        )
        return version, json.loads(self._file(version).read_text()) if version else {}

    def publish(self, state: dict[str, Any], after: int) -> None:
        """Commit a new state. Fails if another writer has committed since version ``after``."""
        temp_file = self._folder / f"commits/draft-{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(state))
        temp_file.move_to(self._file(after + 1))

    def watch(self) -> DataFrame:
        """Return a stream of each commit's JSON ``state``, starting from the first commit."""
        commits_dir = self._folder / "commits"
        commits_dir.make_folder()
        reader = commits_dir.spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        return reader.text(commits_dir.pattern, pathGlobFilter="*.json").toDF("state")

    def new_data_path(self) -> str:
        """Return a unique table-relative data path, invisible to readers until committed."""
        return f"data/{uuid.uuid4().hex}"

    def unused_folders(self, paths_in_use: Iterable[str]) -> list[str]:
        """List data directories containing none of the given paths, for retention cleanup."""
        in_use = {"/".join(path.split("/")[:2]) for path in paths_in_use}
        return [
            (self._folder / path).uri
            for path in self._folder.glob("data/*")
            if path not in in_use
        ]

    def _file(self, version: int) -> Location:
        return self._folder / f"commits/{version:010d}.json"
