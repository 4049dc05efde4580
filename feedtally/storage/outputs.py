"""Versioned outputs at fixed paths that expose only the latest committed data.

Spark's overwrite mode deletes a table before writing the new one, so a failed job loses the data.
Here, each write goes to a staging directory and is then renamed into place, while the data it
replaces is moved to the history directory:

    tbl_cpe/part-00000.parquet               the only data visible to readers
    _history/tbl_cpe/staged-3f9c.../         an in-progress or failed write
    _history/tbl_cpe/superseded-2/           data replaced by version 2
    _history/tbl_cpe/versions/2.json

Renames are recorded in a write-ahead log, so if a job fails mid-commit, the next access to the
output completes them. Published files are never deleted. Each output supports one job at a time.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from feedtally.storage.folders import Location, OwnFolder, get_location_lock

HISTORY = "_history"
_VERSIONS = "versions"

# The (source, target) paths of a rename, relative to the warehouse root.
Move = tuple[str, str]


@dataclass(frozen=True)
class Version:
    """Metadata for one version of an output. `moves` lists the renames that commit it."""

    number: int = 0
    moves: list[Move] = field(default_factory=list)
    schema: dict | None = None
    partition_by: str | None = None
    properties: dict[str, int] = field(default_factory=dict)
    deliveries: dict[str, int] = field(default_factory=dict)


class Output:
    """A named set of files, such as a report or a model, stored under `root`."""

    def __init__(self, warehouse: Location, name: str):
        self._warehouse = warehouse
        self.root = warehouse / name
        self._history = warehouse / f"{HISTORY}/{name}"

    def exists(self) -> bool:
        return self._current().number > 0

    def path(self) -> str:
        """Return the directory containing the current files. It is the same for every version."""
        self._existing()
        return self.root.uri

    def replace_files(self, write_fn: Callable[[str], None]) -> str:
        """Stage files with `write_fn`, replace the output with them and return the output path."""
        before = self._current()
        staging_dir = self._stage(write_fn)
        self.publish(before, self.swap_moves(before, staging_dir))
        return self.root.uri

    def superseded(self) -> list[str]:
        """List the directories of previous versions and of failed or in-progress writes."""
        self._current()
        names = (name for name in self._history.children() if name != _VERSIONS)
        return [f"{self._history.uri}/{name}" for name in names]

    def swap_moves(
        self, before: Version, staging_dir: Location, subdir: str = ""
    ) -> list[Move]:
        """Return the renames that replace the output, or just `subdir`, with the staged files."""
        current = self.root / subdir
        staged = staging_dir / subdir
        backup = self._history / f"superseded-{before.number + 1}" / subdir
        return [
            self.move(*move)
            for move in ((current, backup), (staged, current))
            if move[0].exists()
        ]

    def move(self, source: Location, target: Location) -> Move:
        prefix = f"{self._warehouse.uri}/"
        return source.uri.removeprefix(prefix), target.uri.removeprefix(prefix)

    def publish(self, before: Version, moves: list[Move], **changes: object) -> None:
        """Commit the version that follows `before`: log it as pending, then apply its renames."""
        version = replace(before, number=before.number + 1, moves=moves, **changes)
        with get_location_lock(self.root):
            if self._pointer(version.number).exists():
                raise FileExistsError(
                    f"another job has written {self.root.uri} meanwhile"
                )
            if not before.number and self.root.exists():
                raise FileExistsError(
                    f"{self.root.uri} was not written by this library"
                )
            self._pointer(version.number, "pending").create_text(
                json.dumps(asdict(version))
            )
            self._complete(version)

    def _stage(self, write_fn: Callable[[str], None]) -> OwnFolder:
        staging_dir = OwnFolder.below(self._history, "staged")
        write_fn(staging_dir.uri)
        return staging_dir

    def _complete(self, version: Version) -> None:
        for source, target in version.moves:
            if not (destination := self._warehouse / target).exists():
                (self._warehouse / source).move_to(destination)
        self._pointer(version.number, "pending").move_to(self._pointer(version.number))

    def _pointer(self, version_number: int, suffix: str = "json") -> Location:
        return self._history / f"{_VERSIONS}/{version_number}.{suffix}"

    def _current(self) -> Version:
        with get_location_lock(self.root):
            # Versions are contiguous, so exponential search avoids listing a long history.
            latest, step = 0, 1
            while step:
                if self._pointer(latest + step).exists():
                    latest, step = latest + step, step * 2
                else:
                    step //= 2
            if (pending := self._pointer(latest + 1, "pending")).exists():
                self._complete(_read_version(pending))
                latest += 1
        return _read_version(self._pointer(latest)) if latest else Version()

    def _existing(self) -> Version:
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"nothing has been published at {self.root.uri}")
        return version


def _read_version(version_file: Location) -> Version:
    return Version(**json.loads(version_file.read_text()))
