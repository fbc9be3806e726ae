"""Versioned subfolders that become visible to readers only once committed."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from starcast.sources import filesystem

_COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class VersionedFolder:
    """A folder with one subfolder per version: ``<label>-0``, ``<label>-1``, ...

    A writer writes the data and then adds a commit marker. Partial output from an interrupted job
    has no marker, so readers ignore it and the next attempt overwrites it.
    """

    spark: SparkSession
    folder: str
    label: str

    def path(self, version: int) -> str:
        """Return the path of a version, which may not exist yet."""
        return f"{self.folder}/{self.label}-{version}"

    def mark_complete(self, version: int) -> None:
        """Write the commit marker, making the version visible to readers."""
        filesystem.write_text(self.spark, f"{self.path(version)}/{_COMMIT_MARKER}", "")

    def is_complete(self, version: int) -> bool:
        """Return whether the version has a commit marker."""
        return filesystem.exists(self.spark, f"{self.path(version)}/{_COMMIT_MARKER}")

    def latest(self, up_to: int | None = None) -> int | None:
        """Return the latest complete version at or below ``up_to``, or None if there is none."""
        prefix = f"{self.label}-"
        names = filesystem.list_names(self.spark, self.folder)
        versions = [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]
        candidates = sorted(
            (v for v in versions if up_to is None or v <= up_to), reverse=True
        )
        return next(filter(self.is_complete, candidates), None)

    def next_number(self) -> int:
        """Return the number after the latest complete version, or 0 if there is none."""
        latest = self.latest()
        return 0 if latest is None else latest + 1
