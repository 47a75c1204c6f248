"""Atomic folder writes: data is written to a hidden staging path, then renamed.

Like Spark's streaming checkpoints, this requires a file system with atomic renames.
"""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from tillstream import filesystem

Writer = Callable[[str], None]

_VERSION_PREFIX = "version-"


def _split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    parent, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    return parent, name


def _stage(spark: SparkSession, target: str, write: Writer) -> str:
    """Write to a hidden staging folder next to the target and return its path. Clean up on failure."""
    parent, _ = _split_path(spark, target)
    staging_folder = filesystem.ManagedFolder(
        spark, f"{parent}/_staging-{uuid.uuid4().hex}"
    )
    try:
        write(staging_folder.path)
    except Exception:
        staging_folder.remove()
        raise
    return staging_folder.path


def commit_folder(spark: SparkSession, target: str, write: Writer) -> bool:
    """Atomically create the target with `write(path)` unless it exists. Return True if this call wrote it."""
    if filesystem.exists(spark, target):
        return False
    filesystem.rename(spark, _stage(spark, target, write), target)
    return True


def replace_folder(spark: SparkSession, target: str, write: Writer) -> None:
    """Replace the target with the output of `write(path)`.

    The old data stays readable until the new data is fully written. It is then retained for rollback
    in the hidden `_replaced` folder next to the target. The swap takes two renames; after a crash
    between them, the next replacement or `finish_replacement` completes it.
    """
    finish_replacement(spark, target)
    filesystem.rename(
        spark, _stage(spark, target, write), _incoming_path(spark, target)
    )
    finish_replacement(spark, target)


def finish_replacement(spark: SparkSession, target: str) -> None:
    """Swap in the target's fully written replacement, if one is pending."""
    if not filesystem.exists(spark, _incoming_path(spark, target)):
        return
    if filesystem.exists(spark, target):
        parent, name = _split_path(spark, target)
        filesystem.rename(
            spark, target, f"{parent}/_replaced/{uuid.uuid4().hex}/{name}"
        )
    filesystem.rename(spark, _incoming_path(spark, target), target)


def _incoming_path(spark: SparkSession, target: str) -> str:
    parent, name = _split_path(spark, target)
    return f"{parent}/_incoming-{name}"


class VersionedFolder:
    """A folder of immutable versions, each stored in a numbered subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._written: dict[int, filesystem.ManagedFolder] = {}

    def path_of(self, version: int) -> str:
        """Return the path of a version."""
        return f"{self._path}/{_VERSION_PREFIX}{version}"

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = filesystem.list_children(self._spark, self._path)
        version_names = (name for name in names if name.startswith(_VERSION_PREFIX))
        return sorted(int(name.removeprefix(_VERSION_PREFIX)) for name in version_names)

    def latest(self, before: int | None = None) -> str | None:
        """Return the path of the latest version (below `before`, if given), or None if there is none."""
        versions = [
            version for version in self.numbers() if before is None or version < before
        ]
        return self.path_of(versions[-1]) if versions else None

    def current(self) -> str:
        """Return the path of the latest version, raising FileNotFoundError if there is none."""
        path = self.latest()
        if path is None:
            raise FileNotFoundError(f"nothing has been written to {self._path} yet")
        return path

    def commit(self, version: int, write: Writer) -> bool:
        """Write a version unless it exists. Return True if this call wrote it."""
        path = self.path_of(version)
        if filesystem.exists(self._spark, path):
            return False
        folder = filesystem.ManagedFolder(self._spark, path)
        filesystem.rename(self._spark, _stage(self._spark, path, write), path)
        self._written[version] = folder
        return True

    def expire(self, keep: int = 2) -> None:
        """Delete the versions written by this instance, except for the latest `keep`."""
        self.discard(sorted(self._written)[:-keep])

    def discard(self, versions: Iterable[int]) -> None:
        """Delete the given versions, skipping any that this instance did not write."""
        for version in self._written.keys() & versions:
            self._written.pop(version).remove()
