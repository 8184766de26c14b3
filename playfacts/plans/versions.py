"""Which folders make up a keyed table.

A keyed table keeps each bucket of keys in a folder that is never changed once written.
A version is one small file that names the folder of every bucket.  Publishing it is a single
rename, so a reader sees the old table or the new one, whenever a writer stops.
Folders that no version needs any more stay; :func:`unused_folders` names them for the upkeep.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from playfacts.plans.storage import _hadoop_path, read_text, write_text

_VERSIONS = "_versions"


class ConcurrentWrite(RuntimeError):
    """Another writer has published a version since this one read the table."""


@dataclass
class Version:
    """A version of a table: its number, 0 before the first, the folder of each bucket, and how much of the input it holds."""

    number: int = 0
    folders: dict[int, str] = field(default_factory=dict)
    holds: str | int | None = None

    def paths(self) -> list[str]:
        """The fewest folders to read: one if a single write made all buckets."""
        roots = {folder.rsplit("/", 1)[0] for folder in self.folders.values()}
        return list(roots) if len(roots) == 1 else list(self.folders.values())


def _numbers(spark: SparkSession, location: str) -> list[int]:
    fs, path = _hadoop_path(spark, f"{location}/{_VERSIONS}")
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))


def current(spark: SparkSession, location: str) -> Version:
    """The latest version."""
    numbers = _numbers(spark, location)
    if not numbers:
        return Version()
    stored = json.loads(read_text(spark, f"{location}/{_VERSIONS}/{numbers[-1]}.json"))
    return Version(numbers[-1], {int(bucket): folder for bucket, folder in stored["folders"].items()}, stored["holds"])


def new_folder(location: str) -> str:
    """Where a writer puts the buckets of its version."""
    return f"{location}/data-{uuid.uuid4().hex}"


def publish(spark: SparkSession, location: str, after: int, folders: dict[int, str], holds: str | int | None = None) -> None:
    """Make ``folders`` the table, if ``after`` is still the number of its latest version."""
    target = f"{location}/{_VERSIONS}/{after + 1}.json"
    draft = f"{location}/{_VERSIONS}/draft-{uuid.uuid4().hex}"
    write_text(spark, draft, json.dumps({"folders": folders, "holds": holds}))
    fs, source = _hadoop_path(spark, draft)
    _, path = _hadoop_path(spark, target)
    if fs.exists(path) or not fs.rename(source, path):
        fs.delete(source, False)
        raise ConcurrentWrite(f"version {after + 1} of {location} exists")


def unused_folders(spark: SparkSession, location: str) -> list[str]:
    """Data folders of which the latest version needs no bucket: old versions and stopped writes."""
    fs, path = _hadoop_path(spark, location)
    used = {folder.rsplit("/", 2)[-2] for folder in current(spark, location).folders.values()}
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return [f"{location}/{name}" for name in sorted(names) if name.startswith("data-") and name not in used]
