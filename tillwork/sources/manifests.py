"""Manifests that track the data files of each table in a published folder."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from tillwork.sources.locations import Location


@dataclass(frozen=True)
class Manifest:
    """Metadata for one release of a folder. Release 0 means nothing has been published yet.

    ``tables`` maps each table to its data paths, such as month partitions and later appends.
    ``batch_id`` is set by streaming jobs to the last micro-batch included in the release.
    ``jobs`` lists the maintenance jobs that have been applied to the tables.
    """

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    batch_id: int | None = None
    jobs: frozenset[str] = frozenset()


def read_manifest(folder: Location) -> Manifest:
    """Read the manifest of the folder's latest release."""
    number = _find_latest_release_number(folder)
    if number == 0:
        return Manifest()
    content = json.loads(_manifest_file(folder, number).read_text())
    tables = {
        name: [
            folder.uri + path[1:] if path.startswith("./") else path for path in paths
        ]
        for name, paths in content["tables"].items()
    }
    return Manifest(
        number, tables, content["batch_id"], frozenset(content.get("jobs", []))
    )


def write_manifest(folder: Location, manifest: Manifest) -> None:
    """Commit a release. Paths inside the folder are stored as relative, so it can be moved."""
    prefix = f"{folder.uri}/"
    tables = {
        name: [
            f"./{path.removeprefix(prefix)}" if path.startswith(prefix) else path
            for path in paths
        ]
        for name, paths in sorted(manifest.tables.items())
    }
    content = {
        "tables": tables,
        "batch_id": manifest.batch_id,
        "jobs": sorted(manifest.jobs),
    }
    _manifest_file(folder, manifest.number).create_text(json.dumps(content, indent=2))


def manifest_pattern(folder: Location) -> str:
    """Return a glob that matches the folder's manifests, excluding temporary files."""
    return f"{folder.uri}/_releases/*.json"


def _manifest_file(folder: Location, number: int) -> Location:
    return folder / f"_releases/{number:08d}.json"


def _find_latest_release_number(folder: Location) -> int:
    """Use exponential search to avoid listing all releases. Relies on consecutive numbering."""
    low, high = 0, 1
    while _manifest_file(folder, high).exists():
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        if _manifest_file(folder, mid).exists():
            low = mid
        else:
            high = mid
    return low
