"""Find stale data left at a published location by earlier versions and interrupted runs.

The library only deletes data that it wrote during the current run. Other data may have external readers or owners,
so it is only listed for an operator to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

from tastevote.filesystem import FileSystem
from tastevote.sources.store import Snapshot, open_snapshot


def find_superseded_folders(snapshot: Snapshot) -> list[str]:
    """Return the topmost non-empty data folders at a location that contain no referenced data.

    The result may include folders being written by an in-progress run that has not published yet.
    """
    fs = FileSystem(snapshot.spark, snapshot.location)
    referenced = _referenced_folders(snapshot)
    ancestors = _ancestor_folders(referenced)

    def iter_unreferenced(parent: str) -> Iterator[str]:
        for name in fs.list_names(f"{snapshot.location}/{parent}", only_folders=True):
            if (folder := f"{parent}/{name}") not in referenced:
                yield from (
                    iter_unreferenced(folder)
                    if folder in ancestors
                    else [f"{snapshot.location}/{folder}"]
                )

    return sorted(filter(fs.size, iter_unreferenced("data")))


def find_nested_locations(snapshot: Snapshot) -> list[str]:
    """Return the subfolders that are published locations themselves, such as the two models of a retraining run."""
    fs = FileSystem(snapshot.spark, snapshot.location)
    folders = (
        f"{snapshot.location}/{name}"
        for name in fs.list_names(snapshot.location, only_folders=True)
    )
    return sorted(folder for folder in folders if fs.exists(f"{folder}/versions"))


def remove_intermediate_folders(snapshot: Snapshot) -> None:
    """Delete the intermediate folders that this run wrote before `snapshot` and that are no longer referenced."""
    fs = FileSystem(snapshot.spark, snapshot.location)
    for folder in snapshot.own_folders - _referenced_folders(snapshot):
        fs.remove(f"{snapshot.location}/{folder}")


def _referenced_folders(snapshot: Snapshot) -> set[str]:
    """Return folders referenced by `snapshot` or its parent location, which may have republished an earlier version."""
    parent_location, _, name = snapshot.location.rstrip("/").rpartition("/")
    parent_references = open_snapshot(
        snapshot.spark, parent_location or "."
    ).used_folders
    return snapshot.used_folders | {
        path.partition("/")[2]
        for path in parent_references
        if path.startswith(f"{name}/")
    }


def _ancestor_folders(folders: set[str]) -> set[str]:
    return {
        folder.rsplit("/", depth)[0]
        for folder in folders
        for depth in range(1, folder.count("/") + 1)
    }
