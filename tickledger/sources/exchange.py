"""Swap staged files into a table's directory, replacing existing files or partitions.

A swap takes multiple renames and can be interrupted after any of them. Marker files in the staging
directory tell the next writer how to resume it, and tell readers where to find the data until then.
"""

import uuid

from tickledger.sources.files import REPLACED, Location

_STAGING_DIR = "_rewriting"
# One marker per entry to replace. The suffix prevents readers from treating it as data.
_REPLACES, _MARKER_ENDING = "_replaces", ".marker"
_VERIFIED_MARKER = "_verified"
_SWAPPED_MARKER = "_exchanged"


class Exchange:
    """A resumable swap of a table's files.

    New files are written to `staging`, inside the table directory. Old files are archived in
    `retired`, alongside it.
    """

    def __init__(self, table: Location, run_id: str | None = None):
        run_id = run_id or uuid.uuid4().hex
        parent_dir, _, name = table.path.rpartition("/")
        self.table = table
        self.staging = table / f"{_STAGING_DIR}/{run_id}"
        self.retired = Location(table.spark, f"{parent_dir}/{REPLACED}/{run_id}/{name}")

    @classmethod
    def unfinished(cls, table: Location) -> "Exchange | None":
        """Return the in-progress swap, if any. Writers complete it before starting their own."""
        for run_id in (table / _STAGING_DIR).names():
            staging = table / f"{_STAGING_DIR}/{run_id}"
            if (
                not (staging / _SWAPPED_MARKER).exists()
                and (staging / _VERIFIED_MARKER).exists()
            ):
                return cls(table, run_id)
        return None

    def begin(self, replaced_entries: list[str]) -> None:
        """Write the markers that make the staged files supersede the given table entries."""
        for entry in replaced_entries:
            (self.staging / _REPLACES / (entry + _MARKER_ENDING)).create_marker()
        (self.staging / _VERIFIED_MARKER).create_marker()

    def finish(self) -> None:
        """Run the pending renames, moving each new partition in right after archiving the old."""
        for entry in self._not_yet_retired():
            if (self.table / entry).exists():
                (self.table / entry).move_to(self.retired / entry)
            if (self.staging / entry).exists():
                (self.staging / entry).move_to(self.table / entry)
        for entry in list_data_entries(self.staging):
            (self.staging / entry).move_to(self.table / entry)
        (self.staging / _SWAPPED_MARKER).create_marker()

    def present_paths(self) -> dict[str, list[str]]:
        """Return the data paths to read mid-swap, keyed by base path (table or staging)."""
        active_entries = sorted(
            set(list_data_entries(self.table)) - set(self._not_yet_retired())
        )
        entries = {
            self.table.path: active_entries,
            self.staging.path: list_data_entries(self.staging),
        }
        return {
            base: [f"{base}/{name}" for name in names]
            for base, names in entries.items()
            if names
        }

    def _not_yet_retired(self) -> list[str]:
        marked = (
            name.removesuffix(_MARKER_ENDING)
            for name in (self.staging / _REPLACES).names()
        )
        return sorted(set(marked) - set(self.retired.names()))


def list_data_entries(directory: Location) -> list[str]:
    """List data files and partition directories, skipping hidden and metadata entries."""
    return [name for name in directory.names() if not name.startswith(("_", "."))]
