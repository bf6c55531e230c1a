"""Gathering the small files that many appends leave in a versioned table.

Run it between the jobs that write the table: ``python -m atrium.plans.compaction <table>...``.
"""

from __future__ import annotations

import argparse

from atrium.session import build_session
from atrium.sources.versioned import VersionedTable


def compact(table: VersionedTable) -> set[str]:
    """Rewrite each multi-directory partition into one directory and return the partition names.

    The new version has the same rows and metadata, so streaming readers are unaffected.
    """
    manifest = table.current() or {"folders": {}}
    fragmented = {
        name for name, folders in manifest["folders"].items() if len(folders) > 1
    }
    if fragmented:
        df = table.read(partitions=fragmented)
        table.replace_partitions(df, fragmented, manifest["notes"], adds_rows=False)
    return fragmented


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", nargs="+", help="folders of versioned tables")
    for path in parser.parse_args().tables:
        print(
            f"{path}: rewrote {len(compact(VersionedTable(build_session(), path)))} partition(s)"
        )
