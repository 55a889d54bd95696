"""Sandbox copies of a snapshot, for running loads without modifying the original."""

from collections.abc import Sequence
from functools import partial

from cartload.plans.lakehouse import Lakehouse
from cartload.session import run_concurrently
from cartload.sources.files import write_files
from cartload.sources.snapshot import Snapshot
from cartload.spec import Dataset
from cartload.storage.scratch import create_scratch_folder


def create_sandbox(
    snapshot: Snapshot, tables: Sequence[Dataset] = (), uploads: Sequence[Dataset] = ()
) -> Lakehouse:
    """Create a lakehouse with a unique database name in the shared scratch space.

    It is seeded with copies of the stored ``tables`` and the pending files for ``uploads``.
    """
    root = create_scratch_folder(snapshot.spark)
    lakehouse = Lakehouse.below(
        root, database=f"sandbox_{root.name.lower().replace('-', '_')}"
    )
    tasks = [
        partial(lakehouse.table(dataset).replace, snapshot.stored(dataset))
        for dataset in tables
    ]
    if uploads:
        pending_df = snapshot.uploads(*(dataset.name for dataset in uploads))
        tasks.append(partial(write_files, pending_df, lakehouse.raw))
    run_concurrently(snapshot.spark, lambda task: task(), tasks)
    return lakehouse
