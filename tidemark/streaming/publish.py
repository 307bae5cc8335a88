"""Folders that any reader can use while a stream adds to them, each row exactly once.

Spark's file sink keeps a log of the files that count, which other readers
don't know.  Here a micro-batch is first written aside, as the epoch of an
``EpochTable``.  Its files are then moved into the folder under names that
follow from the epoch and the written file.  A batch that is replayed after
a stop finds its epoch written, and moves only the files still left there.
"""

from __future__ import annotations

from tidemark.streaming.epochs import EpochTable
from tidemark.workspace import HadoopFs


def publish_epoch(staged: EpochTable, epoch: int, folder: str) -> int:
    """Move the files written for ``epoch`` into ``folder``, in the same subfolders; return their number.

    A file is moved whole, so a reader sees all of its rows or none.  Files
    already there are left alone: one with the same name is the same file,
    which an interrupted move on a store without renames may have copied.
    """
    source = staged.folder_of(epoch)
    if source is None:
        raise ValueError(f"epoch {epoch} has not been written to {staged.path}")
    fs, moved = HadoopFs(staged.spark, source), 0
    for name in fs.list_files(source):
        subfolder, _, file = name.rpartition("/")
        if file.startswith(("_", ".")):
            continue
        target = "/".join(p for p in (folder.rstrip("/"), subfolder, f"batch-{epoch:012d}-{file}") if p)
        if not fs.exists(target):
            fs.move(f"{source}/{name}", target)
            moved += 1
    return moved
