"""Binary files that tasks write to, and read from, a folder all of them share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or plain path, as Spark writes them."""
    if uri.startswith("file:/"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write a file under a name of its own and give it its final name when it is
    whole.  A task that runs again writes the same bytes and replaces the file,
    so readers never see a part of one."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    draft = f"{path}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        yield out
    system.move(draft, f"{path}/{name}")


def open_file(folder: str, name: str) -> BinaryIO:
    system, path = locate(folder)
    return system.open_input_file(f"{path}/{name}")


def write_blocks(rows: DataFrame, folder: str, block_rows: int) -> list[str]:
    """Write rows as Arrow files of at most ``block_rows`` to a shared folder, so that
    tasks can take them one after the other; returns the files' names."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held, number, names = [], 0, []

        def close() -> None:
            nonlocal held, number
            names.append(f"{part:06d}-{number:06d}.arrow")
            with new_file(folder, names[-1]) as out, pa.ipc.new_file(out, held[0].schema) as file:
                for batch in held:
                    file.write_batch(batch)
            held, number = [], number + 1

        for batch in batches:
            while batch.num_rows:
                room = block_rows - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if held[-1].num_rows == room:
                    close()
        if held:
            close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["name"])

    return sorted(r["name"] for r in rows.mapInArrow(write, "name string").collect())


def read_block(folder: str, name: str) -> pa.Table:
    with open_file(folder, name) as file:
        return pa.ipc.open_file(file).read_all()
