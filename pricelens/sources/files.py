"""Single files with names of their own, read and written by tasks.

Spark names the files it writes itself.  Where others expect a file per row,
such as a folder of covers, tasks write them straight to the shared folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; local ones may be given as file:/path."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = folder.removeprefix("file:")
    system, path = fs.FileSystem.from_uri(folder)
    return system, path.rstrip("/")


def stored_names(names: DataFrame, folder: str) -> DataFrame:
    """The rows of ``names`` (column file_name) whose file is in ``folder``."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        for batch in batches:
            found = system.get_file_info([f"{path}/{name}" for name in batch["file_name"].to_pylist()])
            yield batch.filter(pa.array([info.type == fs.FileType.File for info in found], pa.bool_()))

    return names.select("file_name").mapInArrow(look, "file_name string")


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's content as file_name, unless such a file exists; return how many rows there are.

    A file appears under its name only when it is complete, so a task that is
    run again finds it there or writes it anew.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        system.create_dir(path, recursive=True)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"], strict=True):
                if system.get_file_info(f"{path}/{name}").type == fs.FileType.NotFound:
                    part = f"{path}/.{uuid.uuid4().hex}.part"
                    with system.open_output_stream(part) as out:
                        out.write(content.as_buffer())
                    system.move(part, f"{path}/{name}")
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["files"])

    return (files.select("file_name", "content").mapInArrow(write, "files bigint")
            .agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0])
