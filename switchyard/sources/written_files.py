"""Files written one by one from within tasks, for outputs that must keep their own names and exact contents."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame


def open_output(folder: str, name: str) -> NativeFile:
    """A new file in a folder on any file system that Arrow knows (local, HDFS, object stores); an older one is replaced."""
    system, path = fs.FileSystem.from_uri(folder.removeprefix("file:") if folder.startswith("file:") else folder)
    system.create_dir(path, recursive=True)
    return system.open_output_stream(f"{path}/{name}")


def write_files(files: DataFrame, folder: str) -> None:
    """Write every row of ``files`` (name, content: string) as a UTF-8 file. A task that runs again writes the same files again."""

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"], strict=True):
                with open_output(folder, name) as out:
                    out.write(content.encode())
            yield pd.DataFrame({"files": [len(batch)]})

    files.select("name", "content").mapInPandas(task, "files long").write.format("noop").mode("overwrite").save()
