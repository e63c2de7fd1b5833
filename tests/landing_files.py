"""Landing folders for stream tests: the raw flights cut into files in load order."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def write_parts(flights_path: str, folder: str, parts: int, first: int = 0, last: int | None = None) -> list[str]:
    """Write parts ``first`` up to ``last`` of ``parts`` equal row ranges as Parquet files.

    Rows are stored in load order, so each file holds later loads than the one
    before; files are named so that listing order is load order.
    """
    table = pq.read_table(flights_path)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    written = []
    for i in range(first, parts if last is None else last):
        chunk = table.slice(i * size, size)
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path)
        written.append(path)
    return written
