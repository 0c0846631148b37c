"""Intermediate results on shared storage, and rows as Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later jobs start from the files, so a lost executor costs the tasks it ran and not the
    whole lineage, and joins see the real size of the data.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_groups(texts: pa.Array, chars: int = 2_000_000) -> Iterator[list[str]]:
    """The texts in order (null as empty), in lists of about ``chars`` characters at most.

    A longer text makes a list of its own, so memory follows the longest text and not the
    number of rows in a batch.
    """
    group, size = [], 0
    for t in texts:
        t = t.as_py() or ""
        if group and size + len(t) > chars:
            yield group
            group, size = [], 0
        group.append(t)
        size += len(t)
    if group:
        yield group
