"""Task-local working arrays that spill to disk when they are large."""

import os
import tempfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
from numpy.typing import DTypeLike

from tillscope.operators.arrays import register_pickle_by_value


class SpillConfig(NamedTuple):
    """Arrays above ``array_bytes`` are memory-mapped and processed ``block`` entries at a time.

    They are backed by anonymous temporary files in Spark's local spill directory, which are deleted
    when the task ends. No other task needs them, because a retry recomputes from the task's input.
    """

    array_bytes: int = 4 << 20
    block: int = 1 << 16

    def array(self, length: int, dtype: DTypeLike, fill_value: int = 0) -> np.ndarray:
        if length * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.full(length, fill_value, dtype)
        with self.file() as file:
            mapped = np.memmap(file, dtype, "w+", shape=length).view(np.ndarray)
        if fill_value:
            mapped.fill(fill_value)
        return mapped

    def file(self) -> BinaryIO:
        spark_local_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        return tempfile.TemporaryFile(dir=spark_local_dir or None)

    def blocks(self, length: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )


register_pickle_by_value(__name__)
