"""Words and lines of a text, on its UTF-8 bytes.

``bytes.split`` and ``bytes.strip`` treat exactly space, tab, newline, vertical
tab, form feed and carriage return as white space, and ``bytes.lower`` changes
A-Z alone. No other character's UTF-8 form holds such a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: For Spark's regular expressions: one white-space character in the sense above.
SPACE = r"[ \t-\r]"


def text_bytes(column: str = "text") -> Column:
    """A text column as the bytes that the functions here take; null becomes empty."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds the memory of what is derived from them."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
