"""Uploaded CSV files, each with a header line of its own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.sources.tables import UPLOAD_FIELDS

#: Columns that a file may have; further ones are not read.
WIDTH = 64


def read_csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """All data lines of the files in ``folder``: upload_id and the upload fields, as text.

    Each file is read by the names in its first line, in any order; names that aren't
    upload fields are ignored, missing ones give null, and so do fields that a short
    line lacks. ``upload_id`` is the ``upload_id=`` folder that a file lies in, or else
    the file's own name. Fields may hold separators, doubled quotes and line breaks, so
    one task reads a file from its start to its end and holds a batch of its lines.
    """
    cells = [f"c{i}" for i in range(WIDTH)]
    lines = (
        spark.read.schema(", ".join(f"{c} string" for c in cells))
        .options(header=False, multiLine=True, quote='"', escape='"', recursiveFileLookup=True)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(folder)
        .select("*", F.col("_metadata.file_path").alias("file"))
    )

    def by_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, places = None, {}
        for batch in batches:
            files = batch["file"].dictionary_encode()
            codes = files.indices.to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(codes)]):
                part = batch.slice(start, end - start)
                if part["file"][0].as_py() != file:  # its first line has the names
                    file = part["file"][0].as_py()
                    names = [part[c][0].as_py() for c in cells]
                    places = {(n or "").strip().lstrip("﻿"): i for i, n in reversed([*enumerate(names)])}
                    part = part.slice(1)
                if part.num_rows:
                    none = pa.nulls(part.num_rows, pa.string())
                    found = [part[cells[places[f]]] if f in places else none for f in UPLOAD_FIELDS]
                    yield pa.RecordBatch.from_arrays([part["file"], *found], ["file", *UPLOAD_FIELDS])

    typed = lines.mapInArrow(by_name, ", ".join(f"{c} string" for c in ["file", *UPLOAD_FIELDS]))
    folder_name = F.regexp_extract("file", r"/upload_id=([^/]*)/[^/]*$", 1)
    name = F.when(folder_name != "", folder_name).otherwise(F.regexp_extract("file", r"[^/]*$", 0))
    return typed.select(F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("upload_id"), *UPLOAD_FIELDS)
