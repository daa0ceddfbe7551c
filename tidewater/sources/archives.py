"""Zip archives of CSV files, read on the executors.

Each archive is one binary file row; a task opens it in memory and parses the CSV
members it holds, so archives are spread over the cluster like any other files. An
archive must fit in one task's memory; archives are not split.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _csv_rows(data: bytes, names: list[str], header: bool) -> Iterator[list]:
    """Member name, cells in the order of ``names``, and the fields without a column, of each record."""
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        for member in archive.namelist():
            if not member.lower().endswith(".csv"):
                continue
            reader = csv.reader(io.TextIOWrapper(archive.open(member), encoding="utf-8-sig", newline=""))
            found = next(reader, []) if header else names
            for record in reader:
                cells = dict(zip(found, record))
                yield [member, *[cells.get(name) or None for name in names], record[len(found):] or None]


def read_zipped_csv(spark: SparkSession, path_glob: str, columns: list[str], header: bool = True) -> DataFrame:
    """Rows of every ``.csv`` member of the zip archives matching ``path_glob``.

    Columns are found by their names in each member's header, or by position without
    one. They are text (as CSV gives them), with empty and missing cells null, plus ``archive`` and
    ``member`` naming where each row came from, and ``extra_fields`` with the fields of a
    record beyond its header, null if there are none.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["archive", "member", *columns]]
                          + [T.StructField("extra_fields", T.ArrayType(T.StringType()))])

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                for row in _csv_rows(bytes(content), columns, header):
                    out.append([path, *row])
                    if len(out) >= 10000:
                        yield pd.DataFrame(out, columns=schema.names)
                        out = []
            if out:
                yield pd.DataFrame(out, columns=schema.names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path_glob)
    return files.select("path", "content").mapInPandas(unpack, schema)
