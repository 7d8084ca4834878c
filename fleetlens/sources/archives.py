"""Feed archives as they arrive: a folder tree of ZIP files, read and unpacked on the executors."""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import FEED_FIELDS
from fleetlens.sources.feed import NOT_FEED
from fleetlens.sources.members import RECORDS_DDL, STATUS_INVALID, STATUS_SKIPPED, read_member, record_frames

UNPACKED_DDL = RECORDS_DDL + ", status string"


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """path and archive (the file name) of every .zip file below ``folder``; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.zip").load(folder)
    return files.select("path", F.url_decode(F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B"))).alias("archive"))


def _unpack(archive: str, content: bytes) -> Iterator[pd.DataFrame]:
    def outcome(member: str, status: str) -> pd.DataFrame:
        return pd.DataFrame([{**dict.fromkeys(FEED_FIELDS), "archive": archive, "member": member, "pos": None, "is_object": None, "status": status}])

    try:
        opened = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        yield outcome("", STATUS_INVALID)
        return
    with opened:
        for entry in opened.infolist():
            member = entry.filename
            if not member.endswith(".json") or re.search(NOT_FEED, member):
                yield outcome(member, STATUS_SKIPPED)
                continue
            try:
                status, records = read_member(opened.read(entry).decode("utf-8"))
            except (UnicodeDecodeError, zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError):
                status, records = STATUS_INVALID, []  # damaged, encrypted, or packed in an unknown way
            yield outcome(member, status)
            for frame in record_frames(archive, member, records):
                yield frame.assign(status=None)


def unpack_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The members and records of ZIP files, as rows of UNPACKED_DDL.

    Each member has one row with its status and no ``pos``, and one row for each
    of its records.  A file that is no ZIP archive counts as one unreadable
    member without a name.  Spark packs files into tasks by size, so a task holds
    a few small archives or one large one (2 GB at most), and unpacks one member
    at a time.
    """
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive, content in frame.itertuples(index=False):
                yield from _unpack(archive, content)

    if not paths:
        return spark.createDataFrame([], UNPACKED_DDL)
    files = spark.read.format("binaryFile").load(paths)
    names = F.url_decode(F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B")))
    return files.select(names.alias("archive"), "content").mapInPandas(run, UNPACKED_DDL)
