"""Tables stored as day partitions that are replaced by writing a new version.

Layout: ``<root>/<day_col>=<day>/version=<n>/part-*.parquet``. Rewriting a day
(upsert, repair, compaction) writes its rows under a new ``version`` folder and
never touches the folders readers may be scanning, so a reader sees either the
old or the new rows of a day, and a job can read a day while writing its
replacement. Readers take the newest version of each day; which versions exist is
learned from the file listing (metadata on the driver, one entry per file).
Superseded versions stay on disk for readers in flight; removing them is left to
the storage retention policy of the deployment.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .missing import raise_unless_missing

VERSION = "version"


class DayStore:
    """A day-partitioned Parquet table whose days are replaced by new versions."""

    def __init__(self, spark: SparkSession, root: str, day_col: str, schema: StructType | str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.day_col = day_col
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self._pattern = re.compile(rf"/{re.escape(day_col)}=([^/]*)/{VERSION}=(-?\d+)/")

    def files(self, days: Iterable[str] | None = None) -> dict[tuple[str, int], int]:
        """``(day, version) -> number of data files``, listing only the folders of ``days`` when given."""
        if days is not None:
            days = sorted(set(days))
            if not days:
                return {}
            path = f"{self.root}/{self.day_col}={{{','.join(days)}}}"
            reader = self.spark.read.option("basePath", self.root)
        else:
            path, reader = self.root, self.spark.read
        try:
            listed = reader.schema(self._file_schema()).parquet(path).inputFiles()
        except AnalysisException as error:
            raise_unless_missing(error)
            return {}
        counts: dict[tuple[str, int], int] = {}
        for f in listed:
            m = self._pattern.search(f)
            if m:
                key = (unquote(m.group(1)), int(m.group(2)))
                counts[key] = counts.get(key, 0) + 1
        return counts

    def versions(self, days: Iterable[str] | None = None) -> dict[str, list[int]]:
        """``day -> sorted versions`` present on storage."""
        found: dict[str, set[int]] = {}
        for day, version in self.files(days):
            found.setdefault(day, set()).add(version)
        return {d: sorted(v) for d, v in found.items()}

    def latest(self, days: Iterable[str] | None = None, max_version: int | None = None) -> dict[str, int]:
        """Newest version of each day (optionally only ``days``, only versions up to ``max_version``)."""
        out = {}
        for day, versions in self.versions(days).items():
            usable = [v for v in versions if max_version is None or v <= max_version]
            if usable:
                out[day] = usable[-1]
        return out

    def next_version(self) -> int:
        """A version number above every version stored for any day."""
        all_versions = [v for vs in self.versions().values() for v in vs]
        return (max(all_versions) + 1) if all_versions else 0

    def read(self, days: Iterable[str] | None = None, max_version: int | None = None) -> DataFrame:
        """Rows of the newest version of each day, with the day column; empty when nothing is stored."""
        chosen = self.latest(days, max_version)
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/{self.day_col}={d}/{VERSION}={v}" for d, v in sorted(chosen.items())]
        df = self.spark.read.option("basePath", self.root).schema(self._file_schema()).parquet(*paths)
        return df.select(*self.schema.fieldNames())

    def write_days(self, rows: DataFrame, version: int | None = None,
                   days: Iterable[str] | None = None) -> int | None:
        """Store ``rows`` as a new version of every day they hold; other days keep their current version.

        Without ``version`` each day gets its own next version, found by listing
        only the folders of the days written (``days``, when the caller knows them,
        saves computing them). With ``version`` every day gets that version, and
        writing the same version again (a replayed batch) replaces it. Returns
        the version written when it is the same for all days.
        """
        out = rows.select(*self.schema.fieldNames())
        if version is None:
            days = sorted(set(days)) if days is not None else \
                sorted(r[0] for r in out.select(self.day_col).distinct().collect())
            current = self.latest(days)
            nxt = {d: current.get(d, -1) + 1 for d in days}
            if not nxt:
                return None
            lookup = F.create_map(*[x for d, v in nxt.items() for x in (F.lit(d), F.lit(v))])
            out = out.withColumn(VERSION, F.element_at(lookup, F.col(self.day_col)))
        else:
            out = out.withColumn(VERSION, F.lit(version))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.day_col, VERSION).parquet(self.root))
        return version

    def _file_schema(self) -> StructType:
        return StructType([*self.schema.fields, StructType.fromDDL(f"{VERSION} int").fields[0]])
