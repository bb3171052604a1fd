"""Journal of the raw batches a table has taken in.

A journal is a folder of numbered JSON files. Each is the whole state at one time and the greatest
number counts, so a run that dies between two entries leaves the earlier one in force.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import SparkSession

from tierlake.sources.lake import file_system


class ConcurrentMergeError(RuntimeError):
    """Another run has written to the table since this one read its journal."""


class BatchJournal:
    """``applied``: dates of the batches the table holds. ``open``: a replacement under way, if any."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._fs, self._folder = file_system(spark, self.path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._spark = spark
        self.number, self.applied, self.open = 0, set(), None
        if self._fs.exists(self._folder):
            names = [s.getPath().getName() for s in self._fs.listStatus(self._folder)]
            self.number = max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)
        if self.number:
            text = spark.read.text(self._file(self.number), wholetext=True).first()[0]
            entry = json.loads(text)
            self.applied = {dt.date.fromisoformat(d) for d in entry["applied"]}
            self.open = entry["open"]

    def _file(self, number: int) -> str:
        return f"{self.path}/{number:010d}.json"

    def write(self, applied, open: dict | None = None) -> None:
        """Make this the state of the table from now on."""
        applied = {d for d in applied if d is not None}
        text = json.dumps({"applied": sorted(d.isoformat() for d in applied), "open": open})
        draft, final = self._path(f"{self.path}/_{uuid.uuid4().hex}"), self._path(self._file(self.number + 1))
        out = self._fs.create(draft, False)
        out.write(bytearray(text.encode()))
        out.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise ConcurrentMergeError(f"{self.path} has an entry {self.number + 1} by another run")
        self.number, self.applied, self.open = self.number + 1, applied, open
