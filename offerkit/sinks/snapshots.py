"""Atomic publication of whole tables as numbered snapshots.

A table lives in a folder of snapshots ``v=00000001/``, ``v=00000002/``, ...
Each snapshot is written completely by Spark and only then marked committed
by a small ``_COMMITTED_<digest>`` file, named after a digest of the run tag
and holding the tag itself. One glob over the markers tells which snapshots
are committed and under which tags, however many there are. Readers take the
highest committed snapshot, so they see either the old table or the new one,
never a mix. A run that stopped before its marker leaves an uncommitted folder that
no reader uses; the next run takes a higher number, so the leftover is never
overwritten or read.

A change starts from a base snapshot. Before its marker, a run claims the base
by moving a file to ``_NEXT_<base>``, which only one run can do. A run that comes
second computes its change again from the new table, so no update is lost. If a
run stops between the claim and the marker, the next one to look writes the
marker, since the claimed rows are complete.

The run tag makes a publication idempotent: a restarted run asks whether a
snapshot with its tag is already committed and, if so, returns it instead of
applying its change a second time.

Old snapshots are kept; removing them is a retention decision for the
operator, not for the job. File-system calls go through Hadoop's FileSystem
API, so any store Spark can write to works.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d{8})$")
MARKER = "_COMMITTED_"
_MARKER_PATH = re.compile(r"/v=(\d{8})/_COMMITTED_([0-9a-f]{16})$")


def tag_key(tag: str) -> str:
    """A short, file-name-safe digest of a run tag."""
    return hashlib.sha1(tag.encode("utf-8")).hexdigest()[:16]


class StaleBase(RuntimeError):
    """Another run has published since the base of a change was read."""


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _dir(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def _all_versions(self) -> list[int]:
        path = self._Path(self.root)
        if not self._fs.exists(path):
            return []
        found = []
        for status in self._fs.listStatus(path):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                found.append(int(m.group(1)))
        return sorted(found)

    def _markers(self) -> dict[int, str]:
        """Committed versions and their tag digests, from one glob of the marker files."""
        found = self._fs.globStatus(self._Path(f"{self.root}/v=*/{MARKER}*"))
        out = {}
        for status in found or []:
            m = _MARKER_PATH.search(status.getPath().toUri().getPath())
            if m:
                out[int(m.group(1))] = m.group(2)
        return out

    def exists(self, path: str) -> bool:
        """Whether there is a file or folder at ``path``."""
        return self._Path(path).getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(self._Path(path))

    def _create(self, path: str, content: dict) -> bool:
        """Writes a new small file; returns False if there is one already, perhaps since a moment ago."""
        try:
            out = self._fs.create(self._Path(path), False)
        except Py4JJavaError:
            if self._fs.exists(self._Path(path)):
                return False
            raise
        try:
            out.write(bytearray(json.dumps(content).encode("utf-8")))
        finally:
            out.close()
        return True

    def _read(self, path: str) -> dict:
        stream = self._fs.open(self._Path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
        finally:
            stream.close()

    def _mark(self, claim: dict) -> None:
        # A reader and the writer may both do this; the file says the same whoever comes first.
        marker = f"{self._dir(claim['version'])}/{MARKER}{tag_key(claim['tag'])}"
        self._create(marker, {"tag": claim["tag"], "base": claim["base"]})

    def committed(self) -> list[int]:
        done = sorted(self._markers())
        claim = f"{self.root}/_NEXT_{done[-1] if done else 0:08d}"
        if self._fs.exists(self._Path(claim)):
            claimed = self._read(claim)
            self._mark(claimed)
            done.append(claimed["version"])
        return done

    def latest(self) -> int | None:
        done = self.committed()
        return done[-1] if done else None

    def find_tag(self, tag: str) -> int | None:
        """The newest committed snapshot published under ``tag``, if any."""
        key = tag_key(tag)
        hits = [v for v, k in self._markers().items() if k == key]
        return max(hits) if hits else None

    def data_path(self, version: int | None = None) -> str:
        """The data folder of a committed snapshot (the latest by default)."""
        v = self.latest() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        return f"{self._dir(v)}/data"

    def read(self, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.data_path(version))

    def _new_version(self) -> int:
        """A number that no other run uses."""
        version = max(self._all_versions(), default=0) + 1
        while not self._create(f"{self._dir(version)}/_OWNED", {}):
            version += 1
        return version

    def _commit(self, version: int, tag: str, base: int) -> None:
        claim = {"version": version, "tag": tag, "base": base}
        ready, taken = f"{self._dir(version)}/_READY", self._Path(f"{self.root}/_NEXT_{base:08d}")
        self._create(ready, claim)
        if self._fs.exists(taken) or not self._fs.rename(self._Path(ready), taken):
            raise StaleBase(f"snapshot {base} of {self.root} already has a successor")
        self._mark(claim)

    def publish(self, df: DataFrame, tag: str, base: int | None = None) -> int:
        """Writes ``df`` as the next snapshot and commits it; returns its number.

        ``base`` is the snapshot that ``df`` was computed from, by default the
        latest. Raises StaleBase if another run has published after it.
        """
        base = (self.latest() if base is None else base) or 0
        version = self._new_version()
        df.write.mode("errorifexists").parquet(f"{self._dir(version)}/data")
        self._commit(version, tag, base)
        return version

    def update(self, tag: str, change: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """Publishes ``change`` of the latest table (None if there is none) once per tag; returns the result."""
        while True:
            base = self.latest()
            done = self.find_tag(tag)
            if done is not None:
                return self.read(done)
            try:
                return self.read(self.publish(change(None if base is None else self.read(base)), tag, base or 0))
            except StaleBase:
                continue

    def once(self, make: Callable[[], DataFrame]) -> DataFrame:
        """The committed table; if there is none, what ``make`` returns is published as such."""
        if self.latest() is None:
            self.publish(make(), "once")
        return self.read()
