"""Counting 64-bit keys across a table into sorted arrays on shared storage.

Tasks count keys in numpy and hand them on in buckets; Spark shuffles the buckets, and one
task merges each into a file of sorted keys and one of counts. Workers map these files into
memory, so a lookup loads only the pages it touches.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

FLUSH_KEYS = 1 << 20


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_array(path: str, values: np.ndarray) -> None:
    store, inner = file_system(path)
    store.create_dir(os.path.dirname(inner), recursive=True)
    with store.open_output_stream(inner) as out:
        out.write(np.ascontiguousarray(values).data)


def map_array(path: str, dtype: str) -> np.ndarray:
    """The array in a file, mapped into memory; a file on remote storage is first fetched into an unnamed local one."""
    store, inner = file_system(path)
    if store.get_file_info(inner).size == 0:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(inner, dtype, "r")
    with tempfile.TemporaryFile() as local, store.open_input_stream(inner) as remote:
        shutil.copyfileobj(remote, local)
        local.flush()
        return np.memmap(local, dtype, "r")


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first)


def packed(values: np.ndarray) -> bytes:
    """64-bit values as bytes, all first bytes before all second ones, which compress well where values are small."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of queries built and run in here as soon as they end."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@dataclass
class SortedCounts:
    """The files of all buckets; ``notes`` has what the merge noted of each bucket."""

    parts: dict[int, tuple[str, int, str]]
    notes: dict[int, list[int]]
    _open: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def sizes(self, buckets: int) -> np.ndarray:
        return np.array([self.parts.get(b, ("", 0, ""))[1] for b in range(buckets)], np.int64)

    def arrays(self, bucket: int) -> tuple[np.ndarray, np.ndarray]:
        if bucket not in self._open:
            path, rows, kind = self.parts.get(bucket, ("", 0, "u1"))
            self._open[bucket] = tuple(np.asarray(map_array(f"{path}.{part}", own)) for part, own in (("keys", "<u8"), ("counts", kind))) if rows else (
                np.zeros(0, np.uint64), np.zeros(0, np.uint8))
        return self._open[bucket]

    def _searched(self, keys: np.ndarray, buckets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(rows, their keys, the bucket's keys and counts, where each key is or would be) of every bucket asked for."""
        # Sorted keys find their places in a bucket several times faster; the second sort keeps their order.
        order = np.argsort(keys)
        order = order[np.argsort(buckets[order].astype(np.uint16), kind="stable")]
        cuts = np.flatnonzero(np.diff(buckets[order])) + 1
        for rows in np.split(order, cuts) if len(order) else []:
            known, numbers = self.arrays(int(buckets[rows[0]]))
            if len(known):
                yield rows, keys[rows], known, numbers, np.searchsorted(known, keys[rows])

    def find(self, keys: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position in its bucket (-1: absent) and count (0: absent) of every key."""
        places, counts = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        for rows, own, known, numbers, at in self._searched(keys, buckets):
            at = np.minimum(at, len(known) - 1)
            hit = known[at] == own
            places[rows[hit]], counts[rows[hit]] = at[hit], numbers[at[hit]]
        return places, counts

    def find_series(self, keys: np.ndarray, buckets: np.ndarray, length: int) -> np.ndarray:
        """Counts of every key and of the ``length`` - 1 numbers that follow it, one row each, by one search."""
        counts = np.zeros((length, len(keys)), np.int64)
        for rows, own, known, numbers, at in self._searched(keys, buckets):
            for step in range(length):
                place = np.minimum(at, len(known) - 1)
                hit = known[place] == own + np.uint64(step)
                counts[step, rows[hit]] = numbers[place[hit]]
                at = at + hit
        return counts

    def at(self, places: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Key and count at every place of a bucket."""
        keys, counts = np.zeros(len(places), np.uint64), np.zeros(len(places), np.int64)
        order = np.argsort(buckets, kind="stable")
        cuts = np.flatnonzero(np.diff(buckets[order])) + 1
        for rows in np.split(order, cuts) if len(order) else []:
            known, numbers = self.arrays(int(buckets[rows[0]]))
            keys[rows], counts[rows] = known[places[rows]], numbers[places[rows]]
        return keys, counts


def count_keys(rows: DataFrame, keyed: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[np.ndarray, ...]]],
               path: str, note: Callable[[np.ndarray, np.ndarray], list[int]] | None = None) -> SortedCounts:
    """Add up the (key, count, bucket) arrays that ``keyed`` makes of the rows' Arrow batches.

    Files go to ``path`` on shared storage. Each name is used once, so a task that runs
    again leaves the files of its first attempt alone. Only one line per bucket reaches the
    driver, with what ``note`` says of the bucket's keys and counts.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for part in keyed(batches):
            held.append(part)
            if sum(len(x[0]) for x in held) >= FLUSH_KEYS:
                yield from flush(held)
                held = []
        yield from flush(held)

    def flush(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        if not sum(len(x[0]) for x in held):
            return
        keys, counts, buckets = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(buckets, kind="stable")
        cuts = np.flatnonzero(np.diff(buckets[order])) + 1
        sums = [(int(buckets[part[0]]), *merged(keys[part], counts[part])) for part in np.split(order, cuts)]
        yield pa.RecordBatch.from_arrays([
            pa.array([b for b, _, _ in sums], pa.int32()), pa.array([
                packed(np.diff(k, prepend=np.uint64(0))) for _, k, _ in sums], pa.binary()),
            pa.array([packed(c) for _, _, c in sums], pa.binary())], ["bucket", "keys", "counts"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, keys, counts = None, [], []

        def finished() -> Iterator[pa.RecordBatch]:
            if bucket is None:
                return
            every, sums = merged(np.concatenate(keys), np.concatenate(counts))
            kind = np.min_scalar_type(int(sums.max()))
            name = f"{path}/{bucket}-{uuid.uuid4().hex}"
            write_array(f"{name}.keys", every.astype("<u8"))
            write_array(f"{name}.counts", sums.astype(kind))
            said = note(every, sums) if note else []
            yield pa.RecordBatch.from_arrays([
                pa.array([bucket], pa.int32()), pa.array([name]), pa.array([len(every)], pa.int64()),
                pa.array([kind.str]), pa.array([said], pa.list_(pa.int64()))],
                ["bucket", "path", "rows", "kind", "notes"])

        for batch in batches:
            for own, k, c in zip(batch["bucket"].to_pylist(), batch["keys"], batch["counts"]):
                if own != bucket:
                    yield from finished()
                    bucket, keys, counts = own, [], []
                keys.append(np.cumsum(unpacked(k.as_buffer()), dtype=np.uint64))
                counts.append(unpacked(c.as_buffer()))
        yield from finished()

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with brief_shuffles(rows.sparkSession):
        found = rows.mapInArrow(collect, "bucket int, keys binary, counts binary").repartition(
            parts, "bucket").sortWithinPartitions("bucket").mapInArrow(
            write, "bucket int, path string, rows long, kind string, notes array<long>").collect()
    return SortedCounts({r.bucket: (r.path, r.rows, r.kind) for r in found}, {r.bucket: r.notes for r in found})
