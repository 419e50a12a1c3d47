"""Near-duplicate documents by a join of parity sketches.

A document is the set of its five-word shingles. Two sets of similarity 0.75 or
more and given size differ in at most so many shingles. So if all shingles are
dealt to one more part than that, some part is the same in both. A part's sketch
is kept by parity: every shingle flips its own bits, and what two sets share
cancels out of the difference. Documents of similar size are joined on the
sketches of parts, and the pairs found are compared in full.

Equal sets are merged before the join. Those that share a sketch are compared
with one of them instead of with each other. What this leaves apart is sorted out
by a bit sketch of the whole set: its Hamming distance is never larger than the
number of shingles in which two sets differ, so most pairs are ruled out unread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerkit.session import shared_dir, short_lived_shuffles

SHINGLE_WORDS = 5
#: Least similarity, as a whole percentage of the union.
LEAST_PERCENT = 75
#: Sketches of a document in each of its two bands. At the least similarity, each is
#: shared with a chance of two fifths; that none is has a chance below 1 in 10 million.
SKETCHES = 32
#: Bits of the bitmap that sorts out rows without a partner before a join sends them: 16 MB at any size.
BITMAP_BITS = 1 << 27
#: Rows, at most, of the table of documents that are in very many pairs.
SLOTS = 1 << 18
SLICE_BYTES = 2 << 20
#: Bits of a whole set's sketch.
PARITY_BITS = 2_048
#: Documents of one sketch that a task compares with as many others; more are split.
MOST_TOGETHER = 4_096
#: Sketches, of two numbers each, that are sent to every task.
MOST_BROADCAST = 500_000
#: Pairs of one document whose texts a task compares; more are split.
MOST_PAIRS = 1_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ x >> np.uint64(33)


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's shingles; a text of fewer words is one shingle, one without words has none."""
    split = [t.encode("utf-8", "replace").lower().split() for t in texts]
    words = [w for words in split for w in words]
    hashes = pd.util.hash_array(np.array([*words, b""], object), categorize=False)
    joined = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE_WORDS):
        joined[: len(hashes) - k] += _mix(hashes[k:] + np.uint64(k + 1))
    joined, start = _mix(joined), 0
    for words in split:
        stop = start + len(words)
        if len(words) >= SHINGLE_WORDS:
            yield np.unique(joined[start : stop - SHINGLE_WORDS + 1])
        elif words:
            places = np.arange(1, len(words) + 1, dtype=np.uint64)
            yield _mix(_mix(hashes[start:stop] + places).sum(keepdims=True) + np.uint64(len(words)))
        else:
            yield joined[:0]
        start = stop


def part_sketches(shingles: np.ndarray) -> np.ndarray:
    """Sketches that a set shares with every similar one: 64 bits each, for the set's size band and the next."""
    size = len(shingles)
    if size * (100 - LEAST_PERCENT) < LEAST_PERCENT:
        return shingles[:0]  # so small that only equal sets are similar
    ratio = 100 / LEAST_PERCENT
    own = int(np.log(size) / np.log(ratio) + 1e-9)
    found = []
    for band in (own, own + 1):
        # The smaller set of a pair in this band has no more shingles than this, and a third of them may differ.
        parts = int(ratio ** (band + 1) * (ratio - 1)) + 1
        for turn in range(-(-SKETCHES // parts)):
            scheme = np.array([band << 16 | turn], np.uint64)
            code = _mix(shingles ^ _mix(scheme + np.uint64(1)))
            part = code % np.uint64(parts)
            taken = part < SKETCHES
            part, code = part[taken], _mix(code[taken])
            if len(part):
                order = np.argsort(part, kind="stable")
                part, code = part[order], code[order]
                first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
                parity = np.bitwise_xor.reduceat(code, first)
                found.append(_mix(parity ^ _mix((part[first] << np.uint64(32)) + scheme)))
    return np.concatenate(found) if found else shingles[:0]


def parity_sketch(shingles: np.ndarray) -> bytes:
    """PARITY_BITS bits, of which every shingle flips one."""
    flips = np.bincount((_mix(shingles + np.uint64(1)) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits(flips & 1 == 1).tobytes()


def _measure(rows: DataFrame) -> DataFrame:
    """Size, digest and sketches of each document's set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                texts, size = [], 0
                while start + len(texts) < batch.num_rows and size < SLICE_BYTES:
                    texts.append(batch["text"][start + len(texts)].as_py())
                    size += len(texts[-1])
                sets = list(shingle_sets(texts))
                digests = [(int(np.bitwise_xor.reduce(s)), int(_mix(s).sum())) if len(s) else (0, 0) for s in sets]
                first, second = (np.array(d, np.uint64).view(np.int64) for d in zip(*digests, strict=True))
                sketches = [part_sketches(s).view(np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(start, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(first),
                        pa.array(second),
                        pa.array(sketches, pa.list_(pa.int64())),
                        pa.array([parity_sketch(s) for s in sets]),
                    ],
                    names=["id", "n", "first", "second", "sketches", "parity"],
                )
                start += len(texts)

    schema = "id long, n long, first long, second long, sketches array<long>, parity binary"
    return rows.mapInArrow(measure, schema)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of the links (a, b) reaches: columns id and component.

    Every id is tied to the smallest one around it until nothing changes (large
    star and small star, Kiveris and others, 2014), in rounds that grow with the
    logarithm of the ids.
    """

    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        """Tie the neighbours of each id to the smallest of them; the larger neighbours, or the others."""
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both if larger else both.filter("b < a")
        least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        moved = around.join(least, "a")
        moved = moved.filter("b > a") if larger else moved
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
        return moved.filter("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    before = None
    while (now := state(edges)) != before:
        before = now
        edges = tied(tied(edges, larger=True), larger=False).checkpoint()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _with_partner(rows: DataFrame, key: str, partners: DataFrame) -> DataFrame:
    """The rows whose key is in the only column of ``partners``, and a few others, found without a shuffle of the rows.

    The keys set bits of a bitmap that every task gets. The more keys there are,
    the more other rows pass, so a join must follow.
    """

    def place(column: str) -> list[Column]:
        slot = F.pmod(F.xxhash64(column), F.lit(BITMAP_BITS))
        return [F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit")]

    # Bits are sent instead of the bitmaps of all tasks, which may be larger than the rows.
    marks = partners.select(*place(partners.columns[0])).repartition("bucket")
    marks = marks.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("marks"))
    placed = rows.select("*", *place(key)).join(F.broadcast(marks), "bucket")
    byte = F.conv(F.hex(F.substring("marks", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return placed.filter(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(*rows.columns)


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar, compared in full."""

    def slot_of(side: str) -> Column:
        return F.pmod(F.xxhash64(side), F.lit(SLOTS)).alias("slot")

    # One document may be in very many pairs, so its text goes to as many tasks as these need.
    met = pairs.groupBy("b").agg(F.count("*").alias("met")).filter(F.col("met") > MOST_PAIRS)
    busy = F.broadcast(met.groupBy(slot_of("b")).agg(F.ceil(F.max("met") / MOST_PAIRS).cast("int").alias("shares")))
    shares = F.coalesce("shares", F.lit(1))

    left = _with_partner(texts, "id", pairs.select("a")).select(F.col("id").alias("a"), F.col("text").alias("left"))
    right = _with_partner(texts, "id", pairs.select("b")).select("*", slot_of("id")).join(busy, "slot", "left")
    right = right.select(
        F.col("id").alias("b"), F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"), F.col("text").alias("right")
    )
    pairs = pairs.select("a", "b", slot_of("b")).join(busy, "slot", "left")
    pairs = pairs.select("a", "b", F.pmod(F.xxhash64("a"), shares).cast("int").alias("share"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch["left"], batch["right"], strict=True):
                one, two = shingle_sets([a.as_py(), b.as_py()])
                shared = len(np.intersect1d(one, two, assume_unique=True))
                kept.append(100 * shared >= LEAST_PERCENT * (len(one) + len(two) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    joined = pairs.join(left, "a").join(right, ["b", "share"])
    return joined.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _closest_pairs(bits: np.ndarray, n: np.ndarray, component: np.ndarray, outside: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs that may be similar, those that connect the same documents over the smallest distances (Prim, 1957).

    The first ``outside`` documents are outsiders, and at most one pair for each is returned. Settled ones follow,
    if there are any; then only pairs of one of each are looked at.
    """

    def distances(k: int, rest: np.ndarray | slice) -> np.ndarray:
        apart = np.bitwise_count(bits[rest] ^ bits[k]).sum(axis=1, dtype=np.int64)
        sizes = n[rest] + n[k]
        far = (100 + LEAST_PERCENT) * apart > (100 - LEAST_PERCENT) * sizes
        # Documents of one component are connected already.
        return np.where(component[rest] == component[k], -1.0, np.where(far, np.inf, apart / sizes))

    if outside < len(n):
        found = [distances(k, slice(outside, None)) for k in range(outside)]
        nearest = np.array([d.argmin() for d in found], np.int64)
        near = np.flatnonzero([np.isfinite(d.min()) for d in found])
        return near, outside + nearest[near]
    rest, least, partner = np.arange(outside), np.full(outside, np.inf), np.full(outside, -1)
    pairs = []
    while len(rest):
        at = least.argmin()
        k = rest[at]
        if 0 <= least[at] < np.inf:
            pairs.append((k, partner[at]))
        rest, least, partner = (np.delete(x, at) for x in (rest, least, partner))
        apart = distances(k, rest)
        closer = apart < least
        least[closer], partner[closer] = apart[closer], k
    left, right = np.array(pairs, np.int64).reshape(-1, 2).T
    return left, right


def _possible_pairs(placed: DataFrame, parities: DataFrame, closest: bool = False) -> DataFrame:
    """Pairs (a, b) of one sketch that are in different components and may be similar by their parity.

    With ``closest``, only as many as connect what all of them connect, the most similar first.

    ``placed`` has columns sketch, id and component, ``parities`` id, n and parity.
    Sketches whose documents are all in one component have nothing to compare. In the
    others, most documents tend to be in the first one. These are settled among
    each other, so only the outsiders are compared with all. Both are dealt to
    blocks, and a block of outsiders meets every other in one place, so that none
    has to hold all.
    """
    ends = placed.groupBy("sketch").agg(F.min("component").alias("main"), F.max("component").alias("last"))
    mixed = ends.filter("main <> last").select("sketch", "main").checkpoint()
    if mixed.count() <= MOST_BROADCAST:
        mixed = F.broadcast(mixed)
    placed = placed.join(mixed, "sketch").withColumn("settled", F.col("component") == F.col("main"))
    sizes = placed.groupBy("sketch").agg(
        F.ceil(F.count_if(~F.col("settled")) / MOST_TOGETHER).cast("int").alias("outside"),
        F.ceil(F.count_if("settled") / MOST_TOGETHER).cast("int").alias("inside"),
    )
    placed = placed.join(sizes, "sketch")
    own = F.pmod(F.xxhash64("id"), F.when(F.col("settled"), F.col("inside")).otherwise(F.col("outside"))).cast("int")

    def place(low: Column, high: Column) -> Column:
        return F.struct(low.cast("int").alias("low"), high.cast("int").alias("high"))

    outsiders = F.sequence(F.lit(0), F.col("outside") - 1)
    # Blocks of settled documents have negative numbers.
    with_settled = F.transform(F.sequence(F.lit(1), F.col("inside")), lambda k: place(own, -k))
    with_others = F.transform(outsiders, lambda k: place(F.least(k, own), F.greatest(k, own)))
    met = F.when(F.col("settled"), F.transform(outsiders, lambda k: place(k, -own - 1))).otherwise(
        F.concat(with_settled, with_others)
    )
    keys = ["sketch", "low", "high"]
    dealt = placed.join(parities, "id")
    dealt = dealt.select("sketch", "id", "n", "component", "settled", "parity", F.inline(met)).repartition(*keys)
    dealt = dealt.sortWithinPartitions(*keys, "settled", "id")

    def pairs_of(group: pa.Table) -> pa.RecordBatch:
        ids, n, component = (group[c].to_numpy() for c in ("id", "n", "component"))
        outside = len(ids) - sum(group["settled"].to_pylist())
        bits = np.frombuffer(b"".join(group["parity"].to_pylist()), np.uint64).reshape(len(ids), -1)
        if closest:
            one, other = (ids[k] for k in _closest_pairs(bits, n, component, outside))
            columns = [pa.array(np.maximum(one, other)), pa.array(np.minimum(one, other))]
            return pa.RecordBatch.from_arrays(columns, names=["a", "b"])
        left, right = [ids[:0]], [ids[:0]]
        for k in range(outside):
            start = outside if outside < len(ids) or group["high"][0].as_py() < 0 else k + 1
            rest = slice(start, None)
            apart = np.bitwise_count(bits[rest] ^ bits[k]).sum(axis=1, dtype=np.int64)
            # Sets that share at least the percentage p of their union differ in (100 - p) / (100 + p) of their sizes.
            near = (100 + LEAST_PERCENT) * apart <= (100 - LEAST_PERCENT) * (n[rest] + n[k])
            found = start + np.flatnonzero(near & (component[rest] != component[k]))
            left.append(np.maximum(ids[found], ids[k]))
            right.append(np.minimum(ids[found], ids[k]))
        columns = [pa.array(np.concatenate(side)) for side in (left, right)]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None  # the last group, which may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            marks = np.stack([rows[c].to_numpy() for c in keys])
            starts = np.flatnonzero(np.append(True, (marks[:, 1:] != marks[:, :-1]).any(axis=0)))
            for start, stop in zip(starts[:-1], starts[1:], strict=True):
                if stop - start > 1:
                    yield pairs_of(rows.slice(start, stop - start))
            waiting = rows.slice(starts[-1])
        if waiting is not None:
            yield pairs_of(waiting)

    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _groups(rows: DataFrame, filled: DataFrame, digest: list[str]) -> DataFrame:
    """The component of each id that is linked with another, where ``filled`` has the measures of the rows with shingles."""
    # Equal sets have equal sketches, so those of any one will do.
    firsts = filled.groupBy(*digest).agg(
        F.min("id").alias("id"), F.any_value("sketches").alias("sketches"), F.any_value("parity").alias("parity")
    )
    sketched = firsts.select("id", F.explode("sketches").alias("sketch"))
    pivots = sketched.groupBy("sketch").agg(F.min("id").alias("pivot"), F.max("id").alias("last"))
    shared = sketched.join(pivots.filter("pivot < last"), "sketch").checkpoint()

    # Each document is compared with the pivot that it meets most often. Others come later, if they are still apart.
    tried = shared.filter("id <> pivot").groupBy(F.col("id").alias("a")).agg(F.mode("pivot", True).alias("b")).checkpoint()
    links = _similar(tried, rows).checkpoint()
    groups = connected_components(links)

    # What is not with its pivot may still be similar to another document of the same sketch. The closest pairs connect
    # nearly all that belongs together, so that few are left when all others that are still apart are compared.
    for closest in (True, False):
        placed = shared.select("sketch", "id").join(groups, "id", "left")
        placed = placed.withColumn("component", F.coalesce("component", "id"))
        rest = _possible_pairs(placed, firsts.select("id", "n", "parity"), closest)
        rest = rest.join(tried, ["a", "b"], "left_anti").checkpoint()
        if not rest.isEmpty():
            links = links.unionByName(_similar(rest, rows)).checkpoint()
            tried = tried.unionByName(rest)
            groups = connected_components(links)
    return groups


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group the documents whose shingle sets have a similarity of 0.75 or more, directly or through others.

    Returns the id column, ``n_shingles`` and ``component_id``, the smallest id of
    the group. Words are split at white space, with A-Z in lower case. Null, empty
    and blank texts have no shingles and are alone, and so are rows without an id.
    Ids are whole numbers; rows that repeat an id are returned as often. Other
    columns are not read.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digest = ["n", "first", "second"]
    with short_lived_shuffles(docs.sparkSession):
        measured = _measure(rows).checkpoint()
        filled = measured.filter("n > 0 AND id IS NOT NULL")
        groups = _groups(rows, filled, digest)

    classes = filled.groupBy(*digest).agg(F.min("id").alias("id"))
    members = classes.join(groups, "id", "left").select(*digest, F.coalesce("component", "id").alias("component"))
    return measured.select("id", *digest).join(members, digest, "left").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )
