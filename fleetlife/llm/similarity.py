"""Join documents whose sets of word n-grams are nearly equal.

A size-aware heavy-light set join.  Sets are compared within size classes.
Small sets list all their subsets of one fixed size, which two similar sets
must share.  Large sets are cut into one part more than two similar sets can
have differences, so that similar sets agree on a part.  Where that would leave
parts of very few n-grams, a set's rarest n-grams serve instead: similar sets
share one of those.  The size from which sets count as large is the one where
listing subsets begins to cost more than scanning.  Sets that share a subset,
part or rare n-gram, directly or through others, form a neighbourhood; there,
inverted lists from n-grams to sets are scanned to count exact overlaps, which
gives every link.

Copies of one set are joined by its digest before anything else, so a large
group of copies costs as much as one document.  A large neighbourhood is first
narrowed with sketches, which are a small part of the texts and limit how many
n-grams two sets can share.  What is still large is split into blocks of sets of
like size, and each pair of blocks that can hold similar sets is scanned by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.llm.components import components
from fleetlife.llm.text import LOWER, mix, saved, utf8
from fleetlife.operators.sizing import bounded_broadcast

#: N-grams that one scanning task holds from each of its two blocks.
BLOCK_NGRAMS = 2_000_000
#: Blocks of sets whose sketches one task compares with those of as many others.
SKETCHED_BLOCKS = 4
#: Largest set size for which subsets are considered at all.
MOST_LIGHT = 40

#: Least average n-grams in a part.
THICK = 6
#: Counters that n-grams share when their frequency is estimated, and those sent at once.
COUNTERS, SLICE = 1 << 21, 1 << 15

_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Likeness:
    """Sets of ``width`` consecutive words that share ``percent`` % of their union."""

    width: int = 5
    percent: int = 80

    def ngrams(self, text: bytes | None) -> np.ndarray:
        """Sorted distinct hashes of the n-grams; a shorter text is one n-gram."""
        words = (text or b"").translate(LOWER).split()
        if not words:
            return np.zeros(0, np.uint64)
        codes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
        width = min(self.width, len(codes))
        hashes = np.full(len(codes) - width + 1, width, np.uint64)
        for i in range(width):
            hashes = hashes * _ODD + codes[i:len(codes) - width + 1 + i]
            hashes ^= hashes >> np.uint64(29)
        return np.unique(mix(hashes))

    def linked(self, shared: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (one + other - shared)

    def classes(self, largest: int = 1 << 31) -> list[tuple[int, int]]:
        """Size classes; a set can only be similar to sets of its own or the next class."""
        found, low = [], 1
        while low <= largest:
            high = max(low, low * 100 // self.percent)
            found.append((low, high))
            low = high + 1
        return found

    def parts(self, high: int) -> tuple[int, int]:
        """Number of parts, and how many of them a set may leave out.

        Sets of up to ``high`` n-grams that are similar have fewer differences
        than there are parts besides those left out, so they agree on another.
        """
        needed = 2 * high * (100 - self.percent) // (100 + self.percent) + 1
        spare = 2 + needed // 20
        return needed + spare, spare

    @property
    def thick(self) -> bool:
        """Whether parts hold enough n-grams not to be alike by chance."""
        return (100 + self.percent) / (2 * (100 - self.percent)) >= THICK

    def rarest(self, size: int) -> int:
        """Of this many n-grams of a set, in any fixed order, a similar set has one among its own."""
        return size - -(-size * self.percent // 100) + 1

    def subset(self, low: int) -> int:
        """N-grams that a set of at least ``low`` shares with each similar set."""
        return -(-low * self.percent // 100)


def light_limit(likeness: Likeness, sizes: dict[int, int]) -> int:
    """Number of size classes whose sets list subsets, chosen by cost.

    ``sizes`` counts sets by size.  Listing costs one row for each subset;
    scanning costs one row for each part and one step for each n-gram.
    """
    classes = likeness.classes(MOST_LIGHT)
    for k, (low, high) in enumerate(classes):
        members = {s: n for s, n in sizes.items() if (classes[k - 1][0] if k else 1) <= s <= high}
        listing = sum(n * comb(s, likeness.subset(low)) for s, n in members.items())
        scanning = sum(n * (likeness.parts(high)[0] + s) for s, n in members.items())
        if listing > scanning or high > MOST_LIGHT:
            return k
    return len(classes)


def keys(grams: np.ndarray, likeness: Likeness, classes: list[tuple[int, int]],
         starts: np.ndarray, light: int, counts: np.ndarray | None) -> np.ndarray:
    """Hashes of which two similar sets share at least one.

    ``counts`` estimates how frequent n-grams are, where parts would be thin.
    """
    own = int(np.searchsorted(starts, len(grams), side="right")) - 1
    spread = mix(grams + np.uint64(1))
    found = []
    for k in (own, own + 1):
        low, high = classes[k]
        if k < light:
            size = likeness.subset(low)
            out = list(combinations(range(len(grams)), len(grams) - size)) if size <= len(grams) else []
            left = spread[np.array(out, np.int64).reshape(len(out), max(len(grams) - size, 0))].sum(axis=1, dtype=np.uint64)
            sums = spread.sum(dtype=np.uint64, keepdims=True) - left
            tag = 2 * k
        elif counts is not None:
            order = np.lexsort((grams, counts[(grams % np.uint64(COUNTERS)).astype(np.int64)]))
            found.append(grams[order[:likeness.rarest(len(grams))]])
            break
        else:
            n, spare = likeness.parts(high)
            part = (grams % np.uint64(n)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            held = np.bincount(part, minlength=n)
            ends = np.cumsum(held)
            running = np.concatenate([np.zeros(1, np.uint64),
                                      np.cumsum(spread[order], dtype=np.uint64)])
            sums = np.diff(running[np.concatenate([[0], ends])])
            sums = sums * _ODD + np.arange(n, dtype=np.uint64)
            thin = held <= len(grams) // (4 * n)
            if thin.sum() <= spare:  # parts of few n-grams are often alike by chance
                sums = sums[~thin]
            tag = 2 * k + 1
        found.append(mix(mix(sums) + np.array([tag], np.uint64) * _ODD))
    return np.concatenate(found)


def scan(sets: list[np.ndarray], likeness: Likeness, copies: np.ndarray,
         side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Per set, the documents in all sets linked to it, and one set for all that are connected.

    ``copies`` says how many documents have each set.  With ``side``, only
    links between different sides count.

    The n-grams of one set after another are looked up in inverted lists, which
    gives its overlap with every set.  An n-gram that more than half of the
    sets hold has a list of the sets without it instead, so lists stay short
    among near copies.
    """
    by_size = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in by_size])
    copies = copies[by_size]
    side = None if side is None else side[by_size]
    n = len(sets)
    owner = np.repeat(np.arange(n), sizes)
    token = np.unique(np.concatenate([sets[i] for i in by_size]), return_inverse=True)[1]
    held = np.bincount(token)
    common = np.flatnonzero(2 * held > n)
    place = np.full(len(held), -1)
    place[common] = np.arange(len(common))
    missing = np.ones((n, len(common)), bool)
    inside = place[token] >= 0
    missing[owner[inside], place[token[inside]]] = False
    surplus = len(common) / 2 - missing.sum(axis=1)  # two sets' sum is what their common n-grams add
    without, lacked = np.nonzero(missing)
    rare = ~inside & (held[token] > 1)
    owner = np.concatenate([owner[rare], without])
    token = np.concatenate([token[rare], common[lacked]])
    order = np.argsort(owner, kind="stable")
    owner, token = owner[order], token[order]
    starts = np.searchsorted(owner, np.arange(n + 1))
    lists = owner[np.argsort(token, kind="stable")]
    ends = np.cumsum(np.bincount(token, minlength=len(held)))
    begins = ends - np.bincount(token, minlength=len(held))
    last = np.searchsorted(sizes, sizes * 100 // likeness.percent, side="right")
    partners, root = np.zeros(n, np.int64), np.arange(n)
    for x in range(n):
        mine = token[starts[x]:starts[x + 1]]
        begins[mine] += 1  # lists are in the order of the sets, so later sets remain
        lengths = ends[mine] - begins[mine]
        at = np.repeat(begins[mine] - (np.cumsum(lengths) - lengths), lengths)
        later = slice(x + 1, last[x])
        shared = np.bincount(lists[at + np.arange(len(at))], minlength=n)[later] + (surplus[x] + surplus[later])
        linked = likeness.linked(shared, sizes[x], sizes[later])
        if side is not None:
            linked &= side[later] != side[x]
        near = x + 1 + np.flatnonzero(linked)
        if len(near):
            partners[x] += copies[near].sum()
            partners[near] += copies[x]
            if (root[near] != root[x]).any():
                joined = np.zeros(n, bool)
                joined[root[near]] = joined[root[x]] = True
                root[joined[root]] = root[x]
    back = np.argsort(by_size)
    return partners[back], by_size[root[back]]


def sketch(grams: np.ndarray) -> np.ndarray:
    """How many n-grams fall into each of a number of buckets, a power of two with four to eight for each."""
    width = 1 << max(len(grams).bit_length() - 3, 0)
    return _narrow(np.bincount((grams & np.uint64(width - 1)).astype(np.int64), minlength=width), width)


def _narrow(counts: np.ndarray, width: int) -> np.ndarray:
    """The sketch with fewer buckets."""
    return np.minimum(counts.reshape(-1, width).sum(axis=0, dtype=np.int64), 255).astype(np.uint8)


def possible_links(sketches: list[np.ndarray], sizes: np.ndarray, likeness: Likeness,
                   side: np.ndarray | None = None) -> np.ndarray:
    """Per set, one set for all that are connected by links that their sketches allow.

    Two sets share at most the smaller of their counts in each bucket, so no
    link between similar sets is lost.  With ``side``, only links between
    different sides count.
    """
    by_size = np.argsort(sizes, kind="stable")
    sizes = sizes[by_size]
    side = np.arange(len(sizes)) if side is None else side[by_size]
    widths = np.array([len(sketches[i]) for i in by_size])
    last = np.searchsorted(sizes, sizes * 100 // likeness.percent, side="right")
    root = np.arange(len(sizes))
    for width in np.unique(widths):
        begin, end = np.searchsorted(widths, [width, width + 1])
        held = np.stack([_narrow(sketches[i], width) for i in by_size[begin:last[end - 1]]])
        more = sizes[begin:last[end - 1]] - held.sum(axis=1, dtype=np.int64)  # what full counters leave out
        for x in range(begin, end):
            later = x + 1 + np.flatnonzero((root[x + 1:last[x]] != root[x]) & (side[x + 1:last[x]] != side[x]))
            shared = np.minimum(held[later - begin], held[x - begin]).sum(axis=1, dtype=np.int64)
            shared += np.minimum(more[later - begin], more[x - begin])
            near = later[likeness.linked(shared, sizes[x], sizes[later])]
            if len(near):
                joined = np.zeros(len(sizes), bool)
                joined[root[near]] = joined[root[x]] = True
                root[joined[root]] = root[x]
    back = np.argsort(by_size)
    return by_size[root[back]]


def digest(grams: np.ndarray) -> np.uint64:
    """Equal for equal sets."""
    total = mix(grams + np.uint64(1)).sum(dtype=np.uint64, keepdims=True)
    return mix(total + np.uint64(len(grams)))[0]


def similar_documents(docs: DataFrame, likeness: Likeness = Likeness(),
                      block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """Groups of documents that are connected by links between similar sets.

    Reads ``doc_id`` and ``text`` and returns one row per document: ``doc_id``,
    ``n_shingles``, ``component_id``, the smallest ``doc_id`` reachable, and
    ``n_links``, how many other documents have a similar or equal set, then
    ``row``, a hash of id and text, and ``group``, a number of the component
    (null for an empty set).
    Null and blank texts have an empty set and no links.  Rows that repeat a
    ``doc_id`` stay, each with its own text.  Rows without an id are linked by
    their text; a component in which no member has an id is null.
    """
    text = F.col("text")
    texts = docs.select("doc_id", F.xxhash64("doc_id", text).alias("row"), utf8(text).alias("text"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [likeness.ngrams(t) for t in batch.pop("text")]
            yield batch.assign(n_shingles=[len(s) for s in sets],
                               node=np.array([digest(s) for s in sets], np.uint64).view(np.int64))

    measured = saved(texts.mapInPandas(
        measure, "doc_id long, row long, n_shingles long, node long"), "sets")
    sets = saved(measured.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("row").alias("row"),
        F.max("n_shingles").alias("n_shingles"), F.count("*").alias("copies")), "distinct-sets")
    sizes = {r["n_shingles"]: r["count"] for r in
             sets.where(F.col("n_shingles") <= 2 * MOST_LIGHT).groupBy("n_shingles").count().collect()}
    copies = measured.join(sets.select("node", F.col("row").alias("kept")), "node").where("row <> kept")
    single = texts.join(bounded_broadcast(copies.select("row").distinct()), "row", "left_anti")
    near = _neighbourhoods(single, likeness, light_limit(likeness, sizes))
    near = _narrowed(texts, sets.join(near, "node"), likeness, block_ngrams)
    links = saved(_links(texts, near, likeness, block_ngrams), "partners")
    partners = links.groupBy(F.col("a").alias("node")).agg(F.sum("partners").alias("partners"))
    named = sets.join(components(links), "node", "left").join(partners, "node", "left").select(
        "node", "first_id", F.coalesce("root", "node").alias("root"),
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = saved(named.join(smallest, "root").select(
        "node", "component_id", "n_links", F.col("root").alias("group")), "groups")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return measured.join(groups, "node", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "row", "group")


def without_similar(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """The documents, but only one of each group of similar ones: that with the smallest id.

    All columns stay.  Of rows that repeat both id and text, one stays.  Null
    and blank texts all stay.
    """
    found = similar_documents(docs, likeness).where("group is not null").select("group", "doc_id", "row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = found.groupBy("group").agg(F.min_by("row", order).alias("first"))
    rows = saved(found.join(first, "group").groupBy("row").agg(
        F.bool_or(F.col("row") == F.col("first")).alias("stays"), F.count("*").alias("n")), "similar")
    key = "similarity row"
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))

    def these(which: str) -> DataFrame:
        return bounded_broadcast(rows.where(which).select(F.col("row").alias(key)))

    if rows.where("stays and n > 1").isEmpty():
        return keyed.join(these("not stays"), key, "left_anti").select(*map(keyed.__getitem__, docs.columns))
    once = keyed.join(these("not stays or n > 1"), key, "left_anti")
    repeated = keyed.join(these("stays and n > 1"), key, "left_semi").dropDuplicates([key])
    return once.unionByName(repeated).drop(key)


def _frequencies(texts: DataFrame, likeness: Likeness) -> np.ndarray:
    """Occurrences of all n-grams, in a fixed number of counters that they share."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, (likeness.ngrams(text) % np.uint64(COUNTERS)).astype(np.int64), 1)
        if total.any():
            yield pd.DataFrame({"slice": range(COUNTERS // SLICE),
                                "counts": [c.tobytes() for c in total.reshape(-1, SLICE)]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in group["counts"])
        return pd.DataFrame({"slice": group["slice"][:1], "counts": [total.tobytes()]})

    schema = "slice long, counts binary"
    counted = texts.select("text").mapInPandas(count, schema).groupBy("slice").applyInPandas(add, schema)
    total = np.zeros((COUNTERS // SLICE, SLICE), np.int64)
    for row in counted.collect():
        total[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return total.reshape(-1)


def _neighbourhoods(texts: DataFrame, likeness: Likeness, light: int) -> DataFrame:
    """Sets (``node``) that share a key, with one ``root`` for all that are connected."""
    classes = likeness.classes()
    starts = np.array([low for low, _ in classes])

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                sets = [s for t in batch["text"][begin:begin + 500] if len(s := likeness.ngrams(t))]
                if sets:
                    found = [keys(s, likeness, classes, starts, light, shared.value) for s in sets]
                    nodes = np.array([digest(s) for s in sets], np.uint64)
                    yield pd.DataFrame({
                        "key": np.concatenate(found).view(np.int64),
                        "node": np.repeat(nodes, [len(f) for f in found]).view(np.int64)})

    counts = None if likeness.thick else _frequencies(texts, likeness)
    shared = texts.sparkSession.sparkContext.broadcast(counts)
    spelled = texts.select("text").mapInPandas(spell, "key long, node long")
    first = F.min("node").over(Window.partitionBy("key"))
    return components(spelled.select(F.col("node").alias("a"), first.alias("b")))


def _block(size_class: Column, number: Column) -> Column:
    """One number for a block of a size class."""
    return size_class.cast("long") * (1 << 24) + number


def _placed(near: DataFrame, likeness: Likeness, block_ngrams: int) -> DataFrame:
    """Each set with its block and all ``pairs`` of blocks in which it is compared.

    The sets of a large neighbourhood are cut into blocks by size class, and a
    block meets only those of its own class and the two next to it.
    """
    lows = F.array(*[F.lit(low) for low, _ in likeness.classes()])
    sized = near.withColumn("class", F.size(F.filter(lows, lambda low: low <= F.col("n_shingles"))))
    held = sized.groupBy("root", "class").agg(F.sum("n_shingles").alias("ngrams")).groupBy("root").agg(
        F.sum("ngrams").alias("ngrams"), F.map_from_entries(F.collect_list(F.struct(
            "class", F.ceil(F.col("ngrams") / block_ngrams).cast("int")))).alias("blocks"))
    # a neighbourhood that fits one block isn't cut by size
    placed = sized.join(held, "root").withColumn("class", F.when(F.col("ngrams") > block_ngrams, F.col("class")))
    number = F.pmod(F.hash("node"), F.try_element_at("blocks", "class"))
    placed = placed.withColumn("block", F.coalesce(_block(F.col("class"), number), F.lit(0)))

    def meets(other: Column) -> Column:
        return F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high"))

    def meets_class(size_class: Column) -> Column:
        count = F.coalesce(F.try_element_at("blocks", size_class), F.lit(0))
        return F.transform(F.filter(F.sequence(F.lit(0), count), lambda i: i > 0),
                           lambda i: meets(_block(size_class, i - 1)))

    near_sizes = F.flatten(F.array(*[meets_class(F.col("class") + step) for step in (-1, 0, 1)]))
    pairs = F.when(F.col("class").isNull(), F.array(meets(F.lit(0).cast("long")))).otherwise(near_sizes)
    return placed.select("row", "root", "node", "copies", "n_shingles", "block", pairs.alias("pairs"))


def _narrowed(texts: DataFrame, near: DataFrame, likeness: Likeness, block_ngrams: int) -> DataFrame:
    """The sets in smaller neighbourhoods, where one is larger than a block.

    Sets that no sketch of another allows a link with are left out.
    """
    large = near.groupBy("root").agg(F.sum("n_shingles").alias("ngrams")).where(F.col("ngrams") > block_ngrams)
    large = saved(large.select("root"), "large")
    if large.isEmpty():
        return near
    wide = near.join(large, "root")

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(sketch=[sketch(likeness.ngrams(t)).tobytes() for t in batch.pop("text")])

    sketches = texts.join(bounded_broadcast(wide.select("row")), "row").select("row", "text").mapInPandas(
        draw, "row long, sketch binary")
    placed = _placed(wide, likeness, SKETCHED_BLOCKS * block_ngrams)
    members = sketches.join(bounded_broadcast(placed), "row").select(
        "root", F.explode("pairs").alias("pair"), "block", "node", "n_shingles", "sketch").select(
        "root", "pair.*", "block", "node", "n_shingles", "sketch")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        node, across = group["node"].to_numpy(), group["low"].iloc[0] != group["high"].iloc[0]
        root = possible_links([np.frombuffer(s, np.uint8) for s in group["sketch"]], group["n_shingles"].to_numpy(),
                              likeness, group["block"].to_numpy() if across else None)
        found = root != np.arange(len(root))
        return pd.DataFrame({"a": node[found], "b": node[root[found]]})

    finer = components(members.groupBy("root", "low", "high").applyInPandas(link, "a long, b long"))
    return near.join(large, "root", "left_anti").unionByName(wide.drop("root").join(finer, "node"))


def _links(texts: DataFrame, near: DataFrame, likeness: Likeness, block_ngrams: int) -> DataFrame:
    """Sets with links inside each neighbourhood, found block by block.

    Each pair of blocks gives a row per set (``a``) that has links there: a set
    that it is connected with (``b``), and in how many documents its
    ``partners`` are.
    """
    members = texts.join(bounded_broadcast(_placed(near, likeness, block_ngrams)), "row").select(
        "root", F.explode("pairs").alias("pair"), "block", "node", "copies", "text").select(
        "root", "pair.*", "block", "node", "copies", "text")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")  # rows may repeat both id and text
        node, across = group["node"].to_numpy(), group["low"].iloc[0] != group["high"].iloc[0]
        partners, root = scan([likeness.ngrams(t) for t in group["text"]], likeness, group["copies"].to_numpy(),
                              group["block"].to_numpy() if across else None)
        found = partners > 0
        return pd.DataFrame({"a": node[found], "b": node[root[found]], "partners": partners[found]})

    return members.groupBy("root", "low", "high").applyInPandas(link, "a long, b long, partners long")
