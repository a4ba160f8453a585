"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest is
added to three of its cells, which hold a count, the XOR of the digests and a
checksum.  Subtracting two fingerprints cancels what the versions share.  A cell
left with one digest reveals it; taking that out of its other cells reveals
more, until all differing paragraphs are known.  Long versions are dealt to
several tables by their digests, and a table that can't be read to several
more, until every one can be read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.text import saved

#: Cells in each of the three parts of a table; a digest has one cell in each.
PART, PARTS = 8, 3
#: Rounds of revealing digests before a table counts as unreadable.
ROUNDS = 8
#: Paragraphs per table on average, in both versions.
FILL = 8
#: Times that the paragraphs of an unreadable table are dealt to this many others within a row.
TURNS, RETRY_TABLES = 3, 4
#: Paragraphs of both versions up to which they are compared within a row.
IN_ROW = 2000


def digests(text: Column) -> Column:
    """Distinct digests of the paragraphs, which are the lines that aren't blank; null has none."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.length(F.trim(line)) > 0)
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out only once."""
    return F.transform(F.array(value), use)[0]


def _entry(digest: Column, turn: int, n: Column) -> Column:
    """What a digest adds to cells, and which cells, as bits.  Each turn goes by other bits of the digest."""
    own = [F.pmod(F.shiftright(digest, 3 * turn + 20 * part), F.lit(PART)).cast("int") for part in range(PARTS)]
    cells = [F.call_function("shiftleft", F.lit(1 << PART * part), at) for part, at in enumerate(own)]
    return F.struct(n.alias("n"), digest.alias("key"), F.hash(digest).alias("check"),
                    (cells[0] + cells[1] + cells[2]).alias("cells"))


def _change(cells: Column, entries: Column) -> Column:
    """The cells after adding entries; ``n`` is negative to take them out."""
    return F.transform(cells, lambda cell, i: F.aggregate(
        F.filter(entries, lambda e: F.getbit(e.cells, i) == 1), cell, lambda s, e: F.struct(
            (s.n + e.n).alias("n"), s.key.bitwiseXOR(e.key).alias("key"),
            s["check"].bitwiseXOR(e["check"]).alias("check"))))


def table(paragraphs: Column, turn: int = 0) -> Column:
    """The lookup table of an array of distinct digests."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).alias("check"))
    return _with(F.transform(paragraphs, lambda d: _entry(d, turn, F.lit(1))),
                 lambda entries: _change(F.array_repeat(empty, PART * PARTS), entries))


def differing(one: Column, other: Column, turn: int = 0) -> Column:
    """How many digests are in only one of two tables; null if they can't all be revealed."""
    left = F.zip_with(one, other, lambda a, b: F.struct(
        (a.n - b.n).alias("n"), a.key.bitwiseXOR(b.key).alias("key"),
        a["check"].bitwiseXOR(b["check"]).alias("check")))

    def single(cells: Column) -> Column:
        alone = F.filter(cells, lambda c: (F.abs(c.n) == 1) & (F.hash(c.key) == c["check"]))
        return F.array_distinct(F.transform(alone, lambda c: _entry(c.key, turn, -c.n)))

    # each round reveals digests in one step and takes them out in the next
    state = _with(left, lambda cells: F.struct(
        cells.alias("cells"), single(cells).alias("known"), F.lit(0).alias("found")))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(2 * ROUNDS)), state, lambda s, step: F.when(F.size(s.known) == 0, s).when(
            step % 2 == 1, F.struct(_change(s.cells, s.known).alias("cells"), s.known.alias("known"),
                                    (s.found + F.size(s.known)).alias("found"))).otherwise(
            F.struct(s.cells.alias("cells"), single(s.cells).alias("known"), s.found.alias("found"))),
        lambda s: F.when(F.forall(s.cells, lambda c: (c.n == 0) & (c.key == 0) & (c["check"] == 0)), s.found))


def spelled(cells: Column) -> Column:
    """The table as text; equal for equal sets of paragraphs."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(
        ".", c.n, F.when(c.n > 0, F.hex(c.key)), F.when(c.n > 0, F.hex(c["check"])))), " ")


def _dealt(one: Column, other: Column, tables: Column, turn: int) -> Column:
    """Digests in only one of two arrays, from tables that these are dealt to; null if one can't be read."""
    def part(i: Column) -> Column:
        def own(d: Column) -> Column:
            return F.pmod(F.hash(d, F.lit(turn)), tables) == i

        return _with(F.struct(F.filter(one, own).alias("a"), F.filter(other, own).alias("b")), read)

    def read(both: Column) -> Column:
        told = differing(table(both.a, turn), table(both.b, turn), turn)
        if turn == TURNS:
            return told
        return F.coalesce(told, _dealt(both.a, both.b, F.lit(RETRY_TABLES), turn + 1))

    return F.aggregate(F.transform(F.sequence(F.lit(0), tables - 1), part), F.lit(0), lambda s, x: s + x)


def unshared(one: Column, other: Column) -> Column:
    """How many digests are in only one of two arrays; null if too many to be compared within a row."""
    size = F.size(one) + F.size(other)
    tables = F.greatest(F.lit(1), F.ceil(size / FILL).cast("int"))
    return F.when(size <= IN_ROW, _dealt(one, other, tables, 0))


def _likeness(differ: Column, one: Column, other: Column) -> Column:
    """Shared paragraphs as a share of all, from the number that differ."""
    both = F.size(one) + F.size(other)
    return F.when(both == 0, 1.0).otherwise((both - differ) / (both + differ))


def compare(versions: DataFrame, **pairs: tuple[str, str]) -> DataFrame:
    """Add the likeness (0 to 1) of the paragraphs in two columns of digests, for each named pair.

    Two texts without paragraphs are alike.  All pairs are compared in one pass;
    only versions with very many paragraphs are spread over several tasks.
    """
    first = saved(versions.select("*", *[
        _likeness(unshared(F.col(a), F.col(b)), F.col(a), F.col(b)).alias(name)
        for name, (a, b) in pairs.items()]), "compared")
    for name, (a, b) in pairs.items():
        keys = [F.xxhash64(a, b).alias("pair"), F.xxhash64(b, a).alias("check")]
        hard = first.where(F.col(name).isNull()).select(F.col(a).alias("a"), F.col(b).alias("b"), *keys)
        if hard.isEmpty():
            continue
        told = _spread(hard.dropDuplicates(["pair", "check"]))
        first = first.select("*", *keys).join(told, ["pair", "check"], "left").withColumn(
            name, F.coalesce(name, _likeness(F.col("differ"), F.col(a), F.col(b)))).drop("pair", "check", "differ")
    return first


def _spread(hard: DataFrame) -> DataFrame:
    """Digests that differ between long versions, which are cut into parts that fit a row.

    Parts with a table that can't be read are cut again.
    """
    told, seed = None, TURNS
    while not hard.isEmpty():
        seed += 1
        parts = F.ceil((F.size("a") + F.size("b")) * 4 / IN_ROW) + 1
        each = hard.select("pair", "check", parts.alias("parts"), F.explode(F.concat(
            F.transform("a", lambda d: F.struct(F.lit(True).alias("old"), d.alias("d"))),
            F.transform("b", lambda d: F.struct(F.lit(False).alias("old"), d.alias("d"))))).alias("x"))
        each = each.groupBy("pair", "check", F.pmod(F.xxhash64("x.d", F.lit(seed)), "parts").alias("part")).agg(
            F.collect_list(F.when(F.col("x.old"), F.col("x.d"))).alias("a"),
            F.collect_list(F.when(~F.col("x.old"), F.col("x.d"))).alias("b"))
        read = saved(each.withColumn("differ", unshared(F.col("a"), F.col("b"))), "parts")
        known = read.where("differ IS NOT NULL").select("pair", "check", "differ")
        told = known if told is None else told.unionByName(known)
        hard = read.where("differ IS NULL").select("pair", "check", "a", "b")
    return told.groupBy("pair", "check").agg(F.sum("differ").alias("differ"))


def fingerprint(paragraphs: Column) -> Column:
    """The fingerprint of an array of digests as text; equal for equal sets of paragraphs."""
    return spelled(table(paragraphs))
