"""Line deduplication: keep one of all lines that are the same or nearly so, across the corpus.

Distinct lines get a MinHash signature over their character shingles.  Lines
that agree on a whole band of it become candidates, first with one pivot per
band and then, where that leaves several components, with each other.  Their
exact Jaccard similarity decides, and a distributed union-find joins what is
linked.  Only the first line of each component stays.  Everything runs in Spark's own
functions; texts move between tasks once, as distinct lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.config import materialize, maybe_broadcast, settled, small_enough
from fxlake.llm.components import components
from fxlake.llm.text import let, positions

SHINGLE = 8
SIMILAR_PERCENT = 80
#: The signature is a square of this side; its rows, columns and both kinds of diagonals are the bands.
SIDE = 4
#: Lines of a band that are compared with each other; those of larger bands meet by shingle.
BAND_LINES = 200
#: Rounds of comparing lines with one per shingle; all pairs are looked at only among what they leave apart.
PIVOT_ROUNDS = 2
#: Numbers of 64 bits, a power of two, that hold a line's print.
PRINT_WORDS = 16
#: Prints that are broadcast at most, some 10 MB; the driver holds such a table several times over while it is made.
BROADCAST_PRINTS = 50_000
#: Found in every text with anything but white space.
WORDED = r"[^\x20\x09-\x0D]"


def _units(line: Column) -> Column:
    """The line in two bytes a character, so that any part of it is found at once."""
    return F.encode(line, "UTF-16BE")


def _shingle(units: Column, start: Column) -> Column:
    return F.xxhash64(F.substring(units, 2 * start + 1, F.lit(2 * SHINGLE)))


def _starts(units: Column) -> Column:
    """Where shingles start; a shorter line is one shingle."""
    return positions(F.greatest((F.octet_length(units) / 2).cast("int") - (SHINGLE - 1), F.lit(1)))


def shingle_set(line: Column) -> Column:
    return let(_units(line), lambda u: F.array_distinct(F.transform(_starts(u), lambda i: _shingle(u, i))))


def _lines(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text_hash, position, line, line_hash) of every line with anything but white space."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("position", "line"))
    return lines.where(F.col("line").rlike(WORDED)).withColumn("line_hash", F.xxhash64("line"))


def band_numbers() -> list[list[int]]:
    square = [[SIDE * r + c for c in range(SIDE)] for r in range(SIDE)]
    turned = [[square[r][c] for r in range(SIDE)] for c in range(SIDE)]
    falling = [[square[r][(r + c) % SIDE] for r in range(SIDE)] for c in range(SIDE)]
    rising = [[square[r][(c - r) % SIDE] for r in range(SIDE)] for c in range(SIDE)]
    return square + turned + falling + rising


def _of_each_line(lines: DataFrame, *columns: Column) -> DataFrame:
    """Aggregates ``columns`` over the shingle hashes ``h`` of every distinct line, with its greatest possible number of shingles.

    Each task reduces its own lines, so that no text moves.
    """
    hashes = (lines.select("line_hash", _units(F.col("line")).alias("units"))
              .select("line_hash", "units", F.octet_length("units").alias("length"), F.explode(_starts(F.col("units"))).alias("start"))
              .select("line_hash", "length", _shingle(F.col("units"), F.col("start")).alias("h")))
    return hashes.groupBy("line_hash").agg(F.greatest(F.max("length") / 2 - (SHINGLE - 1), F.lit(1)).cast("int").alias("length"), *columns)


def _signatures(lines: DataFrame) -> DataFrame:
    """Rows (line_hash, length, bands) of the distinct lines.

    The k-th number of a signature is the least shingle hash after flipping the
    bits of the k-th constant, which orders hashes anew each time.
    """
    count = SIDE * SIDE
    constants = [((k << 60) | (k * 0x9E3779B97F4A7C15 & (1 << 60) - 1)) for k in range(count)]
    signed = [c - (1 << 64) if c >> 63 else c for c in constants]
    signature = _of_each_line(lines, *[F.min(F.col("h").bitwiseXOR(F.lit(c))).alias(f"m{k}") for k, c in enumerate(signed)])
    bands = F.array(*[F.xxhash64(F.lit(n), *[f"m{k}" for k in band]) for n, band in enumerate(band_numbers())])
    return signature.select("line_hash", "length", bands.alias("bands"))


def _bands(lines: DataFrame) -> DataFrame:
    """Rows (band, line_hash, pivot) of every band that holds several lines; the pivot is its shortest one.

    Most bands hold one line, so a few of each line's bands are dealt at a time
    and only what is shared is kept.
    """
    signatures = materialize(_signatures(lines), "line-signatures")
    band, found = Window.partitionBy("band"), []
    for first in range(1, len(band_numbers()) + 1, SIDE):
        placed = signatures.select("line_hash", "length", F.explode(F.slice("bands", first, SIDE)).alias("band"))
        met = placed.select("band", "line_hash", F.min(F.struct("length", "line_hash")).over(band).alias("least"),
                            F.count("*").over(band).alias("lines"))
        found.append(materialize(met.where("lines > 1").select("band", "line_hash", F.col("least.line_hash").alias("pivot")), "line-bands"))
    return reduce(DataFrame.unionByName, found)


def _prints(texts: DataFrame) -> DataFrame:
    """Rows (line_hash, print): numbers with a bit set for each shingle of a line, how many are set, and how many shingles have no bit of their own."""
    word, bit = F.col("h").bitwiseAND(F.lit(PRINT_WORDS - 1)), F.expr("shiftleft(1L, int(shiftrightunsigned(h, 32) & 63))")
    names = [f"w{k}" for k in range(PRINT_WORDS)]
    marked = _of_each_line(texts, *[F.bit_or(F.when(word == k, bit).otherwise(F.lit(0).cast("long"))).alias(n) for k, n in enumerate(names)])
    bits = reduce(Column.__add__, map(F.bit_count, names))
    return marked.select("line_hash", F.struct(bits.alias("bits"), (F.col("length") - bits).alias("more"), *names).alias("print"))


def _may_be_similar(a: str, b: str) -> Column:
    """False only for lines whose prints prove that they are not similar.

    A bit that one print has alone stands for at least one shingle that the
    other line lacks, which bounds what both can share.
    """
    def of(name):
        return F.col(f"{a}.{name}"), F.col(f"{b}.{name}")

    shared = reduce(Column.__add__, [F.bit_count(x.bitwiseAND(y)) for x, y in (of(f"w{k}") for k in range(PRINT_WORDS))])
    (bits_a, bits_b), more = of("bits"), F.least(*of("more"))
    return (100 + SIMILAR_PERCENT) * shared >= SIMILAR_PERCENT * (bits_a + bits_b) - (100 - SIMILAR_PERCENT) * more


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose exact similarity is at least :data:`SIMILAR_PERCENT` %."""
    a, b = (texts.select(F.col("line_hash").alias(c), F.col("line").alias(f"line_{c}")) for c in "ab")

    def near(x, y):
        return let(F.size(F.array_intersect(x, y)), lambda both: 100 * both >= SIMILAR_PERCENT * (F.size(x) + F.size(y) - both))

    similar = let(shingle_set(F.col("line_a")), lambda x: let(shingle_set(F.col("line_b")), lambda y: near(x, y)))
    return materialize(pairs.join(a, "a").join(b, "b").where(similar).select("a", "b"), "line-links")


def _compared(pairs: DataFrame, prints: DataFrame) -> DataFrame:
    """The pairs (a, b) that can be similar by their prints."""
    a, b = (maybe_broadcast(prints.select(F.col("line_hash").alias(c), F.col("print").alias(f"print_{c}")), BROADCAST_PRINTS) for c in "ab")
    return pairs.join(a, "a").join(b, "b").where(_may_be_similar("print_a", "print_b")).select("a", "b")


def _unsettled(bands: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (band, line_hash, component, lines) of the bands that still hold several components, with their number of lines."""
    rows = bands.join(maybe_broadcast(labels), bands["line_hash"] == labels["node"], "left").select(
        "band", "line_hash", F.coalesce("component", "line_hash").alias("component"))
    mixed = rows.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("lines"))
    return materialize(rows.join(maybe_broadcast(materialize(mixed.where("lo <> hi").select("band", "lines"), "line-bands")), "band"), "line-rest")


def _band_pairs(rows: DataFrame, prints: DataFrame) -> DataFrame:
    """All pairs (a, b) that share a band, are not linked yet and can be similar."""
    printed = rows.join(maybe_broadcast(prints, BROADCAST_PRINTS), "line_hash")
    a, b = (printed.select("band", F.col("line_hash").alias(c), F.col("component").alias(f"component_{c}"), F.col("print").alias(f"print_{c}"))
            for c in "ab")
    return a.join(b, "band").where((F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b"))
                                   & _may_be_similar("print_a", "print_b")).select("a", "b").distinct()


def _reaches(room: Column, size: Column, other: Column) -> Column:
    """Whether so many shingles can be all that two similar lines of these sizes share."""
    return (100 + SIMILAR_PERCENT) * room >= SIMILAR_PERCENT * (size + other)


def _first_meetings(rest: DataFrame, texts: DataFrame) -> DataFrame:
    """Rows (shingle, line_hash, component, size, room) of the shingles at which a line can first meet a similar one.

    With the shingles of each line in one order, rare ones first, ``room`` is how
    many a line has from a given one on.  From the first shingle that two lines
    share, both need room for all that similar lines of their sizes share.
    """
    each = (texts.join(maybe_broadcast(rest), "line_hash").select("line_hash", "component", shingle_set(F.col("line")).alias("shingles"))
            .select("line_hash", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")))
    shared = materialize(each.groupBy("shingle").count().where("count > 1"), "line-shared")
    # Shingles of a single line are the rarest and match nothing, so the others' order alone gives their room.
    ranked = each.join(maybe_broadcast(shared), "shingle").groupBy("line_hash", "component", "size").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ranked"))
    early = ranked.select("line_hash", "component", "size", F.size("ranked").alias("n"), F.posexplode("ranked").alias("position", "s")).select(
        "line_hash", "component", "size", (F.col("n") - F.col("position")).alias("room"), "s.shingle")
    return _meeting(early.where(100 * F.col("room") >= SIMILAR_PERCENT * F.col("size")))


def _meeting(rows: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """The rows whose shingle still joins several components and leaves room for the least line there.

    Lines of one template that differ too much to be similar have no such row,
    since what they have in common comes after the shingles of their own.
    """
    if labels is not None:
        rows = rows.join(maybe_broadcast(labels), rows["line_hash"] == labels["node"], "left").select(
            "shingle", "line_hash", F.coalesce(labels["component"], "line_hash").alias("component"), "size", "room")
    groups = rows.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.min("size").alias("least"))
    near = _reaches(F.col("room"), F.col("size"), F.greatest(F.col("least"), F.ceil(SIMILAR_PERCENT * F.col("size") / 100)))
    return materialize(rows.join(groups.where("lo <> hi").select("shingle", "least"), "shingle").where(near).drop("least"), "line-meetings")


def _pivot_pairs(rows: DataFrame, turn: int) -> DataFrame:
    """Each line with one other per shingle: first the one with the most room, which is nearest to all that share it, then any."""
    rank = F.struct("room" if turn == 0 else F.lit(0), F.xxhash64("line_hash", F.lit(turn)))
    pivots = rows.groupBy("shingle").agg(F.max_by(F.struct("line_hash", "component", "size", "room"), rank).alias("p"))
    met = rows.join(pivots, "shingle").where((F.col("component") != F.col("p.component")) & _reaches(
        F.least("room", "p.room"), F.col("size"), F.col("p.size")))
    return met.select(F.least("line_hash", "p.line_hash").alias("a"), F.greatest("line_hash", "p.line_hash").alias("b")).distinct()


def _remaining_pairs(rows: DataFrame) -> DataFrame:
    """All pairs (a, b) of different components that can be similar.

    Components meet first, so that a large one is not paired with itself.
    """
    shorter = rows.where(_reaches(F.col("room"), F.col("size"), F.col("size")))
    cells = shorter.groupBy("shingle", "component").agg(F.max("room").alias("most"), F.min("size").alias("least"))
    others = rows.groupBy("shingle", F.col("component").alias("other")).agg(
        F.max("room").alias("other_most"), F.min("size").alias("other_least"), F.max("size").alias("other_size"))
    met = cells.join(others, "shingle").where(
        (F.col("component") != F.col("other")) & (F.col("least") <= F.col("other_size"))
        & _reaches(F.least("most", "other_most"), F.col("least"), F.greatest("least", "other_least")))
    other = rows.select("shingle", F.col("component").alias("other"), F.col("line_hash").alias("b"),
                        F.col("size").alias("size_b"), F.col("room").alias("room_b"))
    likely = shorter.join(met.select("shingle", "component", "other", "other_most", "other_least"), ["shingle", "component"]).where(
        _reaches(F.least("room", "other_most"), F.col("size"), F.greatest("size", "other_least")))
    return (likely.join(other, ["shingle", "other"])
            .where((F.col("size") <= F.col("size_b")) & _reaches(F.least("room", "room_b"), F.col("size"), F.col("size_b")))
            .select(F.least("line_hash", "b").alias("a"), F.greatest("line_hash", "b").alias("b")).distinct())


def similar_lines(lines: DataFrame) -> DataFrame:
    """The components (node, component) of all similar lines among those that share a band.

    In each band lines are first compared with the shortest one alone, so that a
    large group of near copies gives a pair for each line and not for each two.
    Where that leaves several components, lines of a band of up to
    :data:`BAND_LINES` are compared with each other.  Those of larger bands are
    compared with one line, first the most central, of each shingle they can
    meet at, and what is still apart then with all that it can be similar to.
    """
    return settled(lambda: _linked(lines), "line-components")


def _linked(lines: DataFrame) -> DataFrame:
    bands = settled(lambda: _bands(lines), "line-bands")
    asked = materialize(bands.select("line_hash").distinct(), "line-hashes")
    texts = materialize(lines.join(maybe_broadcast(asked), "line_hash", "left_semi").groupBy("line_hash")
                        .agg(F.first("line").alias("line")), "line-texts")
    prints = materialize(_prints(texts), "line-prints")
    shortest = bands.where("pivot <> line_hash").select(F.col("pivot").alias("a"), F.col("line_hash").alias("b")).distinct()
    labels = components(_verified(_compared(shortest, prints), texts))
    rest = _unsettled(bands, labels)
    labels = components(_verified(_band_pairs(rest.where(F.col("lines") <= BAND_LINES), prints), texts), labels)
    crowded = materialize(rest.where(F.col("lines") > BAND_LINES).select("line_hash", "component").distinct(), "line-rest")
    if crowded.isEmpty():
        return labels
    rows = _meeting(_first_meetings(crowded, texts), labels)
    for turn in range(PIVOT_ROUNDS):
        labels = components(_verified(_compared(_pivot_pairs(rows, turn), prints), texts), labels)
        rows = _meeting(rows, labels)
    return components(_verified(_compared(_remaining_pairs(rows), prints), texts), labels)


def _sized_for_join(removed: DataFrame) -> DataFrame:
    """Broadcast the removals only if both their rows and all positions in them are few; else they are shuffled."""
    few = small_enough(removed) and small_enough(removed.select(F.explode("removed")))
    return F.broadcast(removed) if few else removed.hint("merge")


def _removals(docs: DataFrame) -> DataFrame:
    """Rows (changed, removed): for each document that repeats an earlier line, the positions of such lines."""
    lines = _lines(docs)
    labels = similar_lines(lines)
    places = materialize(lines.select("doc_id", "text_hash", "position", "line_hash"), "line-places")
    named = places.join(maybe_broadcast(labels), places["line_hash"] == labels["node"], "left").select(
        F.struct("doc_id", "text_hash", "position").alias("place"), F.coalesce("component", "line_hash").alias("component"))
    first = materialize(named.groupBy("component").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
                        .where("lines > 1"), "line-firsts")
    again = named.join(maybe_broadcast(first), "component").where(~F.col("place").eqNullSafe(F.col("first")))
    return again.groupBy(F.struct("place.doc_id", "place.text_hash").alias("changed")).agg(
        F.sort_array(F.collect_set("place.position")).alias("removed"))


def dedup_lines(docs: DataFrame, keep_emptied: bool = True) -> DataFrame:
    """The documents with all columns and without lines that repeat an earlier one, exactly or nearly.

    Earlier means a smaller doc_id, then a smaller text hash, then further up in
    the text.  Lines of white space stay.  A document that loses its last line
    with words keeps its row, or is dropped unless ``keep_emptied``; one that had
    none stays as it is, and so does NULL text.  Rows with the same id and text
    are one document and keep the same lines.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    key = F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_hash"))
    both = rows.join(_sized_for_join(settled(lambda: _removals(docs), "line-removals")), key.eqNullSafe(F.col("changed")), "left")
    left = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("removed", i)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(left)
    if not keep_emptied:
        both = both.where(F.col("removed").isNull() | left.rlike(WORDED))
    return both.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def corpus_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with what is left of its text."""
    return dedup_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
