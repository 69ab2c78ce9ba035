"""Removal of repeated and nearly repeated lines.

Of equal lines the first in document order stays, unless an earlier line that stays is nearly equal.  Lines that differ in at most two
characters are found with a segment index: a long line is cut into three segments, of which two
edits leave at least one intact, at nearly its old place; a line of medium length into four, of
which they leave two.  Lines that share such segments of the same length class meet there, and an
edit distance decides.  In lines under 20 characters one edit is allowed, and those under 10
must be equal, since two edits turn short lines into different ones.  Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gnssflow.llm.common import broadcast_up_to, read_table, stored

EDITS = 2
#: Shortest lines in which one edit and two edits are allowed, and shortest that are cut into three segments.
ONE_EDIT_CHARS, TWO_EDITS_CHARS, LONG_CHARS = 10, 20, 72
#: Lengths per class of long and of medium lines; a segment has a third or a quarter of the shortest length.
CLASS_CHARS, MEDIUM_CLASS_CHARS = 24, 8
#: One edit changes the counts of at most two characters and four pairs of neighbours.
MOST_ODD = {"chars": 2 * EDITS, "pairs": 4 * EDITS}
#: Pieces of a line that are looked up in another before their distance is computed.
PIECES = 16
LINE = ["line_a", "line_b"]
PLACE = ["doc_id", "pos"]


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is computed once, however often it appears there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def edit_distance_within(one: Column, other: Column, edits: int = EDITS) -> Column:
    """Whether two strings differ by at most ``edits`` insertions, deletions or replacements.

    Follows a band of ``2 * edits + 1`` diagonals through the distance matrix, whose vertical
    differences are kept as bits of two integers.  Each character of ``other`` costs a few bit
    operations.
    """
    n, m = F.char_length(one), F.char_length(other)
    width = 2 * edits + 1
    full = (1 << width) - 1

    def flip(x: Column) -> Column:
        return x.bitwiseXOR(F.lit(full))

    def bit(x: Column, place: Column) -> Column:
        return F.call_function("shiftright", x, place).bitwiseAND(F.lit(1))

    def column(state: Column, j: Column, a: Column, b: Column) -> Column:  # j counts from 0
        vp, vn = state["vp"], state["vn"]
        match = bind(F.get(b, j), lambda char: sum(
            (F.when(F.get(a, j + (r - edits)) == char, 1 << r).otherwise(0) for r in range(width)), F.lit(0)))
        diagonal = bind(match, lambda x: (x.bitwiseAND(vp) + vp).bitwiseXOR(vp).bitwiseAND(F.lit(full))
                        .bitwiseOR(x).bitwiseOR(vn))

        def settle(d: Column, right: Column, left: Column) -> Column:
            # The distance follows the lowest diagonal down to the last row, then that row.
            last = n - 1 - j + edits
            change = F.when(j < n - edits, 1 - bit(d, F.lit(2 * edits))).otherwise(bit(right, last) - bit(left, last))
            down = F.shiftright(d, 1)
            return F.struct(left.bitwiseOR(flip(down.bitwiseOR(right))).alias("vp"),
                            down.bitwiseAND(right).alias("vn"), (state["distance"] + change).alias("distance"))

        return bind(diagonal, lambda d: bind(
            F.struct(vn.bitwiseOR(flip(d.bitwiseOR(vp))).alias("right"), d.bitwiseAND(vp).alias("left")),
            lambda h: settle(d, h["right"], h["left"])))

    start = F.struct(F.lit(full & ~((1 << edits) - 1)).alias("vp"), F.lit(0).alias("vn"),
                     F.lit(edits).alias("distance"))
    distance = bind(F.struct(F.split(one, "").alias("a"), F.split(other, "").alias("b")), lambda chars: F.aggregate(
        F.sequence(F.lit(0), m - 1), start, lambda s, j: column(s, j, chars["a"], chars["b"])))["distance"]
    return (F.abs(n - m) <= edits) & F.when((n <= edits) | (m <= edits), F.levenshtein(one, other) <= edits) \
        .otherwise(distance <= edits)


def shares_pieces(one: Column, other: Column, pieces: int = PIECES, edits: int = EDITS) -> Column:
    """Whether all but ``edits`` of the equal pieces of ``one`` stand in ``other`` at nearly their place.

    True for all strings within ``edits`` edits, of which each alters one piece and moves the others by
    one character at most.  Rules out most others at little cost.
    """
    size = F.floor(F.char_length(one) / pieces).cast("int")

    def found(i: int) -> Column:
        near = F.substring(other, F.greatest(F.lit(1), size * i + 1 - edits), size + 2 * edits)
        return F.contains(near, F.substring(one, size * i + 1, size)).cast("int")

    return sum((found(i) for i in range(pieces)), F.lit(0)) >= pieces - edits


def near_lines(one: Column, other: Column) -> Column:
    """Whether two lines differ by no more edits than the shorter of them allows."""
    shorter = F.least(F.char_length(one), F.char_length(other))
    return F.when(shorter < ONE_EDIT_CHARS, one == other) \
        .when(shorter < TWO_EDITS_CHARS, F.levenshtein(one, other, 1) >= 0) \
        .when(shorter < LONG_CHARS, F.levenshtein(one, other, EDITS) >= 0) \
        .otherwise(F.when(shares_pieces(one, other), edit_distance_within(one, other)).otherwise(False))


def line_id() -> list[Column]:
    """128 bits that tell a line from all others."""
    return [F.xxhash64("line", F.lit(-1)).alias("line_a"), F.xxhash64(F.lit(-1), "line").alias("line_b")]


def text_lines(docs: DataFrame) -> DataFrame:
    """Non-blank lines of documents: doc_id, pos from 0, line, and a 128-bit id of the line."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line")) \
        .where(F.trim("line") != "")
    return lines.select("doc_id", "pos", "line", *line_id())


def long_keys(line: Column) -> Column:
    """Single segments of a third of a line, the middle one also from the places beside it."""
    length = F.char_length(line)

    def keys(size: Column) -> list[Column]:
        parts = [(1, F.lit(1)), (3, length - size + 1), *((2, size + 1 + shift) for shift in (-1, 0, 1))]
        return [F.xxhash64(F.lit(number), size, F.substring(line, start, size)) for number, start in parts]

    size = F.floor(length / CLASS_CHARS).cast("int") * (CLASS_CHARS // 3)
    # The longer of two lines may begin the next class, and looks in the class below too.
    below = (length % CLASS_CHARS < EDITS) & (length >= LONG_CHARS + CLASS_CHARS)
    return F.when(below, F.array(*keys(size), *keys(size - CLASS_CHARS // 3))).otherwise(F.array(*keys(size)))


def medium_keys(line: Column) -> Column:
    """Pairs of segments of a quarter of a line.

    A third of a medium line is so short that unrelated lines share it.  Two edits leave two quarters
    intact; one that has an edit on either side is also taken from the places beside its own.
    """
    length = F.char_length(line)

    def keys(size: Column) -> Column:
        def part(start: Column, quarters: int = 1) -> Column:
            return F.substring(line, start, size * quarters)

        first, last = part(F.lit(1)), part(length - size + 1)
        pairs = [(part(F.lit(1), 2),), (part(length - 2 * size + 1, 2),), (first, last)]
        numbered = list(enumerate(pairs))
        for shift in (-1, 0, 1):
            numbered += [(3, (first, part(length - 2 * size + 1 + shift))), (4, (part(size + 1 + shift), last)),
                         (5, (part(size + 1 + shift, 2),))]
        return F.array(*(F.xxhash64(F.lit(10 + number), size, *parts) for number, parts in numbered))

    size = F.floor(length / MEDIUM_CLASS_CHARS).cast("int") * (MEDIUM_CLASS_CHARS // 4)
    own = F.when(length < LONG_CHARS, keys(size)).otherwise(F.array().cast("array<bigint>"))
    below = (length % MEDIUM_CLASS_CHARS < EDITS) & (length >= TWO_EDITS_CHARS + EDITS)
    return F.when(below, F.concat(own, keys(size - MEDIUM_CLASS_CHARS // 4))).otherwise(own)


def short_keys(line: Column) -> Column:
    """A line as it is and without each of its characters: lines that differ by one edit share one of these."""
    length = F.char_length(line)
    shortened = F.transform(F.sequence(F.lit(1), length), lambda i: F.xxhash64(
        F.lit(20), F.concat(F.substring(line, F.lit(1), i - 1), F.substring(line, i + 1, length))))
    return F.concat(F.array(F.xxhash64(F.lit(20), line)), shortened)


def segment_keys(line: Column) -> Column:
    """Keys under which nearly equal lines meet; null for lines that must be equal."""
    length = F.char_length(line)
    every = F.when(length >= LONG_CHARS + EDITS, long_keys(line)) \
        .when(length >= LONG_CHARS, F.concat(long_keys(line), medium_keys(line))) \
        .when(length > TWO_EDITS_CHARS, medium_keys(line)) \
        .when(length == TWO_EDITS_CHARS, F.concat(medium_keys(line), short_keys(line))) \
        .when(length >= ONE_EDIT_CHARS, short_keys(line))
    return F.array_distinct(every)


def odd_parts(parts: Column) -> Column:
    """A 64-bit bitmap in which each element of an array flips one bit."""
    def flip(bits: Column, part: Column) -> Column:
        place = F.pmod(F.xxhash64(part), F.lit(64)).cast("int")
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))

    return F.aggregate(parts, F.lit(0).cast("long"), flip)


def odd_counts(line: Column) -> Column:
    """Which characters, and which pairs of neighbours, occur an odd number of times."""
    chars = F.split(line, "")
    pairs = F.arrays_zip(chars.alias("a"), F.slice(chars, 2, F.size(chars)).alias("b"))
    return F.struct(odd_parts(chars).alias("chars"), odd_parts(pairs).alias("pairs"))


def texts_at(places: DataFrame, docs: DataFrame) -> DataFrame:
    """The lines that stand at ``places`` (doc_id, pos), with their ids and odd counts."""
    by_doc = stored(places.groupBy("doc_id").agg(F.collect_set("pos").alias("places")), "line-places")
    picked = docs.join(broadcast_up_to(by_doc, 100_000), "doc_id") \
        .select("doc_id", "places", F.split("text", "\n").alias("lines")) \
        .select("doc_id", F.explode(F.transform("places", lambda p: F.get("lines", p))).alias("line")) \
        .where("line is not null")
    return stored(picked.select(*line_id(), "line", odd_counts(F.col("line")).alias("odd")).distinct(),
                  "line-texts")


def crowded(members: DataFrame) -> DataFrame:
    """Members (key, me) of buckets that hold several lines, with the first of each.

    Most keys occur once.  They are told by counts alone, so that lines are only compared in the others.
    """
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = stored(members.join(shared, "key", "left_semi"), "shared-keys")
    ends = members.groupBy("key").agg(F.min("me").alias("first"), F.max("me").alias("last"))
    return stored(members.join(ends.where("first <> last").select("key", "first"), "key"), "line-buckets")


def near_repeats(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Ids of distinct lines that are nearly equal to an earlier line that stays.

    In each bucket of a segment, lines are first compared with the earliest one.  Only lines
    that this leaves open meet the other earlier lines of their buckets.  Where the near lines of
    a line go themselves, it meets the lines that stay, and those still open begin again among
    themselves.  Each time the earliest of every chain are settled, so few repeats are needed.
    """
    me = F.struct(*PLACE, *LINE, "length")
    posted = lines.where("keys is not null").select(F.explode("keys").alias("key"), me.alias("me"))

    posted = crowded(posted)
    texts = texts_at(posted.select("me.doc_id", "me.pos").distinct(), docs)
    odd = {name: texts.select(*(F.col(c).alias(f"{name}_{c}") for c in [*LINE, "odd"])) for name in ("a", "b")}

    alike = F.abs(F.col("a.length") - F.col("b.length")) <= EDITS
    for part, most in MOST_ODD.items():
        alike &= F.bit_count(F.col(f"a_odd.{part}").bitwiseXOR(F.col(f"b_odd.{part}"))) <= most

    def with_odd(rows: DataFrame, name: str) -> DataFrame:
        same = [F.col(f"{name}.{c}") == F.col(f"{name}_{c}") for c in LINE]
        return rows.join(odd[name], same)

    # Pairs are few bytes but much work, so they are spread over as many tasks as any shuffle.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def confirm(pairs: DataFrame) -> DataFrame:
        """Near lines among pairs: the later line's id, and the earlier one's in ``near_a`` and ``near_b``."""
        sides = [texts.select(*(F.col(c).alias(f"{x}_{c}") for c in LINE), F.col("line").alias(x))
                 for x in ("one", "other")]
        same = [[F.col(f"{name}.{c}") == F.col(f"{x}_{c}") for c in LINE] for name, x in (("a", "one"), ("b", "other"))]
        return stored(stored(pairs.select("a", "b").distinct().repartition(tasks, "a"), "line-pairs")
                      .join(sides[0], same[0]).join(sides[1], same[1])
                      .where(near_lines(F.col("one"), F.col("other")))
                      .select("a.line_a", "a.line_b", F.col("b.line_a").alias("near_a"), F.col("b.line_b").alias("near_b")),
                      "near-lines")

    def meet(later: DataFrame, others: DataFrame) -> DataFrame:
        """Near lines among lines and the earlier ones of ``others`` in their buckets."""
        ours = with_odd(later.select(F.col("key").alias("bucket"), F.col("me").alias("a")), "a")
        theirs = with_odd(others.select("key", F.col("me").alias("b")), "b")
        return confirm(ours.join(theirs, (F.col("bucket") == F.col("key")) & (F.col("b") < F.col("a")) & alike))

    def without(members: DataFrame, ids: DataFrame) -> DataFrame:
        return members.withColumns({c: F.col(f"me.{c}") for c in LINE}).join(ids, LINE, "left_anti").drop(*LINE)

    repeats = None
    while True:
        later = posted.where("me <> first")
        with_first = later.select(F.col("me").alias("a"), F.col("first").alias("b"))
        near_first = confirm(with_odd(with_odd(with_first, "a"), "b").where(alike))
        near = near_first.union(meet(without(later, near_first), later))
        # Lines without an earlier near line stay, so those near them go.
        leaning = near.select(F.col("line_a").alias("near_a"), F.col("line_b").alias("near_b"))
        settled = stored(near.join(leaning, ["near_a", "near_b"], "left_anti").select(*LINE).distinct(), "line-repeats")
        repeats = settled if repeats is None else repeats.union(settled)
        unsure = stored(near.select(*LINE).distinct().join(settled, LINE, "left_anti"), "unsure-lines")
        if unsure.isEmpty():
            return repeats
        members = posted.withColumns({c: F.col(f"me.{c}") for c in LINE}).join(unsure, LINE, "left_semi").drop(*LINE)
        settled = meet(members, without(posted, near)).select(*LINE).distinct()
        repeats = repeats.union(settled)
        posted = crowded(without(members, settled).select("key", "me"))
        if posted.isEmpty():
            return repeats


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places (doc_id, pos) of lines that repeat an earlier line, exactly or nearly."""
    lines = text_lines(docs)
    distinct = stored(lines.groupBy(*LINE).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*PLACE)).alias("place"),
        F.first(F.struct(segment_keys(F.col("line")).alias("keys"), F.char_length("line").alias("length")))
        .alias("shape")).select(*LINE, "n", "place.*", "shape.*"), "distinct-lines")
    near = near_repeats(distinct, docs).withColumn("near", F.lit(True))
    known = distinct.select(*LINE, "n", *(F.col(c).alias(f"first_{c}") for c in PLACE)) \
        .join(near, LINE, "left").where("n > 1 or near")
    known = stored(known, "repeated-lines")
    kept = F.col("near").isNull() & (F.col("doc_id") == F.col("first_doc_id")) & (F.col("pos") == F.col("first_pos"))
    return lines.drop("line").join(broadcast_up_to(known), LINE).where(~kept).select(*PLACE).distinct()


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove from every text the lines that repeat an earlier one of the corpus.

    Documents are ordered by doc_id.  Keeps all columns and rows of ``docs`` (doc_id, text), and adds
    ``n_lines`` before and ``n_dropped``; columns of those names are replaced.  Blank lines stay where
    something else does.  Null texts stay null; rows without a doc_id stay as they are, and rows that
    share doc_id and text count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    places = stored(repeated_lines(texts), "repeated-places")
    gone = "_dropped" + "_" * max(map(len, docs.columns))  # longer than any name that ``docs`` may hold
    dropped = places.groupBy("doc_id").agg(F.collect_list("pos").alias(gone))
    if places.count() <= 1_000_000:
        dropped = F.broadcast(dropped)
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line, i: ~F.array_contains(gone, i))
    return docs.join(dropped, "doc_id", "left") \
        .withColumn("n_lines", F.when(F.col("text").isNotNull(), F.size(lines)).otherwise(0)) \
        .withColumn("n_dropped", F.coalesce(F.when(F.col(gone).isNotNull(), F.size(gone)), F.lit(0))) \
        .withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))) \
        .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")


def dedup_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated lines."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
