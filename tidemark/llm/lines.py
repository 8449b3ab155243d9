"""Line deduplication within a few edits, by parts that stay the same.

An edit replaces, inserts or removes one character. If a line is cut into one part more than
there are edits, at least one part stays as it is and moves by no more than the edits around
it. So each line gives hashed keys of its own parts, and of the places where it could hold a
part of an equally long or shorter line. What lies before and behind the part is still open.

Lines with an equal key are compared with the earliest of them. Where many still differ from
it, their open pieces are cut in the same way, so that lines only stay together if they share
more and more of their text; the few that are left with a key are compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm.storage import small_side, stored

# Shorter lines are removed only if an earlier one equals them.
MIN_CHARS = 20
# Lines this many edits apart are alike; a changed year often takes two.
MAX_EDITS = 2
# With a key, this many lines that resemble no earlier one yet are compared with all others.
FEW_LINES = 32

# Open pieces are cut this many times before keys that only one line has are left out.
CUTS_AT_ONCE = 2


def text_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``at`` (line number from 0) and ``line`` for each line."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))


def _cuts(text: Column, size: Column, edits: int, longer: int) -> list[tuple[Column, list[Column]]]:
    """Ways in which ``text`` can hold a part of another text, which has ``size`` characters
    (``longer`` fewer) and is at most ``edits`` away: the part's hash, and the pieces left open
    around it (``text``, ``size`` in the other text, ``edits``). Edits before a part number at
    most as many as the parts before it, else an earlier part is the same in both texts;
    likewise for those behind it. In a text of no more characters than edits only the empty
    first part can stay; the others' hash is null."""
    cuts = []
    for part in range(edits + 1):
        start, end = (F.floor(size * n / (edits + 1)).cast("int") for n in (part, part + 1))
        behind = edits - part
        for moved in range(max(-part, longer - behind), min(part, longer + behind) + 1):
            pieces = [(F.substr(text, F.lit(1), start + moved), start, part),
                      (F.substr(text, end + (moved + 1)), size - end, behind)]
            fits = size > edits if part else size >= 0
            cuts.append((F.when(fits, F.xxhash64(size, F.lit(part), F.substr(text, start + (moved + 1), end - start))),
                         [F.struct(t.alias("text"), n.cast("int").alias("size"), F.lit(e).alias("edits"))
                          for t, n, e in pieces if e]))
    return cuts


def _line_cuts(line: Column, max_edits: int) -> list[tuple[Column, list[Column]]]:
    return [cut for shorter in range(max_edits + 1) for cut in _cuts(line, F.length(line) - shorter, max_edits, shorter)]


def _cut_further(rows: DataFrame, max_edits: int) -> DataFrame:
    """``rows`` (``key``, ``open``, ...) with the longest open piece cut again, in every way."""
    spare = F.transform("open", lambda piece: piece["size"] - piece["edits"])
    rows = rows.withColumn("at", F.array_position(spare, F.array_max(spare)).cast("int"))
    rows = rows.withColumn("piece", F.element_at("open", F.col("at")))
    text, size = F.col("piece.text"), F.col("piece.size")
    others = F.filter("open", lambda piece, i: i != F.col("at") - 1)
    ways = F.lit(None)
    for edits in range(1, max_edits + 1):
        for longer in range(-edits, edits + 1):
            cuts = [F.when(part.isNotNull(), F.struct(F.xxhash64("key", part).alias("key"), F.concat(others, F.array(*pieces)).alias("open")))
                    for part, pieces in _cuts(text, size, edits, longer)]
            ways = F.when((F.col("piece.edits") == edits) & (F.length(text) - size == longer), F.array(*cuts)).otherwise(ways)
    return (rows.select("id", "first", F.explode(ways).alias("cut")).where("cut IS NOT NULL")
            .select("cut.key", "id", "first", "cut.open"))


def near_lines(docs: DataFrame, distinct: DataFrame, min_chars: int, max_edits: int) -> DataFrame:
    """For distinct lines (``id``, ``first`` = where each occurs first) the ``id`` of those
    that an earlier line resembles within ``max_edits``."""
    if max_edits == 0:  # distinct lines are never that close
        return distinct.select("id").where("false")
    lines = text_lines(docs).where(F.length("line") >= min_chars).withColumn("id", F.xxhash64("line"))
    keys = F.array(*(key for key, _ in _line_cuts(F.col("line"), max_edits)))
    parts = stored(lines.select("id", F.explode(keys).alias("key")).where("key IS NOT NULL"), "line-parts")
    shared = stored(parts.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                    .where("low < high").select("key"), "shared-parts")
    alike = parts.join(small_side(shared), "key").select("id").distinct()
    firsts = stored(alike.join(distinct.select("id", "first"), "id"), "alike-lines")
    texts = stored(lines.join(small_side(firsts), "id").where(F.struct("doc_id", "at").eqNullSafe(F.col("first")))
                   .select("id", "first", "line").distinct(), "alike-texts")
    cuts = F.array(*(F.struct(key.alias("key"), F.array(*pieces).alias("open")) for key, pieces in _line_cuts(F.col("line"), max_edits)))
    rows = texts.select("id", "first", F.explode(cuts).alias("cut")).select("cut.key", "id", "first", "cut.open")
    return _near_earlier(rows.join(small_side(shared), "key", "left_semi"), max_edits)


def _near_earlier(rows: DataFrame, max_edits: int) -> DataFrame:
    """The ``id`` of lines whose open pieces resemble those of an earlier line with the same ``key``."""
    def resembles(one: str, other: str) -> Column:
        return F.forall(F.zip_with(one, other, lambda a, b: F.levenshtein(a["text"], b["text"], max_edits).between(0, a["edits"])),
                        lambda near: near)

    # a key's parts are cut from the shorter line of a pair, which holds them unmoved
    unmoved = F.forall("open", lambda piece: F.length(piece["text"]) == piece["size"])
    order = F.struct("first", "id")
    found = None
    while True:
        # spread over tasks, since comparing long texts takes more time than reading them
        rows = stored(rows.select("key", "id", "first", "open", unmoved.alias("unmoved")).repartition("id"), "open-lines")
        earliest = (rows.groupBy("key").agg(F.min(F.when(F.col("unmoved"), F.struct("first", "id", "open"))).alias("earliest"),
                                            F.min("id").alias("low"), F.max("id").alias("high"))
                    .where("low < high AND earliest IS NOT NULL").select("key", "earliest"))
        later = (order > F.struct("earliest.first", "earliest.id")) & resembles("open", "earliest.open")
        rows = stored(rows.join(earliest, "key").select(*rows.columns, later.alias("near")), "compared-lines")
        near = rows.where("near").select("id").distinct()
        found = stored(near if found is None else near.union(found).distinct(), "near-lines")
        left = stored(rows.drop("near").join(small_side(found), "id", "left_anti"), "lines-left")
        # pieces no longer than their edits cannot be cut
        cuttable = F.exists("open", lambda piece: piece["size"] > piece["edits"])
        counts = stored(left.groupBy("key").agg(((F.count(F.lit(1)) > FEW_LINES) & F.bool_or(cuttable)).alias("many")), "left-counts")
        few = small_side(counts.where("NOT many").select("key"))
        others = rows.select("key", order.alias("before"), F.col("open").alias("other"), F.col("unmoved").alias("other_unmoved"))
        pairs = left.join(few, "key", "left_semi").join(others, "key").where(
            (F.col("before") < order) & (F.col("unmoved") | F.col("other_unmoved")) & resembles("open", "other"))
        found = stored(found.union(pairs.select("id")).distinct(), "near-lines")
        many = counts.where("many").select("key")
        if many.isEmpty():
            return found
        rows = rows.join(small_side(many), "key", "left_semi")
        for _ in range(CUTS_AT_ONCE):
            rows = _cut_further(rows, max_edits)


def deduplicate_lines(docs: DataFrame, min_chars: int = MIN_CHARS, max_edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` without lines that an earlier one equals or resembles within ``max_edits``.

    Earlier means a smaller ``doc_id``, then a smaller line number. Every line of at least
    ``min_chars`` characters is compared with all others, in whole. Shorter ones are only
    removed if they equal an earlier one and hold a letter or digit; closing brackets, list
    marks and blank lines stay. Returns ``doc_id``,
    ``n_lines``, ``n_removed`` and ``text`` (the lines left, in order) for every row of
    ``docs``. A null text stays null and has no lines; an empty one has one empty line.
    Rows with equal ids are taken as one document, so their equal lines stay in each.
    """
    compared = (F.length("line") >= min_chars) | F.col("line").rlike(r"[\p{L}\p{N}]")
    lines = stored(text_lines(docs).where(compared).select("doc_id", "at", F.xxhash64("line").alias("id")), "lines")
    distinct = stored(lines.groupBy("id").agg(F.min(F.struct("doc_id", "at")).alias("first"),
                                              F.count(F.lit(1)).alias("times")), "distinct-lines")
    near = stored(near_lines(docs, distinct, min_chars, max_edits).withColumn("near", F.lit(True)), "near-lines")
    repeats = distinct.join(near, "id", "left").where("times > 1 OR near").select("id", "first", "near")
    removed = (lines.join(small_side(repeats), "id")
               .where(F.col("near").isNotNull() | ~F.struct("doc_id", "at").eqNullSafe(F.col("first")))
               .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("at").alias("_removed")))
    joined = docs.select("doc_id", "text").join(removed, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    # the runs of lines between removed ones; the array of one binds the lines, so they are split once
    cuts = F.array_sort(F.concat(F.array(F.lit(-1)), "_removed"))
    rest = F.flatten(F.transform(F.array(F.struct(F.split("text", "\n").alias("lines"), cuts.alias("cuts"))), lambda own: F.flatten(
        F.transform(own["cuts"], lambda cut, i: F.slice(own["lines"], cut + 2, F.coalesce(
            F.get(own["cuts"], i + 1), F.size(own["lines"])) - cut - 1)))))
    return joined.select(
        "doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("_removed"), F.lit(0)).alias("n_removed"),
        F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"))
