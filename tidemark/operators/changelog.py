"""Change logs: retractions of running results, continuously updated top-n, database
change events, JSON change messages and the wide-column mirror of a change log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from tidemark.operators.scan import RANGE, cut, prefix_aggregate, previous_row

# Change-event envelope: row images are kept as JSON text and typed per table later.
CHANGE_EVENT_SCHEMA = (
    "before STRING, after STRING, "
    "source STRUCT<connector: STRING, db: STRING, `table`: STRING, ts_ms: BIGINT, snapshot: STRING>, "
    "op STRING, ts_ms BIGINT"
)

# Row kinds of a typed change log, in the order they are emitted for one event.
INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE = "+I", "-U", "+U", "-D"


def retract_changelog(rows: DataFrame, keys: Sequence[str], value: str, order: str,
                      out_col: str) -> DataFrame:
    """A running sum per key as a change stream: a key's first row adds its sum; every
    later row retracts the previous sum, then adds the new one (``is_add``)."""
    rows, ranges = cut(rows, keys, order)
    summed = prefix_aggregate(rows, value, "sum", order, out_col, keys=keys, inclusive=True, ranges=ranges)
    staged = previous_row(summed, [out_col], order, "_prev", keys=keys, ranges=ranges)
    add = F.struct(F.lit(True).alias("is_add"), F.col(out_col).alias("v"))
    retract = F.struct(F.lit(False).alias("is_add"), F.col(f"_prev.{out_col}").alias("v"))
    changes = F.when(F.col("_prev").isNull(), F.array(add)).otherwise(F.array(retract, add))
    return (staged.select(order, *keys, F.explode(changes).alias("_c"))
            .select(order, F.col("_c.is_add").alias("is_add"), *keys, F.col("_c.v").alias(out_col)))


def top_n_entries(rows: DataFrame, keys: Sequence[str], score: str, order: str, n: int = 2) -> DataFrame:
    """Rows at the moment they enter their key's continuously updated top ``n`` by
    ``score`` (descending; an equal score ranks below the earlier arrival).

    A row enters iff fewer than ``n`` earlier rows have a score at least its own, i.e.
    iff its score beats the n-th largest score seen before it. The k-th largest of a
    prefix is the running maximum of min(score, (k-1)-th largest before that row), so
    n chained prefix maxima give it without holding any key's rows together."""
    rows, ranges = cut(rows, keys, order)
    staged = rows.withColumn("_s0", F.col(score))
    previous = None
    for k in range(1, n + 1):
        # _before_k: k-th largest score among rows strictly before this one
        source = "_s0" if k == 1 else f"_term{k}"
        if k > 1:
            staged = staged.withColumn(source, F.when(F.col(previous).isNotNull(),
                                                      F.least(F.col("_s0"), F.col(previous))))
        staged = prefix_aggregate(staged, source, "max", order, f"_before{k}", keys=keys, inclusive=False,
                                  ranges=ranges)
        previous = f"_before{k}"
    enters = F.col(previous).isNull() | (F.col(score) > F.col(previous))
    helper = [c for c in staged.columns if c.startswith("_before") or c.startswith("_term") or c == "_s0"]
    return staged.where(enters).drop(*helper, RANGE)


def parse_change_events(events: DataFrame, value_col: str = "value", keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Change events (JSON) to ``db, table_name, op, before, after, ts_ms``; tombstones
    (null values) and unreadable events are skipped."""
    parsed = events.where(F.col(value_col).isNotNull()) \
                   .withColumn("_e", F.from_json(F.col(value_col), CHANGE_EVENT_SCHEMA))
    return parsed.where(F.col("_e.op").isNotNull()).select(
        *keep, F.col("_e.source.db").alias("db"), F.col("_e.source.table").alias("table_name"),
        F.col("_e.op").alias("op"), F.col("_e.before").alias("before"), F.col("_e.after").alias("after"),
        F.col("_e.ts_ms").alias("ts_ms"), F.col("_e.source.ts_ms").alias("source_ts_ms"))


def database_feed(events: DataFrame, databases: Sequence[str]) -> DataFrame:
    """Untyped change events of every table of the listed databases: the after-image
    for reads, creates and updates, the before-image for deletes, as JSON text."""
    changes = parse_change_events(events)
    return changes.where(F.col("db").isin(list(databases))).select(
        "seq", "db", "table_name", "op",
        F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after")).alias("payload"), "ts_ms")


def table_changelog(events: DataFrame, db: str, table: str, row_schema: StructType | str) -> DataFrame:
    """One table's change events as typed rows of kind +I, -U, +U and -D. A read or
    create inserts its after-image; an update retracts its before-image (when present)
    then adds its after-image; a delete retracts its before-image."""
    changes = parse_change_events(events).where((F.col("db") == db) & (F.col("table_name") == table))
    before = F.from_json(F.col("before"), row_schema)
    after = F.from_json(F.col("after"), row_schema)
    kinds = (F.when(F.col("op").isin("r", "c"), F.array(F.struct(F.lit(INSERT).alias("kind"), after.alias("img"))))
             .when((F.col("op") == "u") & F.col("before").isNull(),
                   F.array(F.struct(F.lit(UPDATE_AFTER).alias("kind"), after.alias("img"))))
             .when(F.col("op") == "u", F.array(F.struct(F.lit(UPDATE_BEFORE).alias("kind"), before.alias("img")),
                                               F.struct(F.lit(UPDATE_AFTER).alias("kind"), after.alias("img"))))
             .when(F.col("op") == "d", F.array(F.struct(F.lit(DELETE).alias("kind"), before.alias("img")))))
    exploded = changes.select("seq", F.posexplode(kinds).alias("msg_no", "_k"))
    return exploded.select("seq", F.col("msg_no").cast("int").alias("msg_no"),
                           F.col("_k.kind").alias("kind"), F.col("_k.img.*"))


def row_history(events: DataFrame, db: str, table: str, row_schema: StructType | str, key: str) -> DataFrame:
    """Every version of one table's rows, with the time span in which it was valid: the
    after-images of reads, creates and updates, each from its change's time in the
    database until that of the next change of its ``key`` (null for the current version).
    Repeated deliveries of an event count once, at the first."""
    once = events.groupBy("value").agg(F.min("seq").alias("seq"))
    changes = parse_change_events(once).where((F.col("db") == db) & (F.col("table_name") == table))
    image = F.from_json(F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after")), row_schema)
    typed = changes.select("seq", "op", "source_ts_ms", image.alias("_image")).select(
        "seq", "op", "source_ts_ms", "_image.*", (-F.col("seq")).alias("_back"))
    # the next change is the previous one in backward order
    followed = previous_row(typed, ["source_ts_ms"], "_back", "_next", keys=[key])
    return followed.where(F.col("op").isin("r", "c", "u")).select(
        *[c for c in typed.columns if c not in ("op", "source_ts_ms", "_back")],
        F.timestamp_millis("source_ts_ms").alias("valid_from"), F.timestamp_millis("_next.source_ts_ms").alias("valid_to"))


def change_messages(changelog: DataFrame, key: str, image: Sequence[str]) -> DataFrame:
    """JSON change messages: additions become INSERT and retractions DELETE messages,
    ``{"data": [image], "type": ...}``, keyed by the row's ``key`` so one key's
    messages keep their order in a partitioned topic."""
    msg_type = F.when(F.col("kind").isin(INSERT, UPDATE_AFTER), F.lit("INSERT")).otherwise(F.lit("DELETE"))
    staged = changelog.withColumn("type", msg_type)
    value = F.to_json(F.struct(F.array(F.struct(*image)).alias("data"), F.col("type")),
                      {"ignoreNullFields": "false"})
    return staged.select("seq", "msg_no", F.col(key).cast("string").alias("msg_key"), value.alias("value"),
                         "type", *image)


def as_text(col: Column) -> Column:
    """A value's text form; doubles give the shortest decimal that reads back the same, with
    all digits written out (0.0005, not 5.0E-4) and at least one after the point."""
    text = col.cast("string")
    power = F.substring_index(text, "E", -1).cast("int")
    digits = F.rtrim(F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", ""), F.lit("0"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0"))
    after = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(after == "", "0").otherwise(after))
    sign = F.when(text.startswith("-"), "-").otherwise("")
    return F.when(text.rlike("^-?[0-9.]+E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(text)


def top_n_stays(rows: DataFrame, keys: Sequence[str], score: str, order: str, time: str, n: int = 2) -> DataFrame:
    """How long each row stays in its key's continuously updated top ``n`` by ``score``
    (descending; an equal score ranks below the earlier arrival): its ``time`` as
    ``entered_at``, and ``left_<order>`` and ``left_at`` of the row that pushed it out, null if
    it is still there.

    A row that enters a full top pushes out the n-th best before it. So the running n-th best,
    with its ``order``, names both, and a row's entry and exit meet by that number."""
    rows, ranges = cut(rows.select(*keys, score, order, time), keys, order)
    own = F.struct(F.col(score).alias("score"), (-F.col(order)).alias("back"))
    staged = rows.withColumn("_left1", own)
    for k in range(1, n + 1):
        # the k-th best so far is the best of what the (k-1)-th best has left behind
        if k > 1:
            better = F.col(f"_best{k - 1}")
            staged = staged.withColumn(f"_left{k}", F.when(better.isNotNull(), F.least(own, better)))
        staged = prefix_aggregate(staged, f"_left{k}", "max", order, f"_best{k}", keys, ranges=ranges)
    last = F.col(f"_best{n}")
    nothing, never = F.lit(None).cast("bigint"), F.lit(None).cast(rows.schema[time].dataType)
    entry = F.struct(F.col(order).alias("row"), F.col(score).alias("score"), F.col(time).alias("entered_at"),
                     nothing.alias("left"), never.alias("left_at"))
    leave = F.struct((-last["back"]).alias("row"), F.lit(None).cast(rows.schema[score].dataType).alias("score"),
                     never.alias("entered_at"), F.col(order).alias("left"), F.col(time).alias("left_at"))
    entries = staged.where(last.isNull() | (own > last))
    events = entries.select(*keys, F.inline(F.when(last.isNull(), F.array(entry)).otherwise(F.array(entry, leave))))
    return events.groupBy(*keys, F.col("row").alias(order)).agg(
        F.max("score").alias(score), F.max("entered_at").alias("entered_at"), F.max("left").alias(f"left_{order}"),
        F.max("left_at").alias("left_at"))


def caught_up(snapshot: DataFrame, events: DataFrame, db: str, table: str, row_schema: StructType | str, key: str) -> DataFrame:
    """A table as it is after all ``events``, from a ``snapshot`` that was read while changes
    went on and the change log that overlaps it. Each snapshot row carries the ``seq`` up to
    which it has seen changes; per ``key`` the newest image counts, wherever it comes from, and
    a deletion after the snapshot stays one. The order of arrival does not matter."""
    changes = parse_change_events(events).where((F.col("db") == db) & (F.col("table_name") == table))
    image = F.from_json(F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after")), row_schema)
    columns = [c for c in snapshot.columns if c != "seq"]
    typed = changes.select("seq", (F.col("op") != "d").alias("alive"), image.alias("image")).select(
        "seq", "alive", *[F.col(f"image.{c}").alias(c) for c in columns])
    both = typed.unionByName(snapshot.withColumn("alive", F.lit(True)))
    newest = both.groupBy(key).agg(F.max(F.struct("seq", "alive", *[c for c in columns if c != key])).alias("newest"))
    return newest.where("newest.alive").select(*[F.col(c if c == key else f"newest.{c}").alias(c) for c in columns])
