"""Rebuild conversations from messages that quote each other.

A reply repeats what it answers, or some of it, behind ``>`` marks, one more for each step back.
What a message says at one quote level is cut into lines and paragraphs; their hashes find the
earlier messages that said them, and the one that said most of it is the one quoted. The links
make threads, which come back in order and without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import last_at_or_before
from ..operators.ordering import number_rows_within
from .staging import checkpointed, let, saved_table

#: Order values that one task scans together when it looks for earlier messages.
STRETCH = 1_000_000
#: A message is taken as quoted if it said at least this share of the quote.
LEAST_SHARE = 0.5
#: Of a piece that more messages than this say, such as a greeting, only the latest earlier one is considered.
#: Runs of such lines are pieces too, so a quote of several common lines still leads to who said them together.
COMMON = 100
#: The low bits of a piece's key hold its length, up to this.
_LENGTH = (1 << 12) - 1


def _level(line: Column) -> Column:
    """How many quote marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, r"^((?:[ \t]*>)*)", 1), r"[ \t]", ""))


def _pieces(lines: Column) -> Column:
    """Keys of what some lines say without marks, case and white space, in four lists: the
    whole, the paragraphs, the lines, and all runs of 2, 4, 8 and so on lines that follow each
    other. All are empty if nothing is left."""

    def keys(said: Column, kind: str) -> Column:
        key = lambda x: F.xxhash64(x, F.lit(kind)).bitwiseAND(F.lit(~_LENGTH)).bitwiseOR(F.least(F.length(x), F.lit(_LENGTH)).cast("bigint"))
        return F.array_distinct(F.transform(F.filter(said, lambda x: x != ""), key))

    def cut(bare: Column) -> Column:
        paragraphs = F.transform(F.split(F.array_join(bare, "\n"), "\n\n+"), lambda x: F.replace(x, F.lit("\n"), F.lit("")))
        return F.array(keys(F.array(F.array_join(bare, "")), "whole"), keys(paragraphs, "part"), keys(bare, "part"), keys(let(F.filter(bare, lambda x: x != ""), runs), "run"))

    def runs(bare: Column) -> Column:
        steps = F.filter(F.array(*[F.lit(1 << k) for k in range(1, 31)]), lambda n: n <= F.size(bare))
        starts = lambda n: F.sequence(F.lit(1), F.size(bare) - n + 1)
        return F.flatten(F.transform(steps, lambda n: F.transform(starts(n), lambda i: F.array_join(F.slice(bare, i, n), "\n"))))

    return let(F.transform(lines, lambda x: F.lower(F.regexp_replace(x, r"[\s>]+", ""))), cut)


def parse_quotes(text: Column) -> Column:
    """``struct<own, said, quoted>`` of a message: its own text without quotes, the pieces
    of that text, and for each quote level in use the level and the pieces of what is quoted there.
    Lines that announce a deeper quote (such as ``Ann wrote:``) belong to none."""

    def parse(lines: Column) -> Column:
        announces = lambda x, i: F.rtrim(x).endswith(":") & (F.coalesce(_level(F.get(lines, i + 1)), F.lit(0)) > _level(x))
        at_level = lambda n: F.filter(lines, lambda x, i: (_level(x) == n) & ~announces(x, i))
        own = at_level(F.lit(0))
        levels = F.array_sort(F.array_distinct(F.filter(F.transform(lines, _level), lambda n: n > 0)))
        quoted = F.transform(levels, lambda n: F.struct(n.alias("level"), _pieces(at_level(n)).alias("pieces")))
        return F.struct(F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n")).alias("own"), _pieces(own).alias("said"), quoted.alias("quoted"))

    return let(F.split(F.coalesce(text, F.lit("")), "\n"), parse)


def _share(pieces: Column, said: Column) -> Column:
    """How much of a quote's ``pieces`` is among those ``said``, from 0 to 1: by lines or by
    paragraphs, whichever is more, as mail programs break lines anew."""
    size = lambda keys: F.aggregate(keys, F.lit(0).cast("bigint"), lambda sum, k: sum + k.bitwiseAND(F.lit(_LENGTH)))
    return F.array_max(F.transform(pieces, lambda keys: F.try_divide(size(F.array_intersect(keys, said)), size(keys))))


def _quoted_messages(parsed: DataFrame) -> DataFrame:
    """``(id, parent_id)`` of the messages that quote an earlier one."""
    holders = saved_table(
        parsed.select(F.explode(F.array_distinct(F.flatten("said"))).alias("piece"), "at", F.col("id").alias("parent_id")), "said-pieces")
    quotes = parsed.select("id", (F.col("at") - 1).alias("before"), F.explode("quoted").alias("q")).select("id", "before", "q.*")
    asked = saved_table(quotes.select(
        F.struct("id", "level").alias("quote"), "before", F.explode(F.array_distinct(F.flatten("pieces"))).alias("piece")), "quoted-pieces")

    common = saved_table(holders.groupBy("piece").count().where(F.col("count") > COMMON).select("piece"), "common-pieces")
    rare = asked.join(common, "piece", "left_anti").join(holders.join(common, "piece", "left_anti"), "piece").where("at <= before")
    latest = last_at_or_before(
        asked.join(common, "piece", "left_semi").withColumn("probe", F.struct("quote", "piece")),
        holders.join(common, "piece", "left_semi"), probe_id="probe", keys=["piece"], probe_time="before", fact_time="at",
        fact_tiebreak=["parent_id"], fact_value="parent_id", bucket=lambda at: F.floor(at / STRETCH), out="parent_id")
    found = rare.select("quote.*", "parent_id").union(latest.where("parent_id is not null").select("quote.*", "parent_id")).distinct()

    said = parsed.select(F.col("id").alias("parent_id"), "at", F.flatten("said").alias("said"))
    compared = found.join(quotes.select("id", "level", "pieces"), ["id", "level"]).join(said, "parent_id").select(
        "id", "level", "parent_id", "at", _share(F.col("pieces"), F.col("said")).alias("share"))
    return compared.where(F.col("share") >= LEAST_SHARE).groupBy("id").agg(
        F.max_by("parent_id", F.struct(-F.col("level"), "share", "at", "parent_id")).alias("parent_id"))


def rebuild_threads(messages: DataFrame, id: str, order: str, text: str) -> DataFrame:
    """``(id, conversation_id, position, parent_id, depth, text)`` for every message.

    ``id`` (bigint) names a message and ``order`` (bigint) says when it was sent. A message
    answers the earlier one whose own text holds most of what it quotes, at its lowest quote level
    that has such a message; of equals the latest.
    ``conversation_id`` is the ``id`` of the thread's first message, ``depth`` the
    answers between them, ``position`` 1 and on in the order sent. Messages that quote nothing
    known open a thread. Of rows repeated under one ``id`` the earliest counts; rows without an
    ``id`` are left out, and a null ``order`` comes before all others.
    """
    first = F.struct(F.coalesce(F.col(order).cast("bigint"), F.lit(-(1 << 62))).alias("at"), F.col(text).alias("text"))
    once = messages.where(F.col(id).isNotNull()).groupBy(F.col(id).cast("bigint").alias("id")).agg(F.min(first).alias("m"))
    parsed = checkpointed(once.select("id", "m.at", parse_quotes(F.col("m.text")).alias("p")).select("id", "at", "p.*"))

    linked = parsed.select("id", "at").join(_quoted_messages(parsed), "id", "left")
    threads = number_rows_within(
        _roots(linked), ["conversation_id"], [F.col("at"), F.col("id")],
        int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return threads.join(parsed.select("id", "own"), "id").select(
        F.col("id").alias(id), "conversation_id", "position", "parent_id", "depth", F.col("own").alias(text))


def _roots(linked: DataFrame) -> DataFrame:
    """``linked`` with ``conversation_id`` and ``depth``. Each round doubles the steps that messages look
    back, so even long threads take few rounds; messages that have found their first one take part in no more."""
    start = linked.withColumns({
        "conversation_id": F.coalesce("parent_id", "id"), "depth": F.when(F.col("parent_id").isNull(), 0).otherwise(1)})
    start = checkpointed(start)
    found, open_ = start.where("depth = 0"), start.where("depth > 0")
    settled = start.limit(0)
    while True:
        above = settled.union(open_).select(
            F.col("id").alias("_id"), F.col("conversation_id").alias("_root"), F.col("depth").alias("_depth"))
        step = checkpointed(open_.join(above, F.col("conversation_id") == F.col("_id"), "left"))
        settled = settled.union(step.where("_id is null").select(*start.columns))
        open_ = step.where("_id is not null").select(
            "id", "at", "parent_id", F.col("_root").alias("conversation_id"), (F.col("depth") + F.col("_depth")).alias("depth"))
        if open_.isEmpty():
            return found.union(settled)
