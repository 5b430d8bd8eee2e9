"""Link messages by what they quote and order them into conversations, in Spark's own functions.

Each line of a message is a passage at the level of its '>' marks, and so is each paragraph of several
lines, which finds quotes that were wrapped anew. A quoted passage belongs to the latest earlier message
of the same channel that wrote it itself. A message replies to the message that most of its first-level
quotes come from; if none of them is found, the next deeper level counts. Following replies up gives the
conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.scratch import saved

#: A passage that a channel has in very many rows is dealt by time into slices of about so many.
SLICE_ROWS = 1 << 16
#: One in so many rows is looked at to find such passages.
SAMPLED = 1 << 10
QUOTE_MARKS = r"^(?:[ \t]*>)+"
#: A line such as "On Monday Ann wrote:" that leads in a quote.
ATTRIBUTION = r"(?i)(wrote|schrieb|a écrit|escribió)\s*:\s*$"


def quoted_lines(text: Column) -> Column:
    """The lines of a text as an array of level and body; level 0 is the message's own text.

    A null text has one empty line.
    """

    def line(value: Column) -> Column:
        marks = F.regexp_extract(value, QUOTE_MARKS, 0)
        level = F.length(F.regexp_replace(marks, "[^>]", ""))
        body = F.substr(value, F.length(marks) + 1)
        return F.struct(level.alias("level"), F.when(level > 0, F.ltrim(body)).otherwise(body).alias("body"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n", -1), line)


def own_text(lines: Column) -> Column:
    """The lines at level 0, without those that only lead in a quote and empty lines at both ends."""
    own = F.filter(
        lines,
        lambda line, i: (line["level"] == 0)
        & ~(F.coalesce(F.get(lines, i + 1)["level"] > 0, F.lit(False)) & line["body"].rlike(ATTRIBUTION)),
    )
    return F.regexp_replace(F.array_join(own["body"], "\n"), r"^\s*\n|\s+$", "")


def passage_hash(body: Column) -> Column:
    """Equal for passages that differ in white space and case only."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(body, r"\s+", " "))))


def quoted_paragraphs(lines: Column) -> Column:
    """The paragraphs of more than one line as an array of level and body; an empty line or another level ends one."""

    def piece(line: Column, i: Column) -> Column:
        before = F.get(lines, i - 1)
        goes_on = (i > 0) & (before["level"] == line["level"]) & (F.trim(before["body"]) != "") & (F.trim(line["body"]) != "")
        body = F.translate(line["body"], "\x01\x02", "  ")
        return F.when(goes_on, F.concat(F.lit("\x02"), body)).otherwise(F.concat(F.lit("\x01"), line["level"], F.lit(" "), body))

    def paragraph(value: Column) -> Column:
        level = F.substring_index(value, " ", 1)
        return F.struct(level.cast("int").alias("level"), F.translate(F.substr(value, F.length(level) + 2), "\x02", " ").alias("body"))

    pieces = F.split(F.array_join(F.transform(lines, piece), ""), "\x01", -1)
    return F.transform(F.filter(pieces, lambda value: F.contains(value, F.lit("\x02"))), paragraph)


def _passages(messages: DataFrame) -> DataFrame:
    """A row per passage of a message; ``passage`` is a hash of the channel and the words."""
    lines = messages.where("channel is not null").select("id", "channel", "sent", quoted_lines(F.col("text")).alias("lines"))
    return (
        lines.select("id", "channel", "sent", F.explode(F.concat("lines", quoted_paragraphs(F.col("lines")))).alias("line"))
        .where(F.trim("line.body") != "")
        .select(
            "id",
            "sent",
            "line.level",
            F.xxhash64("channel", passage_hash(F.col("line.body"))).alias("passage"),
            F.length("line.body").alias("size"),
        )
    )


def with_sources(passages: DataFrame, slice_rows: int = SLICE_ROWS, sampled: int = SAMPLED) -> DataFrame:
    """Quoted passages with ``source``, the latest message before theirs that wrote the passage, where there is one.

    Rows of a passage are sorted by time. A very frequent passage is sorted in slices of time, and each
    slice is given the last writer before it.
    """
    step = max(slice_rows // sampled, 1)
    few = passages.where(F.pmod(F.xxhash64("id", "passage"), F.lit(sampled)) == 0)
    times = few.groupBy("passage").agg(F.sort_array(F.collect_list("sent")).alias("times")).where(F.size("times") >= 2 * step)
    cuts = F.array_distinct(F.filter("times", lambda _, i: i % step == step - 1))
    busy = F.broadcast(saved(times.select("passage", cuts.alias("cuts")), "busy_passages"))

    own = F.col("level") == 0
    writer = F.when(own, F.struct("sent", "id"))
    cut = F.size(F.filter("cuts", lambda time: time <= F.col("sent")))
    slices = passages.join(busy, "passage").withColumn("slice", cut).groupBy("passage", "slice").agg(F.max(writer).alias("last"))
    earlier = Window.partitionBy("passage").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("passage", "slice", F.last("last", True).over(earlier).alias("last")).where("last is not null")
    carried = carried.select("last.id", "last.sent", F.lit(0).alias("level"), "passage", F.lit(0).alias("size"), "slice")

    dealt = passages.join(busy, "passage", "left").withColumn("slice", F.when(F.col("cuts").isNull(), 0).otherwise(cut)).drop("cuts")
    # At equal times quotes come before writers, so only earlier writers are seen.
    order = Window.partitionBy("passage", "slice").orderBy("sent", own, "id").rowsBetween(Window.unboundedPreceding, 0)
    found = dealt.unionByName(carried).withColumn("source", F.last(writer, True).over(order))
    return found.where(~own & F.col("source").isNotNull()).drop("slice")


def replies(messages: DataFrame) -> DataFrame:
    """For each message with quotes of an earlier one in its channel, the message it replies to.

    Messages are told apart by time and id, so one that was sent again may quote a reply to its first copy.
    """
    message = F.struct("sent", "id").alias("message")
    linked = with_sources(saved(_passages(messages), "passages")).groupBy(message, "level", "source").agg(F.sum("size").alias("size"))
    best = F.max_by("source", F.struct(-F.col("level"), "size", "source"))
    return linked.groupBy("message").agg(best.alias("reply_to"))


def with_roots(links: DataFrame) -> DataFrame:
    """Follow reply_to up to a message that replies to none; adds that root and the number of steps.

    Every message replies to an earlier one, so there is always such a root. Each round doubles the distance
    looked ahead, so long threads take few rounds.
    """
    ahead = saved(links.select("message", "reply_to", F.col("reply_to").alias("root"), F.lit(1).alias("depth")), "replies")
    while True:
        further = ahead.select(F.col("message").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        if ahead.join(further, "root", "left_semi").isEmpty():
            return ahead
        ahead = saved(
            ahead.join(further, "root", "left").select(
                "message",
                "reply_to",
                F.coalesce("next", "root").alias("root"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            ),
            "replies",
        )


def conversations(
    messages: DataFrame, key: str = "message_id", channel: str = "channel", sent: str = "sent", text: str = "text"
) -> DataFrame:
    """Messages in reply order without their quotes.

    Returns message_id, conversation_id (the key of the message that began it), reply_to, depth (0
    for the first message), sent, own_text and levels (the deepest quote). Sorted by
    conversation_id, depth and sent, every message comes after the one it answers. A message
    without quotes, or whose quotes nobody in the channel wrote before, begins a conversation.
    Rows without a key, channel or time take part in no links. Rows that repeat a key keep a row each; at
    different times they are messages of their own, which may quote each other.
    """
    rows = messages.select(
        F.col(key).alias("id"), F.col(channel).alias("channel"), F.col(sent).alias("sent"), F.col(text).alias("text")
    )
    links = with_roots(replies(rows.where("id is not null and sent is not null")))
    links = links.select("message.*", "reply_to", "root", "depth")
    lines = rows.select("id", "sent", quoted_lines(F.col("text")).alias("lines"))
    return lines.join(links, ["id", "sent"], "left").select(
        F.col("id").alias("message_id"),
        F.coalesce("root.id", "id").alias("conversation_id"),
        F.col("reply_to.id").alias("reply_to"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "sent",
        own_text(F.col("lines")).alias("own_text"),
        F.array_max(F.col("lines.level")).alias("levels"),
    )
