"""Build conversations from messages that quote each other.

Quoted lines start with ``>``, once for each level of nesting.  Runs of lines of
one level are passages.  A message and the quotations below it form a chain of
texts, one for each level; a reply quotes the beginning of its parent's chain.
The hash of the longest chain that an earlier message begins with leads to the
parent, so equal short texts of different conversations are told apart by what
they quote themselves.  Following parents to the root gives the conversation.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from .corpus import keep

MARKS = r"^((?:> ?)+)"


def _normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _passages(messages: DataFrame) -> DataFrame:
    """``passages`` of each message: runs of lines with one quote level, as (level, text)."""
    lines = keep(messages.withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n"))
                 .withColumn("levels", F.expr(rf"transform(lines, x -> length(replace(regexp_extract(x, r'{MARKS}', 1), ' ', '')))"))
                 .withColumn("lines", F.expr(rf"transform(lines, x -> regexp_replace(x, r'{MARKS}', ''))")).drop("text"), "lines")
    return lines.withColumn("starts", F.expr("filter(sequence(1, size(levels)), i -> i = 1 or levels[i - 1] <> levels[i - 2])")) \
        .withColumn("passages", F.expr(
            "zip_with(starts, concat(slice(starts, 2, size(starts)), array(size(levels) + 1)), (start, stop) -> struct("
            "levels[start - 1] as level, array_join(slice(lines, start, stop - start), '\n') as text))")) \
        .select("id", "sent", "passages")


def _chains(texts: Column) -> Column:
    """Hashes of the first text, the first two, and so on, from the hash of each text."""
    grown = F.aggregate(texts, F.array(F.lit(0).cast("long")), lambda done, text: F.concat(done, F.array(F.xxhash64(F.element_at(done, -1), text))))
    return F.slice(grown, 2, F.size(texts) + 1)


def _with_keys(messages: DataFrame) -> DataFrame:
    """Add ``keys``: hashes under which a message is found (no ``choice``) and by which it looks for its parent.

    The least ``choice`` is the best: long chains of quotations, then single
    passages, of which the outermost and then the longest.
    """
    normal = F.filter(F.transform("passages", lambda x: F.struct(x["level"].alias("level"), _normalised(x["text"]).alias("text"))), lambda x: x["text"] != "")
    hashed = messages.withColumn("normal", normal).withColumn("levels", F.expr(
        "transform(array_sort(array_distinct(normal.level)), l -> struct(l as level,"
        " xxhash64(array_join(transform(filter(normal, x -> x.level = l), x -> x.text), ' ')) as hash))")) \
        .withColumn("single", F.expr("transform(normal, x -> struct(x.level as level, xxhash64(0L, xxhash64(x.text)) as hash, length(x.text) as length))"))
    chains = hashed.withColumn("written", F.when(F.expr("get(levels, 0).level = 0"), _chains(F.col("levels.hash"))).otherwise(F.expr("array()"))) \
        .withColumn("quoted", _chains(F.expr("transform(filter(levels, x -> x.level > 0), x -> x.hash)")))
    return chains.withColumn("keys", F.expr(
        "concat(transform(array_distinct(concat(written, transform(filter(single, x -> x.level = 0), x -> x.hash))),"
        " x -> struct(x as hash, cast(null as struct<kind: int, level: int, length: int>) as choice)),"
        " transform(quoted, (x, i) -> struct(x as hash, struct(0 as kind, -i as level, 0 as length) as choice)),"
        " transform(filter(single, x -> x.level > 0 and not array_contains(quoted, x.hash)),"
        " x -> struct(x.hash as hash, struct(1 as kind, x.level as level, -x.length as length) as choice)))")) \
        .drop("normal", "levels", "single", "written", "quoted")


def _parents(messages: DataFrame) -> DataFrame:
    """The message that each message answers: the nearest earlier one under the best of its keys.

    All keys are put into one order and cut into even ranges, so a text that
    very many messages hold is spread over several tasks.  Each range starts
    with the last message found before it.
    """
    order = ["hash", "sent", "id"]
    rows = messages.where("id is not null").select("id", "sent", F.inline("keys"))
    rows = keep(rows.repartitionByRange(shuffle_partitions(messages.sparkSession), *order).withColumn("range", F.spark_partition_id()), "quotations")
    source = F.when(F.col("choice").isNull(), F.struct(*order))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    carried = rows.groupBy("range").agg(F.max(source).alias("last")).select("range", F.max("last").over(before).alias("carried"))
    so_far = Window.partitionBy("range").orderBy(*order, F.col("choice").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("source", F.last(source, ignorenulls=True).over(so_far)).where("choice is not null") \
        .join(F.broadcast(carried), "range").withColumn("source", F.coalesce("source", "carried")).where("source.hash = hash")
    return found.groupBy("id").agg(F.min(F.struct("choice", "source.id")).alias("best")).select("id", F.col("best.id").alias("parent"))


def _roots(parents: DataFrame) -> DataFrame:
    """Root and depth of every message with a parent, by doubling the distance looked up."""
    paths = keep(parents.select("id", F.col("parent").alias("root"), F.lit(1).alias("depth"), F.lit(True).alias("open")), "reply-paths")
    while not paths.where("open").isEmpty():
        ahead = paths.select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        longer = paths.where("open").join(ahead, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("open"))
        paths = keep(paths.where("not open").union(longer), "reply-paths")
    return paths.drop("open")


def build_conversations(messages: DataFrame, id_column: str = "message_id", text_column: str = "text",
                        sent_column: str = "message_id") -> DataFrame:
    """Link messages by their quotations and strip the quotations.

    Returns one row for each message: the id column, ``conversation_id`` (the id
    of its first message), ``parent_id`` (null for a first message), ``depth``
    (0 for a first message; sorting a conversation by it gives reply order) and
    ``text`` without quoted lines.

    A message only answers one that was sent before it.  Of several messages
    with the quoted text, those count that also quote what is quoted below it,
    and of these the nearest.  Quotations of unknown texts link nothing.  A null text is empty.  A row without an id is a conversation of
    its own with a null id.  Rows that repeat an id all stay and share a parent.
    Other columns are ignored.
    """
    messages = _passages(messages.select(F.col(id_column).alias("id"), F.col(sent_column).alias("sent"), F.col(text_column).alias("text")))
    own = F.expr("trim(BOTH '\n ' FROM array_join(transform(filter(passages, x -> x.level = 0), x -> x.text), '\n'))")
    messages = keep(_with_keys(messages.withColumn("own", own)).drop("passages"), "messages")
    parents = keep(_parents(messages), "parents")
    return messages.select("id", "own").join(parents, "id", "left").join(_roots(parents), "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("root", "id").alias("conversation_id"), F.col("parent").alias("parent_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"), F.col("own").alias("text"))
