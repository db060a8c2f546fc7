"""Shards of equal size that keep linked documents together.

Balanced label propagation: every document starts in a shard chosen by its id's
hash. In each round, every group of linked documents that has no place yet calls
its members to the shard that holds most of them among those with room for it. A
shard admits large groups one by one, as there can only be few, and small ones by
hash. Only groups larger than a shard are dealt to several. At the end,
each shard hands what exceeds its even share to shards that lack documents,
those without links first. Links are kept as memberships in groups, so a group
costs one row per member and not one per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscope.sources.io import materialize, read_table

SHARDS = 24
ROUNDS = 3
# Groups with more than this part of a shard's rows are admitted one by one: at most 400 for each shard.
LARGE_PART = 1 / 400
# Part of a shard's room that a round gives away, as the hashes that admit groups may admit some more.
GIVEN_ROOM = 0.95
# Documents are numbered within buckets of about this many rows.
BUCKET_ROWS = 50_000


def deal_out(groups: list[tuple[int, int]], room: list[float]) -> list[tuple[int, float, float, int]]:
    """Places of groups that no shard can take whole: ``link``, the part of its members ``low`` to ``high``, and their shard.

    ``groups`` are links with their size. Each is dealt to as few shards as can hold it. ``room`` is updated.
    """
    places = []
    for link, size in sorted(groups, key=lambda group: (-group[1], group[0])):
        order, placed = sorted(range(len(room)), key=lambda shard: -room[shard]), 0.0
        for shard in order:
            taken = size - placed if shard == order[-1] else min(size - placed, max(0.0, room[shard]))
            if taken > 0:
                places.append((link, placed / size, (placed + taken) / size, shard))
                room[shard] -= taken
                placed += taken
    return places


def chance(*columns) -> Column:
    """A number from 0 to below 1 by the columns' hash."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def by_shard(values: list[float], shard: Column) -> Column:
    return F.get(F.array(*[F.lit(float(value)) for value in values]), shard)


def any_with_room(room: list[float], number: Column) -> Column:
    """A shard drawn in proportion to its room; ``number`` is from 0 to below 1."""
    free = [max(0.0, r) for r in room]
    total, below = sum(free), 0.0
    drawn = F.lit(None).cast("int")
    for shard, part in enumerate(free):
        if part:
            drawn = F.when(number >= below / total, F.lit(shard)).otherwise(drawn)
            below += part
    return F.coalesce(drawn, F.floor(number * len(room)).cast("int"))


def propagate(counts: DataFrame, room: list[float], full: set[int], turn: int, large: float) -> DataFrame:
    """One round: ``link, size, target, admitted`` for every group of ``counts``.

    ``counts`` has ``link, size, shard, n``: a group's members per shard. The
    target is the shard with most members among those with room for the group and not ``full``, or
    any with room if the group has members in none. Among equal shards a hash decides, so
    that no shard is called to more than others. Groups of more than ``large`` members enter
    first, the largest before others, as long as there is room. If more small ones want to enter
    than there is room for, whole groups are admitted by hash, and the shard counts
    as full: those refused are offered others. ``room`` and ``full`` are updated.
    """
    here = F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")
    fits = ~F.col("shard").isin(full) & (F.col("size") <= by_shard(room, F.col("shard")))
    best = counts.groupBy("link", "size").agg(F.max(F.when(fits, here)).alias("best"))
    target = F.coalesce(F.col("best.shard"), any_with_room(room, chance("link", F.lit(turn), F.lit("draw"))))
    calls = materialize(best.select("link", "size", target.alias("target")))

    entered = []
    for row in sorted(calls.where(F.col("size") > large).collect(), key=lambda row: (-row["size"], row.link)):
        if row["size"] <= room[row.target]:
            room[row.target] -= row["size"]
            entered.append((row.link,))
    entered = counts.sparkSession.createDataFrame(entered, "link bigint").withColumn("entered", F.lit(True))

    small = F.col("size") <= large
    wanted = {row.target: row.n for row in calls.where(small).groupBy("target").agg(F.sum("size").alias("n")).collect()}
    share = [1.0 if wanted.get(i, 0) <= free else max(0.0, free) * GIVEN_ROOM / wanted[i] for i, free in enumerate(room)]
    full.update(i for i, part in enumerate(share) if part < 1)
    by_hash = small & (chance("link", F.lit(turn)) < by_shard(share, F.col("target")))
    calls = materialize(calls.join(F.broadcast(entered), "link", "left").select(
        "link", "size", "target", F.coalesce("entered", by_hash).alias("admitted")))
    for row in calls.where("admitted").where(small).groupBy("target").agg(F.sum("size").alias("n")).collect():
        room[row.target] -= row.n
    return calls


def place_groups(linked: DataFrame, share: int, shards: int, rounds: int) -> tuple[DataFrame, DataFrame]:
    """Shards of all groups: a short table of those that no shard had room for, as ``deal_out`` gives it, and
    ``link, target`` of the others."""
    counts = materialize(linked.groupBy("link", F.col("members").alias("size"), "shard").agg(F.count("*").alias("n")))
    room, large = [float(share)] * shards, share * LARGE_PART

    def dealt(groups: DataFrame) -> list[tuple[int, float, float, int]]:
        return deal_out([tuple(row) for row in groups.select("link", "size").distinct().collect()], room)

    places = dealt(counts.where(F.col("size") > share))
    waiting, full = counts.where(F.col("size") <= share), {i for i, free in enumerate(room) if free < 1}
    settled = waiting.select("link", F.col("shard").alias("target")).limit(0)
    for turn in range(rounds):
        if waiting.isEmpty():
            break
        calls = propagate(waiting, room, full, turn, large)
        settled = settled.unionByName(calls.where("admitted").select("link", "target"))
        waiting = materialize(waiting.join(calls.where("not admitted").select("link"), "link", "left_semi"))
    places += dealt(waiting.where(F.col("size") > large))
    rest = waiting.where(F.col("size") <= large).select("link").distinct()
    places = linked.sparkSession.createDataFrame(places, "link bigint, low double, high double, placed int")
    return places, settled.unionByName(rest.select("link", any_with_room(room, chance("link")).alias("target")))


def numbered(rows: DataFrame, group: str, order: str, buckets: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``slot``: gapless numbers from 0 within ``group``, by ``order`` and then by hash.

    Rows are numbered within buckets, and a table of bucket sizes says where
    each bucket starts, so no task sorts a whole group. Members of a link follow
    each other, so that a cut splits one link at most. A link with more than
    ``bucket_rows`` members (``members`` says how many) has buckets of its own.
    """
    spot = F.when(F.col("link").isNotNull(), F.xxhash64("link")).otherwise(F.xxhash64("node", "text_hash"))
    large = F.col("link").isNotNull() & (F.col("members") > bucket_rows)
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / bucket_rows))
    keyed = rows.withColumns({
        "spot": spot,
        "bucket": F.pmod(spot, F.lit(buckets)),
        "own": F.when(large, F.col("link")).otherwise(0),
        "part": F.when(large, part).otherwise(0),
    })
    bucket = ["bucket", "own", "part"]
    sizes = keyed.groupBy(group, order, *bucket).agg(F.count("*").alias("n"))
    before = Window.partitionBy(group).orderBy(order, *bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, order, *bucket, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(group, order, *bucket).orderBy("spot", "node", "text_hash")
    placed = keyed.withColumn("place", F.row_number().over(within) - 1).join(starts, [group, order, *bucket])
    return placed.withColumn("slot", F.col("start") + F.col("place")).select(*rows.columns, "slot")


def even_out(rows: DataFrame, shards: int, total: int) -> DataFrame:
    """Give every shard its even share of rows, ``slot`` numbering them from 0.

    Rows whose slot lies beyond their shard's share fill the free slots of the
    other shards in order. ``leave`` says who has to go first: higher numbers do.
    """
    share = {i: total // shards + (i < total % shards) for i in range(shards)}
    buckets = max(1, total // (shards * BUCKET_ROWS))
    rows = materialize(numbered(rows, "shard", "leave", buckets))
    have = {row.shard: row.n for row in rows.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    out = filled = 0
    surplus, free = [], []
    for i in range(shards):
        extra = have.get(i, 0) - share[i]
        if extra > 0:
            surplus.append((i, share[i], out))
            out += extra
        elif extra < 0:
            free.append((i, have.get(i, 0), filled, filled - extra))
            filled -= extra
    number = F.lit(None).cast("bigint")
    for i, kept, start in surplus:
        number = F.when((F.col("shard") == i) & (F.col("slot") >= kept), F.col("slot") - kept + start).otherwise(number)
    shard, slot = F.col("shard"), F.col("slot")
    for i, first, start, end in free:
        here = (F.col("number") >= start) & (F.col("number") < end)
        shard = F.when(here, F.lit(i)).otherwise(shard)
        slot = F.when(here, F.col("number") - start + first).otherwise(slot)
    return rows.withColumn("number", number).select(
        "node", "size", "text_crc32", shard.cast("int").alias("shard"), slot.cast("bigint").alias("slot"))


def balanced_shards(documents: DataFrame, text: str = "text", id_column: str = "doc_id", shards: int = SHARDS,
                    rounds: int = ROUNDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document.

    Documents with equal texts are linked. Row counts of the shards differ by
    one at most; slots number a shard's rows from 0 without gaps. ``size`` is
    the text's UTF-8 bytes plus 8. Groups stay together as far as shards have
    room; one larger than a shard is dealt to as few as can hold it. NULL
    texts count as empty and are linked to each other. Repeated rows and rows with a NULL id
    are placed like any other; further columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(documents.select(
        F.col(id_column).alias("node"),
        (F.octet_length(body) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("text_hash"),
    ))
    total = rows.count()
    same = ["text_hash", "text_crc32", "size"]
    groups = rows.groupBy(*same).agg(F.count("*").alias("n")).where("n > 1")
    share = max(1, total // shards)
    members = rows.join(groups.select(*same, "n", F.xxhash64(*same).alias("link")), same, "left")
    own = F.pmod(F.xxhash64("node", "text_hash"), F.lit(shards)).cast("int")
    members = materialize(members.select("node", *same, "link", F.col("n").alias("members"), own.alias("shard")))
    # Documents without a group take no part: their missing links would all meet in one task.
    linked = members.where("link is not null")
    large, others = place_groups(linked, share, shards, rounds)
    part = chance("node", F.lit("part"))
    linked = linked.join(F.broadcast(large.withColumnRenamed("link", "large")),
                         (F.col("link") == F.col("large")) & (part >= F.col("low")) & (part < F.col("high")), "left")
    dealt = F.coalesce(F.col("high") - F.col("low") < 1, F.lit(False))
    whole = linked.where("large is null").join(others, "link").select(
        "node", *same, "link", "members", F.col("target").alias("shard"), F.lit(0).alias("leave"))
    placed = linked.where("large is not null").select(
        "node", *same, F.when(~dealt, F.col("link")).alias("link"), "members", F.col("placed").alias("shard"),
        F.when(dealt, 1).otherwise(0).alias("leave"))
    members = whole.unionByName(placed).unionByName(members.where("link is null").withColumn("leave", F.lit(2)))
    return even_out(members, shards, total).withColumnRenamed("node", "doc_id")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, equal texts kept together."""
    placed = balanced_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
