"""Chats that carry on other chats under new ids.

Every message has a digest, and every beginning of a chat the running digest of
its messages. A chat continues another exactly if the digest of one of its
beginnings is that of the other as a whole, so continuations are found by one join on
digests, and no two chats are ever compared message by message.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from moodscope.sources.io import materialize


def _message_digest(message: Column) -> Column:
    """Digest of role and content, in which NULLs and the border between both show."""
    role, content = message.getField("role"), message.getField("content")
    exact = F.concat(F.coalesce(F.concat(F.length(role), F.lit(":"), role), F.lit("-")), F.coalesce(F.concat(F.lit("+"), content), F.lit("-")))
    return F.when(message.isNull(), "").otherwise(F.md5(exact))


@F.arrow_udf(ArrayType(BinaryType()))
def beginnings(chats: pa.Array) -> pa.Array:
    """Running digests over each chat's message digests."""
    found = []
    for messages in chats.to_pylist():
        running, digests = hashlib.blake2b(digest_size=16), []
        for message in messages or []:
            running.update(message.encode() + b"\n")
            digests.append(running.digest())
        found.append(digests)
    return pa.array(found, pa.list_(pa.binary()))


def ends_of_chats(exports: DataFrame, id_column: str = "conversation_id", messages: str = "conversation") -> DataFrame:
    """``conversation_id, messages, copies, continues``: one row per chat that no other continues.

    Exports with equal messages are ``copies`` of one chat, named by the smallest of their ids. A chat continues
    another if it is longer and begins with all of its messages; ``continues`` counts the distinct chats that it
    continues. Messages are equal if role and content are, NULL equalling NULL; a NULL message equals
    only NULL messages. Exports without messages are left out.
    """
    digests = beginnings(F.transform(messages, _message_digest))
    read = exports.where(F.size(messages) > 0).select(F.col(id_column).alias("conversation_id"), digests.alias("beginnings"))
    chats = read.groupBy(F.element_at("beginnings", -1).alias("chat")).agg(
        F.min("conversation_id").alias("conversation_id"), F.count("*").alias("copies"), F.any_value("beginnings").alias("beginnings"))
    chats = materialize(chats)
    starts = chats.select("chat", F.explode("beginnings").alias("start")).where("start != chat")
    continued = materialize(starts.join(chats.select(F.col("chat").alias("start")), "start"))
    counts = continued.groupBy("chat").agg(F.count("*").alias("continues"))
    ends = chats.join(continued.select(F.col("start").alias("chat")).distinct(), "chat", "left_anti").join(counts, "chat", "left")
    return ends.select("conversation_id", F.size("beginnings").alias("messages"), "copies", F.coalesce("continues", F.lit(0)).cast("bigint").alias("continues"))
