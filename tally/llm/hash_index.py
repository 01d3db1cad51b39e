"""Exact duplicates of whole texts by an extendible-hash index on shared files.

Texts count as equal when they are identical after lower-casing A-Z.  All of the
work is DataFrame expressions.

1. *Keys.*  Every text gets a 64-bit hash.  One small row for each hash says how
   many rows have it and how long their texts are.
2. *Directory.*  A bucket holds the hashes that begin with the same bits.  The
   directory starts as one bucket and doubles, one more bit at a time; a bucket
   splits as long as it is overfull, and the others stay as they are.  The finest
   directory is a few times the number of owner tasks, whatever the input.
3. *Owners.*  Consecutive buckets, and with them a range of hashes, belong to one
   task.  There the rows of one hash form a chain in which texts are compared byte
   by byte, so texts that merely share a hash stay apart.
4. *Frequent texts.*  Splitting cannot part copies of one text.  A hash on more than
   one in ``SHARE`` of all rows, so on fewer than ``SHARE`` hashes, is left out of
   the buckets: its rows are compared and counted where they are read, and only
   one row of each text and task travels.

The index is written to the shared scratch folder and read back from there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A hash on more than this part of all rows, and on more than ``FEW`` rows, is a frequent one.
SHARE, FEW = 10_000, 100
#: Text that a bucket holds before it splits, unless there would be too many buckets.
BUCKET_BYTES = 8 << 20


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case and other letters as they are; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.char_length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def bucket_directory(keys: DataFrame, depth: int, capacity: int, owners: int) -> DataFrame:
    """``(slot, bucket, owner)`` for every used slot of the finest directory.

    ``keys`` has a ``hash`` and the ``bytes`` of its texts.  A slot is the first
    ``depth`` bits of a hash.  After each doubling, buckets of more than ``capacity``
    bytes split, down to single slots; ``bucket`` is the first slot of a bucket.
    """
    slots = keys.groupBy(slot_of(F.col("hash"), depth).alias("slot")).agg(F.sum("bytes").alias("bytes"))
    halvings = slots.withColumn("bits", F.explode(F.sequence(F.lit(depth), F.lit(0))))
    prefix = F.expr("shiftleft(shiftright(slot, bits), bits)")
    fits = (halvings.withColumn("bucket", prefix)
            .withColumn("held", F.sum("bytes").over(Window.partitionBy("bits", "bucket")))
            .where((F.col("held") <= capacity) | (F.col("bits") == 0)))
    leaves = fits.groupBy("slot", "bytes").agg(F.max_by("bucket", "bits").alias("bucket"))
    up_to = F.sum("bytes").over(Window.orderBy("bucket"))
    share = up_to / F.sum("bytes").over(Window.partitionBy())
    return leaves.select("slot", "bucket", F.least(F.floor(share * owners), F.lit(owners - 1)).cast("int").alias("owner"))


def text_hash(text: Column) -> Column:
    return F.xxhash64(text)


def slot_of(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs(doc_id, text)``.

    Of equal texts the row with the largest ``doc_id`` stays: ``keep_id`` is that id
    and ``group_size`` the number of rows.  A null text equals an empty one.  Repeated
    rows count and are returned as often as they occur, so rows that share the largest
    ``doc_id`` all stay.  A row without ``doc_id`` stays only if no row of its group has
    one.  An empty table gives an empty result; further columns are ignored.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = normalised(F.col("text"))
    rows = docs.select("doc_id", text.alias("text")).withColumn("hash", text_hash(F.col("text")))
    keys = stored(rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n"),
                                           F.sum(F.octet_length("text").cast("long") + 1).alias("bytes")), "text-keys")
    n, size = (x or 0 for x in keys.agg(F.sum("n"), F.sum("bytes")).first())
    frequent = F.col("n") > max(FEW, n // SHARE)
    hot = F.broadcast(keys.where(frequent).select("hash"))

    capacity = max(BUCKET_BYTES, size // (4 * partitions) + 1)
    owners = max(1, min(partitions, 2 * size // capacity))
    depth = 3 + math.ceil(math.log2(1 + size / capacity))
    directory = stored(bucket_directory(keys.where(~frequent), depth, capacity, owners), "directory")
    chains = Window.partitionBy("owner", "hash", "text")
    owned = (rows.join(hot, "hash", "left_anti")
             .withColumn("slot", slot_of(F.col("hash"), depth)).join(F.broadcast(directory), "slot")
             .repartitionById(owners, "owner")
             .select("doc_id", F.max("doc_id").over(chains).alias("keep_id"),
                     F.count(F.lit(1)).over(chains).alias("group_size"), F.sha2("text", 256).alias("text_sha256")))

    copies = rows.join(hot, "hash")
    texts = (copies.groupBy("hash", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
             .select("keep_id", "group_size", F.sha2("text", 256).alias("text_sha256")))
    counted = (copies.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
               .join(F.broadcast(texts), "text_sha256").select(*owned.columns))
    index = stored(owned.unionByName(counted), "text-index")
    return index.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")
