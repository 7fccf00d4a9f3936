"""Fixity audit of web archives: finding damaged WARC records by hash trees.

Each replica of an archive gets a tree of SHA-256 digests: records, ranges of
neighbouring records, ranges of ranges, and one root.  Replicas with equal
roots are equal.  Below unequal roots only the branches that differ are
followed, down to the damaged records.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.work import WorkTables

MARK = "WARC/1."
"""Every record starts with this and its version's last digit, but a record's content may hold it as well."""
RECORD_END = "\r\n\r\n"
RANGE_BITS = (20, 26)
"""Ranges of 1 MiB of an archive, and of 64 MiB; the root covers all of it."""


def write_warc(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
               body_column: str = "html") -> None:
    """Writes each partition's pages as one compressed archive of resource records, in their order.

    Null ids, addresses and bodies are written as empty.
    """
    body = F.coalesce(F.col(body_column), F.lit(""))
    head = F.concat(F.lit(f"{MARK}1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")),
                    F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce(F.col(url_column), F.lit("")), r"[\r\n]", ""),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    (pages.select(F.concat(head, body).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def _joined_digest(at: str) -> Column:
    """The digest of the digests below a node, in the order of their places."""
    below = F.array_sort(F.collect_list(F.struct(F.col(at).alias("at"), "digest")))
    return F.sha2(F.array_join(F.transform(below, lambda x: F.concat_ws(":", x["at"].cast("string"), x["digest"])), "\n"), 256).alias("digest")


def _record_starts(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds to each piece the offset at which its record starts; pieces come in the order of their archive."""
    archive = start = end = None
    for batch in pieces:
        starts = []
        for name, offset, stop, whole in zip(batch["archive"], batch["offset"], batch["stop"], batch["whole"]):
            if name != archive:
                archive, start, end = name, offset, 0
            if stop > 0 and offset >= end:
                # a record of the wrong length ends where the next one begins
                start, end = offset, stop if whole else offset
            starts.append(start)
        yield batch.drop(columns=["stop", "whole"]).assign(start=starts)


def read_warc(spark: SparkSession, path: str, work: WorkTables) -> DataFrame:
    """The records of a folder of archives: archive, offset, size, record_id and digest.

    Reads WARC 1.0 and 1.1, compressed or not.  Records are cut by their
    Content-Length, so their content may hold anything.  Where that length leads
    to no other record, as in a damaged one, the record ends at the next header.
    What comes before an archive's first header counts as a record without an id.

    ``archive`` is the file's name, or its number alone if Spark wrote it, and
    ``offset`` counts the archive's uncompressed bytes.  Contents are never
    decoded or held together: a record's digest is made from those of its pieces.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)-", 1)
    head = F.substring_index("value", RECORD_END, 1)
    length = F.regexp_extract(head, r"(?im)^Content-Length:[ \t]*(\d{1,15})[ \t]*$", 1).try_cast("long")
    is_head = F.col("value").rlike(r"\A\d\r\n") & (F.octet_length(head) < F.octet_length("value"))
    rows = (spark.read.option("lineSep", MARK).text(path)
            .select(F.when(part != "", part).otherwise(F.col("_metadata.file_name")).alias("archive"),
                    F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
                    F.octet_length("value").cast("long").alias("size"),
                    F.when(is_head, F.octet_length(head) + length + len(MARK) + 2 * len(RECORD_END)).alias("length"),
                    F.when(is_head, F.regexp_extract(head, r"(?im)^WARC-Record-ID:[ \t]*<([^>]*)>", 1)).alias("record_id"),
                    F.sha2(F.col("value").cast("binary"), 256).alias("digest")))
    order = Window.partitionBy("archive").orderBy("block", "row")
    # the mark stands before every piece but an archive's first
    rows = rows.withColumn("size", F.col("size") + F.when(F.row_number().over(order) == 1, 0).otherwise(len(MARK)))
    offset = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = work.keep(rows.withColumn("offset", offset).where("size > 0")
                       .select("archive", "offset", "size", "record_id", "digest", (F.col("offset") + F.col("length")).alias("stop")))
    ends = (pieces.select("archive", F.col("offset").alias("stop"))
            .unionByName(pieces.groupBy("archive").agg(F.max(F.col("offset") + F.col("size")).alias("stop"))).withColumn("whole", F.lit(True)))
    pieces = (pieces.join(ends, ["archive", "stop"], "left").fillna({"whole": False, "stop": 0})
              .select("archive", "offset", "size", "record_id", "digest", "stop", "whole")
              .repartition("archive").sortWithinPartitions("archive", "offset")
              .mapInPandas(_record_starts, "archive string, offset long, size long, record_id string, digest string, start long"))
    return (pieces.withColumn("within", F.col("offset") - F.col("start")).groupBy("archive", "start")
            .agg(F.sum("size").alias("size"), F.coalesce(F.min_by("record_id", "offset"), F.lit("")).alias("record_id"), _joined_digest("within"))
            .withColumnRenamed("start", "offset"))


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of every archive's tree from the root down to the records; ``place`` numbers a level's nodes."""
    levels = [records.withColumn("place", F.col("offset"))]
    shift = 0
    for bits in RANGE_BITS:
        node = F.shiftright("place", bits - shift).alias("node")
        levels.append(levels[-1].select("archive", node, "place", "digest").groupBy("archive", "node")
                      .agg(_joined_digest("place")).withColumnRenamed("node", "place"))
        shift = bits
    levels.append(levels[-1].groupBy("archive").agg(_joined_digest("place")).withColumn("place", F.lit(0).cast("long")))
    return levels[::-1]


def _numbered(records: DataFrame, *columns: str) -> DataFrame:
    """Numbers records that agree in the given columns."""
    return records.withColumn("copy", F.row_number().over(Window.partitionBy(*columns).orderBy("offset")))


def audit_replicas(kept: DataFrame, replica: DataFrame, work: WorkTables) -> DataFrame:
    """Lists the records in which a replica differs from the archives that it copies.

    Both tables come from :func:`read_warc`.  A record is "changed", "missing"
    (only in ``kept``) or "extra" (only in ``replica``).  Records are matched by
    their ids, so those that only moved, because bytes before them were lost or
    added, are not listed.  Equal replicas and empty tables give no rows.

    Returns archive, offset (in ``kept``, for extra records in ``replica``), size, record_id and problem.
    """
    trees = [hash_tree(work.keep(records)) for records in (kept, replica)]
    differ = None
    shifts = [None, 64, RANGE_BITS[1] - RANGE_BITS[0], RANGE_BITS[0]]
    for shift, own, other in zip(shifts, *trees):
        if differ is not None:
            # only what lies below nodes that differ
            above = F.lit(0).cast("long") if shift == 64 else F.shiftright("place", shift)
            own, other = (level.withColumn("above", above).join(differ, ["archive", "above"], "left_semi").drop("above") for level in (own, other))
        pair = own.alias("own").join(other.alias("other"), ["archive", "place"], "full").where(~F.col("own.digest").eqNullSafe(F.col("other.digest")))
        differ = pair.select("archive", F.col("place").alias("above"))
    same = ["archive", "record_id", "digest"]
    own, other = (work.keep(_numbered(side, *same)) for side in (own, other))
    left = [_numbered(a.join(b, [*same, "copy"], "left_anti"), "archive", "record_id") for a, b in ((own, other), (other, own))]
    pair = left[0].alias("own").join(left[1].alias("other"), ["archive", "record_id", "copy"], "full")
    problem = F.when(F.col("other.digest").isNull(), "missing").when(F.col("own.digest").isNull(), "extra").otherwise("changed")
    return pair.select("archive", F.coalesce("own.offset", "other.offset").alias("offset"), F.coalesce("own.size", "other.size").alias("size"),
                       "record_id", problem.alias("problem"))
