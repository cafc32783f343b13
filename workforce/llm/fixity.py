"""Fixity audit of WARC archives with Merkle trees.

Every record is hashed. Records whose offset lies in one range of an archive
share a leaf, and ``FANOUT`` neighbouring nodes share a parent, up to one root
per archive. Two replicas are compared from their roots down: only the children
of nodes that differ are looked at, which ends at the damaged records.

An archive is a row with its name (``archive``) and its bytes (``content``). The
intact copy tells where records begin; the other copy is cut at those places,
never by what a possibly damaged header says.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.session import materialize
from workforce.sources import read_table

#: Bytes of an archive under one leaf, children of a node, and pages in one archive.
LEAF_BYTES, FANOUT, ARCHIVE_PAGES = 1 << 16, 16, 1_000
CRLF = "\r\n"
HEADER = re.compile(rb"WARC/1\.[01]\r\n(.*?)\r\n\r\n", re.S)
GZIP, GZIP_WINDOW = b"\x1f\x8b", 31


def warc_records(pages: DataFrame, date: str) -> DataFrame:
    """Pages as WARC resource records: ``archive``, ``offset`` in it, ``record_id`` and the ``record`` itself.

    Pages are numbered into archives by ``page_id``, so an archive has at most
    ``ARCHIVE_PAGES`` different ids and offsets are summed within it. Null ids
    count as page 0, a null url or html as empty. Repeated pages are repeated
    records; equal pages are interchangeable.
    """
    page = F.coalesce("page_id", F.lit(0))
    body = F.coalesce("html", F.lit(""))
    identity = F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    lines = [
        F.lit("WARC/1.0"),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: "), identity),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    ]
    record = F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), body)
    rows = pages.select(F.floor(page / ARCHIVE_PAGES).cast("long").alias("archive"), page.alias("page_id"), record.alias("record"))
    earlier = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record") + 4).over(earlier), F.lit(0)).cast("long")  # CRLF CRLF ends a record
    return rows.select("archive", offset.alias("offset"), F.col("page_id").alias("record_id"), "record")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records (text or binary) as WARC files below ``path``, one folder per archive, in offset order."""
    ordered = records.repartition("archive").sortWithinPartitions("archive", "offset").select("archive", F.col("record").cast("string"))
    ordered.write.partitionBy("archive").option("lineSep", CRLF * 2).text(path)


def header_field(head: bytes, name: bytes) -> str | None:
    """A field's value in a record's header, or None."""
    found = re.search(rb"(?im)^" + name + rb":[ \t]*([^\r\n]*?)[ \t]*\r?$", head)
    return found[1].decode("utf-8", "replace") if found else None


def record_places(content: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and header of each record of an intact file, plain or with every record compressed by itself.

    A record ends where the next one begins.
    """
    at = 0
    while at < len(content):
        if content[at : at + 2] == GZIP:
            inflate, end, start = zlib.decompressobj(GZIP_WINDOW), at, b""
            while not inflate.eof:
                if end >= len(content):
                    raise ValueError(f"the compressed record at byte {at} has no end")
                part = content[end : end + LEAF_BYTES]
                plain = inflate.decompress(part)
                if b"\r\n\r\n" not in start:
                    start += plain
                end += len(part)
            end -= len(inflate.unused_data)
            head = HEADER.match(start)
        else:
            head = HEADER.match(content, at)
            end = head.end() + int(header_field(head[1], b"Content-Length")) + 4 if head else at
        if not head:
            raise ValueError(f"no record at byte {at}")
        yield at, min(end, len(content)), head[1]
        at = end


def one_per_name(files: DataFrame) -> DataFrame:
    """``archive`` and ``content``, each name once: of several files with one name, the first in byte order."""
    return files.where("archive IS NOT NULL").groupBy("archive").agg(F.min("content").alias("content"))


def record_index(files: DataFrame) -> DataFrame:
    """All records of intact files: ``archive``, ``offset``, ``length``, three header fields, and the SHA-256 of the stored bytes as ``record``.

    Files without name or content have no records.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(*batch.columns, strict=True):
                data = memoryview(content.as_buffer() or b"").cast("B")
                rows = [
                    (start, end - start, (header_field(head, b"WARC-Record-ID") or "").strip("<>") or None,
                     header_field(head, b"WARC-Target-URI"), header_field(head, b"WARC-Block-Digest"), sha256(data[start:end]).hexdigest())
                    for start, end, head in record_places(data)
                ]
                if rows:
                    offset, length, *texts = zip(*rows, strict=True)
                    columns = [pa.array([archive.as_py()] * len(rows)), pa.array(offset, pa.int64()), pa.array(length, pa.int64())]
                    yield pa.RecordBatch.from_arrays([*columns, *(pa.array(t, pa.string()) for t in texts)], names)

    names = ["archive", "offset", "length", "record_id", "url", "block_digest", "record"]
    schema = "archive string, offset long, length long, record_id string, url string, block_digest string, record string"
    return files.select(F.col("archive").cast("string"), "content").mapInArrow(parse, schema)


def hashes_at(files: DataFrame, index: DataFrame) -> DataFrame:
    """What possibly damaged files hold at the places in ``index``: ``archive``, ``offset``, ``size`` of the file, and SHA-256 as ``record``."""
    places = index.groupBy("archive").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
    content = F.coalesce("content", F.lit(b""))
    found = F.transform(
        "places",
        lambda p: F.struct(
            p["offset"].alias("offset"),
            F.sha2(F.substring(content, (p["offset"] + 1).cast("int"), p["length"].cast("int")), 256).alias("record"),
        ),
    )
    hashed = files.join(places, "archive").select("archive", F.octet_length(content).cast("long").alias("size"), found.alias("found"))
    return hashed.select("archive", "size", F.inline("found"))


def damaged_records(originals: DataFrame, copies: DataFrame) -> DataFrame:
    """Records of the intact ``originals`` whose bytes are not the same in ``copies``.

    Gives ``archive``, ``record_offset``, ``record_bytes``, ``record_id``,
    ``url``, ``block_digest`` and ``damage``: ``file_missing`` if no copy has the
    archive's name, ``cut`` if the copy ends before the record does, else
    ``changed``. What only the copies have doesn't matter. A copy without
    content is an empty file.
    """
    index = materialize(record_index(one_per_name(originals)), "archive-index")
    found = materialize(hashes_at(one_per_name(copies), index), "copied-records")
    differ = audit(index, found).select("archive", "offset")
    sizes = found.select("archive", "offset", "size")
    damage = F.when(F.col("size").isNull(), "file_missing").when(F.col("size") < F.col("offset") + F.col("length"), "cut").otherwise("changed")
    return (
        index.join(differ, ["archive", "offset"])
        .join(sizes, ["archive", "offset"], "left")
        .select("archive", F.col("offset").alias("record_offset"), F.col("length").alias("record_bytes"),
                "record_id", "url", "block_digest", damage.alias("damage"))
    )


def archive_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that is damaged or lost in the second copy of the web archives, and where it lies."""
    return damaged_records(read_table(spark, data_dir, "web_archives"), read_table(spark, data_dir, "web_archive_copies"))


def merkle_levels(records: DataFrame, label: str) -> list[DataFrame]:
    """The tree of every archive, leaves first: per level ``archive``, ``node`` and ``hash``; level 0 has single records.

    At level 0 ``node`` is the record's offset. Null records hash like empty
    ones. Levels are added until every archive has one node.
    """
    record = F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit("").cast("binary")), 256)
    levels = [materialize(records.select("archive", F.col("offset").alias("node"), record.alias("hash")), f"{label}-records")]
    width = LEAF_BYTES
    while len(levels) == 1 or not levels[-1].where("node > 0").isEmpty():
        # a node has the records of one offset range or FANOUT children, so what is gathered is small
        ordered = F.array_sort(F.collect_list(F.struct("node", "hash")))
        children = F.transform(ordered, lambda x: F.concat_ws(":", x["node"].cast("string"), x["hash"]))
        parent = F.floor(F.col("node") / width).cast("long").alias("parent")
        above = levels[-1].groupBy("archive", parent).agg(F.sha2(F.array_join(children, ",").cast("binary"), 256).alias("hash"))
        levels.append(materialize(above.withColumnRenamed("parent", "node"), f"{label}-level"))
        width = FANOUT
    return levels


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two copies (``archive``, ``offset``, ``record``): ``archive``, ``offset``, ``status``.

    ``status`` is ``changed``, ``missing`` (not in the replica) or ``extra``
    (only there). An inserted or lost byte moves all later offsets of its
    archive, which then count as missing and extra. Equal copies, and two empty
    ones, give no rows.
    """
    left, right = merkle_levels(original, "original"), merkle_levels(replica, "replica")
    top = max(len(left), len(right))
    suspects = None  # parents whose children are compared next
    for level in range(top - 1, -1, -1):
        if level >= min(len(left), len(right)):
            continue  # one tree has no such level; the comparison starts where both have nodes
        a, b = left[level], right[level].withColumnRenamed("hash", "other")
        if suspects is not None:
            width = LEAF_BYTES if level == 0 else FANOUT
            parent = F.floor(F.col("node") / width).cast("long")
            a = a.withColumn("parent", parent).join(suspects, ["archive", "parent"], "left_semi").drop("parent")
            b = b.withColumn("parent", parent).join(suspects, ["archive", "parent"], "left_semi").drop("parent")
        differ = a.join(b, ["archive", "node"], "full").where(~F.col("hash").eqNullSafe(F.col("other")))
        if level:
            suspects = materialize(differ.select("archive", F.col("node").alias("parent")).distinct(), "suspect-nodes")
    status = F.when(F.col("other").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("changed")
    return differ.select("archive", F.col("node").alias("offset"), status.alias("status"))
