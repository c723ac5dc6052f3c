"""WARC archives: a deterministic sharded writer and a reader.

Records are sorted by page id and cut into shards at ids that depend on the data alone, so the same pages give
the same files, byte for byte. Each task writes one shard: it makes every header and digest anew, compresses
each record by itself, and starts a new file when one has reached its size. A file is written under a
temporary name and moved to its own when complete; a table of all files, the manifest, is stored last. Readers
go by the manifest, so what a lost or repeated task leaves behind is never read.

Archives are reached through pyarrow's file systems (local and mounted folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import store, text_of
from emporium.session import new_workspace

#: Compressed bytes after which a file is complete, and payload bytes of a shard.
FILE_BYTES, SHARD_BYTES = 1 << 30, 4 << 30
#: Ids looked at for each border between shards.
IDS_PER_SHARD = 64
DATE = "1970-01-01T00:00:00Z"
MANIFEST = "file string, records long, bytes long, first_page long, last_page long"
RECORD = ("page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, "
          "refers_to long, file string, offset long")


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as archives spell it: four letters for every five hexadecimal digits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(index: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of pages whose payload a page with a smaller id has as well."""
    first = (index.where(F.col("payload_bytes") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1 and refers_to is not null"))
    return (index.join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
            .select("page_id", "digest", "refers_to").distinct())


def shard_borders(index: DataFrame, shard_bytes: int) -> list[int]:
    """Ids at which shards begin, after the first: quantiles of the ids with the smallest hashes, the same in every run."""
    total = index.agg(F.sum("payload_bytes")).first()[0] or 0
    shards = -(-total // shard_bytes)
    if shards < 2:
        return []
    drawn = (index.where("page_id is not null").select("page_id", F.xxhash64("page_id").alias("h")).distinct()
             .orderBy("h", "page_id").limit(IDS_PER_SHARD * shards).collect())
    ids = sorted(r.page_id for r in drawn)
    return sorted({ids[k * len(ids) // shards] for k in range(1, shards)}) if ids else []


def _shard(borders: list[int]) -> Column:
    """Number of the shard of a page id, by halving the list of borders; pages without an id are in the first."""
    if not borders:
        return F.lit(0)
    table, page = F.array(*map(F.lit, borders)), F.coalesce(F.col("page_id"), F.lit(-1 << 63))
    middle = lambda s: F.floor((s["low"] + s["high"]) / 2).cast("int")
    halve = lambda s, _: F.when(s["low"] >= s["high"], s).when(
        F.get(table, middle(s)) <= page, F.struct((middle(s) + 1).alias("low"), s["high"].alias("high"))).otherwise(
        F.struct(s["low"].alias("low"), middle(s).alias("high")))
    steps = F.sequence(F.lit(1), F.lit(len(borders).bit_length() + 1))
    return F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.lit(len(borders)).alias("high")), halve, lambda s: s["low"])


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, repeat: int = 0) -> bytes:
    """One WARC record. A revisit has the headers of the response it stands for, but not its payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = f"<urn:page:{'none' if page_id is None else page_id}{f':{repeat}' if repeat else ''}>"
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", name), ("WARC-Date", DATE)]
    if url:
        fields.append(("WARC-Target-URI", "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url)))
    fields += [("WARC-Payload-Digest", f"sha1:{_digest(payload)}"), ("WARC-Block-Digest", f"sha1:{_digest(block)}")]
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


class _Roll:
    """Files of one shard: each opened under a temporary name, and moved to its own when complete."""

    def __init__(self, folder: str, shard: int, file_bytes: int, attempt: str):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.attempt = shard, file_bytes, attempt
        self.number, self.out, self.pages, self.size = 0, None, [], 0

    def add(self, page_id: int | None, data: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.shard:06d}-{self.number:05d}.warc.gz"
            self.part = f"{self.folder}/.{self.name}.{self.attempt}"
            self.out, self.pages, self.size = self.store.open_output_stream(self.part, compression=None), [], 0
        packed = gzip.compress(data, 6, mtime=0)
        self.out.write(packed)
        self.pages.append(page_id)
        self.size += len(packed)

    def full(self) -> bool:
        return self.out is not None and self.size >= self.file_bytes

    def close(self) -> dict:
        self.out.close()
        self.store.move(self.part, f"{self.folder}/{self.name}")
        known = [p for p in (self.pages[0], self.pages[-1]) if p is not None]
        self.out, self.number = None, self.number + 1
        return {"file": self.name, "records": len(self.pages), "bytes": self.size, "first_page": min(known, default=None), "last_page": max(known, default=None)}


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES,
                   least_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) and return the stored manifest.

    The payload is the html in UTF-8, null as the empty text. Of records with equal payloads of at least
    ``least_bytes`` that with the smallest id is a response and the others revisit it; rows that repeat it follow
    as revisits of its id. Rows without an id revisit a page with one, if any, and else are responses. Other
    columns are ignored; an empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    html = text_of("html")
    index = store(pages.select("page_id", F.unhex(F.sha1(html)).alias("digest"), F.octet_length(html).cast("long").alias("payload_bytes")), "page-index")
    borders = shard_borders(index, shard_bytes)
    # A marker with the page to revisit goes ahead of its record: one sort brings both together.
    marks = revisits(index, least_bytes).select("page_id", "digest", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to", F.lit(0).alias("kind"))
    rows = pages.select("page_id", F.unhex(F.sha1(html)).alias("digest"), "url", html.alias("html"), F.lit(None).cast("long").alias("refers_to"), F.lit(1).alias("kind"))
    shards = (rows.unionByName(marks).withColumn("shard", _shard(borders)).repartitionById(len(borders) + 1, F.col("shard"))
              .sortWithinPartitions(F.col("page_id").asc_nulls_first(), "digest", "kind", "url")
              .select("shard", F.col("page_id").cast("string").alias("page_id"), "digest", "url", "html", F.col("refers_to").cast("string").alias("refers_to"), "kind"))

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        roll, mark, before, repeat = None, None, None, 0
        for batch in batches:
            done = []
            for shard, page, digest, url, text, refers_to, kind in batch.itertuples(index=False):
                page = None if page is None else int(page)
                if kind == 0:
                    mark = (page, digest, int(refers_to))
                    continue
                payload = text.encode()
                repeat = repeat + 1 if before and before[0] == page else 0
                target = mark[2] if mark and mark[:2] == (page, digest) else None
                if target is None and page is not None and before == (page, digest) and len(payload) >= least_bytes:
                    target = page
                before = (page, digest)
                roll = roll or _Roll(folder, shard, file_bytes, str(TaskContext.get().taskAttemptId()))
                roll.add(page, record(page, url, payload, target, repeat))
                if roll.full():
                    done.append(roll.close())
            if done:
                yield pd.DataFrame(done)
        if roll and roll.out:
            yield pd.DataFrame([roll.close()])

    files = shards.mapInPandas(write, MANIFEST)
    files.write.parquet(f"{folder}/manifest")
    return spark.read.schema(files.schema).parquet(f"{folder}/manifest")


def _records(path: str, source) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place, fields and block of each record of a file, read a few bytes at a time."""
    unpack, data, begin, read = zlib.decompressobj(31), b"", 0, 0
    parts: list[bytes] = []
    while True:
        if not data:
            data = source.read(1 << 20)
            read += len(data)
            if not data:
                if parts:
                    raise ValueError(f"{path} ends within a record")
                return
        parts.append(unpack.decompress(data))
        data = unpack.unused_data if unpack.eof else b""
        if unpack.eof:
            head, _, block = b"".join(parts).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield begin, fields, block[:int(fields["Content-Length"])]
            begin, unpack, parts = read - len(data), zlib.decompressobj(31), []


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the files in a manifest, with digests made anew from what was read.

    A revisit has no payload of its own; its size and digest are those of the page it refers to.
    """
    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"]:
                with source.open_input_stream(f"{root}/{name}", compression=None) as data:
                    rows, held = [], 0
                    for offset, fields, block in _records(name, data):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        said = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        revisit = fields["WARC-Type"] == "revisit"
                        if fields["WARC-Block-Digest"] != f"sha1:{_digest(block)}" or not revisit and said != _digest(payload):
                            raise ValueError(f"{name}: the record at {offset} does not match its digest")
                        page = fields["WARC-Record-ID"][len("<urn:page:"):-1].split(":")[0]
                        size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
                        refers_to = fields["WARC-Refers-To"][len("<urn:page:"):-1] if revisit else None
                        rows.append((None if page == "none" else page, fields.get("WARC-Target-URI"), fields["WARC-Type"], None if revisit else payload,
                                     size, said, refers_to, name, offset))
                        held += len(payload)
                        if held > 32 << 20:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=columns)

    columns = [field.split()[0] for field in RECORD.split(", ")]
    as_text = RECORD.replace("page_id long", "page_id string").replace("refers_to long", "refers_to string")
    files = manifest.select("file").repartition(max(1, manifest.count()), "file")
    found = files.mapInPandas(read, as_text)
    return found.withColumns({"page_id": F.col("page_id").cast("long"), "refers_to": F.col("refers_to").cast("long")})


def archive_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each record holds."""
    folder = f"{new_workspace(spark, 'archives')}/warc"
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    # Shards of about the size of one scan task, so that small tables are written by many tasks as well.
    manifest = write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder, shard_bytes=32 << 20)
    return read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "file", "offset")
