"""Deterministic sharded WARC archives, and their reader.

Records are dealt to shards by ranges of their id and sorted within them. A
shard is a run of files, each closed at a compressed size. Equal input gives
equal files: ranges follow from the data, and headers and digests are made anew
from the payload. Tasks write under temporary names; a rename and then a
manifest make the archive visible. A task that fails or runs twice leaves only
a hidden temporary file.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Payloads below this size are stored each time.
LEAST_REVISIT = 100
SHARD_BYTES = 256 << 20
FILE_BYTES = 64 << 20
#: Pages whose sizes set the shards, about; with fewer, all do.
SAMPLE = 1 << 16
#: The tables hold no fetch time, and the clock would change the files.
DATE = "1970-01-01T00:00:00Z"

_ID = "urn:page:"
MANIFEST = "file string, temporary string, records long, bytes long, sha256 string"


def _uri(folder: str) -> str:
    """``folder`` as pyarrow names it; Hadoop has other schemes for buckets."""
    scheme, mark, rest = folder.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else folder


def record(page: int | None, url: str | None, payload: bytes, digest: str, size: int, refers: int | None) -> bytes:
    """One WARC record as a gzip member; a revisit has the response's headers and no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = {"WARC-Type": "response" if refers is None else "revisit", "WARC-Record-ID": f"<{_ID}{'' if page is None else page}>", "WARC-Date": DATE}
    if url is not None:
        head["WARC-Target-URI"] = "".join(url.split())
    head["WARC-Payload-Digest"] = f"sha256:{digest}"
    if refers is None:
        block += payload
    else:
        head |= {"WARC-Refers-To": f"<{_ID}{refers}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head |= {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress("WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def _shards(pages: DataFrame, shard_bytes: int):
    """Shard of a page as a column: ranges of the id that hold about ``shard_bytes`` each, however the ids are spread.

    The ranges follow from the sizes of all pages, or of a fixed part of them
    chosen by hash if there are more than ``SAMPLE``.
    """
    part = max(1, pages.count() // SAMPLE)
    some = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(part)) == 0).groupBy("page_id").agg(F.sum("size")).dropna()
    starts, total = [], shard_bytes
    for page, size in sorted(map(tuple, some.collect())):
        if total >= shard_bytes:
            starts.append(page)
            total = 0
        total += size * part
    cuts = F.array(*(F.lit(i).cast("long") for i in starts[1:])).cast("array<long>")
    return F.size(F.filter(cuts, lambda start: F.coalesce(start <= F.col("page_id"), F.lit(False)))).cast("long")


def write_archive(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` to ``folder``, a new one, and return the manifest.

    Of equal payloads of at least ``LEAST_REVISIT`` bytes, the one with the
    smallest id is a response and the others revisit it. Null html is empty;
    rows without an id are records without one, and never referred to.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("html"))
    pages = pages.withColumns({"size": F.octet_length("html").cast("long"), "digest": F.sha2("html", 256)})
    shard = _shards(pages.select("page_id", "size"), shard_bytes)
    pages = pages.withColumn("shard", shard)
    repeatable = pages.where(F.col("size") >= LEAST_REVISIT)
    first = repeatable.groupBy("digest").agg(F.min("page_id").alias("refers"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Each shard is told first which page its repeated payloads refer to, so page bodies are shuffled only once.
    told = repeatable.select("shard", "digest").distinct().join(first, "digest")
    rows = pages.withColumn("kind", F.lit(1)).unionByName(told.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    rows = rows.repartition("shard").sortWithinPartitions("shard", "kind", "page_id", "url", "digest")
    attempt = uuid.uuid4().hex

    def write(batches):
        store, root = fs.FileSystem.from_uri(_uri(folder))
        store.create_dir(root, recursive=True)
        out, now, place, first = None, {}, None, {}

        def close():
            out.close()
            return pa.RecordBatch.from_pylist([{k: v for k, v in now.items() if k not in ("shard", "hash")} | {"sha256": now["hash"].hexdigest()}], schema)

        for batch in batches:
            for r in batch.to_pylist():
                if r["shard"] != place:
                    place, first = r["shard"], {}
                if r["kind"] == 0:
                    first[r["digest"]] = r["refers"]
                    continue
                refers = first.get(r["digest"])
                refers = None if refers == r["page_id"] else refers
                if out and (r["shard"] != now["shard"] or now["bytes"] >= file_bytes):
                    yield close()
                    out = None
                if not out:
                    part = now["part"] + 1 if now.get("shard") == r["shard"] else 0
                    name = f"pages-{r['shard']:06d}-{part:04d}.warc.gz"
                    now = {"shard": r["shard"], "part": part, "file": name, "temporary": f".{name}.{uuid.uuid4().hex}", "records": 0, "bytes": 0, "hash": hashlib.sha256()}
                    out = store.open_output_stream(f"{root}/{now['temporary']}", compression=None)
                data = record(r["page_id"], r["url"], r["html"] or b"", r["digest"], r["size"], refers)
                out.write(data)
                now["hash"].update(data)
                now["records"] += 1
                now["bytes"] += len(data)
        if out:
            yield close()

    def commit(batches):
        store, root = fs.FileSystem.from_uri(_uri(folder))
        for batch in batches:
            for r in batch.to_pylist():
                if store.get_file_info(f"{root}/{r['temporary']}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{r['temporary']}", f"{root}/{r['file']}")
            yield batch

    schema = pa.schema([("file", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])
    written = rows.mapInArrow(write, MANIFEST)
    written.write.parquet(f"{folder}/_{attempt}")
    spark = pages.sparkSession
    spark.read.parquet(f"{folder}/_{attempt}").mapInArrow(commit, MANIFEST).drop("temporary").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _records(stream):
    """Headers and block of each record of an open file, one at a time."""
    unpack, data = zlib.decompressobj(31), b""
    while True:
        piece = unpack.unused_data or stream.read(1 << 20)
        if unpack.eof:
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, rest[: int(fields["Content-Length"])]
            unpack, data = zlib.decompressobj(31), b""
        if not piece:
            return
        data += unpack.decompress(piece)


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the files in ``manifest``: ids, type, digests and the payload (null for revisits).

    ``payload_bytes`` and ``payload_digest`` describe the full payload. A
    record whose block does not match its digest raises an error.
    """

    def read(batches):
        store, root = fs.FileSystem.from_uri(_uri(folder))
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for fields, block in _records(stream):
                        if fields["WARC-Block-Digest"] != "sha256:" + hashlib.sha256(block).hexdigest():
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
                        http, _, payload = block.partition(b"\r\n\r\n")
                        ids = [fields.get(k, "<>")[1:-1].removeprefix(_ID) for k in ("WARC-Record-ID", "WARC-Refers-To")]
                        page, refers = (int(x) if x else None for x in ids)
                        full = fields["WARC-Type"] == "response"
                        digest = hashlib.sha256(payload).hexdigest() if full else fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        length = len(payload) if full else int(http.rpartition(b"Content-Length: ")[2])
                        rows.append((page, fields.get("WARC-Target-URI"), length, digest, fields["WARC-Type"], refers, payload if full else None))
                        size += len(block)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in columns.split(", ")])
    files = manifest.select("file")
    return files.repartition(max(1, files.count())).mapInArrow(read, columns)
