"""Web archives in WARC form with a two-level capture index.

Pages become WARC records, each compressed on its own, packed into files of a few megabytes.  A payload
that another page already has is not stored again: its record revisits the first one.  The
index holds one line per record, sorted by its address with the host reversed
(``com,example,www)/path``), in compressed blocks of many lines.  A sparse directory of the blocks'
first and last keys stays so small that every task can hold it: a look-up searches it by
bisection, opens only the index files that hold the blocks it needs, and then only the archives that
hold their records, from which it cuts the records by their byte ranges.  Spark's readers, which reach
every store, hand over whole files, so archives are kept to a few megabytes.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import map_arrow, read_documents, saved
from marketlens.session import scratch_path

FILE_BYTES = 4 << 20
#: Lines in a block, and blocks at the most: larger archives get larger blocks.
BLOCK_LINES, MOST_BLOCKS = 3000, 50_000
#: Characters of a key that the directory compares.
KEY_CHARS = 200
#: Archives that a look-up opens by name.  One that needs more is served from the whole folder.
NAMED_FILES = 10_000
CAPTURE = ("key string, page_id long, record_type string, payload_digest string, payload_bytes long, "
           "refers_to long, path string, offset long, length long")
BLOCK = "first_key string, last_key string, block string, lines binary"


def quoted_address(url: str | None) -> str:
    """The address as a record states it, with every character that a URI cannot hold percent-encoded.
    An address that is already quoted stays as it is."""
    return quote((url or "").strip(), safe=":/?#[]@!$&()*+,;=%~")


def address_key(url: str | None) -> str:
    """The quoted address with its host reversed, so that a site's captures sort together."""
    url = quoted_address(url)
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + rest


def _record(page_id: int, url: str | None, html: bytes, first: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n"
    body = http.encode() + (html if first is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {quoted_address(url)}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(body)}"]
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return _member("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` to gzip-compressed WARC files under ``folder``.

    Of equal payloads of at least ``least_bytes`` bytes the smallest id holds the payload.  A null
    page is an empty one.  Rows without an id are left out, and of rows that repeat an id each has its
    record.  Other columns are not read.
    """
    slim = pages.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("html"))
    facts = saved(slim.filter(F.length("html") >= least_bytes).select("page_id", F.sha1("html").alias("digest")))
    firsts = saved(facts.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                   .filter("n > 1").drop("n"))
    revisits = facts.join(firsts, "digest").filter("page_id != first").select(F.col("page_id").alias("again"), "first").distinct()

    def files(batches):
        held, size = [], 0
        for batch in batches:
            for page_id, url, html, first in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "first"))):
                held.append(_record(page_id, url, html, first))
                size += len(held[-1])
                if size >= FILE_BYTES:
                    yield closed(held)
                    held, size = [], 0
        if held:
            yield closed(held)

    def closed(records):
        # The text writer ends each row with a separator.  An empty last member, which is valid
        # gzip, ends with a zero byte, and the separator takes that byte's place.
        return pa.RecordBatch.from_pydict({"content": [b"".join([*records, _member(b"")])[:-1]]})

    rows = slim.join(revisits, slim.page_id == revisits.again, "left").select("page_id", "url", "html", "first")
    (rows.mapInArrow(files, "content binary").select(F.col("content").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(folder))


def _members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each compressed member of a file."""
    view, start = memoryview(data), 0
    while start < len(data):
        reader, parts, at = zlib.decompressobj(31), [], start
        while not reader.eof:
            if at >= len(data):
                raise ValueError(f"the record at byte {start} is cut off")
            parts.append(reader.decompress(view[at:at + 8192]))
            at = min(at + 8192, len(data))
        end = at - len(reader.unused_data)
        yield start, end - start, b"".join(parts)
        start = end


def parse_record(record: bytes) -> dict:
    """What a record says of its page; a payload that is not what its digest says raises a ValueError."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(next(x for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")).split(b":")[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page_id = lambda name: int(fields[name].removeprefix("<urn:page:").rstrip(">")) if name in fields else None
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return {"key": address_key(fields["WARC-Target-URI"]), "page_id": page_id("WARC-Record-ID"),
            "record_type": fields["WARC-Type"], "payload_digest": digest, "payload_bytes": length,
            "refers_to": page_id("WARC-Refers-To")}


def _archive_files(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(folder).select("path", "content")


def _table(rows: list[dict], layout: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, layout)


def _layout(*leave_out: str) -> tuple[str, pa.Schema]:
    fields = [f.split() for f in CAPTURE.split(", ") if f.split()[0] not in leave_out]
    return (", ".join(map(" ".join, fields)),
            pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in fields]))


def build_index(spark: SparkSession, archives: str, index: str) -> None:
    """Read all records under ``archives`` and write their sorted, compressed index to ``index``:
    the blocks of lines to ``blocks`` and where each block lies to ``directory``."""
    layout, fields = _layout()

    def captures(batch):
        for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
            yield _table([parse_record(record) | {"path": path, "offset": offset, "length": length}
                          for offset, length, record in _members(content) if record], fields)

    found = saved(map_arrow(_archive_files(spark, archives), captures, layout))
    lines = max(BLOCK_LINES, -(-found.count() // MOST_BLOCKS))

    def blocks(batches):
        held = []
        for batch in batches:
            held += batch.to_pylist()
            while len(held) >= lines:
                yield packed(held[:lines])
                held = held[lines:]
        if held:
            yield packed(held)

    def packed(rows):
        return pa.RecordBatch.from_pydict({
            "first_key": [rows[0]["key"][:KEY_CHARS]], "last_key": [rows[-1]["key"][:KEY_CHARS]],
            "block": [f"{rows[0]['key']}\t{rows[0]['page_id']}"],
            "lines": [zlib.compress("\n".join(json.dumps(r) for r in rows).encode())]})

    (found.repartitionByRange(F.col("key"), F.col("page_id")).sortWithinPartitions("key", "page_id")
     .mapInArrow(blocks, BLOCK).write.parquet(f"{index}/blocks"))
    (spark.read.schema(BLOCK).parquet(f"{index}/blocks").select("first_key", "last_key", "block", F.col("_metadata.file_path").alias("file"))
     .coalesce(1).write.parquet(f"{index}/directory"))


def find_captures(spark: SparkSession, index: str, addresses: DataFrame, url_col: str = "url") -> DataFrame:
    """Every capture of the addresses in ``addresses``, each once, as the index describes it.

    The directory, at most ``MOST_BLOCKS`` entries and one per file, goes to every task.  Index files
    without a wanted block are not opened.  A null address finds the pages without one.
    """
    entries = sorted(spark.read.schema("first_key string, last_key string, block string, file string")
                     .parquet(f"{index}/directory").collect())
    directory = spark.sparkContext.broadcast(tuple(map(list, zip(*(e[:3] for e in entries)))) or ([], [], []))

    def places(batch):
        first_keys, last_keys, names = directory.value
        keys, found = [], []
        for key in {address_key(u) for u in batch["url"].to_pylist()}:
            short = key[:KEY_CHARS]
            for i in range(bisect_left(last_keys, short), bisect_right(first_keys, short)):
                keys.append(key)
                found.append(names[i])
        yield pa.RecordBatch.from_pydict({"wanted": pa.array(keys, pa.string()), "place": pa.array(found, pa.string())})

    layout, fields = _layout()

    def opened(batch):
        for lines, wanted in zip(batch["lines"].to_pylist(), batch["wanted"].to_pylist()):
            rows = [json.loads(line) for line in zlib.decompress(lines).decode().split("\n")]
            keys = [r["key"] for r in rows]
            yield _table([r for key in wanted for r in rows[bisect_left(keys, key):bisect_right(keys, key)]], fields)

    wanted = saved(map_arrow(addresses.select(F.col(url_col).alias("url")), places, "wanted string, place string").groupBy(
        "place").agg(F.collect_set("wanted").alias("wanted")))
    names = {r["place"] for r in wanted.select("place").collect()}  # no more than the directory has
    files = sorted({e["file"] for e in entries if e["block"] in names})
    if not files:
        return spark.createDataFrame([], layout)
    # The range reaches the scan, which then skips the other blocks of these files.
    blocks = spark.read.schema(BLOCK).parquet(*files).where(F.col("block").between(min(names), max(names)))
    return map_arrow(blocks.join(wanted, blocks.block == wanted.place).select("lines", "wanted"), opened, layout)


def read_records(spark: SparkSession, archives: str, captures: DataFrame) -> DataFrame:
    """Cut the captured records out of their archives and return what they say, with their ``payload``
    (null for revisits, whose payload is that of ``refers_to``).  Archives without a wanted record are not opened."""
    ranges = saved(captures.groupBy(F.col("path").alias("file")).agg(F.collect_list(F.struct("offset", "length")).alias("ranges")))
    named = [r["file"] for r in ranges.select("file").limit(NAMED_FILES + 1).collect()]
    layout, fields = _layout("path", "offset", "length")

    def cut(batch):
        for content, wanted in zip(batch["content"], batch["ranges"].to_pylist()):
            content = memoryview(content.as_buffer())
            records = [zlib.decompress(content[r["offset"]:r["offset"] + r["length"]], 31) for r in wanted]
            rows = _table([parse_record(r) for r in records], fields)
            payloads = [r.partition(b"\r\n\r\n")[2].partition(b"\r\n\r\n")[2][:-4] if kind == "response" else None
                        for r, kind in zip(records, rows["record_type"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(payloads, pa.binary())], [*rows.schema.names, "payload"])

    files = _archive_files(spark, named if 0 < len(named) <= NAMED_FILES else archives)
    return map_arrow(files.join(ranges, files.path == ranges.file).select("content", "ranges"), cut, layout + ", payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then look each address up and read its records back."""
    pages = read_documents(spark, tables_dir, "pages")
    folder = scratch_path(spark, "archive")
    write_archives(pages, f"{folder}/warc")
    build_index(spark, f"{folder}/warc", f"{folder}/index")
    captures = find_captures(spark, f"{folder}/index", pages)
    return read_records(spark, f"{folder}/warc", captures).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
