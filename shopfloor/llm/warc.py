"""Web archives: writing pages as WARC records, normalising them, and reading them back.

Archives often come as one gzip stream over the whole file, which can only be read
from its start.  :func:`normalise_archives` inflates such a stream once and rewrites
every record as a gzip member of its own, with an index of their places beside it, so
that any record can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads smaller than this are stored again each time instead of being referred to.
MIN_REVISIT_BYTES = 0
#: Records in one archive at most, which bounds what a task holds when normalising it.
RECORDS_PER_ARCHIVE = 5000

_LEVEL = 4
_CHUNK = 1 << 20
_INDEX = "archive string, offset long, length long, record_id string, record_type string, uri string"
_RECORD = ("record_id string, record_type string, uri string, refers_to string, payload_bytes long, "
           "payload_digest string, payload binary")


def base32_sha1(text: Column) -> Column:
    """The upper-case base32 SHA-1 of a text's UTF-8 bytes, as archives write digests."""
    digits = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def as_records(pages: DataFrame, id_col: str, uri_col: str, payload_col: str,
               min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """One WARC record per page, in the text column ``value``.

    Of pages with equal payloads the one with the smallest id is a response; the others
    revisit it and store no payload.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    pages = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"), F.col(uri_col).alias("uri"),
                         payload.alias("payload"), base32_sha1(payload).alias("digest"),
                         F.octet_length(payload).cast("long").alias("size"))
    first = (pages.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("order").alias("first"), F.count("*").alias("pages")).filter("pages > 1").drop("pages"))
    pages = pages.join(first, "digest", "left")
    revisit = F.coalesce(~F.col("order").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit("\r\n\r\n"))
    body = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    uri = F.regexp_replace(F.coalesce("uri", F.lit("")), r"[\x00-\x20\x7f]", "")
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))), F.concat(F.lit("WARC-Target-URI: "), uri),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            name(F.col("first")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)))
    return pages.select(F.concat(head, F.lit("\r\n\r\n"), body).alias("value"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records as archives that are one gzip stream each."""
    (records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder))


def inflate(parts: Iterable[bytes]) -> Iterator[bytes]:
    """The content of a gzip file that comes in parts, whether it is one stream or many members, in bounded parts."""
    stream = None
    for data in parts:
        while data := data if stream else data.lstrip(b"\0"):  # zeros may fill up the space between members
            stream = stream or zlib.decompressobj(wbits=31)
            yield stream.decompress(data, _CHUNK)
            data = stream.unused_data if stream.eof else stream.unconsumed_tail
            stream = None if stream.eof else stream
            if not data:
                break
    if stream:
        raise ValueError("the archive ends within a gzip stream")


def split_records(parts: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and the whole bytes of every record."""
    held, parts = bytearray(), iter(parts)

    def until(ready) -> bool:
        while not ready():
            part = next(parts, None)
            if part is None:
                return False
            held.extend(part)
        return True

    while True:
        while until(lambda: len(held) > 0) and held[0] in b"\r\n":
            del held[0]
        if not held:
            return
        if not until(lambda: b"\r\n\r\n" in held):
            raise ValueError("the archive ends within a record's headers")
        size = held.index(b"\r\n\r\n") + 4
        lines = held[:size].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:]) if k}
        size += int(headers["content-length"])
        if not until(lambda: len(held) >= size):
            raise ValueError("the archive ends within a record")
        yield headers, bytes(held[:size]) + b"\r\n\r\n"
        del held[:size]


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":" in folder.split("/")[0] else (fs.LocalFileSystem(), folder)


def _read_parts(store: fs.FileSystem, path: str) -> Iterator[bytes]:
    with store.open_input_stream(path, compression=None) as file:
        while part := file.read(_CHUNK):
            yield part


def _normalise_batches(batches: Iterator[pa.RecordBatch], source: str, folder: str) -> Iterator[pa.RecordBatch]:
    """Rewrite each archive and its index; both appear under their names only when complete.

    Archives are read, inflated and written part by part, so memory holds one record at most.
    """
    (streams, stream_root), (store, root) = _open(source), _open(folder)
    for batch in batches:
        for path in batch.column(0):
            name = posixpath.basename(path.as_py()).split(".")[0] + ".warc.gz"
            attempt = f"{root}/.{name}-{uuid.uuid4().hex}"
            offset, index = 0, []
            with store.open_output_stream(attempt, compression=None) as out:
                for headers, record in split_records(inflate(_read_parts(streams, f"{stream_root}/{posixpath.basename(path.as_py())}"))):
                    packer = zlib.compressobj(_LEVEL, wbits=31)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    index.append({"archive": name, "offset": offset, "length": len(member),
                                  "record_id": headers.get("warc-record-id"), "record_type": headers.get("warc-type"),
                                  "uri": headers.get("warc-target-uri")})
                    offset += len(member)
            with store.open_output_stream(f"{attempt}.json", compression=None) as out:
                out.write("".join(json.dumps(row) + "\n" for row in index).encode())
            store.move(attempt, f"{root}/{name}")
            store.move(f"{attempt}.json", f"{root}/{name}.json")
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([len(index)], pa.int64())})


def normalise_archives(spark: SparkSession, source: str, target: str) -> int:
    """Rewrite all archives of a folder record by record, each with an index; returns the number of records.

    ``target`` is a new folder in storage that all executors share.  A task that runs
    twice writes the same files again.
    """
    store, root = _open(target)
    store.create_dir(root)
    archives = spark.read.format("binaryFile").load(source).select("path")  # names only: no content is read here
    done = archives.repartition("path").mapInArrow(partial(_normalise_batches, source=source, folder=target),
                                                   "archive string, records long")
    return done.agg(F.sum("records")).first()[0] or 0


def _parsed(data: bytes) -> tuple:
    headers, record = next(split_records(inflate([data])))
    _, http, payload = record[:-4].split(b"\r\n\r\n", 2)
    if headers["warc-type"] == "revisit":  # the payload's own size and digest, as its response has them
        length = next(line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length"))
        size, digest, payload = int(length), headers["warc-payload-digest"].removeprefix("sha1:"), None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (headers["warc-record-id"], headers["warc-type"], headers.get("warc-target-uri"), headers.get("warc-refers-to"),
            size, digest, payload)


def _read_batches(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = _open(folder)
    names = [part.split()[0] for part in _RECORD.split(", ")]
    for batch in batches:
        name = file = None
        for at in range(0, batch.num_rows, 256):
            rows = []
            for row in batch.slice(at, 256).to_pylist():
                if row["archive"] != name:
                    name, file = row["archive"], store.open_input_file(f"{root}/{row['archive']}")
                file.seek(row["offset"])
                rows.append(_parsed(file.read(row["length"])))
            types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX).option("pathGlobFilter", "*.warc.gz.json").json(folder)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read exactly the records that ``index`` lists, each at its own place."""
    return index.select("archive", "offset", "length").mapInArrow(partial(_read_batches, folder=folder), _RECORD)


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url",
                  payload_col: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write pages as archives below the new shared ``folder``, normalise them and read all records back.

    Returns one row per page: the id, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``, the id of the response that a revisit repeats.
    A NULL payload is an empty one and equals other empty ones; a NULL address is
    empty; a page with a NULL id revisits any page with the same payload and an id.
    Pages with equal ids and payloads are equal records.  Other columns are ignored.
    """
    spark, id_type = pages.sparkSession, pages.schema[id_col].dataType
    write_archives(as_records(pages, id_col, uri_col, payload_col, min_revisit_bytes), f"{folder}/streams")
    normalise_archives(spark, f"{folder}/streams", f"{folder}/archives")
    records = read_records(read_index(spark, f"{folder}/archives"), f"{folder}/archives")
    page = lambda c: F.nullif(F.regexp_extract(c, "^<urn:page:(.*)>$", 1), F.lit("")).cast(id_type)
    return records.select(page("record_id").alias(id_col), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))
