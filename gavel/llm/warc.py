"""Web pages in WARC archives: a writer, and a reader that splits archives between tasks.

Every record is a gzip member of its own, so reading can begin at any of
them.  A reading task gets a byte range of a file, looks there for the first
bytes of a gzip member, and takes a candidate for real only if it unpacks to
a WARC header.  A record belongs to the task in whose range it starts.
"""

from __future__ import annotations

import base64
import hashlib
import sys
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import written
from gavel.session import fresh_folder

SPLIT = 8 << 20
_CHUNK = 1 << 18
_MAGIC = b"\x1f\x8b\x08"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _urn(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id % 2**64)}>"


def _page_id(urn: str) -> int:
    value = uuid.UUID(urn.strip("<>").removeprefix("urn:uuid:")).int
    return value - 2**64 if value >= 2**63 else value


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile": _REVISIT}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _writer(folder: str, date: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        # each attempt has its own file; only those of finished tasks are listed
        path = f"{root}/pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        size = 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    digest = base64.b32encode(bytes.fromhex(row.sha1)).decode()
                    refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                    packer = zlib.compressobj(wbits=31)
                    record = _record(row.page_id, row.url, row.html.encode(), digest, refers_to, date)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    size += len(member)
        yield pd.DataFrame({"path": [path], "bytes": [size]})

    return run


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0, captured: datetime | None = None) -> DataFrame:
    """Write one record for every row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest ``page_id`` is stored as a response; the others become revisit
    records that name it.  Null ``html`` counts as an empty payload, a null
    ``url`` is left out, rows without a ``page_id`` are not written, and
    other columns are ignored.  Returns ``path`` and ``bytes`` of the files,
    the only ones in ``folder`` that count.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")
    ).where("page_id IS NOT NULL")
    pages = pages.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    firsts = pages.groupBy("sha1").agg(F.min("page_id").alias("first"))
    again = (F.col("first") < F.col("page_id")) & (F.octet_length("html") >= least_bytes)
    rows = pages.join(firsts, "sha1").select("page_id", "url", "html", "sha1", F.when(again, F.col("first")).alias("refers_to"))
    return written(rows.mapInPandas(_writer(folder, date), "path string, bytes long"), "archives")


def _unpacked(source, at: int) -> tuple[bytes, int]:
    """The gzip member at ``at``, and where it ends."""
    unpack, parts, end = zlib.decompressobj(31), [], at
    while not unpack.eof:
        chunk = source.read_at(_CHUNK, end)
        if not chunk:
            raise ValueError(f"archive ends inside the record at byte {at}")
        parts.append(unpack.decompress(chunk))
        end += len(chunk)
    return b"".join(parts), end - len(unpack.unused_data)


def _is_record(source, at: int) -> bool:
    try:
        return zlib.decompressobj(31).decompress(source.read_at(1024, at), 7) == b"WARC/1."
    except zlib.error:
        return False


def _first_record(source, start: int, end: int) -> int:
    """Where the first record at or after ``start`` begins; ``end`` if none begins before it."""
    at = start
    while at < end:
        chunk = source.read_at(_CHUNK, at)
        found = chunk.find(_MAGIC)
        while found >= 0 and at + found < end:
            if _is_record(source, at + found):
                return at + found
            found = chunk.find(_MAGIC, found + 1)
        if len(chunk) < _CHUNK:
            break
        at += len(chunk) - len(_MAGIC) + 1
    return end


def records(source, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record that begins in the byte range."""
    at = _first_record(source, start, end)
    while at < end:
        data, after = _unpacked(source, at)
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[: int(fields["Content-Length"])]
        at = _first_record(source, after, end)


def _page(fields: dict[str, str], block: bytes) -> tuple:
    head, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in head.split(b"\r\n") if line.startswith(b"Content-Length:"))
    digest, refers_to = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    if fields["WARC-Type"] == "revisit":
        payload, refers_to = None, _page_id(fields["WARC-Refers-To"])
    elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest or len(payload) != size:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    page, url = _page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI")
    return page, url, size, digest, fields["WARC-Type"], refers_to, payload


_COLUMNS = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]


def _reader(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part in batch.itertuples(index=False):
                with store.open_input_file(part.path) as source:
                    rows, size = [], 0
                    for fields, block in records(source, part.start, part.end):
                        rows.append(_page(fields, block))
                        size += len(block)
                        if size > SPLIT:
                            yield pd.DataFrame(rows, columns=_COLUMNS).astype({"refers_to": "Int64"})
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=_COLUMNS).astype({"refers_to": "Int64"})

    return run


def read_warc(archives: DataFrame, folder: str, split: int = SPLIT) -> DataFrame:
    """The pages of the given archive files (``path``, ``bytes``) of ``folder``, in ranges of ``split`` bytes.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also
    for a revisit, whose ``payload`` is null and whose ``refers_to`` names the
    page that holds it.  A damaged record raises an error.
    """
    start = F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split)))
    parts = archives.select("path", "bytes", start.alias("start")).select(
        "path", "start", F.least("bytes", F.col("start") + split).alias("end")
    )
    n = parts.count()
    return parts.repartition(max(1, n), "path", "start").mapInPandas(
        _reader(folder),
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string,"
        " refers_to long, payload binary",
    )


def archived_pages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table and list what the archives hold."""
    target = fresh_folder(spark, "warc")
    archives = write_warc(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_warc(archives, target).drop("payload")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
