"""Web-archive derivatives: metadata and plain-text conversion records.

Each crawled response gives two WARC/1.1 records that refer to it: a ``metadata``
record with the fields of the source (its headers, digests and links) and a
``conversion`` record with its text.  Records are complete byte strings, so a WARC
file is any number of them in a row.
"""

from __future__ import annotations

import base64
import hashlib
import html as markup
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import corpus_table

RECORDS = ("page_id long, record_type string, record_id string, refers_to string, target_uri string, "
           "payload_digest string, block_digest string, content_length long, record binary")
_TOKENS = re.compile(r"(<!--|-->|<[^<>]*>)")
_TAG = re.compile(r"</?([a-zA-Z][a-zA-Z0-9]*)")
_LINK = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_HIDDEN = {"script", "style", "noscript", "template"}
_INLINE = {"a", "abbr", "b", "cite", "code", "em", "font", "i", "mark", "q", "s", "small", "span", "strong",
           "sub", "sup", "time", "u", "wbr"}


def read_page(page: str) -> tuple[str, str, list[str]]:
    """(title, text, links) of a page.  Tags other than inline ones end a line; scripts,
    styles and comments are left out.  An unclosed one hides the rest."""
    text, title, links, hidden = [], [], [], ""
    for token in _TOKENS.split(page):
        if hidden == "<!--":
            hidden = "" if token == "-->" else hidden
        elif token == "<!--":
            hidden = hidden or token
        elif (tag := _TAG.match(token)) and token[-1] == ">":
            name, closing = tag[1].lower(), token[1] == "/"
            if hidden:
                hidden = "" if closing and name == hidden else hidden
            elif name in _HIDDEN or name == "title":
                hidden = "" if closing else name
            elif name not in _INLINE:
                text.append("\n")
            elif name == "a" and not closing and (link := _LINK.search(token)):
                links.append(markup.unescape(link[1] or link[2] or link[3] or ""))
        elif hidden == "title":
            title.append(token)
        elif not hidden and token != "-->" and not token.startswith(("<!", "<?")):
            text.append(markup.unescape(re.sub(r"\s+", " ", token)))
    lines = (re.sub(r" +", " ", x).strip() for x in "".join(text).split("\n"))
    return (" ".join(markup.unescape("".join(title)).split()), "\n".join(x for x in lines if x), links)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def one_line(value: object) -> str:
    """A header value: line ends would start another header."""
    return " ".join(str(value).split())


def warc_record(kind: str, headers: dict[str, object], block: bytes) -> bytes:
    """The bytes of one record; null headers are left out."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}"]
    lines += [f"{k}: {one_line(v)}" for k, v in headers.items() if v is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def derived_records(responses: DataFrame, converted: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Two records per response (page_id, url, html), which may also carry record_id,
    warc_date and http_headers.

    Every record needs a date: that of its response, or else ``converted``, the time of conversion.  It
    is a parameter so that reruns agree.

    A response without a record_id is referred to by a name-based one of its page_id, URL and
    payload; the ids of derived records follow from it, so a rerun gives the same
    records, and repeated rows repeated ones.  A null page is an empty one; a null URL is left out.
    """
    def kept(name: str):
        return (F.col(name) if name in responses.columns else F.lit(None)).cast("string").alias(name)

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), *((n, pa.string()) for n in (
            "record_type", "record_id", "refers_to", "target_uri", "payload_digest", "block_digest")),
            ("content_length", pa.int64()), ("record", pa.binary())])
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = [r for page in batch.slice(at, 500).to_pylist() for r in derive_page(page, converted)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    columns = [F.col("page_id").cast("long"), *map(kept, ("url", "html", "record_id", "warc_date", "http_headers"))]
    return responses.select(*columns).mapInArrow(derive, RECORDS)


def derive_page(page: dict, converted: str) -> list[dict]:
    """The metadata and the conversion record of one response."""
    payload = (page["html"] or "").encode("utf-8", "replace")
    payload_digest, url = digest(payload), page["url"]
    source = page["record_id"] or uuid.uuid5(uuid.NAMESPACE_URL, f"{page['page_id']} {url} {payload_digest}").urn
    source = source if source.startswith("<") else f"<{source}>"
    title, text, links = read_page(page["html"] or "")
    fields = [("title", title), ("source-payload-length", len(payload)), ("source-payload-digest", payload_digest)]
    fields += [("source-header", h) for h in (page["http_headers"] or "").splitlines() if h.strip()]
    fields += [("outlink", x) for x in dict.fromkeys(links)]
    blocks = {"metadata": ("application/warc-fields", "".join(f"{k}: {one_line(v)}\r\n" for k, v in fields)),
              "conversion": ("text/plain; charset=UTF-8", text)}
    rows = []
    for kind, (content_type, content) in blocks.items():
        block = content.encode("utf-8", "replace")
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}').urn}>"
        headers = {"WARC-Record-ID": record_id, "WARC-Date": page["warc_date"] or converted, "WARC-Target-URI": url,
                   "WARC-Refers-To": source, "WARC-Block-Digest": digest(block), "Content-Type": content_type}
        rows.append({"page_id": page["page_id"], "record_type": kind, "record_id": record_id, "refers_to": source,
                     "target_uri": url, "payload_digest": payload_digest, "block_digest": headers["WARC-Block-Digest"],
                     "content_length": len(block), "record": warc_record(kind, headers, block)})
    return rows


def page_derivatives(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Metadata and conversion records of every crawled page."""
    return derived_records(corpus_table(spark, corpus_dir, "pages"))
