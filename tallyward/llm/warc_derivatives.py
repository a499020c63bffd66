"""Metadata and plain-text records derived from archived web responses.

Each WARC response gives two new records: a ``metadata`` record (JSON with the source record's
headers, the HTTP headers, title and links) and a ``conversion`` record (the page's plain text).
Both name the response in ``WARC-Refers-To`` and keep its target, date and payload digest.  The metadata
also names the conversion.  Record ids derive from the response's id, so a task that runs again writes the same bytes.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.frames import other_columns

OUTPUT = ["warc_type", "record_id", "refers_to", "target_uri", "payload_digest", "block_digest", "record", "problem"]
CARRIED = ["WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest", "WARC-IP-Address", "WARC-Identified-Payload-Type"]
"""Headers of the response that its derivatives repeat."""

HIDDEN = ("script", "style", "noscript", "template", "title")
"""Elements whose content is not shown as text."""
OPENING = re.compile(rf"<(?:(?P<comment>!--)|(?P<hidden>{'|'.join(HIDDEN)})\b|(?P<link>a)\b|"
                     r"(?P<line>\s*+/?\s*+(?:p|div|br|h[1-6]|li|ul|ol|tr|table|section|article|header|footer|nav|pre|"
                     r"blockquote|body|hr|dd|dt|form|main|aside|figure)\b)|[/!?a-z])", re.IGNORECASE)
"""What begins a tag, by its kind."""
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
ENDS = {"-->": re.compile("-->")} | {name: re.compile(rf"</{name}\s*+>", re.IGNORECASE) for name in HIDDEN}
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.IGNORECASE)


class Page(NamedTuple):
    """What one pass over an HTML page finds; ``text`` has one line per block."""

    text: str
    title: str | None
    links: list[str]


def read_page(page: str) -> Page:
    """Visible text, title and links of an HTML page, entities resolved and spaces collapsed.

    Every character is passed once, whatever is left open: an end that was looked for and not found is not looked
    for again.
    """
    pieces, links, title, missing, at = [], [], None, set(), 0
    while opening := OPENING.search(page, at):
        start, kind = opening.start(), opening.lastgroup
        pieces.append(page[at:start].replace("\n", " "))
        if kind == "comment" or kind == "hidden":
            name = opening["hidden"].lower() if kind == "hidden" else "-->"
            closing = None if name in missing else ENDS[name].search(page, opening.end())
            if closing:
                at = closing.end()
                if name == "title" and title is None:
                    title = " ".join(html.unescape(page[page.find(">", start) + 1:closing.start()]).split())
                continue
            missing.add(name)
        end = page.find(">", start)
        if end < 0:
            at = start
            break
        if kind == "line":
            pieces.append("\n")
        elif kind == "link" and (link := LINK.match(page, start)):
            links.append(html.unescape("".join(filter(None, link.groups()))))
        at = end + 1
    pieces.append(page[at:].replace("\n", " "))
    lines = (" ".join(line.split()) for line in html.unescape("".join(pieces)).split("\n"))
    return Page("\n".join(filter(None, lines)), title, links)


def read_headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers and remainder of a record or HTTP message."""
    head, gap, rest = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not gap:
        raise ValueError("no blank line after the headers")
    return first, {k.strip(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k.strip()}, rest


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode("ascii")


def write_record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.0\r\n{lines}\r\n".encode("utf-8") + block + b"\r\n\r\n"


def derive(record: bytes) -> list[tuple]:
    """The :data:`OUTPUT` values of the two derivatives; none for records other than responses."""
    version, source, rest = read_headers(record)
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    if source.get("WARC-Type") != "response":
        return []
    block = rest[:int(source["Content-Length"])]
    status, http, body = read_headers(block)
    charset = CHARSET.search(http.get("Content-Type", "") or "")
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    origin = source["WARC-Record-ID"]
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + origin)}>" for kind in ("metadata", "conversion")}
    found = read_page(page)
    about = {"source": source, "http": {"status": status, "headers": http}, "conversion": ids["conversion"],
             "title": found.title, "links": found.links}
    rows = []
    for kind, media, content in (("metadata", "application/json", json.dumps(about, ensure_ascii=False)),
                                 ("conversion", "text/plain; charset=utf-8", found.text)):
        data = content.encode("utf-8", "replace")
        headers = {"WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Refers-To": origin,
                   **{k: source[k] for k in CARRIED if k in source},
                   "WARC-Block-Digest": digest(data), "Content-Type": media, "Content-Length": str(len(data))}
        rows.append((kind, ids[kind], origin, source.get("WARC-Target-URI"), source.get("WARC-Payload-Digest"),
                     headers["WARC-Block-Digest"], write_record(headers, data), None))
    return rows


def derivatives(df: DataFrame, record: str = "record") -> DataFrame:
    """The derived records of ``df``, whose ``record`` column holds one uncompressed WARC record a row.

    Other columns of ``df`` are repeated on both derivatives, unless named like an output.  Records other than
    responses and null records give no row.  A malformed record gives one row that holds only ``problem``, so
    nothing vanishes unseen.  Repeated rows give repeated records.
    """
    kept = other_columns(df, [*OUTPUT, record])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, origin = [], []
            for i, value in enumerate(batch.column(len(kept))):
                try:
                    found = derive(value.as_py()) if value.is_valid else []
                except (ValueError, KeyError) as error:
                    found = [(None,) * (len(OUTPUT) - 1) + (f"{type(error).__name__}: {error}",)]
                rows += found
                origin += [i] * len(found)
            columns = list(zip(*rows, strict=True)) or [()] * len(OUTPUT)
            kinds = [pa.binary() if name == "record" else pa.string() for name in OUTPUT]
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(origin, pa.int64())) for c in batch.columns[:-1]),
                 *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], names=[*kept, *OUTPUT])

    blank = [F.lit(None).cast("binary" if name == "record" else "string").alias(name) for name in OUTPUT]
    return df.select(*kept, F.col(record).cast("binary").alias("_record")) \
        .mapInArrow(build, df.select(*kept, *blank).schema)
