"""Derive metadata and plain-text records from WARC response records.

Each response gives two records that refer to it: ``metadata`` with what its
headers say, and ``conversion`` with the page's text. Target, date, digests and HTTP
headers of the response are kept.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

_UNSEEN = re.compile(r"<(!--|(?:script|style|noscript|template|svg)\b)", re.IGNORECASE)
_UNSEEN_ENDS = {
    name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "noscript", "template", "svg")
} | {"!--": re.compile("-->")}
_BLOCKS = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|title|head|body)\b[^>]*>", re.IGNORECASE)
_TAGS = re.compile(r"<[/!?a-zA-Z][^>]*>")
_TITLE, _TITLE_END = re.compile(r"<title[^>]*>", re.IGNORECASE), re.compile("</title", re.IGNORECASE)
_ROOT, _LANGUAGE = re.compile(r"<html[^>]*", re.IGNORECASE), re.compile(r"\blang=[\"']?([\w-]+)", re.IGNORECASE)
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.IGNORECASE)

_CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")

# Headers of the response that both derived records repeat.
KEPT_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID", "WARC-IP-Address")

DERIVED = "record_id string, record_type string, refers_to string, target_uri string, source_digest string, text string, record binary"


def header_lines(block: bytes) -> list[tuple[str, str]]:
    """Names and values of the header lines after the first one; names keep their spelling."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", block).decode("utf-8", "replace").splitlines()[1:]
    return [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]


def parse_headers(block: bytes) -> dict[str, str]:
    """Header lines after the first one, by name."""
    return dict(header_lines(block))


def split_block(data: bytes) -> tuple[bytes, bytes]:
    """Headers and body, at the first empty line."""
    for gap in (b"\r\n\r\n", b"\n\n"):
        if gap in data:
            head, _, body = data.partition(gap)
            return head, body
    return data, b""


def unchunk(body: bytes) -> bytes:
    """The body without its chunk sizes; as it is if it does not begin with one, and as far as it goes if it is cut off."""
    parts, place = [], 0
    while size := _CHUNK.match(body, place):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        place = size.end() + length
        place += 2 if body[place : place + 2] == b"\r\n" else body[place : place + 1] == b"\n"
    return b"".join(parts) if parts else body


def decompress(body: bytes, coding: str) -> bytes:
    """Undo one content coding; a body that is not coded so, or in an unknown way, stays as it is."""
    try:
        if coding in ("br", "zstd"):
            with pa.CompressedInputStream(pa.BufferReader(body), {"br": "brotli"}.get(coding, coding)) as stream:
                return stream.read()
        if coding not in ("gzip", "x-gzip", "deflate"):
            return body
        # "deflate" is sent with and without a zlib header.
        bare = coding == "deflate" and (len(body) < 2 or body[0] & 15 != 8 or int.from_bytes(body[:2]) % 31)
        parts, rest = [], body
        while rest:
            member = zlib.decompressobj(-zlib.MAX_WBITS if bare else zlib.MAX_WBITS | 32)
            try:
                parts.append(member.decompress(rest))
            except zlib.error:
                # Bytes after the last member do not belong to the page.
                if not parts:
                    raise
                break
            rest = member.unused_data
        return b"".join(parts)
    except (zlib.error, OSError):
        return body


def _codings(http: dict[str, str], name: str) -> list[str]:
    """The codings that a header lists, the last applied first."""
    return [coding.strip().lower() for coding in reversed(http.get(name, "").split(","))]


def _without_unseen(markup: str) -> str:
    """``markup`` without comments, scripts and the like; one that is never closed stays."""
    parts, place, unclosed, at = [], 0, set(), 0
    while begin := _UNSEEN.search(markup, at):
        name, at = begin[1].lower(), begin.end()
        end = None if name in unclosed else _UNSEEN_ENDS[name].search(markup, at)
        if end:
            parts += [markup[place : begin.start()], " "]
            place = at = end.end()
        else:
            unclosed.add(name)
    return "".join(parts) + markup[place:]


def _closed_part(markup: str) -> int:
    """Where the last tag of ``markup`` can end; looking for tags beyond takes long and finds none."""
    return markup.rfind(">") + 1


def page_title(markup: str) -> str:
    """The page's title on one line; empty if it has none."""
    begin = _TITLE.search(markup, 0, _closed_part(markup))
    end = begin and _TITLE_END.search(markup, begin.end())
    return " ".join(html.unescape(markup[begin.end() : end.start()]).split()) if end else ""


def page_language(markup: str) -> str:
    """The language that the page's root element names; empty if it names none."""
    return next((found[-1] for root in _ROOT.finditer(markup) if (found := _LANGUAGE.findall(root[0]))), "")


def page_text(markup: str) -> str:
    """The visible text of an HTML page, one line per block."""
    text = _without_unseen(markup)
    closed = _closed_part(text)
    text = _TAGS.sub("", _BLOCKS.sub("\n", text[:closed])) + text[closed:]
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, source: dict[str, str], mime: str, block: bytes, more: dict[str, str] | None = None) -> tuple[str, bytes]:
    """A new record that refers to ``source``; its identifier follows from the source's."""
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source.get('WARC-Record-ID', '') + kind)}>"
    headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source.get("WARC-Record-ID", "")}
    headers |= {name: source[name] for name in KEPT_HEADERS if name in source}
    headers |= more or {}
    headers |= {"WARC-Block-Digest": _digest(block), "Content-Type": mime, "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return record_id, head.encode() + b"\r\n" + block + b"\r\n\r\n"


def derive(record: bytes) -> Iterator[tuple]:
    """The metadata and the conversion record of one response record; nothing for other records."""
    head, content = split_block(record)
    source = parse_headers(head)
    if source.get("WARC-Type") != "response":
        return
    if source.get("Content-Length", "").isdigit():
        content = content[: int(source["Content-Length"])]
    http_head, body = split_block(content)
    sent = header_lines(http_head)
    http = {name.lower(): value for name, value in sent}
    for coding in _codings(http, "transfer-encoding"):
        body = unchunk(body) if coding == "chunked" else decompress(body, coding)
    payload = body
    for coding in _codings(http, "content-encoding"):
        body = decompress(body, coding)
    charset = _CHARSET.search(http.get("content-type", "")) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        markup = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        markup = body.decode("utf-8", "replace")
    digest = source.get("WARC-Payload-Digest") or _digest(payload)
    fields = {
        "status": (http_head.split(b"\n")[0].decode("latin-1").split() + ["", ""])[1],
        "content-type": http.get("content-type", ""),
        "source-payload-digest": digest,
        "source-block-digest": source.get("WARC-Block-Digest") or _digest(content),
        "title": page_title(markup),
        "language": page_language(markup),
    }
    described = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    # All headers as they were sent, also those that repeat.
    described += "".join(f"http-header: {name}: {value}\r\n" for name, value in sent)
    text = page_text(markup)
    shared = (source.get("WARC-Record-ID"), source.get("WARC-Target-URI"), digest)
    record_id, made = _record("metadata", source, "application/warc-fields", described.encode())
    yield record_id, "metadata", *shared, described, made
    record_id, made = _record("conversion", source, "text/plain; charset=utf-8", text.encode(), {"WARC-Payload-Digest": digest})
    yield record_id, "conversion", *shared, text, made


def derived_records(responses: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Two derived records for every response in ``responses``, whose ``record`` holds whole WARC records.

    Columns named in ``keys`` are carried along. NULL, empty and other kinds of records
    give nothing; a response without a page gives an empty text.
    """
    kept = responses.select(*keys, "record")
    schema = ", ".join([f"`{field.name}` {field.dataType.simpleString()}" for field in kept.schema[: len(keys)]] + [DERIVED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows, places = [], []
                for place, record in enumerate(part["record"]):
                    made = list(derive(record.as_py() or b""))
                    rows += made
                    places += [place] * len(made)
                columns = [part[name].take(pa.array(places, pa.int32())) for name in keys]
                made = list(zip(*rows)) or [[]] * 7
                columns += [pa.array(list(column), pa.string()) for column in made[:-1]] + [pa.array(list(made[-1]), pa.binary())]
                names = ["record_id", "record_type", "refers_to", "target_uri", "source_digest", "text", "record"]
                yield pa.RecordBatch.from_arrays(columns, [*keys, *names])

    return kept.mapInArrow(run, schema)


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write ``record`` to one compressed WARC file per task below the URI ``folder``; returns ``name, records``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, count = f"derived-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            for batch in batches:
                for record in batch["record"]:
                    file.write(gzip.compress(record.as_py()))
                    count += 1
        yield pa.RecordBatch.from_pydict({"name": [name], "records": [count]})

    return records.select("record").mapInArrow(run, "name string, records long")
