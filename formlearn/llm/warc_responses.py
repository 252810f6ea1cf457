"""Parse a WARC response record into its headers, digests and payload text."""

import base64
import codecs
import hashlib
import re
import zlib

from formlearn.llm.html_blocks import parse_page

_HEADERS_SCHEMA = "array<struct<name string, value string>>"
RESPONSE_SCHEMA = (
    "struct<problem string, record_id string, target_uri string, date string, "
    f"block_digest string, payload_digest string, warc_headers {_HEADERS_SCHEMA}, status int, "
    f"http_headers {_HEADERS_SCHEMA}, payload_bytes bigint, charset string, text string, title string, "
    f"metas {_HEADERS_SCHEMA}, links array<struct<path string, url string>>>"
)

Headers = list[tuple[str, str]]

_EMPTY_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(r"HTTP/[0-9.]+ +([0-9]{3})")
_CHUNK_START = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.ASCII | re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# The HTML standard requires the encoding declaration to appear within this many bytes.
_DECLARATION_BYTES = 1024
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class _PayloadDecodeError(Exception):
    """Raised when a payload's content encoding cannot be decoded."""


def parse_response(record: bytes, max_inflated_bytes: int) -> dict | None:
    """Return the `RESPONSE_SCHEMA` fields that can be parsed, or None for other record types."""
    version, headers, block = _split_message(record)
    content_length = _get_header(headers, "content-length") or ""
    if not (
        version.startswith("WARC/") and re.fullmatch("[0-9]{1,18}", content_length)
    ):
        return {"problem": "malformed_record"}
    if (_get_header(headers, "warc-type") or "").lower() != "response":
        return None

    block = block[: int(content_length)]
    status_line, http_headers, payload = _split_message(block)
    if not (status := _STATUS_LINE.match(status_line)):
        http_headers, payload = [], block
    block_digest = _get_header(headers, "warc-block-digest") or _sha1_label(block)
    fields = {
        "record_id": _get_header(headers, "warc-record-id"),
        "target_uri": (_get_header(headers, "warc-target-uri") or "").strip("<>")
        or None,
        "date": _get_header(headers, "warc-date"),
        "block_digest": block_digest,
        "payload_digest": _get_header(headers, "warc-payload-digest")
        or _sha1_label(payload),
        "warc_headers": headers,
        "status": int(status[1]) if status else None,
        "http_headers": http_headers,
        "payload_bytes": len(payload),
    }
    try:
        entity = _dechunk(payload, http_headers)
        if len(block) < int(content_length):
            fields["problem"] = "truncated_block"
        elif not (
            _digest_matches(block_digest, block)
            and _digest_matches(fields["payload_digest"], payload, entity)
        ):
            fields["problem"] = "digest_mismatch"
        content_type = (
            _get_header(http_headers if status else headers, "content-type") or ""
        )
        return fields | _content(
            _decompress(entity, http_headers, max_inflated_bytes), content_type
        )
    except _PayloadDecodeError as error:
        return fields | {"problem": str(error)}


def _split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a message into its start line, headers (in order, including duplicates) and body."""
    header_bytes, *body = _EMPTY_LINE.split(message, maxsplit=1)
    try:
        header_text = header_bytes.decode()
    except UnicodeDecodeError:
        header_text = header_bytes.decode("latin-1")
    start_line, *lines = re.sub(r"\r?\n[ \t]+", " ", header_text).split("\n")
    fields = (line.partition(":") for line in lines if ":" in line)
    headers = [(name.strip(), value.strip()) for name, _, value in fields]
    return start_line.strip(), headers, b"".join(body)


def _get_header(headers: Headers, header_name: str) -> str | None:
    return next((value for name, value in headers if name.lower() == header_name), None)


def _sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _digest_matches(labelled_digest: str, *candidates: bytes) -> bool:
    """Return whether the digest matches any candidate. Unknown algorithms always pass."""
    algorithm, _, expected = labelled_digest.lower().replace("-", "").partition(":")
    digests = (hashlib.new(algorithm, data).digest() for data in candidates)
    return algorithm not in _DIGEST_ALGORITHMS or any(
        expected.rstrip("=")
        in (digest.hex(), base64.b32encode(digest).decode().lower().rstrip("="))
        for digest in digests
    )


def _dechunk(payload: bytes, headers: Headers) -> bytes:
    if "chunked" not in (_get_header(headers, "transfer-encoding") or "").lower():
        return payload
    chunks, offset = [], 0
    while (chunk_header := _CHUNK_START.match(payload, offset)) and (
        size := int(chunk_header[1], 16)
    ):
        offset = chunk_header.end() + size
        chunks.append(payload[chunk_header.end() : offset])
    # Some crawlers store the dechunked payload but keep the Transfer-Encoding header.
    return b"".join(chunks) if chunks or chunk_header else payload


def _decompress(entity: bytes, headers: Headers, max_bytes: int) -> bytes:
    encoding = (_get_header(headers, "content-encoding") or "identity").lower()
    if encoding == "identity":
        return entity
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise _PayloadDecodeError("unknown_encoding")
    # Try gzip or zlib first, then fall back to the raw deflate that some servers send.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            content = zlib.decompressobj(window_bits).decompress(entity, max_bytes + 1)
        except zlib.error:
            continue
        if len(content) > max_bytes:
            raise _PayloadDecodeError("inflates_too_far")
        return content
    raise _PayloadDecodeError("corrupt_encoding")


def _content(content: bytes, content_type: str) -> dict:
    media_type = content_type.partition(";")[0].strip().lower()
    is_html = (
        media_type in _HTML_TYPES
        or not media_type
        and content.lstrip().startswith(b"<")
    )
    if not (is_html or media_type.startswith("text/")):
        return {}
    charset, text = _decode_text(content, content_type)
    if not is_html:
        return {"charset": charset, "text": text}
    page = parse_page(text)
    metas = (element.attributes for element in page.elements if element.name == "meta")
    return {
        "charset": charset,
        "text": "\n".join(block.text for block in page.blocks),
        "title": page.title,
        "metas": [
            (meta[key], meta.get("content"))
            for meta in metas
            for key in ("name", "property", "http-equiv")
            if key in meta
        ],
        "links": [
            (f"{element.name.upper()}@/{key}", element.attributes[key])
            for element in page.elements
            for key in ("href", "src", "action")
            if key in element.attributes
        ],
    }


def _decode_text(content: bytes, content_type: str) -> tuple[str, str]:
    """Return (charset, text), trying the BOM, header charset, in-page declaration, then UTF-8."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    declared_charsets = _CHARSET.findall(
        f"{content_type} {content[:_DECLARATION_BYTES].decode('latin-1')}"
    )
    for charset in (*bom_charsets, *declared_charsets):
        try:
            return charset.lower(), content.decode(charset, "replace").encode().decode()
        except (LookupError, UnicodeError):
            continue
    return "utf-8", content.decode(errors="replace")
