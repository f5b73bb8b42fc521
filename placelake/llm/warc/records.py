"""Serialize and parse WARC 1.1 records, and format their CDXJ index lines."""

import base64
import gzip
import hashlib
import json
import re
import string
from datetime import datetime
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PAGE_ID_HEADER = "WARC-Page-ID"
_HEADER_TERMINATOR = b"\r\n\r\n"


def format_record(page: dict, captured_at: datetime) -> bytes:
    """Serialize a page as a ``response`` record, or as a headers-only ``revisit`` if it has an ``original``."""
    payload = page["payload"]
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _get_target_uri(page),
        "WARC-Payload-Digest": _format_sha1_digest(bytes.fromhex(page["digest"])),
        _PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _get_target_uri(original),
            "WARC-Refers-To-Date": fields["WARC-Date"],
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


def format_cdxj_line(
    page: dict, captured_at: datetime, filename: str, offset: int, length: int
) -> str:
    """Format a record's CDXJ index line, keyed by SURT (the URL with its host reversed) so that it sorts by site."""
    url = _get_target_uri(page)
    url_match = re.fullmatch(r"https?://(?:www\.)?([^/?#]*)([^#]*).*", url.lower())
    surt_key = (
        f"{','.join(reversed(url_match[1].split('.')))}){url_match[2] or '/'}"
        if url_match
        else url
    )
    mime = "warc/revisit" if page["original"] else "text/html"
    entry = {
        "url": url,
        "mime": mime,
        "status": 200,
        "digest": _format_sha1_digest(bytes.fromhex(page["digest"])),
    }
    location = {"filename": filename, "offset": offset, "length": length}
    return f"{surt_key} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry | location)}\n"


def parse_record(raw_record: bytes) -> dict:
    """Parse a plain or gzipped record into its fields and payload. An invalid length or SHA-1 digest raises an error."""
    header, _, body = (
        gzip.decompress(raw_record)
        if raw_record.startswith(b"\x1f\x8b")
        else raw_record
    ).partition(_HEADER_TERMINATOR)
    version, fields = _parse_header(header)
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or len(body) < int(length)
    ):
        raise ValueError("this is not a whole WARC record")
    payload = body[: int(length)]
    http_fields = {}
    status_match = None
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_HEADER_TERMINATOR)
        status_line, http_fields = _parse_header(http_header)
        status_match = re.match(r"HTTP/\S+ (\d{3})", status_line)
    digest = fields.get("warc-payload-digest", "")
    if (
        fields.get("warc-type") != "revisit"
        and digest.startswith("sha1:")
        and "transfer-encoding" not in http_fields
    ):
        actual_digest = hashlib.sha1(payload).digest()
        if digest not in (
            _format_sha1_digest(actual_digest),
            f"sha1:{actual_digest.hex()}",
        ):
            raise ValueError("the payload does not match its digest")
    page_id = fields.get(_PAGE_ID_HEADER.lower(), "")
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": fields.get("warc-type"),
        "page_id": int(page_id) if re.fullmatch(r"-?[0-9]{1,19}", page_id) else None,
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "status": int(status_match[1]) if status_match else None,
        "content_type": (http_fields or fields).get("content-type"),
        "payload_digest": digest or None,
        "payload": None if fields.get("warc-type") == "revisit" else payload,
    }


def _parse_header(header: bytes) -> tuple[str, dict[str, str]]:
    """Return the start line and the header fields keyed by lowercase name, with continuation lines unfolded."""
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    return start_line, {name.lower(): value.strip() for name, _, value in fields}


def _get_target_uri(page: dict) -> str:
    """Return the page URL, percent-encoded so that it cannot break a header. Falls back to the record id."""
    return quote(page["url"] or page["record_id"], safe=string.punctuation)


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
