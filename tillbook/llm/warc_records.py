"""Serialize and parse records in the WARC 1.1 format (ISO 28500)."""

import base64
import hashlib
import uuid
from collections.abc import Mapping
from typing import NamedTuple

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A parsed response or revisit record. Size and digest always describe the full payload."""

    page_id: int | None
    url: str
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_url: str | None
    payload: bytes | None


def build_warcinfo_record(first_page: Mapping, date: str) -> bytes:
    """Build an archive's leading warcinfo record, with an id derived from its first page."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(
            first_page["page_id"], b"info" + first_page["digest"]
        ),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tillbook\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build the record for a page (page_id, url, payload, digest, original).

    The record is a revisit if ``original`` is set, and a response otherwise.
    """
    payload = page["payload"]
    digest = page["digest"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _serialize_record(
        headers,
        _serialize_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def parse_record(data: bytes) -> WarcRecord:
    """Parse a response or revisit record. Raises ``ValueError`` on a payload digest mismatch."""
    headers, body = _parse_message(data)
    http_headers, payload = _parse_message(body[: int(headers["Content-Length"])])
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = headers["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"The payload of record {headers['WARC-Record-ID']} is damaged"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return WarcRecord(
        page_id and int(page_id),
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
        int(http_headers["Content-Length"]),
        digest.hex(),
        refers_to and int(refers_to),
        headers.get("WARC-Refers-To-Target-URI"),
        payload if is_response else None,
    )


def _make_record_id(page_id: int | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest.hex()}').urn}>"


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return (
        _serialize_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body
