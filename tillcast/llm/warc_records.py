"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """The id and URL of the page that a payload was fetched from."""

    page_id: int | None
    url: str | None

    def record_id(self, digest: str) -> str:
        return uuid.uuid5(
            uuid.NAMESPACE_URL, f"{self.page_id} {digest} {self.target()}"
        ).urn

    def target(self) -> str:
        """Return a header-safe URL with whitespace, control and non-ASCII characters percent-encoded."""
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    capture: Capture, payload: bytes, original: Capture, warc_date: str
) -> tuple[str, bytes]:
    """Return the id and bytes of a response record, or of a revisit with no payload if ``capture != original``."""
    digest = payload_digest(payload)
    is_original = capture == original
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header + payload if is_original else http_header
    record_id = capture.record_id(digest)
    fields = {
        "WARC-Type": RESPONSE if is_original else REVISIT,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": capture.target(),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if not is_original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original.record_id(digest)}>",
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original.page_id,
        }
    return record_id, _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse a record into a dict. Raise ``ValueError`` if it is truncated or a response does not match its digest."""
    fields, body = _split_header(record)
    http_fields, payload = _split_header(body.removesuffix(_BLANK_LINE))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == RESPONSE
    is_complete = len(body) == int(fields["Content-Length"]) + len(_BLANK_LINE)
    if not is_complete or (is_response and payload_digest(payload) != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": (
            int(fields["Refers-To-Page-ID"]) if "Refers-To-Page-ID" in fields else None
        ),
        "refers_to_record": (
            None if is_response else fields["WARC-Refers-To"].strip("<>")
        ),
        "payload_bytes": (
            len(payload) if is_response else int(http_fields["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
