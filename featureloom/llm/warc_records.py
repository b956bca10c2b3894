"""Encode and decode WARC 1.1 records, each compressed as its own gzip member to allow random access."""

from __future__ import annotations

import gzip
import hashlib
import string
import uuid
from dataclasses import dataclass
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_VERSION = b"WARC/1.1"
_HEADER_TERMINATOR = b"\r\n\r\n"
_DIGEST_LABEL = "sha256:"
_COMPRESSION_LEVEL = 4
# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension header fields that link records to their page ids.
_PAGE_ID = "WARC-Page-ID"
_REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"


@dataclass(frozen=True)
class WarcRecord:
    """A WARC response or revisit record for one page.

    Attributes:
        page_id: The page's id.
        url: The page's URL. Characters not allowed in a header are percent-encoded.
        payload_digest: The SHA-256 hex digest of the full payload.
        refers_to: For a revisit, the id of the page whose record holds the payload.
        payload: The payload; empty for a revisit.
    """

    page_id: int
    url: str
    payload_digest: str
    refers_to: int | None
    payload: bytes

    @classmethod
    def of_page(
        cls, page_id: int, url: str | None, payload: bytes, refers_to: int | None
    ) -> WarcRecord:
        """Create the record for a page. A missing URL defaults to ``about:blank``."""
        target_uri = quote(url, safe=string.punctuation) if url else "about:blank"
        digest = hashlib.sha256(payload).hexdigest()
        return cls(
            page_id,
            target_uri,
            digest,
            refers_to,
            payload if refers_to is None else b"",
        )

    @property
    def record_type(self) -> str:
        """The WARC record type, ``response`` or ``revisit``."""
        return RESPONSE if self.refers_to is None else REVISIT

    def encode(self, date: str) -> bytes:
        """Serialize the record as a single gzip member."""
        block = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
            + _HEADER_TERMINATOR
            + self.payload
        )
        fields = {
            "WARC-Type": self.record_type,
            "WARC-Record-ID": self._record_id(self.page_id, date),
            "WARC-Date": date,
            "WARC-Target-URI": self.url,
            "WARC-Payload-Digest": _DIGEST_LABEL + self.payload_digest,
            _PAGE_ID: self.page_id,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        if self.refers_to is not None:
            fields["WARC-Profile"] = _REVISIT_PROFILE
            fields["WARC-Refers-To"] = self._record_id(self.refers_to, date)
            fields[_REFERS_TO_PAGE_ID] = self.refers_to
        header = (
            _VERSION
            + "".join(f"\r\n{name}: {value}" for name, value in fields.items()).encode()
        )
        return gzip.compress(
            header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
            _COMPRESSION_LEVEL,
            mtime=0,
        )

    @classmethod
    def decode(cls, member: bytes) -> WarcRecord:
        """Parse a single gzip member. Raises if it is corrupt or the payload does not match its digest."""
        header, _, rest = gzip.decompress(member).partition(_HEADER_TERMINATOR)
        version, *lines = header.split(b"\r\n")
        fields = dict(line.decode().split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        if version != _VERSION or rest[length:] != _HEADER_TERMINATOR:
            raise ValueError("not one whole WARC record")
        payload = rest[:length].partition(_HEADER_TERMINATOR)[2]
        digest = fields["WARC-Payload-Digest"].removeprefix(_DIGEST_LABEL)
        refers_to = (
            int(fields[_REFERS_TO_PAGE_ID]) if fields["WARC-Type"] == REVISIT else None
        )
        if refers_to is None and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"the payload of page {fields[_PAGE_ID]} does not match its digest"
            )
        return cls(
            int(fields[_PAGE_ID]), fields["WARC-Target-URI"], digest, refers_to, payload
        )

    def _record_id(self, page_id: int, date: str) -> str:
        """Build a deterministic record id, so a revisit can derive its original's id without reading that record."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{self.payload_digest}').urn}>"
