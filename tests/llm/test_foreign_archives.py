"""WARC records as other programs write them; all contents are made up for the test."""

import base64
import hashlib

import pytest

from fieldbook.llm.warc import records, sha1_base32

BODY = b"<p>some page</p>"
CHUNKED = b"5\r\n<p>so\r\nb;x=1\r\nme page</p>\r\n0\r\n\r\n"


def record(payload=BODY, http="Content-Length: 16", kind="response", **fields):
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + payload
    head = {"WARC-Type": kind, "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head |= {k.replace("_", "-"): v for k, v in fields.items()}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def digests(data):
    sha1, sha256 = hashlib.sha1(data), hashlib.sha256(data)
    return [
        f"sha1:{sha1.hexdigest()}",
        f"SHA-1:{sha1.hexdigest().upper()}",
        f"sha1:{sha1_base32(data).lower()}",
        f"sha256:{sha256.hexdigest()}",
        f"sha-256:{base64.b32encode(sha256.digest()).decode()}",
        f"sha256:{base64.b64encode(sha256.digest()).decode()}",
        f"md5:{hashlib.md5(data).hexdigest()}",
    ]


@pytest.mark.parametrize("digest", [*digests(BODY), "blake3:0123"])
def test_digest_notations(digest):
    (found,) = records(record(WARC_Payload_Digest=digest))
    assert (found["payload"], found["payload_bytes"]) == (BODY, len(BODY))
    if digest.lower().startswith(("sha1", "sha-1")):
        assert found["payload_digest"] == sha1_base32(BODY)
    else:
        assert found["payload_digest"] == digest


@pytest.mark.parametrize("digest", digests(b"something else"))
def test_damage_is_found_in_every_notation(digest):
    (gap, good) = records(record(WARC_Payload_Digest=digest) + record())
    assert gap["problem"] == "payload does not match its digest" and good["payload"] == BODY


@pytest.mark.parametrize("digested", [BODY, CHUNKED])
def test_chunked_payloads(digested):
    (found,) = records(record(CHUNKED, "Transfer-Encoding: chunked", WARC_Payload_Digest=f"sha1:{sha1_base32(digested)}"))
    assert found["payload"] == BODY


def test_payloads_that_only_claim_to_be_chunked():
    (found,) = records(record(BODY, "Transfer-Encoding: chunked", WARC_Payload_Digest=f"sha1:{sha1_base32(BODY)}"))
    assert found["payload"] == BODY


def test_truncated_payloads():
    digest = f"sha1:{sha1_base32(BODY * 100)}"
    (found,) = records(record(BODY, "Content-Length: 1600", WARC_Truncated="length", WARC_Payload_Digest=digest))
    assert (found["payload"], found["payload_bytes"]) == (BODY, len(BODY))


def test_block_digests():
    block = b"HTTP/1.1 200 OK\r\nContent-Length: 16\r\n\r\n" + BODY
    assert [r.get("problem") for r in records(record(WARC_Block_Digest=digests(block)[0]))] == [None]
    assert [r.get("problem") for r in records(record(WARC_Block_Digest=digests(BODY)[0]))] == ["block does not match its digest"]


def test_revisits_have_the_size_of_the_page_they_refer_to():
    (found,) = records(record(b"", kind="revisit", WARC_Payload_Digest=digests(BODY)[0]))
    assert (found["payload_bytes"], found["payload_digest"], found["payload"]) == (16, sha1_base32(BODY), None)
