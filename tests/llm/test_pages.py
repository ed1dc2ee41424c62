"""Reading archived pages and payloads, all made up here."""

import gzip
import time
import zlib

import pytest

from tsumiki.llm import warc

HTML = [("Content-Type", "text/html")]


def test_malformed_pages_take_linear_time():
    for unit in ("<a href ", "<script>", "<!--", "<title>", "<title ", "</script", "<a href='", "<head ", "< ", "&amp", "<p"):
        begin = time.perf_counter()
        warc.read_page(unit * (1_000_000 // len(unit)))
        assert time.perf_counter() - begin < 5, unit


def test_pages_read_as_shown():
    page = warc.read_page("<HEAD><Title>T &lt; 1</title></HEAD>a\nb<p class='x'>c<!-- d --> e</P><a data-x=1 href=/u>f</a> 1 < 2 <script>g</script ><br/>h <b")
    assert page == ("a b\nc e\nf 1 < 2\nh <b", "T < 1", ["/u"])
    assert warc.read_page("<script>never closed") == ("never closed", None, [])
    assert warc.read_page("") == ("", None, [])


@pytest.mark.parametrize("encoding, pack", [("gzip", gzip.compress), ("deflate", zlib.compress), ("deflate", lambda b: zlib.compress(b, wbits=-15)),
                                            ("identity", bytes), ("gzip", bytes)])
def test_payload_encodings_are_undone(encoding, pack):
    text = "first line\nsecond line " * 50
    stored = pack(text.encode())
    assert warc.payload_text([*HTML, ("Content-Encoding", encoding)], stored) == text
    chunks = b"".join(b"%x;note\r\n%s\r\n" % (len(stored[i:i + 7]), stored[i:i + 7]) for i in range(0, len(stored), 7)) + b"0\r\n\r\n"
    assert warc.payload_text([*HTML, ("Transfer-Encoding", "chunked"), ("Content-Encoding", encoding)], chunks) == text


def test_payloads_in_unknown_encodings_give_no_text():
    assert warc.payload_text([*HTML, ("Content-Encoding", "br")], b"\x0b\x02") is None
    assert warc.payload_text([*HTML, ("Transfer-Encoding", "chunked")], b"not chunked") == "not chunked"


def test_odd_response_tables(spark):
    schema = "record_id string, target_uri string, date string, block binary, block_digest int"
    assert warc.derive_records(spark.createDataFrame([], schema)).count() == 0
    row = ("<urn:1>", "http://a/", None, b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + b"<a href " * 100_000, 1)
    assert warc.derive_records(spark.createDataFrame([row, row], schema)).count() == 4
