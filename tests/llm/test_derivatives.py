"""Tests for deriving metadata and text records from WARC responses. All inputs are synthetic."""

import gzip
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationbook.llm import warc
from stationbook.llm.derivatives import derivatives_of, derive_records
from stationbook.llm.html_pages import parse_page
from stationbook.session import create_small_dataframe
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_records,
    collect_rows,
)

PAGE = (
    '<!DOCTYPE html><html><head><meta name="author" content="Zoë &amp; co"><title>A &lt; B</title>'
    '<script src="app.js">var end = "</p>";</script><style>p {}</style></head><body><!-- <p>no -->'
    "<h1>Caf&eacute;</h1><p>One <b>bold</b>\n word<br>two <a title='a > b' href=\"/x?a=1&copy=2\">"
    "the <i>link</i></a>."
)
TEXT = "A < B\nCafé\nOne bold word\ntwo the link."
HTML = "Content-Type: text/html; charset=utf-8"


def make_response_record(payload, *http_fields, number=1, kind="response"):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_fields, "", ""]).encode() + payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:example:{number}>",
        "WARC-Date": "2024-05-12T10:00:00Z",
        "WARC-Target-URI": "https://example.org/",
        "WARC-IP-Address": "192.0.2.1",
        "WARC-Payload-Digest": warc.digest(payload),
        "WARC-Block-Digest": warc.digest(block),
    }
    return warc.format_record(fields.items(), block)


def extract_record_text(record):
    _, *conversions = derivatives_of(record)
    return next(
        (
            warc.parse_record(conversion.record).body.decode()
            for conversion in conversions
        ),
        None,
    )


def test_digests_use_standard_warc_format():
    assert warc.digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert warc.digest_matches("MD5:d41d8cd98f00b204e9800998ecf8427e", b"")
    assert warc.digest_matches("unheard-of:00", b"") is None


def test_derivatives_are_linked_and_preserve_source_headers_and_digests():
    source = make_response_record(
        PAGE.encode(), HTML, "Set-Cookie: a", "Set-Cookie: b,\r\n\tc"
    )
    metadata, conversion = (
        warc.parse_record(derivative.record) for derivative in derivatives_of(source)
    )
    for record in (metadata, conversion):
        assert record.get("WARC-Refers-To") == "<urn:example:1>"
        assert record.get("WARC-Target-URI") == "https://example.org/"
        assert record.get("WARC-Date") == "2024-05-12T10:00:00Z"
        assert record.get("WARC-Block-Digest") == warc.digest(record.body)
        assert record.get("WARC-Source-Payload-Digest") == warc.digest(PAGE.encode())
    assert metadata.get("WARC-Concurrent-To") == conversion.get("WARC-Record-ID")
    assert metadata.get("WARC-Record-ID") != conversion.get("WARC-Record-ID")
    assert conversion.body.decode() == TEXT

    envelope = json.loads(metadata.body)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(warc.parse_record(source).fields)
    assert envelope["Payload-Metadata"]["Digests-Verified"] is True
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http["Response-Message"]["Status"] == "200"
    assert http["Headers"]["Set-Cookie"] == ["a", "b, c"]
    assert http["HTML-Metadata"] == {
        "Head": {
            "Title": "A < B",
            "Metas": [{"name": "author", "content": "Zoë & co"}],
        },
        "Links": [
            {"path": "SCRIPT@/src", "url": "app.js"},
            {"path": "A@/href", "url": "/x?a=1&copy=2", "text": "the link"},
        ],
    }


def test_response_with_digest_mismatch_is_converted_but_flagged():
    derivatives = derivatives_of(
        make_response_record(b"<p>true", HTML).replace(b"true", b"fake")
    )
    assert [derivative.source_intact for derivative in derivatives] == [False, False]
    assert {derivative.source_digest for derivative in derivatives} == {
        warc.digest(b"<p>true")
    }


@pytest.mark.parametrize(
    ("payload", "http_fields", "text"),
    [
        (b"caf\xe9", ["Content-Type: text/html; charset=ISO-8859-1"], "café"),
        (b'<meta charset="windows-1252">\x80', [], "€"),
        ("é".encode("utf-16"), [HTML], "é"),
        (b"caf\xe9", ["Content-Type: text/html; charset=hex"], "caf�"),
        (b"a <b>\n c", ["Content-Type: text/plain"], "a <b>\n c"),
        (
            gzip.compress(b"<p>small", mtime=0),
            [HTML, "Content-Encoding: gzip"],
            "small",
        ),
        (
            b"2\r\nin\r\n6;x\r\n parts\r\n0\r\n\r\n",
            ["Transfer-Encoding: chunked"],
            "in parts",
        ),
        (b"", [HTML], ""),
        (b"\xffno", [HTML, "Content-Encoding: gzip"], None),
        (b"\x1b\x03", [HTML, "Content-Encoding: br"], None),
        (b"\x89PNG", ["Content-Type: image/png"], None),
    ],
)
def test_decodes_payload_according_to_headers(payload, http_fields, text):
    assert extract_record_text(make_response_record(payload, *http_fields)) == text


@pytest.mark.parametrize(
    "broken", ["<a ", '<a b="', "<!--", "<script>", "<", "<a b=", "&#9"]
)
def test_parser_does_not_hang_on_long_malformed_markup(broken):
    assert parse_page("<p>start</p>" + broken * 100_000).lines[0] == "start"


@settings(deadline=None, database=None)
@given(st.binary(), st.integers(0, 700))
def test_corrupt_records_do_not_raise(noise, offset):
    record = make_response_record(PAGE.encode(), HTML)
    for derivative in derivatives_of(
        record[:offset] + noise + record[offset + len(noise) :]
    ):
        assert derivative.warc_type == "unreadable" or warc.parse_record(
            derivative.record
        )


def test_derive_records_handles_edge_cases(spark):
    long_record = make_response_record(f"<p>{LONG_TEXT}".encode(), HTML)
    records = [
        long_record,
        long_record,
        None,
        b"",
        long_record[:-20],
        make_response_record(b"", kind="request"),
    ]
    records_df = with_conflicting_columns(
        create_small_dataframe(spark, enumerate(records), "n int, record binary")
    )
    derived_df = derive_records(records_df, keep=["n"])
    rows = collect_records(derived_df)
    assert [row["n"] for row in rows] == [0, 0, 1, 1, 2, 3, 4]
    assert [row["warc_type"] for row in rows[3:]] == ["conversion"] + ["unreadable"] * 3
    assert (
        rows[1]["record"] == rows[3]["record"]
        and LONG_TEXT.encode() in rows[1]["record"]
    )
    assert "Exchange" not in get_physical_plan(derived_df)
    assert derive_records(records_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="cannot keep"):
        derive_records(records_df, keep=["record"])


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_records_round_trip_through_files(spark, tmp_path, compression):
    records = [
        (make_response_record(b"\xff\r\n\r\nWARC/1.1\r\n" * n, number=n),)
        for n in range(20)
    ]
    warc.write_records(
        create_small_dataframe(spark, records, "record binary"),
        f"{tmp_path}/out",
        compression,
    )
    assert_same_rows(warc.read_records(spark, f"{tmp_path}/out"), records)


def test_reads_truncated_multi_member_gzip_file(spark, tmp_path):
    members = b"".join(
        gzip.compress(make_response_record(PAGE.encode(), number=n)) for n in range(3)
    )
    (tmp_path / "crawl.warc.gz").write_bytes(members[:-100])
    derived_df = derive_records(warc.read_records(spark, str(tmp_path)))
    assert collect_rows(derived_df, "warc_type") == [
        ("metadata",),
        ("conversion",),
    ] * 2 + [("unreadable",)]
