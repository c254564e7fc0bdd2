"""Test WARC round trips and archive file layout using synthetic pages."""

from __future__ import annotations

import base64
import hashlib
import random
import struct
from collections import Counter
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
import zstandard

from lanewise.llm import plans, warc
from lanewise.llm.warc import read_archives, write_archives
from lanewise.llm.warc_format import parse_record, read_frames
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import NOON, collect_multiset, data_dir, make_df, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("crawl") / "archives"
    rows = [
        (
            n,
            f"https://example.org/{n}",
            f"<html><p>{generate_text(n % 250, 40)}</p></html>",
        )
        for n in range(300)
    ]
    write_archives(
        make_df(spark, PAGES_SCHEMA, rows).coalesce(1),
        str(archive_dir),
        NOON,
        archive_bytes=60_000,
    )
    return archive_dir


def test_edge_case_pages_round_trip(spark, tmp_path):
    edge_case_html = "é\0\r\n\r\nWARC/1.1\r\n\r\n"
    long_html = generate_text(0, 200_000)
    rows = [
        (1, "http://a/", edge_case_html),
        (9, "http://b/ x\r\nWARC-Type: é", edge_case_html),
        (1, "http://a/", edge_case_html),
        (2, None, None),
        (3, "", ""),
        (4, "http://c/", long_html),
        (None, "http://d/", edge_case_html),
    ]
    write_archives(
        add_conflicting_columns(
            make_df(spark, PAGES_SCHEMA, rows), "payload content original"
        ),
        str(tmp_path / "out"),
    )
    records_df = read_archives(spark, str(tmp_path / "out")).drop(
        "archive", "offset", "frame_bytes"
    )

    def make_record(page_id, url, html, refers_to=None):
        record_type, payload = (
            ("revisit", None) if refers_to else ("response", html.encode())
        )
        return (
            page_id,
            url,
            record_type,
            payload,
            len(html.encode()),
            digest(html),
            refers_to,
        )

    assert collect_multiset(records_df) == {
        make_record(1, "http://a/", edge_case_html, 9): 2,
        make_record(9, "http://b/%20x%0D%0AWARC-Type:%20%C3%A9", edge_case_html): 1,
        make_record(2, "about:blank", "", 3): 1,
        make_record(3, "about:blank", ""): 1,
        make_record(4, "http://c/", long_html): 1,
        make_record(None, "http://d/", edge_case_html): 1,
    }


def test_record_decompresses_from_its_frame_and_archive_dictionary_alone(spark, crawl):
    locations = collect_rows(
        read_archives(spark, str(crawl)), "page_id", "archive", "offset", "frame_bytes"
    )
    assert sorted(page_id for page_id, *_ in locations) == list(range(300))
    assert len({archive for _, archive, *_ in locations}) > 1
    size_with_dict = size_without_dict = 0
    for page_id, archive, offset, size in locations:
        content = Path(urlparse(archive).path).read_bytes()
        magic, length = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + length])
        )
        compressed = content[offset : offset + size]
        record = zstandard.ZstdDecompressor(dictionary).decompress(compressed)
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(compressed).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert f"WARC-Target-URI: https://example.org/{page_id}\r\n".encode() in record
        size_with_dict = size_with_dict + size
        size_without_dict = size_without_dict + len(zstandard.compress(record))
    assert size_with_dict < 0.6 * size_without_dict


def test_dictionary_compresses_shared_footer_of_large_pages(spark, tmp_path):
    # The synthetic footer is random, so it only compresses well with a dictionary.
    footer = base64.b64encode(random.Random(0).randbytes(15_000)).decode()
    rows = [
        (n, f"https://example.org/{n}", f"<p>{n}</p>" * 20_000 + footer)
        for n in range(40)
    ]
    write_archives(make_df(spark, PAGES_SCHEMA, rows), str(tmp_path / "out"), NOON)
    records = collect_rows(
        read_archives(spark, str(tmp_path / "out")), "payload", "frame_bytes"
    )
    assert sorted(payload for payload, _ in records) == sorted(
        html.encode() for *_, html in rows
    )
    assert sum(size for _, size in records) < 0.5 * sum(
        len(zstandard.compress(payload)) for payload, _ in records
    )


def test_oversized_page_is_sampled_within_byte_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SAMPLE_BYTES", 300_000)
    with mock.patch.object(
        zstandard, "train_dictionary", wraps=zstandard.train_dictionary
    ) as train_spy:
        write_archives(
            make_df(spark, PAGES_SCHEMA, [(None, "u", generate_text(0, 200_000))]),
            str(tmp_path / "out"),
        )
    samples = {
        record
        for record in train_spy.call_args.args[1]
        if b"WARC-Type: response" in record
    }
    assert 200_000 < sum(map(len, samples)) <= 300_000


def test_revisits_reference_original_response_record_id(crawl):
    frames = [
        record
        for path in crawl.glob("*.warc.zst")
        for *_, record in read_frames(path.read_bytes())
    ]
    headers_by_id = {
        headers["warc-record-id"]: headers for headers, _ in map(parse_record, frames)
    }
    revisits = [
        headers
        for headers in headers_by_id.values()
        if headers["warc-type"] == "revisit"
    ]
    assert (len(headers_by_id), len(revisits)) == (len(frames), 50)
    assert all(
        int(headers_by_id[revisit["warc-refers-to"]]["page-id"])
        == int(revisit["page-id"]) + 250
        for revisit in revisits
    )


def test_truncated_or_corrupt_archive_raises(crawl):
    content = next(crawl.glob("*.warc.zst")).read_bytes()
    with pytest.raises(ValueError, match="ends inside"):
        list(read_frames(content[:-20]))
    with pytest.raises(zstandard.ZstdError):
        list(read_frames(content[:-10] + bytes([content[-10] ^ 1]) + content[-9:]))


def test_respects_min_revisit_bytes_and_handles_empty_input(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    write_archives(pages_df, str(tmp_path / "small"), min_revisit_bytes=3)
    refers_to = dict(
        collect_rows(
            read_archives(spark, str(tmp_path / "small")), "page_id", "refers_to"
        )
    )
    assert refers_to == {1: None, 2: None, 3: 4, 4: None}
    write_archives(pages_df.limit(0), str(tmp_path / "empty"))
    assert read_archives(spark, str(tmp_path / "empty")).count() == 0


def test_pages_table_round_trips_through_archives(spark):
    input_dir = data_dir("sf0.01")
    pages = collect_rows(
        plans.read_corpus_table(spark, input_dir, "pages"), "page_id", "html"
    )
    expected = Counter(
        (page_id, len(html.encode()), digest(html)) for page_id, html in pages
    )
    assert (
        collect_multiset(
            plans.archive_pages(spark, input_dir),
            "page_id",
            "payload_bytes",
            "payload_digest",
        )
        == expected
    )
