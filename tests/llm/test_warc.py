import base64
import gzip
import hashlib
import json

import pytest

from storepulse.llm import jobs, warc
from storepulse.llm.capture_index import url_key
from storepulse.session import create_local_df
from tests.llm.support import generate_text, read_rows
from tests.support import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string, payload string, original string"


def make_urls_df(spark, *urls):
    return create_local_df(spark, [(url,) for url in urls], "url string")


def test_round_trip_returns_expected_record_for_each_page(spark, corpus):
    pages = read_rows(corpus, "pages", "page_id", "html")
    expected = []
    for page_id, html in pages:
        payload = (html or "").encode()
        ids = [
            other_id
            for other_id, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        ]
        original_id = min(ids, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    assert_rows(jobs.warc_round_trip(spark, corpus), expected)


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.com:443/A?y=1&x=2#top", "com,example)/a?x=2&y=1"),
        ("http://user@blog.example.org:8080", "org,example,blog:8080)/"),
        ("http://example.com/a b\r\nü", "com,example)/a%20b%0d%0a%c3%bc"),
        (None, ")/"),
    ],
)
def test_url_key_normalizes_url_and_reverses_host(url, key):
    assert url_key(url) == key


def test_lookup_returns_only_matching_captures_across_blocks_and_files(
    spark, tmp_path, many_slices
):
    hot_url = "http://hot.example.com/"
    rows = [
        (
            n,
            f"http://site{n % 7}.example.com/{n}" if n % 3 else hot_url,
            generate_text(n % 50, 9),
            "x",
            "y",
        )
        for n in range(300)
    ]
    warc.write_archive(
        create_local_df(spark, rows, PAGE_SCHEMA), str(tmp_path), block_size=4
    )
    block_indexes = [
        json.loads(path.read_text()) for path in tmp_path.glob("index/*.idx")
    ]
    assert len(block_indexes) > 10 and sum(map(len, block_indexes)) >= 75
    lookup_df = make_urls_df(
        spark,
        hot_url,
        hot_url,
        rows[200][1].upper(),
        "http://absent.example.com/",
        "zzz",
        None,
    )
    expected = [row[:3] for row in rows if row[1] == hot_url or row[0] == 200]
    assert_rows(warc.read_pages(lookup_df, str(tmp_path)), expected)


def test_writes_standard_warc_without_revisit_records_for_small_payloads(
    spark, tmp_path
):
    # The CRLF in the URL simulates a header injection attempt.
    injection_url = "http://a/\r\nWARC-Type: x"
    rows = [
        (1, injection_url, "long é"),
        (2, None, "long é"),
        (3, "c", "s"),
        (4, "d", "s"),
    ]
    pages_df = create_local_df(spark, rows, "page_id long, url string, html string")
    warc.write_archive(pages_df, str(tmp_path), min_revisit_bytes=2)
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert content.count(b"WARC/1.1\r\n") == content.count(b"\r\nWARC-Type: ") == 4
    assert content.count("Content-Length: 7\r\n\r\nlong é\r\n\r\n".encode()) == 1
    result_df = warc.read_records(pages_df, str(tmp_path)).select(
        "page_id", "refers_to"
    )
    assert_rows(result_df, [(1, None), (2, 1), (3, None), (4, None)])
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, str(tmp_path))
