"""Status conversion, quarantine and page text against a plain-Python restatement."""

from collections import Counter

import duckdb
import pytest

from feedpulse.plans import catalog
from tests import brute
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def path(request):
    return f"{data_root()}/{request.param}"


def _lines(path):
    return duckdb.sql(f"select line_id, line from '{path}/status_lines.parquet'").fetchall()


def test_status_ingest(spark, path):
    expected = Counter(row for _, line in _lines(path) if (row := brute.convert(line)[0]))
    got = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r)
                  for r in catalog.status_ingest(spark, path).collect())
    assert got == expected


def test_status_rejects(spark, path):
    expected = {lid: reason for lid, line in _lines(path) if (reason := brute.convert(line)[1])}
    got = {r.line_id: r.reason for r in catalog.status_rejects(spark, path).collect()}
    assert got == expected


def test_status_field_parse(spark, path):
    import json
    expected = {}
    for lid, line in _lines(path):
        try:
            obj = json.loads(line)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            expected[lid] = (None, None, None)
            continue
        account = obj.get("account") if isinstance(obj.get("account"), dict) else {}
        expected[lid] = (brute.strict_long(obj.get("id")), brute.strict_long(account.get("id")),
                         brute.instant_ms(obj.get("created_at")))
    got = {r.line_id: (r.post_id, r.user_id, r.ts_ms)
           for r in catalog.status_field_parse(spark, path).collect()}
    assert got == expected


def test_html_to_text(spark, path):
    import json
    expected = {}
    for lid, line in _lines(path):
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("content"), str):
            expected[lid] = brute.html_text(obj["content"])
    got = {r.line_id: r.text for r in catalog.html_to_text(spark, path).collect()}
    assert got == expected


def test_page_text(spark, path):
    pages = duckdb.sql(f"select page_id, html from '{path}/pages.parquet'").fetchall()
    got = {r.page_id: r.text for r in catalog.page_text(spark, path).collect()}
    assert got == {pid: brute.html_text(html) for pid, html in pages}


def test_post_json_round_trip(spark, path):
    import json
    posts = duckdb.sql(f"select post_id, text, user_id, user_name, lang, ts_ms, hashtags "
                       f"from '{path}/posts.parquet'").fetchall()
    keys = ["tweetId", "text", "userId", "userName", "language", "timestampMs", "hashtags"]
    expected = Counter(json.dumps({k: v for k, v in zip(keys, row) if v is not None}, sort_keys=True)
                       for row in posts)
    got = Counter(json.dumps(json.loads(r.json), sort_keys=True)
                  for r in catalog.post_json(spark, path).collect())
    assert got == expected
