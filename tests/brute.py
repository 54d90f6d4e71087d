"""Plain-Python restatements of the conversion rules, used to check the Spark versions.

They run row by row on small inputs inside the tests only.
"""

from __future__ import annotations

import json
import re
from datetime import date
from html.parser import HTMLParser

from feedpulse.functions.html import BLOCK_ELEMENTS

_BLOCK = set(BLOCK_ELEMENTS)
_WS = re.compile(r"[ \t\r\n\f\u00a0]+")


class _Text(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
        elif tag in _BLOCK:
            self.parts.append(" ")

    def handle_startendtag(self, tag, attrs):
        if tag in _BLOCK:
            self.parts.append(" ")

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
        elif tag in _BLOCK:
            self.parts.append(" ")

    def handle_data(self, data):
        if not self.skip:
            self.parts.append(data)


def html_text(html: str | None) -> str | None:
    if html is None:
        return None
    parser = _Text()
    parser.feed(html)
    parser.close()
    return _WS.sub(" ", "".join(parser.parts)).strip()


_INT = re.compile(r"[+-]?[0-9]+")
_INSTANT = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
    r"(Z|[+-]\d{2}:\d{2})(\[[^\]]*\])?")


def strict_long(value) -> int | None:
    if not isinstance(value, str) or not _INT.fullmatch(value):
        return None
    n = int(value)
    return n if -(1 << 63) <= n < (1 << 63) else None


def instant_ms(value) -> int | None:
    if not isinstance(value, str):
        return None
    m = _INSTANT.fullmatch(value)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone, _ = m.groups()
    try:
        day = date(int(y), int(mo), int(d))
    except ValueError:
        return None
    if int(h) > 23 or int(mi) > 59 or int(s or 0) > 59:
        return None
    offset = 0 if zone == "Z" else (1 if zone[0] == "+" else -1) * (
        int(zone[1:3]) * 3600 + int(zone[4:6]) * 60)
    days = (day - date(1970, 1, 1)).days
    secs = days * 86400 + int(h) * 3600 + int(mi) * 60 + int(s or 0) - offset
    ms = int((frac or "0").ljust(9, "0")[:3])
    return secs * 1000 + ms


def convert(line: str):
    """(post row or None, reject reason or None) for one landed line."""
    try:
        obj = json.loads(line)
    except ValueError:
        return None, "bad_json"
    if not isinstance(obj, dict):
        return None, "bad_json"
    post_id = strict_long(obj.get("id"))
    if post_id is None:
        return None, "bad_id"
    account = obj.get("account")
    if not isinstance(account, dict):
        return None, "no_account"
    user_id = strict_long(account.get("id"))
    if user_id is None:
        return None, "bad_account_id"
    if obj.get("content") is None:
        return None, "no_content"
    tags = obj.get("tags")
    if tags is None:
        return None, "no_tags"
    if any(t is None for t in tags):
        return None, "null_tag"
    ts = instant_ms(obj.get("created_at"))
    if ts is None:
        return None, "bad_created_at"
    row = (post_id, html_text(obj["content"]), user_id, account.get("display_name"),
           obj.get("language"), ts, tuple(t.get("name") for t in tags))
    return row, None
