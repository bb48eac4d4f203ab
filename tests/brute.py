"""Plain-Python versions of the ingest rules, used as brute-force answers.

They read the tables with pyarrow and follow the rules line by line with
the standard library (csv, html.parser, urllib), independently of the
Spark expressions under test.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow.parquet as pq

MEASURES = ["Food Price Index", "Meat", "Dairy", "Cereals", "Oils", "Sugar"]
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def rows(base_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(base_dir, f"{table}.parquet")).to_pylist()


def strip(s):
    return None if s is None else s.strip(WS)


def lines_of(body: str) -> list[str]:
    out, cur, i = [], [], 0
    while i < len(body):
        ch = body[i]
        if ch == "\r":
            out.append("".join(cur)); cur = []
            if i + 1 < len(body) and body[i + 1] == "\n":
                i += 1
        elif ch == "\n":
            out.append("".join(cur)); cur = []
        else:
            cur.append(ch)
        i += 1
    out.append("".join(cur))
    return out


def cells(line: str) -> list:
    parsed = next(csv.reader([line]), [])
    parsed = (parsed + [None] * 7)[:7]
    return [None if c is None or strip(c) == "" else strip(c) for c in parsed]


def parse_payload(body: str):
    """(header cells or None, dated rows of cells)."""
    lines = lines_of(body)
    hdr = next((i for i, l in enumerate(lines) if strip(l).startswith("Date,")), None)
    if hdr is None:
        return None, []
    header = cells(lines[hdr])
    data = [c for c in (cells(l) for l in lines[hdr + 1:]) if c[0] is not None]
    return header, data


def payload_records(payload: dict) -> list[tuple]:
    header, data = parse_payload(payload["body"])
    if header is None:
        return []
    kept = [c for c in header if c in MEASURES]
    out = []
    for m_idx, m in enumerate(kept):
        pos = header.index(m)
        for r_idx, row in enumerate(data):
            n = m_idx * len(data) + r_idx + 1
            name = m.upper()
            out.append((payload["payload_id"], n, name, None, row[pos], "INDEX_POINTS", row[0],
                        "index_points", payload["source_name"], payload["fetch_url"],
                        f"{name}_{row[0]}_{n}"))
    return out


def header_check(payload: dict) -> tuple:
    header, data = parse_payload(payload["body"])
    if header is None:
        return (payload["payload_id"], "NO_HEADER", 0, 0)
    found = len({c for c in header if c in MEASURES})
    status = "MISSING_MEASURES" if found < 6 else ("NO_ROWS" if not data else "OK")
    return (payload["payload_id"], status, len(data), found)


def _truthy(attr) -> bool:
    if attr is None or attr["kind"] == "null" or attr["value"] is None:
        return False
    if attr["kind"] == "string":
        return attr["value"] != ""
    try:
        return float(attr["value"]) != 0
    except ValueError:
        return True


ALIASES = {"name": ["name", "title", "commodity", "product"], "symbol": ["symbol", "ticker"],
           "price": ["price", "last", "value", "price_index"], "currency": ["currency", "ccy"],
           "period": ["Date", "date"]}


def resolve(item: dict) -> dict:
    by_key = {}
    for a in item["attrs"]:
        by_key.setdefault(a["key"], a)
    out = {}
    for field, aliases in ALIASES.items():
        chosen = next((by_key[k]["value"] for k in aliases if _truthy(by_key.get(k))), None)
        if chosen is None:
            last = by_key.get(aliases[-1])
            chosen = None if last is None else last["value"]
        out[field] = chosen
    return out


def item_record(item: dict) -> tuple:
    f = {k: (None if strip(v) in (None, "") else strip(v)) for k, v in resolve(item).items()}
    name = f["name"].upper() if f["name"] else "UNKNOWN"
    rid = f"{name}_{f['period'] or 'NODATE'}_{item['item_seq']}"
    return (item["item_id"], item["batch_id"], item["item_seq"], name, f["symbol"], f["price"],
            f["currency"], f["period"], "index_points", item["source_name"], rid)


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found, self._open = [], []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = next((v for k, v in attrs if k == "href"), None)
            has = any(k == "href" for k, _ in attrs)
            self._open = [[has, href or "", []]]
            self.found.append(self._open[0])

    def handle_endtag(self, tag):
        if tag == "a":
            self._open = []

    def handle_data(self, data):
        if self._open:
            self._open[0][2].append(data)


def csv_link(html: str):
    p = _Anchors()
    p.feed(html)
    p.close()
    for has, href, text in p.found:
        if has and ("csv" in " ".join(text).lower() or ".csv" in href.lower()):
            return href
    return None


def page_matches(pages: list[dict], payloads: list[dict]) -> dict:
    """page_id -> (csv_link, target_url, payload_id, status, record_count)."""
    out = {}
    for pg in pages:
        link = csv_link(pg["html"])
        target = None if link is None else urljoin(pg["url"], link.strip())
        cands = [p for p in payloads if p["source_name"] == pg["source_name"]
                 and p["fetch_url"] == target and p["fetched_at"] >= pg["fetched_at"]]
        best = min(cands, key=lambda p: (p["fetched_at"], p["payload_id"]), default=None)
        if link is None:
            status = "NO_LINK"
        elif best is None:
            status = "NO_PAYLOAD"
        elif parse_payload(best["body"])[0] is None:
            status = "NO_HEADER"
        else:
            status = "OK"
        count = len(payload_records(best)) if status == "OK" else 0
        out[pg["page_id"]] = (link, target, None if best is None else best["payload_id"], status, count)
    return out


def iso(ts: dt.datetime) -> str:
    return ts.astimezone(dt.timezone.utc).isoformat()
