"""Plain-Python statements of the document and page rules, row by row.

They read the same Parquet files with pyarrow and apply the rules with the
standard json and re modules, so the Spark jobs can be checked against an
independent, obviously-correct version on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from urllib.parse import urlparse

import pyarrow.parquet as pq

UNKNOWN = "Неизвестно"


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None


def load(text):
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        return None


def month(ts):
    return ts.year * 100 + ts.month


def flatten(raw_rows, source="autos.example", cap=200, pad=True):
    out = []
    for r in raw_rows:
        if source is not None and r["source"] != source:
            continue
        d = load(r["raw_json"])
        if not isinstance(d, dict):
            continue
        offers = d.get("offers") if isinstance(d.get("offers"), dict) else {}
        n = as_int(offers.get("offerCount"))
        if n is None or n <= 0:
            continue
        items = offers.get("offers") if isinstance(offers.get("offers"), list) else None
        name = d.get("name") if isinstance(d.get("name"), str) else ""
        for i in range(1, min(n, cap) + 1):
            exists = items is not None and i <= len(items)
            if not pad and not exists:
                continue
            o = items[i - 1] if exists and isinstance(items[i - 1], dict) else {}
            img = o.get("image") if isinstance(o.get("image"), dict) else {}
            cr = img.get("creator") if isinstance(img.get("creator"), dict) else {}
            out.append((r["source"], r["query_dttm"], r["brand"], r["model"], r["body_id"], name, n, i,
                        o.get("url") or "", as_int(o.get("price")) or 0, o.get("availability") or "",
                        o.get("priceCurrency") or "", o.get("priceValidUntil") or "",
                        img.get("contentUrl") or "", img.get("name") or "", cr.get("name") or "",
                        month(r["query_dttm"])))
    return out


def listing_stats(raw_rows):
    out = []
    for r in raw_rows:
        d = load(r["raw_json"])
        o = d.get("offers") if isinstance(d, dict) and isinstance(d.get("offers"), dict) else {}
        out.append((r["query_dttm"], as_int(o.get("offerCount")), as_int(o.get("lowPrice")),
                    as_int(o.get("highPrice")), r["condition"], r["body_id"], r["model"], r["brand"]))
    return out


def cars(raw_rows):
    out = []
    for r in raw_rows:
        d = load(r["raw_json"])
        o = d.get("offers") if isinstance(d, dict) and isinstance(d.get("offers"), dict) else {}
        items = o.get("offers")
        if not isinstance(items, list):
            continue
        for i, e in enumerate(items, 1):
            e = e if isinstance(e, dict) else {}
            img = e.get("image") if isinstance(e.get("image"), dict) else {}
            cr = img.get("creator") if isinstance(img.get("creator"), dict) else {}
            out.append(dict(source=r["source"], query_dttm=r["query_dttm"], brand=r["brand"],
                            model=r["model"], body_id=r["body_id"], number=i,
                            name=img.get("name", UNKNOWN), price=as_int(e.get("price")) or 0,
                            currency=e.get("priceCurrency", "RUR"), url=e.get("url", ""),
                            seller=cr.get("name", UNKNOWN), availability=e.get("availability", ""),
                            price_valid_until=e.get("priceValidUntil", ""), _count=len(items)))
    return out


WS = "[\\s\x1c-\x1f]"
BLOCK = re.compile(r'<script\s+type="application/ld\+json">\s*({.*?})\s*</script>', re.DOTALL)


def blocks(html):
    return BLOCK.findall(html) if html is not None else []


def choose(html, fallback=True):
    bs = blocks(html)
    for b in bs:
        d = load(b)
        if isinstance(d, dict) and d.get("@type") == "Product":
            return b, "product"
    if fallback and bs:
        d = load(bs[0])
        if isinstance(d, dict) and d:
            return bs[0], "first_block"
    return None, None


def url_fields(url, index):
    try:
        if " " in url:
            raise ValueError("space")
        parts = urlparse(url).path.strip("/").split("/")
    except ValueError:
        parts = []
    if len(parts) >= 5:
        b, m, body, c = parts[1], parts[2], parts[3], parts[4]
    else:
        b, m, body, c = "unknown", "unknown", str(index), "used"
    return b, m, body, c, f"parse_{b}_{m}_{body}"


def to_raw(page_rows, source="autos.example"):
    out = []
    for p in page_rows:
        if p["status"] != 200:
            continue
        doc, _ = choose(p["html"])
        if doc is None:
            continue
        b, m, body, c, _t = url_fields(p["url"], p["page_id"])
        d = json.loads(doc)
        d.pop("_url_info", None)
        d["_url_info"] = {"brand": b, "model": m, "body_id": body, "condition": c, "source_url": p["url"]}
        ts = p["fetched_at"]
        out.append(dict(page_id=p["page_id"], source=source, query_dttm=ts, doc=d, condition=c,
                        body_id=body, model=m, brand=b, source_url=p["url"], month=month(ts),
                        block=doc))
    return out


def at(ts: str) -> dt.datetime:
    return dt.datetime.fromisoformat(ts)
