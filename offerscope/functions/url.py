"""Search-page URL fields.

A search page URL has the path ``/cars/{brand}/{model}/{body_id}/{condition}/``.
Fields are read by position, exactly as written, so a region-prefixed path
shifts every field by one. Paths with fewer than five parts, and URLs that do
not parse, fall back to ``unknown`` / ``unknown`` / the caller's index /
``used``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FALLBACK_BRAND = "unknown"
FALLBACK_MODEL = "unknown"
FALLBACK_CONDITION = "used"


def listing_url_fields(url: Column, index: Column) -> dict[str, Column]:
    """Columns ``brand, model, body_id, condition, task_id`` for a URL."""
    path = F.try_parse_url(url, F.lit("PATH"))
    parts = F.split(F.btrim(path, F.lit("/")), "/")
    positional = path.isNotNull() & (F.size(parts) >= 5)

    def part(i: int, fallback: Column) -> Column:
        return F.when(positional, F.get(parts, i)).otherwise(fallback)

    brand = part(1, F.lit(FALLBACK_BRAND))
    model = part(2, F.lit(FALLBACK_MODEL))
    body_id = part(3, index.cast("string"))
    condition = part(4, F.lit(FALLBACK_CONDITION))
    task_id = F.concat(F.lit("parse_"), brand, F.lit("_"), model, F.lit("_"), body_id)
    return {"brand": brand, "model": model, "body_id": body_id,
            "condition": condition, "task_id": task_id}
