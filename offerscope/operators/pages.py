"""Fetched search pages to raw documents.

Per-page parsing is written as column expressions over a table of pages: the
JSON-LD script bodies are found with one regular expression, each block is
probed with ``from_json`` inside a higher-order ``transform``, and the Product
document is chosen with array ``filter``. The chosen block's text is kept
verbatim; the URL fields are spliced in as a trailing top-level key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.functions.json import is_empty_object, json_string, one_row_if, parse_strict
from offerscope.functions.text import UNKNOWN_NAME, utf8_bytes
from offerscope.functions.time import month_of, ts_literal
from offerscope.functions.url import listing_url_fields
from offerscope.operators.documents import DEFAULT_SOURCE
from offerscope.schemas import BLOCK_FIELDS, RAW_COLUMNS

# Whitespace as Python's str.isspace() has it: Unicode White_Space (\s under
# (?U)) plus the four ASCII separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"

# A JSON-LD script element whose only attribute is the double-quoted type, and
# whose body starts with '{' and ends at the first '}' followed by optional
# whitespace and the closing tag. Matched across line breaks.
JSONLD_BLOCK = (r"(?s)(?U)<script" + _WS + r'+type="application/ld\+json">' + _WS
                + r"*(\{.*?\})" + _WS + r"*</script>")

PRODUCT_TYPE = "Product"


def jsonld_blocks(html: Column) -> Column:
    """Every JSON-LD body of a page, in order; empty for a NULL page."""
    return F.coalesce(F.regexp_extract_all(html, F.lit(JSONLD_BLOCK), F.lit(1)),
                      F.array().cast("array<string>"))


def parse_listing_url(pages: DataFrame, url: str = "url", index: str = "page_id") -> DataFrame:
    """Add ``brand, model, body_id, condition, task_id`` read from each URL's path.

    See :mod:`offerscope.functions.url` for the positional rule and fallback.
    """
    fields = listing_url_fields(F.col(url), F.col(index))
    return pages.select("*", *[c.alias(k) for k, c in fields.items()])


def extract_jsonld(pages: DataFrame) -> DataFrame:
    """Per page: the list of JSON-LD bodies and their number."""
    blocks = jsonld_blocks(F.col("html"))
    return pages.select("page_id", blocks.alias("blocks")).withColumn(
        "n_blocks", F.size("blocks").cast("int"))


def _probed(blocks: Column) -> Column:
    """Each block's text with its strict parse (NULL when it is not strict JSON)."""
    return F.transform(blocks, lambda b: F.struct(b.alias("text"), parse_strict(b, BLOCK_FIELDS).alias("p")))


def _choice(probed: Column, fallback: bool) -> tuple[Column, Column, Column]:
    """(document text, how it was chosen, probe of the chosen block).

    ``probed`` is a column holding the output of :func:`_probed`, computed once
    per page in an earlier projection.
    """
    product = F.get(F.filter(probed, lambda x: x["p"].isNotNull() & (x["p"]["@type"] == PRODUCT_TYPE)), 0)
    if not fallback:
        return product["text"], F.when(product.isNotNull(), F.lit("product")), product["p"]
    first = F.get(probed, 0)
    first_ok = first.isNotNull() & first["p"].isNotNull() & ~is_empty_object(first["text"])
    chosen = F.when(product.isNotNull(), product).when(first_ok, first)
    how = F.when(product.isNotNull(), F.lit("product")).when(first_ok, F.lit("first_block"))
    return chosen["text"], how, chosen["p"]


def _with_choice(pages: DataFrame, fallback: bool, html: Column | None = None) -> DataFrame:
    """Pages with ``document``, ``chosen_by`` and ``_probe`` columns added."""
    html = F.col("html") if html is None else html
    probed = pages.select("*", _probed(jsonld_blocks(html)).alias("_blocks"))
    doc, how, probe = _choice(F.col("_blocks"), fallback)
    return probed.select("*", doc.alias("document"), how.alias("chosen_by"),
                         probe.alias("_probe")).drop("_blocks")


def select_product(pages: DataFrame, fallback: bool = True) -> DataFrame:
    """Per successful page: the chosen document text and how it was chosen.

    The first block that parses as strict JSON and has ``@type`` exactly
    ``"Product"`` wins, broken blocks skipped. Failing that, with
    ``fallback=True``, the first block is taken if it parses and is not an
    empty object. Otherwise ``document`` and ``chosen_by`` are NULL.
    Blocks are matched by :data:`JSONLD_BLOCK`.
    """
    ok = _with_choice(pages.where(F.col("status") == 200), fallback)
    out = ok.select("page_id", "document", "chosen_by")
    return out if fallback else out.drop("chosen_by")


def url_info(fields: dict[str, Column], source_url: Column) -> Column:
    """The ``_url_info`` object as compact JSON text."""
    return F.to_json(F.struct(fields["brand"].alias("brand"), fields["model"].alias("model"),
                              fields["body_id"].alias("body_id"),
                              fields["condition"].alias("condition"),
                              source_url.alias("source_url")))


def attach_key(document: Column, key: str, value_json: Column) -> Column:
    """Add a top-level key as the document's last member, text otherwise untouched.

    A parser that keeps the last of repeated keys then sees the new value even
    when the document already had that key.
    """
    body = F.btrim(document, F.lit(" \t\n\r"))
    head = body.substr(F.lit(1), F.length(body) - 1)
    sep = F.when(is_empty_object(body), F.lit("")).otherwise(F.lit(","))
    return F.concat(head, sep, F.lit(f'"{key}":'), value_json, F.lit("}"))


def choose_documents(pages: DataFrame, fallback: bool = True) -> DataFrame:
    """Every page with its chosen document and URL fields.

    Only pages with status 200 are parsed; others get a NULL ``document``.
    Adds ``document``, ``chosen_by``, ``_probe`` and ``_brand``, ``_model``,
    ``_body_id``, ``_condition``, ``_task_id``, and drops the page text, which
    nothing downstream needs. Loaders persist this once and derive raw rows
    and outcomes from it, so each page is parsed once.
    """
    ok = F.col("status") == 200
    chosen = _with_choice(pages, fallback, F.when(ok, F.col("html"))).drop("html")
    fields = listing_url_fields(F.col("url"), F.col("page_id"))
    return chosen.select("*", *[c.alias(f"_{k}") for k, c in fields.items()])


def _with_document(chosen: DataFrame) -> DataFrame:
    """Rows of :func:`choose_documents` that have a document."""
    cols = chosen.columns
    row = F.struct(*[F.col(c) for c in cols])
    return chosen.select(one_row_if(lambda r: r["document"].isNotNull(), row).alias("_r")).select("_r.*")


def _documents(pages: DataFrame, fallback: bool = True) -> DataFrame:
    """Successful pages with their chosen document and URL fields."""
    return _with_document(choose_documents(pages.where(F.col("status") == 200), fallback))


def _fields(df: DataFrame) -> dict[str, Column]:
    return {k: F.col(f"_{k}") for k in ("brand", "model", "body_id", "condition", "task_id")}


def _raw_json(d: DataFrame) -> Column:
    return attach_key(F.col("document"), "_url_info", url_info(_fields(d), F.col("url")))


def attach_url_info(pages: DataFrame) -> DataFrame:
    """Per page with a chosen document: the document with ``_url_info`` added."""
    d = _documents(pages)
    return d.select("page_id", _raw_json(d).alias("raw_json"))


def _name(probe: Column) -> Column:
    return F.coalesce(json_string(probe["name"]), F.lit(UNKNOWN_NAME))


def document_meta(pages: DataFrame) -> DataFrame:
    """Per page with a chosen document: its name and its size in UTF-8 bytes.

    The name is the top-level ``name`` when it is a string, else
    ``Неизвестно``; the size is that of the block as found in the page.
    """
    d = _documents(pages)
    return d.select("page_id", _name(F.col("_probe")).alias("name"),
                    utf8_bytes(F.col("document")).alias("json_size"))


def raw_rows(chosen: DataFrame, source: str = DEFAULT_SOURCE, as_of=None,
             with_url_info: bool = True) -> DataFrame:
    """Raw-layer rows from the output of :func:`choose_documents`."""
    d = _with_document(chosen)
    ts = ts_literal(as_of) if as_of is not None else F.col("fetched_at")
    f = _fields(d)
    if with_url_info:
        raw_json = _raw_json(d)
        cols = {"condition": f["condition"], "body_id": f["body_id"], "model": f["model"],
                "brand": f["brand"], "source_url": F.col("url")}
    else:
        raw_json = F.col("document")
        cols = {k: F.lit("") for k in ("condition", "body_id", "model", "brand", "source_url")}
    out = d.select(F.lit(source).alias("source"), ts.cast("timestamp_ntz").alias("query_dttm"),
                   raw_json.alias("raw_json"), *[c.alias(k) for k, c in cols.items()])
    return out.withColumn("month", month_of(F.col("query_dttm"))).select(*RAW_COLUMNS)


def to_raw(pages: DataFrame, source: str = DEFAULT_SOURCE, as_of=None,
           with_url_info: bool = True) -> DataFrame:
    """One raw-layer row per successful page with a chosen document.

    The load time is ``as_of`` when given, else the page's fetch time. With
    ``with_url_info=False`` (the single-URL loader) the document is stored
    unchanged and the URL columns are empty.
    """
    return raw_rows(_documents(pages), source, as_of, with_url_info)


def outcome_rows(chosen: DataFrame, with_url_info: bool = True,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Per page outcome from the output of :func:`choose_documents`.

    ``parsed`` and ``inserted`` are true when a document was chosen, since a
    raw row is written for every such page; ``name`` and ``json_size`` (bytes
    of the raw document written) are NULL otherwise.
    """
    parsed = F.coalesce(F.col("document").isNotNull(), F.lit(False))
    written = _raw_json(chosen) if with_url_info else F.col("document")
    return chosen.select(
        "page_id", "url", F.col("_brand").alias("brand"), F.col("_model").alias("model"),
        parsed.alias("parsed"), parsed.alias("inserted"),
        F.when(parsed, _name(F.col("_probe"))).alias("name"),
        F.when(parsed, utf8_bytes(written)).alias("json_size"),
        *keep,
    )


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Per fetched page: URL fields, whether a document was found, its name and
    the size of the raw document written for it.

    Pages that failed (any status but 200, no JSON-LD, nothing usable) are
    rows with ``parsed`` false, never errors.
    """
    return outcome_rows(choose_documents(pages))


def url_outcomes(outcomes: DataFrame) -> DataFrame:
    """One outcome per run and URL from page outcomes with ``run_at`` and
    ``fetched_at``: that of the URL's last parsed fetch, or of its last fetch
    if none parsed."""
    fields = ("brand", "model", "parsed", "inserted", "name", "json_size")
    last = F.max_by(F.struct(*fields), F.struct("parsed", "fetched_at", "page_id"))
    return outcomes.groupBy("run_at", "url").agg(last.alias("o")).select("run_at", "url", "o.*")


def check_pages(pages: DataFrame, all_of: Sequence[str], any_of: Sequence[str],
                sample_chars: int = 50000) -> DataFrame:
    """Per page health check: status, length in characters, whether the
    lower-cased text has every ``all_of`` word and any ``any_of`` word, and a
    leading sample. A NULL page has NULL length and sample and false flags."""
    low = F.lower(F.col("html"))

    def has(word: str) -> Column:
        return F.coalesce(low.contains(word.lower()), F.lit(False))

    has_all = F.lit(True)
    for w in all_of:
        has_all = has_all & has(w)
    has_any = F.lit(False)
    for w in any_of:
        has_any = has_any | has(w)
    has_all = F.when(F.col("html").isNull(), F.lit(False)).otherwise(has_all)
    return pages.select("page_id", "status", F.length("html").cast("int").alias("length"),
                        has_all.alias("has_all"), has_any.alias("has_any"),
                        F.substring("html", 1, sample_chars).alias("sample"))
