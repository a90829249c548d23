"""Extraction from stored HTML and XML pages, one parse per page.

Each extractor is a function of one page row (a dict holding the page's selected columns) that
returns output rows. ``extract`` runs an extractor over a DataFrame with ``mapInArrow``: pages
stay in their partitions (no shuffle), bodies travel to Python in Arrow batches, and only the
small extracted rows come back. Callers filter pages (shop, layout, URL) and select columns
*before* extracting, so the scan prunes everything else.
"""

from __future__ import annotations

import json
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlens.functions.html import Node, collapse_space, parse_html
from offerlens.operators.json_pages import Number, body_offers
from offerlens.session import spread

SITEMAP_NS = "http://www.sitemaps.org/schemas/sitemap/0.9"

# Page gates by layout: the marker element a product page of that layout carries.
DIV_CLASS_GATES = {
    "div_label": "product-name-ctr",
    "th_equal": "product-info-main",
    "th_contains": "product media",
}

# Spec-table label rules of the table layouts: (label, how it is compared).
TABLE_SKU_LABELS = {
    "th_equal": ("Art.nr.", "equal"),
    "th_contains": ("Artikelnummer fabrikant", "contains"),
    "th_supplier": ("Leverancierscode", "equal"),
    "th_maker": ("Fabrikantcode", "contains"),
}
TABLE_LAYOUTS = tuple(TABLE_SKU_LABELS)
ATTRIBUTE_LAYOUTS = ("div_label", "data_th", "og_spans", "plu")


def extract(pages: DataFrame, extractor: Callable[[dict], list[tuple]], schema: str) -> DataFrame:
    """Apply ``extractor`` to every row of ``pages`` and return its rows as a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            out: list[tuple] = []
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                row = dict(zip(names, values))
                out.extend(extractor(row))
                if "page" in row:
                    row.pop("page").release()
            columns = zip(*out) if out else [()] * len(arrow_schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(columns, arrow_schema)], schema=arrow_schema)

    return spread(pages).mapInArrow(run, schema)


# ---------------------------------------------------------------- element helpers

def _class_is(node: Node, value: str) -> bool:
    return node.attrs.get("class") == value


def _strip(text):
    return text.strip() if text is not None else None


def has_gate(layout: str) -> bool:
    """Whether the product pages of an HTML ``layout`` carry a marker element."""
    return layout in DIV_CLASS_GATES or layout == "og_spans"


def product_gate(root: Node | None, layout: str, body: str) -> bool:
    """Whether a usable page of a shop with ``layout`` is a product page."""
    if layout in DIV_CLASS_GATES:
        want = DIV_CLASS_GATES[layout]
        return any(_class_is(n, want) for n in root.find_all("div"))
    if layout == "og_spans":
        return any(n.get("property") == "og:type" and n.get("content") == "product"
                   for n in root.find_all("meta"))
    if layout == "json_product":
        doc = _json(body)
        return isinstance(doc, dict) and isinstance(doc.get("product"), dict) and bool(doc["product"])
    if layout == "json_collection":
        doc = _json(body)
        return isinstance(doc, dict) and isinstance(doc.get("collection"), dict)
    return True


def _json(body: str):
    try:
        return json.loads(body)
    except (ValueError, RecursionError):
        return None


def is_json(body: str) -> bool:
    """Whether a body can be read as JSON; one nested too deeply to be read cannot."""
    try:
        json.loads(body)
        return True
    except (ValueError, RecursionError):
        return False


def label_pairs(root: Node) -> list[tuple[str | None, str | None]]:
    """(label, value) pairs of spec tables and lists, in document order.

    ``th`` + first following ``td``; ``dt`` + first following ``dd``; a ``div`` with exactly two
    ``div`` children; a ``td`` with ``data-th``. Labels are trimmed first text nodes (or the
    attribute); values are untrimmed first text nodes, None when the element has no text.
    """
    pairs = []
    for n in root.elements():
        if n.tag == "th":
            v = n.next_sibling("td")
            if v is not None:
                pairs.append((_strip(n.first_text()), v.first_text()))
        elif n.tag == "dt":
            v = n.next_sibling("dd")
            if v is not None:
                pairs.append((_strip(n.first_text()), v.first_text()))
        elif n.tag == "div":
            kids = [c for c in n.element_children() if c.tag == "div"]
            if len(kids) == 2:
                pairs.append((_strip(kids[0].first_text()), kids[1].first_text()))
        elif n.tag == "td" and "data-th" in n.attrs:
            pairs.append((n.attrs["data-th"], n.first_text()))
    return pairs


def meta_values(root: Node) -> dict:
    """First value per name: ``meta`` property/content, ``itemprop:<name>`` (content, else first
    text node) and ``data-id`` / ``data-brand`` of buttons."""
    found: dict = {}
    for n in root.elements():
        if n.tag == "meta" and "property" in n.attrs:
            found.setdefault(n.attrs["property"], n.attrs.get("content"))
        if "itemprop" in n.attrs:
            value = n.attrs["content"] if "content" in n.attrs else n.first_text()
            found.setdefault("itemprop:" + n.attrs["itemprop"], value)
        if n.tag == "button":
            for name in ("data-id", "data-brand"):
                if name in n.attrs:
                    found.setdefault(name, n.attrs[name])
    return found


def price_fragments(root: Node) -> list[str] | None:
    """Text nodes inside the first element marked ``data-test="price"``; None without one."""
    el = next((n for n in root.elements() if n.get("data-test") == "price"), None)
    return None if el is None else list(el.texts())


def join_fragments(fragments: list[str]) -> str:
    return ".".join(f.strip() for f in fragments[:2])


def table_value(root: Node, label: str, how: str):
    """First text node of the ``td`` after the first ``th`` whose label matches."""
    for th in root.find_all("th"):
        text = _strip(th.first_text()) or ""
        if (text == label) if how == "equal" else (label in text):
            td = th.next_sibling("td")
            return None if td is None else td.first_text()
    return None


def dl_value(root: Node, label: str):
    """The ``dd`` after the first ``dt`` whose first text node contains ``label``."""
    for dt in root.find_all("dt"):
        if label in (dt.first_text() or ""):
            return dt.next_sibling("dd")
    return None


def h1_name(root: Node, use_span: bool):
    h1 = next(root.find_all("h1"), None)
    if h1 is None:
        return None
    if use_span:
        span = next(h1.find_all("span"), None)
        return None if span is None else span.first_text()
    return h1.first_text()


def _in_products_list(a: Node) -> bool:
    li_ok = False
    p = a.parent
    while p is not None:
        if p.tag == "li":
            li_ok = True
        if p.tag == "ul" and li_ok and _class_is(p, "products list"):
            return True
        p = p.parent
    return False


def product_links(root: Node) -> list[str]:
    """hrefs of links inside list items of ``ul.products list``, in document order."""
    return [a.attrs["href"] for a in root.find_all("a") if "href" in a.attrs and _in_products_list(a)]


def next_link(root: Node):
    """href (or, when empty, data-href) of the first link inside an ``li`` whose class contains
    ``next``; None when there is no such link."""
    for a in root.find_all("a"):
        if a.has_ancestor(lambda p: p.tag == "li" and "next" in p.attrs.get("class", "")):
            href = a.attrs.get("href") or ""
            return href if href else a.attrs.get("data-href")
    return None


def absolute(href: str | None, base_url: str) -> str | None:
    if href is None:
        return None
    return base_url + href if href.startswith("/") else href


# ---------------------------------------------------------------- extractors

def _page(row: dict) -> Node:
    """The row's page as a tree, which `extract` releases after the row."""
    row["page"] = parse_html(row["body"])
    return row["page"]


def gate_rows(row: dict) -> list[tuple]:
    layout = row["layout"]
    root = _page(row) if has_gate(layout) else None
    return [(row["page_id"], row["site"], product_gate(root, layout, row["body"]))]


GATE_SCHEMA = "page_id long, site string, is_product boolean"


def error_rows(row: dict) -> list[tuple]:
    """Reason a fetched page cannot yield an offer, or nothing when it can."""
    layout, body = row["layout"], row["body"]
    if row["http_status"] != 200:
        reason = "status"
    elif body is None:
        reason = "empty"
    elif layout in ("json_product", "json_collection") and not is_json(body):
        reason = "not_json"
    else:
        root = _page(row) if has_gate(layout) else None
        reason = None if product_gate(root, layout, body) else "no_product"
    return [] if reason is None else [(row["page_id"], row["site"], reason)]


ERROR_SCHEMA = "page_id long, site string, reason string"


def pair_rows(row: dict) -> list[tuple]:
    pairs = label_pairs(_page(row))
    return [(row["page_id"], i + 1, label, value) for i, (label, value) in enumerate(pairs)]


PAIR_SCHEMA = "page_id long, pos int, label string, value string"


def meta_rows(row: dict) -> list[tuple]:
    return [(row["page_id"], k, v) for k, v in meta_values(_page(row)).items()]


META_SCHEMA = "page_id long, name string, value string"


def price_fragment_rows(row: dict) -> list[tuple]:
    frags = price_fragments(_page(row))
    return [] if frags is None else [(row["page_id"], join_fragments(frags))]


PRICE_SCHEMA = "page_id long, price string"


def title_rows(row: dict) -> list[tuple]:
    h1 = next(_page(row).find_all("h1"), None)
    return [] if h1 is None else [(row["page_id"], " ".join(h1.texts()))]


TITLE_SCHEMA = "page_id long, name string"


def marketplace_fields(root: Node) -> tuple:
    """``ean, sku, brand, product_name, price`` of a marketplace-layout page."""
    def dd_text(label):
        dd = dl_value(root, label)
        return collapse_space(None if dd is None else dd.first_text())

    brand_dd = dl_value(root, "Merk")
    brand_a = None if brand_dd is None else next(brand_dd.find_all("a"), None)
    title = next((n for n in root.find_all("span") if n.get("data-test") == "title"), None)
    frags = price_fragments(root)
    return (dd_text("EAN"), dd_text("MPN"),
            collapse_space(None if brand_a is None else brand_a.first_text()),
            None if title is None else title.first_text(),
            "" if frags is None else join_fragments(frags))


def marketplace_rows(row: dict) -> list[tuple]:
    return [(row["page_id"], row["site"], *marketplace_fields(_page(row)))]


MARKETPLACE_SCHEMA = ("page_id long, site string, ean string, sku string, brand string, "
                      "product_name string, price string")


def _first_price_text(root: Node, layout: str):
    marked = meta_values(root).get("itemprop:price") if layout == "th_equal" else None
    if marked is not None:
        return marked
    if layout == "th_maker":
        el = next((n for n in root.find_all("div") if n.get("x-text") == "price"), None)
    else:
        el = next((n for n in root.find_all("span") if _class_is(n, "price")), None)
    return None if el is None else el.first_text()


def table_fields(root: Node, layout: str) -> tuple:
    """``ean, sku, brand, product_name, price`` of a spec-table-layout page."""
    sku_label, how = TABLE_SKU_LABELS[layout]
    brand = None if layout == "th_equal" else table_value(root, "Merk", "equal")
    return (table_value(root, "EAN", "contains"), table_value(root, sku_label, how), brand,
            h1_name(root, layout != "th_maker"), _first_price_text(root, layout))


def table_offer_rows(row: dict) -> list[tuple]:
    layout = row["layout"]
    root = _page(row)
    if not product_gate(root, layout, row["body"]):
        return []
    return [(row["page_id"], row["site"], *table_fields(root, layout))]


def plu_codes(root: Node) -> tuple:
    def cell(name):
        td = next((n for n in root.find_all("td") if n.get("data-th") == name), None)
        return None if td is None else td.first_text()
    return cell("Fabrikantnummer"), cell("PLU")


def plu_rows(row: dict) -> list[tuple]:
    mpn, plu = plu_codes(_page(row))
    return [(row["page_id"], row["site"], mpn, plu)]


PLU_SCHEMA = "page_id long, site string, mpn string, plu string"


def attribute_fields(root: Node, layout: str) -> tuple:
    """``ean, sku, mpn, plu, brand, product_name, price`` of a page that keeps them in attributes,
    meta tags and labeled cells; None for what its layout does not name."""
    pairs, meta = label_pairs(root), meta_values(root)

    def labeled(label, how="equal"):
        return next((value for text, value in pairs
                     if text is not None and (text == label if how == "equal" else label in text)), None)

    def span_text(cls):
        el = next((n for n in root.find_all("span") if _class_is(n, cls)), None)
        return None if el is None else el.first_text()

    if layout == "div_label":
        return (labeled("EAN", "contains"), labeled("Artikelnummer", "contains"), None, None, None,
                meta.get("itemprop:name"), meta.get("itemprop:price"))
    if layout == "plu":
        h1 = next(root.find_all("h1"), None)
        return (None, labeled("Fabrikantnummer"), None, labeled("PLU"), labeled("Merk"),
                None if h1 is None else " ".join(h1.texts()), span_text("price"))
    name, price = meta.get("og:title"), meta.get("product:price:amount")
    if layout == "data_th":
        return (labeled("EAN"), meta.get("data-id"), labeled("Artikelnummer fabrikant"), None,
                meta.get("data-brand"), name, price)
    return span_text("ean-product"), span_text("reference-product"), None, None, meta.get("og:brand"), name, price


def attribute_offer_rows(row: dict) -> list[tuple]:
    root = _page(row)
    if not product_gate(root, row["layout"], row["body"]):
        return []
    return [(row["page_id"], row["site"], *attribute_fields(root, row["layout"]))]


ATTRIBUTE_SCHEMA = ("page_id long, site string, ean string, sku string, mpn string, plu string, "
                    "brand string, product_name string, price string")


def offer_rows(row: dict) -> list[tuple]:
    """Name, price, barcode, SKU and brand of an HTML product page by its shop's layout."""
    layout = row["layout"]
    root = _page(row)
    if not product_gate(root, layout, row["body"]):
        return []
    mpn = plu = None
    if layout == "dl":
        ean, sku, brand, name, price = marketplace_fields(root)
    elif layout in TABLE_LAYOUTS:
        ean, sku, brand, name, price = table_fields(root, layout)
    elif layout in ATTRIBUTE_LAYOUTS:
        ean, sku, mpn, plu, brand, name, price = attribute_fields(root, layout)
    else:
        return []
    return [(row["page_id"], row["site"], layout, name, price, ean, sku, brand, mpn, plu)]


OFFER_SCHEMA = ("page_id long, site string, layout string, product_name string, price string, "
                "ean string, sku string, brand string, mpn string, plu string")


def page_offer_rows(row: dict) -> list[tuple]:
    """Offers of a page of any layout, HTML or JSON, with what is known about its fetch.

    ``json_number`` tells prices written as JSON numbers from price texts.
    """
    page = (row["page_id"], row["run_seq"], row["site"], row["url"], row["fetched"], row["layout"])
    if row["layout"].startswith("json"):
        return [(*page, o.get("product_key"), o["product_name"], o["price"], isinstance(o["price"], Number), o["ean"],
                 o["sku"], o["brand"], None, None) for o in body_offers(row["body"], row["layout"])]
    return [(*page, None, name, price, False, *codes) for _, _, _, name, price, *codes in offer_rows(row)]


PAGE_OFFER_SCHEMA = ("page_id long, run_seq long, site string, url string, fetched string, layout string, "
                     "product_key string, product_name string, price string, json_number boolean, ean string, "
                     "sku string, brand string, mpn string, plu string")


def listing_rows(row: dict) -> list[tuple]:
    """Product links and the next link of a listing page."""
    root = _page(row)
    base = row["base_url"]
    links = [absolute(h, base) for h in product_links(root)]
    nxt = next_link(root)
    numbered = [absolute(a.attrs["href"], base) for a in root.find_all("a")
                if "p=" in a.attrs.get("href", "")]
    return [(row["page_id"], row["site"], links, absolute(nxt, base) if nxt is not None else None,
             nxt is not None, numbered)]


LISTING_SCHEMA = ("page_id long, site string, links array<string>, next_url string, "
                  "has_next boolean, numbered array<string>")


def menu_rows(row: dict) -> list[tuple]:
    """hrefs of links directly under ``li.item`` of a home page; empty ones dropped."""
    root = _page(row)
    out = []
    for li in root.find_all("li"):
        if _class_is(li, "item"):
            for a in li.element_children():
                href = a.attrs.get("href") if a.tag == "a" else None
                if href:
                    out.append((row["site"], href))
    return out


MENU_SCHEMA = "site string, href string"


def span_url_rows(row: dict) -> list[tuple]:
    """Texts of ``span`` elements (decoded, trimmed) that contain ``https``."""
    out = []
    for span in _page(row).find_all("span"):
        text = "".join(span.texts()).strip()
        if "https" in text:
            out.append((row["page_id"], row["site"], text))
    return out


SPAN_URL_SCHEMA = "page_id long, site string, url string"


def sitemap_rows(row: dict) -> list[tuple]:
    """``loc`` texts of a sitemap (sitemap namespace only); one error row when not well-formed."""
    try:
        root = ET.fromstring(row["body"])
    except ET.ParseError:
        return [(row["page_id"], row["site"], None, False)]
    tag = f"{{{SITEMAP_NS}}}loc"
    return [(row["page_id"], row["site"], "".join(el.itertext()).strip(), True)
            for el in root.iter(tag)]


SITEMAP_SCHEMA = "page_id long, site string, url string, well_formed boolean"
