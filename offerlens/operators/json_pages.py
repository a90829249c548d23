"""Offers from JSON responses: product documents and collection listings.

Each body is parsed once in Arrow batches. Spark's JSON functions rewrite numbers (``49.90`` becomes
``49.9``) and give up a whole document for one odd entry; here numbers stay as written and every
entry is read on its own. A body that is not JSON, or lacks the expected object, yields no row.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OFFER_FIELDS = "ean string, sku string, product_name string, price string, url string, brand string"


class Number(str):
    """A JSON number as it stands in the body, told apart from quoted text."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _member(body: str | None, name: str) -> dict | None:
    """The object ``name`` of a JSON document; None for anything else."""
    try:
        document = json.loads(body or "", parse_float=Number, parse_int=Number, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    member = document.get(name) if isinstance(document, dict) else None
    return member if isinstance(member, dict) else None


def _text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def _offer(entry, name_field: str) -> dict:
    """Fields of one product; all are None when the entry is not an object.

    ``brand`` is ``''`` when the shop gives false, null or other text instead of an object.
    """
    entry = entry if isinstance(entry, dict) else {}
    price, brand = entry.get("price"), entry.get("brand")
    return {"ean": _text(entry.get("ean")), "sku": _text(entry.get("sku")),
            "product_name": _text(entry.get(name_field)),
            "price": _text(price.get("price")) if isinstance(price, dict) else None,
            "url": _text(entry.get("url")),
            "brand": _text(brand.get("title")) if isinstance(brand, dict) else "" if "brand" in entry else None}


def _product(body: str | None) -> list[dict]:
    product = _member(body, "product")
    return [_offer(product, "fulltitle")] if product else []


def _listed(collection: dict) -> dict:
    products = collection.get("products")
    return products if isinstance(products, dict) else {}


def _products(body: str | None) -> list[dict]:
    return [{"product_key": key, **_offer(entry, "title")}
            for key, entry in _listed(_member(body, "collection") or {}).items()]


def body_offers(body: str | None, layout: str) -> list[dict]:
    """Offers of one JSON body: a product document's, or those of a collection listing."""
    return _product(body) if layout == "json_product" else _products(body)


def _cursor(body: str | None) -> list[dict]:
    collection = _member(body, "collection")
    if collection is None:
        return []
    number = collection.get("page_next")
    whole, _, rest = number.partition(".") if isinstance(number, Number) else ("", "", "")
    return [{"page_next": int(whole) if whole.isdigit() and not rest.strip("0") else None,
             "n_products": len(_listed(collection))}]


def _read(pages: DataFrame, keep: list[str], read: Callable[[str | None], list[dict]], fields: str) -> DataFrame:
    """``keep`` and ``fields`` for every row that ``read`` finds in a page's body."""
    def run(bodies: pd.Series) -> pd.Series:
        return pd.Series([read(body) for body in bodies], dtype=object)

    rows = F.pandas_udf(run, f"array<struct<{fields}>>")
    return pages.select(*keep, F.explode(rows("body")).alias("_row")).select(*keep, "_row.*")


def product_offers(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One offer per page whose body holds a non-empty ``product`` object.

    Returns ``keep`` columns plus ``ean, sku, product_name, price, product_url, brand`` (the
    product's own url, as written). Values are not trimmed; ``code`` is ignored.
    """
    return _read(pages, keep, _product, OFFER_FIELDS).withColumnRenamed("url", "product_url")


def collection_offers(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One offer per entry of ``collection.products``: ``product_key`` and the entry's fields."""
    return _read(pages, keep, _products, f"product_key string, {OFFER_FIELDS}")


def collection_cursor(pages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus ``page_next`` (whole number or NULL) and ``n_products`` of collection pages."""
    return _read(pages, keep, _cursor, "page_next long, n_products int")
