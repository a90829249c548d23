"""Text rules for names, prices, labels and barcodes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlens.functions.cells import strip_space

# Prefix removed from a shop address to form its company label.
WWW_PREFIX = "https://www."


def normalize_space(c: Column) -> Column:
    """Trim space, tab, CR and LF at both ends and collapse inner runs of them to one space.

    NULL becomes ``''``. Other characters (no-break space included) are kept.
    """
    collapsed = F.regexp_replace(c, r"[ \t\r\n]+", " ")
    return F.coalesce(F.regexp_replace(collapsed, r"^ | $", ""), F.lit(""))


def company_label(base_url: Column) -> Column:
    """Shop address without the leading ``https://www.``; other addresses stay as they are."""
    return F.when(base_url.startswith(WWW_PREFIX),
                  F.substring(base_url, len(WWW_PREFIX) + 1, 1 << 20)).otherwise(base_url)


# Whole euros are plain digits, or groups of three separated by '.'; cents are digits or '-'.
_SPACE = r"[\s\p{Z}\x{0085}]*+"
_BEFORE = rf"^{_SPACE}(?:€{_SPACE})?"
COMMA_PRICE = rf"{_BEFORE}([0-9]{{1,3}}(?:\.[0-9]{{3}})+|[0-9]+),(-|[0-9]+){_SPACE}$"
POINT_PRICE = rf"{_BEFORE}([0-9]+\.[0-9]+){_SPACE}$"


def price_amount(price: Column) -> Column:
    """Read a Dutch price text (``1.299,-``, ``345,-``, ``39,95``, ``49.90``) as ``decimal(12,2)``.

    White space and a leading euro sign are ignored. Texts of another form give NULL.
    """
    euros = F.translate(F.regexp_extract(price, COMMA_PRICE, 1), ".", "")
    cents = F.translate(F.regexp_extract(price, COMMA_PRICE, 2), "-", "0")
    number = (F.when(price.rlike(COMMA_PRICE), F.concat(euros, F.lit("."), cents))
              .otherwise(F.regexp_extract(price, POINT_PRICE, 1)))
    return number.try_cast("decimal(12,2)")


def join_price(fragments: Column) -> Column:
    """Price from text fragments: the first two, stripped of white space, joined with ``.``."""
    first_two = F.transform(F.slice(fragments, 1, 2), lambda s: strip_space(s))
    return F.coalesce(F.array_join(first_two, "."), F.lit(""))


def split_barcodes(ean: Column) -> Column:
    """Pieces of a pipe-joined barcode field, trimmed, empty pieces dropped."""
    pieces = F.transform(F.split(ean, r"\|"), lambda s: strip_space(s))
    return F.filter(pieces, lambda s: s != "")


def ean13_valid(ean: Column) -> Column:
    """True when a 13-digit barcode has a correct EAN-13 check digit."""
    digits = F.transform(F.split(ean, ""), lambda d: d.try_cast("int"))
    weighted = F.aggregate(
        F.slice(F.transform(digits, lambda d, i: d * F.when(i % 2 == 0, 1).otherwise(3)), 1, 12),
        F.lit(0), lambda acc, x: acc + x)
    check = (F.lit(10) - weighted % 10) % 10
    return ean.rlike(r"^[0-9]{13}$") & (check == F.element_at(digits, 13))
