"""Cleaning of spreadsheet cells into text keys.

Catalog and archive cells come from spreadsheet exports: padded, with blanks written as ``nan``
and numeric barcodes rendered as floats. Every cell is kept as text; only these rules apply:

1. strip leading and trailing white space, Unicode included (no-break space);
2. ``''``, ``nan`` (any case), ``None`` and ``0`` become NULL;
3. a run of digits followed by ``.0`` loses the ``.0``.

Scientific forms such as ``87.1234E+12`` and barcodes that lost a leading zero stay as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space at either end, in the Unicode sense: ASCII space, tab, CR, LF, VT, FF and every
# space separator (no-break space, en/em spaces, ideographic space, line/paragraph separators).
EDGE_SPACE = r"^[\s\p{Z}\x{0085}]+|[\s\p{Z}\x{0085}]+$"

# Cell texts that spreadsheets and dataframe exports write for an empty cell.
BLANK_MARKERS = ("None", "0")


def strip_space(c: Column) -> Column:
    """Remove white space, Unicode included, from both ends."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def _blank_to_null(t: Column) -> Column:
    return F.when((t == "") | (F.lower(t) == "nan") | t.isin(*BLANK_MARKERS), F.lit(None)).otherwise(t)


def clean_stripped(t: Column) -> Column:
    """Rules 2 and 3 on a cell that is already stripped (see ``strip_space``)."""
    return F.regexp_replace(_blank_to_null(t), r"^([0-9]+)\.0$", "$1")


def clean_cell(c: Column) -> Column:
    """Barcode or SKU cell as text, NULL when blank."""
    return clean_stripped(strip_space(c))


def clean_name(c: Column) -> Column:
    """Name cell: only the trim and the blank rule, so names ending in ``.0`` stay whole."""
    return _blank_to_null(strip_space(c))


def clean_columns(df: DataFrame, keep: list[str], cells: dict[str, str], names: dict[str, str]) -> DataFrame:
    """Clean ``cells`` (barcode/SKU rule) and ``names`` (name rule), given as output -> input.

    The stripping regex runs once per cell in its own projection; the blank rules then read the
    stripped column, instead of repeating the regex in every branch of the rule.
    """
    stripped = df.select(*keep, *[strip_space(F.col(src)).alias(f"_{out}")
                                  for out, src in {**cells, **names}.items()])
    return stripped.select(*keep,
                           *[clean_stripped(F.col(f"_{out}")).alias(out) for out in cells],
                           *[_blank_to_null(F.col(f"_{out}")).alias(out) for out in names])
