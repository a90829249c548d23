"""The cleaning and key rules written as DuckDB SQL expressions.

The reference SQL of the jobs (their ``*_SQL`` constants) is built from these fragments. It states
each job's result over the same Parquet tables, registered as views under their table names, and
the tests compare the Spark jobs with it. The fragments restate ``functions.cells`` and
``functions.keys`` independently, so a slip in one shows up as a difference.
"""

from __future__ import annotations

EDGE = r"'^[\s\pZ\x{0085}]+|[\s\pZ\x{0085}]+$'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, {EDGE}, '', 'g')"


def clean(x: str) -> str:
    s = strip(x)
    return (f"regexp_replace(CASE WHEN {s} = '' OR lower({s}) = 'nan' OR {s} IN ('None', '0') "
            f"THEN NULL ELSE {s} END, '^([0-9]+)\\.0$', '\\1')")


def clean_name(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN {s} = '' OR lower({s}) = 'nan' OR {s} IN ('None', '0') THEN NULL ELSE {s} END)"


def weak(seg: str, n) -> str:
    return f"(length({seg}) <= {n} OR regexp_matches({seg}, '^\\pL+$'))"


def _pick(a: str, b: str, whole: str, n) -> str:
    return f"(CASE WHEN NOT {weak(a, n)} THEN {a} WHEN NOT {weak(b, n)} THEN {b} ELSE {whole} END)"


def catalog_key(sku: str, n=3) -> str:
    dash = _pick(f"split_part({sku}, '-', 1)", f"split_part({sku}, '-', 2)", sku, n)
    slash = _pick(f"split_part({sku}, '/', 1)", f"split_part({sku}, '/', 2)", sku, n)
    return (f"(CASE WHEN {sku} IS NULL THEN NULL WHEN contains({sku}, '-') THEN {dash} "
            f"WHEN contains({sku}, '/') THEN {slash} ELSE {sku} END)")


def offer_status(sku: str) -> str:
    return (f"(CASE WHEN {sku} IS NULL OR {sku} = '' THEN 'missing' "
            f"WHEN length({sku}) < 4 THEN 'invalid' ELSE 'ok' END)")


def offer_key(sku: str, n) -> str:
    dash = _pick(f"split_part({sku}, '-', 1)", f"split_part({sku}, '-', 2)", sku, n)
    slash = _pick(f"string_split({sku}, '/')[-1]", f"split_part({sku}, '/', 1)", sku, n)
    digits = f"regexp_replace({sku}, '[^0-9]', '', 'g')"
    return (f"(CASE WHEN {offer_status(sku)} <> 'ok' THEN NULL "
            f"WHEN contains({sku}, '-') THEN {dash} WHEN contains({sku}, '/') THEN {slash} "
            f"WHEN regexp_matches({sku}, '^[\\pL\\pN]+$') THEN {sku} "
            f"WHEN length({digits}) = 0 THEN NULL WHEN length({digits}) <= 4 THEN {sku} "
            f"ELSE {digits} END)")


# Cleaned catalog and archive, and the per-shop delta, as CTEs. The delta tests each column on its
# own with NULL equal to NULL; a shop without archive rows has every catalog row new.
DELTA_CTES = f"""
cat AS (
  SELECT row_pos, {clean('product_ean')} AS ean, {clean('sku')} AS sku,
         {clean_name('product_name')} AS name
  FROM product_catalog),
arch AS (
  SELECT site, {clean('ean')} AS ean, {clean('sku')} AS sku, {clean_name('name')} AS name
  FROM search_archive),
delta AS (
  SELECT s.site, c.row_pos, c.ean, c.sku, c.name,
         {catalog_key('c.sku')} AS sku_key,
         CASE WHEN s.catalog_sku_rule = 'whole' THEN c.sku ELSE {catalog_key('c.sku')} END
           AS catalog_key
  FROM cat c, shop_profiles s
  WHERE NOT EXISTS (SELECT 1 FROM arch a WHERE a.site = s.site AND a.ean IS NOT DISTINCT FROM c.ean)
     OR NOT EXISTS (SELECT 1 FROM arch a WHERE a.site = s.site AND a.sku IS NOT DISTINCT FROM c.sku)
     OR NOT EXISTS (SELECT 1 FROM arch a WHERE a.site = s.site AND a.name IS NOT DISTINCT FROM c.name))
"""

# Result-sheet rows as offers of the shop whose address plus '/' begins their URL.
OFFERS_CTE = f"""
offers AS (
  SELECT s.site, s.company, s.missing_marker, s.offer_weak_len, s.match_rules, r.url, r.ean, r.sku,
         r.price, r.product_name, {strip('r.ean')} AS ean_t, {strip('r.sku')} AS sku_t,
         {offer_key(strip('r.sku'), 's.offer_weak_len')} AS offer_key,
         {offer_key(strip('r.sku'), 3)} AS key_n3
  FROM result_sheet_rows r JOIN shop_profiles s ON starts_with(r.url, s.base_url || '/'))
"""
