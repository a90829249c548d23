"""Extraction from hand-written pages: one per layout, plus broken markup.

The pages below are made up for the test. They mirror the shop layouts: spec lists, spec tables,
label divs, data-th cells, OpenGraph spans, JSON documents and sitemaps, and add what real pages
get wrong: unclosed cells, entities, repeated labels, markup inside scripts, truncated XML.
"""

from __future__ import annotations

import pytest

from offerlens.functions.html import _any_page, _cut_page, _ordinary_page, collapse_space, parse_html
from offerlens.operators import extract as ex

# Made up for the test: a marketplace page with padded spec values and a fragment price.
MARKETPLACE = """<html><head><script>var s='<dl><dt>EAN</dt><dd>0000000000000</dd></dl>';</script></head>
<body><h1><span data-test="title"> Zwembad   pomp&nbsp;½ pk </span></h1>
<span data-test="price"> 27 <sup>11 </sup></span>
<dl class="specs"><dt>EAN </dt><dd>  8710030494862 </dd><dt>MPN</dt><dd> 239651
</dd><dt>Merk</dt><dd><a href="/nl/b/x/">  Aqua  lis </a></dd><dt>EAN</dt><dd>999</dd></dl></body></html>"""

# Made up for the test: a spec table with an unclosed cell and a repeated label.
TABLE_EQUAL = """<html><body><div class="product-info-main"></div>
<h1 class="page-title"><span class="base">Tent &amp; luifel</span></h1>
<span class="price"> 51,17 </span><span class="price">61.40</span>
<table class="data"><tr><th>EAN-code<td>000062960850</tr>
<tr><th>Art.nr.</th><td> TF-485140 </td></tr><tr><th>Art.nr.</th><td>second</td></tr></table></body></html>"""

# Made up for the test: a label-div page whose gate appears only inside a script.
GATE_IN_SCRIPT = """<html><head><script>document.write('<div class="product-name-ctr"></div>')</script>
</head><body><div class="spec"><div>EAN</div><div>5900010596355</div></div></body></html>"""

# Made up for the test: a PLU page whose title heading holds several text nodes.
PLU = """<html><body><h1>Aqualis<br/> 2-persoons &eacute;tui</h1><span class="price"> 24,97 </span>
<table><tr><td data-th="Fabrikantnummer">762305</td></tr><tr><td data-th="PLU">370896</td></tr>
<tr><td data-th="Merk">Aqualis</td></tr></table></body></html>"""

# Made up for the test: a sitemap with an image loc, a duplicate and a non-product address.
SITEMAP = """<?xml version="1.0" encoding="UTF-8"?>
<urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9"
        xmlns:image="http://www.google.com/schemas/sitemap-image/1.1">
<url><loc> https://www.a.example/p-1.html </loc><image:image><image:loc>https://www.a.example/i.jpg</image:loc></image:image></url>
<url><loc>https://www.a.example/p-1.html</loc></url>
<url><loc>https://www.a.example/over-ons</loc></url>
</urlset>"""


def _row(body, layout, page_id=1, site="s"):
    return {"page_id": page_id, "site": site, "layout": layout, "body": body}


def test_marketplace_fields_first_label_collapsed_values():
    (_, _, ean, sku, brand, name, price), = ex.marketplace_rows(_row(MARKETPLACE, "dl"))
    assert (ean, sku, brand) == ("8710030494862", "239651", "Aqua lis")
    assert name == " Zwembad   pomp\xa0½ pk "
    assert price == "27.11"


def test_table_layout_unclosed_cell_and_first_label_wins():
    (_, _, ean, sku, brand, name, price), = ex.table_offer_rows(_row(TABLE_EQUAL, "th_equal"))
    assert ean == "000062960850"
    assert sku == " TF-485140 "
    assert brand is None
    assert name == "Tent & luifel"
    assert price == " 51,17 "


def test_gate_ignores_markup_inside_scripts():
    root = parse_html(GATE_IN_SCRIPT)
    assert not ex.product_gate(root, "div_label", GATE_IN_SCRIPT)
    assert ex.offer_rows(_row(GATE_IN_SCRIPT, "div_label")) == []


def test_offer_rows_match_the_layout_extractors():
    assert ex.offer_rows(_row(MARKETPLACE, "dl"))[0][3:] == (
        " Zwembad   pomp\xa0½ pk ", "27.11", "8710030494862", "239651", "Aqua lis", None, None)
    assert ex.offer_rows(_row(TABLE_EQUAL, "th_equal"))[0][3:] == (
        "Tent & luifel", " 51,17 ", "000062960850", " TF-485140 ", None, None, None)


def test_plu_title_fragments_and_codes():
    (_, name), = ex.title_rows(_row(PLU, "plu"))
    assert name == "Aqualis  2-persoons étui"
    (_, _, mpn, plu), = ex.plu_rows(_row(PLU, "plu"))
    assert (mpn, plu) == ("762305", "370896")
    offer = ex.offer_rows(_row(PLU, "plu"))[0]
    assert offer[3:] == ("Aqualis  2-persoons étui", " 24,97 ", None, "762305", "Aqualis", None, "370896")


def test_label_pairs_in_document_order():
    pairs = ex.label_pairs(parse_html(TABLE_EQUAL))
    assert pairs == [("EAN-code", "000062960850"), ("Art.nr.", " TF-485140 "), ("Art.nr.", "second")]


def test_price_fragments_edge_cases():
    assert ex.price_fragment_rows(_row('<span data-test="price"> 5 </span>', "dl")) == [(1, "5")]
    assert ex.price_fragment_rows(_row('<span data-test="price"></span>', "dl")) == [(1, "")]
    assert ex.price_fragment_rows(_row("<span>no price</span>", "dl")) == []


def test_sitemap_namespace_only_and_broken_xml():
    locs = [url for _, _, url, ok in ex.sitemap_rows(_row(SITEMAP, "sitemap"))]
    assert locs == ["https://www.a.example/p-1.html", "https://www.a.example/p-1.html",
                    "https://www.a.example/over-ons"]
    truncated = SITEMAP[: len(SITEMAP) // 2]
    assert ex.sitemap_rows(_row(truncated, "sitemap")) == [(1, "s", None, False)]


@pytest.mark.parametrize("body,expected", [
    ('{"product": {"ean": "1"}}', True),
    ('{"product": {}}', False),
    ('{"error": "not found"}', False),
    ("<html>not json</html>", False),
])
def test_json_product_gate(body, expected):
    assert ex.product_gate(None, "json_product", body) is expected


def test_collapse_space():
    assert collapse_space("  a \t b\n\r c  ") == "a b c"
    assert collapse_space(None) == ""


def test_extract_job_runs_the_extractor_per_page(spark):
    # Made up for the test: two copies of one page and one broken page of the same shop.
    rows = [(1, "s", "dl", MARKETPLACE), (1, "s", "dl", MARKETPLACE), (2, "s", "dl", "<dl><dt>EAN")]
    pages = spark.createDataFrame(rows, "page_id long, site string, layout string, body string")
    out = ex.extract(pages, ex.marketplace_rows, ex.MARKETPLACE_SCHEMA).dropDuplicates(["page_id"])
    got = {r.page_id: (r.ean, r.price) for r in out.collect()}
    assert got == {1: ("8710030494862", "27.11"), 2: ("", "")}


def test_deeply_nested_page():
    tree = parse_html("<div>" * 5000 + "deep" + "<span class='price'>9,95</span>")
    assert tree.first_text() == "deep"
    assert tree.find("span").first_text() == "9,95"
    assert sum(1 for _ in tree.elements()) == 5001


def test_a_comment_ends_a_text_node():
    root = parse_html("<table><tr><th>EAN</th><td>12<!-- x -->34</td></tr></table>")
    assert ex.label_pairs(root) == [("EAN", "12")]


def test_manufacturer_number_of_labeled_cells():
    page = """<meta property="og:title" content="Pomp"><meta property="product:price:amount" content="9.50">
        <button data-id="77" data-brand="Zee"></button>
        <table><tr><th>EAN</th><td>871</td></tr><tr><th>Artikelnummer fabrikant</th><td>MX-9</td></tr></table>"""
    assert ex.attribute_offer_rows(_row(page, "data_th"))[0][2:] == (
        "871", "77", "MX-9", None, "Zee", "Pomp", "9.50")


def _shape(page):
    return [n if isinstance(n, str) else (n.tag, n.attrs, n.parent.tag) for n in page.nodes()]


def test_ordinary_markup_needs_no_tolerant_tokenizer():
    """Both ways to read a page give one tree; only pages with other markup take the slow one. Made-up pages."""
    ordinary = ("<?xml version='1.0'?><!DOCTYPE html><ul class=a id='b' ID=c hidden><li>one &amp; two<!-- x --> three<li><x-y/>"
                "<SCRIPT src=/s.js>'<td>' && 1</script ></ul></b>tail<br>\n<table><tr><th>EAN<td data-th=\"a>b\">1</table>&lt")
    assert _shape(_ordinary_page(ordinary)) == _shape(_any_page(ordinary))
    for other in ("<a\xa0b>", "1 < 2", "<td a = 1>", "<script>open", "<p <b>", "<![x[y]]>", "<!-- a -- b -->", "<div title='>"):
        assert _ordinary_page(other) is None
        assert _shape(parse_html(other)) == _shape(_any_page(other))


def test_pages_cut_at_every_tag_give_the_same_tree():
    """The fastest way to read a page, which leaves pages with other markup to the slower ones. Made-up pages."""
    ordinary = ("<?xml version='1.0'?><!DOCTYPE html>one > <ul class=a id='b' ID=c hidden><li>one &amp; two<!-- <b>-x --> three<li>"
                "<x-y/><SCRIPT src=/s.js>'<td>' && 1 <!-- </script ></ul></b>tail<br>\n<style>x</style><table><tr><th>EAN<td>1</table>&lt")
    assert _shape(_cut_page(ordinary)) == _shape(_any_page(ordinary))
    for other in ("<td data-th='a>b'>1", "<td data-th='a<b'>1", "1 < 2", "<script>open", "<p <b>", "<!-- a -- b -->", "<!-->", "<!-- <b>"):
        assert _cut_page(other) is None
        assert _shape(parse_html(other)) == _shape(_ordinary_page(other) or _any_page(other))


def test_a_released_page_is_freed_without_the_garbage_collector():
    page = parse_html("<ul><li>one<li>two</ul>")
    nodes = page.listed[:]
    assert nodes[1].parent is nodes[0]
    page.release()
    assert all(node.parent is None for node in nodes)


def test_pages_without_a_marker_element_are_judged_unread(monkeypatch):
    """Only some layouts mark their product pages; the pages of others need no parse. Made-up pages."""
    monkeypatch.setattr(ex, "parse_html", lambda body: pytest.fail("the page was read"))
    row = {"page_id": 1, "site": "a", "layout": "dl", "http_status": 200, "body": "<p>"}
    assert ex.gate_rows(dict(row)) == [(1, "a", True)]
    assert ex.error_rows(dict(row)) == []
