"""JSON responses: values as written, odd entries and pages that are not JSON. All bodies are made up."""

from offerlens.operators import json_pages as jp


def _pages(spark, *bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string")


def test_product_values_stay_as_written(spark):
    pages = _pages(
        spark,
        '{"product": {"ean": "871", "price": {"price": 49.90}, "brand": false}}',
        '{"product": {"ean": 871, "price": {"price": 1234567890.10}, "brand": {"title": "Zee"}}}',
        '{"product": {"sku": null, "price": null}}',
        '{"product": {"ean": "871"}} and more', '{"product": {}}', '{"product": [1]}', "<html>", "[" * 100_000, None)
    got = {r.page_id: (r.ean, r.sku, r.price, r.brand) for r in jp.product_offers(pages, ["page_id"]).collect()}
    assert got == {0: ("871", None, "49.90", ""), 1: ("871", None, "1234567890.10", "Zee"), 2: (None, None, None, None)}


def test_an_odd_entry_leaves_the_other_products_and_the_next_page(spark):
    pages = _pages(
        spark,
        '{"collection": {"page_next": 2, "products": {"a": {"ean": "871", "price": {"price": 5.00}}, "b": 7}}}',
        '{"collection": {"page_next": "2", "products": {"a": {}}}}',
        '{"collection": {"page_next": false, "products": false}}', '{"collection": {"page_next": 2.5}}')
    offers = {(r.page_id, r.product_key): (r.ean, r.price) for r in jp.collection_offers(pages, ["page_id"]).collect()}
    assert offers == {(0, "a"): ("871", "5.00"), (0, "b"): (None, None), (1, "a"): (None, None)}
    cursor = {r.page_id: (r.page_next, r.n_products) for r in jp.collection_cursor(pages, ["page_id"]).collect()}
    assert cursor == {0: (2, 2), 1: (None, 1), 2: (None, 0), 3: (None, 0)}
