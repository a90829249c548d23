"""Find passages of benchmark items in training documents.

Benchmark and documents are compared on normalised words: A-Z lower-cased, words are runs of
digits, letters and non-ASCII characters. A window is ten consecutive words of an item; an item of
fewer words is one window. A document word is *hit* when it lies in any occurrence of a window.

All windows of the benchmark go to every task as a set of hashes (of four of their words), held as
a bitmap whose size is bounded whatever the size of the benchmark. Document windows that are not in the bitmap, nearly
all of them, are gone before anything is shuffled; the others are verified word for word in a join
with the benchmark's windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.session import cut_lineage
from offerlens.sources.tables import read_table

WINDOW = 10
WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
MAX_BITS = 1 << 24        # 2 MB in every task
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normal_words(text: Column) -> Column:
    """Words of a text; null has none. ASCII texts take the faster way to the same lower case."""
    text = F.coalesce(text, F.lit(""))
    low = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))
    return F.regexp_extract_all(low, F.lit(f"({WORD})"), F.lit(1))


def _fingerprint(words: Column, start: Column, size: Column) -> Column:
    """Hash of four words spread over the window: cheap to take at every word of a document."""
    last = size - 1
    places = (F.lit(0), F.floor(last / 3), F.floor(2 * last / 3), last)
    return F.xxhash64(*(F.get(words, (start + p).cast("int")) for p in places))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, size, gram, h``: the distinct windows of each item (``item_id, text``)."""
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(WINDOW))
    start = F.explode(F.sequence(F.lit(1), F.size("words") - size + 1))
    return items.select("item_id", size.alias("size"), "words", start.alias("start")).select(
        "item_id", "size", F.expr("slice(words, start, size)").alias("gram")).distinct().withColumn(
        "h", _fingerprint(F.col("gram"), F.lit(0), F.col("size")))


def _bitmap(windows: DataFrame, bits: int) -> Column:
    """Hashes as an array of 64-bit words, with one bit for each hash."""
    place = F.col("h").bitwiseAND(bits - 1)
    rows = windows.groupBy(F.shiftright(place, 6).alias("k")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(h & 63 AS int))")).alias("v")).collect()   # at most bits / 64
    words = [0] * (bits // 64)
    for k, v in rows:
        words[k] = v
    return F.from_json(F.lit(str(words)), "array<bigint>")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items`` (sorted ids, as text).

    ``doc_id`` must be unique; null is an id like any other. Null and empty texts have no words and
    no hits. Benchmark rows without words or without ``item_id`` are ignored, repeated items count
    once. Further columns are ignored.
    """
    windows = cut_lineage(benchmark_windows(benchmark.where("item_id IS NOT NULL")))
    facts = windows.agg(F.count("*"), F.collect_set("size")).first()          # sizes: 1 to WINDOW
    bits = min(MAX_BITS, max(1 << 16, 1 << (64 * facts[0]).bit_length()))
    bitmap = _bitmap(windows, bits)

    def suspects(size: int) -> Column:
        def known(i: Column) -> Column:
            h = _fingerprint(F.col("words"), i - 1, F.lit(size))
            return F.getbit(F.get(bitmap, F.shiftright(h.bitwiseAND(bits - 1), 6).cast("int")),
                            h.bitwiseAND(63).cast("int")) == 1

        starts = F.when(F.size("words") >= size, F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1))))
        return F.coalesce(F.transform(F.filter(starts, known), lambda i: F.struct(
            i.alias("start"), F.slice("words", i, size).alias("gram"))), F.array().cast(nothing))

    nothing = "array<struct<start:int,gram:array<string>>>"
    words = docs.select("doc_id", normal_words(F.col("text")).alias("words"))
    found = cut_lineage(words.select("doc_id", F.size("words").cast("long").alias("n_words"), F.concat(
        F.array().cast(nothing), *(suspects(n) for n in sorted(facts[1]))).alias("found")))

    hits = found.where(F.size("found") > 0).select("doc_id", F.explode("found").alias("f")).select(
        "doc_id", "f.*").distinct().join(windows, "gram")
    # Words hit: windows in order of their start, each adding what lies beyond the ones before.
    spans = F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("stop"))))
    hits = hits.groupBy("doc_id").agg(spans.alias("spans"), F.sort_array(
        F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    hit = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, s: F.struct(
        (a.n + F.greatest(F.lit(0), s.stop - F.greatest(a.end, s.start))).alias("n"),
        F.greatest(a.end, s.stop).alias("end")), lambda a: a.n)
    hits = hits.select(F.col("doc_id").alias("hit_id"), hit.cast("long").alias("n_hit"), "items")
    return found.select("doc_id", "n_words").join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop every document that holds a window of a benchmark item."""
    found = contaminated_documents(docs, read_table(spark, folder, "benchmark")).where("n_hit > 0")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
