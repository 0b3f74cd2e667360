"""Finding benchmark passages in training documents, with Spark expressions only.

Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.  A window
is thirteen consecutive words of a benchmark item; a shorter item is one window of its
own, and one without words has none.  The hash of every window of a document is looked up
in the set of the benchmark's window hashes; only where it is found are the words
themselves compared.  A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.session import read_table, saved

WINDOW = 13
#: Up to so many hashes of windows or of document ids (8 bytes each) go to every executor; beyond, Spark shuffles them.
BROADCAST_HASHES = 2_000_000
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """The lower-cased words of a text column; null gives an empty list."""
    low = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(low, _NO_WORD), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows: their ``wanted`` words, ``size``, ``hash`` and the ``items`` that hold them."""
    items = benchmark.select("item_id", words_of("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    cut = items.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at"), window).alias("wanted"))
    return cut.groupBy("wanted").agg(F.collect_set("item_id").alias("items")).select(
        "wanted", F.size("wanted").alias("size"), F.xxhash64("wanted").alias("hash"), "items")


def _hashes(words: Column, sizes: list[int]) -> Column:
    """For each of ``sizes``, the hashes of all runs of so many words, in order."""
    def of(found: Column) -> Column:
        count = F.size(found)
        return F.array(*[F.struct(F.lit(size).alias("size"), F.when(count >= size, F.transform(
            F.sequence(F.lit(1), count - size + 1), lambda at: F.xxhash64(F.slice(found, at, size)))).alias("hashes")) for size in sizes])
    # Passing the words through a lambda makes Spark split the text once, not once for each run.
    return F.flatten(F.transform(F.array(words), of))


def _covered(runs: Column) -> Column:
    """Number of places inside at least one of the ``runs`` (structs of ``at`` and ``size``)."""
    zero = F.lit(0).cast("long")
    def add(done: Column, run: Column) -> Column:
        end = (run["at"] + run["size"]).cast("long")
        return F.struct(F.greatest(done["end"], end).alias("end"),
                        (done["n"] + F.greatest(end - F.greatest(done["end"], run["at"].cast("long")), zero)).alias("n"))
    return F.aggregate(F.sort_array(runs), F.struct(zero.alias("end"), zero.alias("n")), add, lambda done: done["n"])


def texts_with_places(keyed: DataFrame, places: DataFrame) -> DataFrame:
    """The texts of documents that have ``places``.

    Most documents hold no window: their texts are dropped where they are read, and only the others move.
    """
    ids = places.select(F.xxhash64("text_key.doc_id").alias("hit_id")).distinct()
    if ids.count() <= BROADCAST_HASHES:
        ids = F.broadcast(ids)
    return keyed.join(ids, F.xxhash64("doc_id") == F.col("hit_id"), "left_semi").select("text_key", "text")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = 5) -> DataFrame:
    """Add to every row ``n_words``, ``n_hit`` (words inside a window), ``items`` (ids of the items
    found, sorted as text) and ``contaminated``: hit, and at least ``percent`` of the words are.

    These replace columns of the same names.  Repeated rows each get the same result.
    """
    spark = documents.sparkSession
    wanted = saved(spark, benchmark_windows(benchmark, window), "benchmark_windows")
    sizes = sorted(r[0] for r in wanted.select("size").distinct().collect())  # at most ``window`` values
    hashes = wanted.select("size", "hash").distinct()
    if hashes.count() <= BROADCAST_HASHES:
        hashes = F.broadcast(hashes)
    keyed = documents.withColumns({
        "text_key": F.struct("doc_id", F.sha2("text", 256).alias("digest")),
        "n_words": F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")})
    by_size = keyed.select("text_key", F.explode(_hashes(words_of("text"), sizes or [window])).alias("run")).select(
        "text_key", F.col("run.size").alias("size"), F.col("run.hashes").alias("hashes"))
    places = (by_size.select("text_key", "size", F.posexplode("hashes").alias("at", "hash"))
              .join(hashes, ["size", "hash"], "left_semi")
              .groupBy("text_key").agg(F.collect_set(F.struct("at", "size")).alias("places")))
    places = saved(spark, places, "window_places")
    cut = F.flatten(F.transform(F.array(words_of("text")), lambda words: F.transform("places", lambda p: F.struct(
        p.alias("run"), F.slice(words, p["at"] + 1, p["size"]).alias("wanted")))))
    found = (texts_with_places(keyed, places).join(places, "text_key").select("text_key", F.explode(cut).alias("cut"))
             .select("text_key", "cut.run", "cut.wanted").join(wanted.select("wanted", "items"), "wanted"))
    hits = found.groupBy("text_key").agg(_covered(F.collect_set("run")).alias("n_hit"), F.sort_array(F.array_distinct(
        F.flatten(F.collect_set(F.col("items").cast("array<string>"))))).alias("items"))

    n_hit = F.coalesce("found_hits.n_hit", F.lit(0).cast("long"))
    hits = saved(spark, hits.select("text_key", F.struct("n_hit", "items").alias("found_hits")), "window_hits")
    return keyed.join(hits, "text_key", "left").withColumns({
        "n_hit": n_hit, "items": F.coalesce("found_hits.items", F.array().cast("array<string>")),
        "contaminated": (n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))}).drop("text_key", "found_hits")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document against all benchmark items."""
    found = contamination(read_table(spark, root, "documents").select("doc_id", "text"),
                          read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated")
