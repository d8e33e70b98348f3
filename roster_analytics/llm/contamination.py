"""Benchmark items that reappear in a corpus, whole or slightly changed.

Documents are compared with an item through windows as long as the item.  Each
window and item gets a 64-bit SimHash of its words.  Two fingerprints that
differ in at most ``RADIUS`` bits differ in few bits of at least one of four
blocks, so looking up every near value of each block finds all of them.  What is
found is verified by the weighted similarity of five-word shingles.

Windows are cut where a run of shingles of one item begins, for each item by
itself: items that overlap share shingles, and one may begin inside the other's run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.llm.columns import read_table
from roster_analytics.session import ensure_checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.8
#: Fingerprints this near are found without exception.
RADIUS = 15
#: Item shingles that are sent to every task (24 bytes each); more are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000
BLOCKS, BLOCK_BITS = 4, 16
#: What a block of two fingerprints within the radius can differ by in the best block.
NEAR_MASKS = [m for m in range(1 << BLOCK_BITS) if m.bit_count() <= RADIUS // BLOCKS]


def words_of(text: str) -> F.Column:
    """Words of letters and digits in lower case; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(words: str) -> F.Column:
    """Hash of every run of ``SHINGLE`` words, in order."""
    return F.expr(f"""if(size({words}) < {SHINGLE}, array(), transform(sequence(1, size({words}) - {SHINGLE - 1}),
        start -> xxhash64(slice({words}, start, {SHINGLE}))))""").cast("array<bigint>")


def fingerprint(words: str) -> F.Column:
    """SimHash of an array of words: per bit, whether most words' hashes have it set."""
    votes = "aggregate(hashes, 0, (n, hash) -> n + int(shiftright(hash, bit) & 1))"
    return F.expr(f"""aggregate(array(transform({words}, word -> xxhash64(word))), 0L, (none, hashes) -> aggregate(sequence(0, 63), 0L,
        (bits, bit) -> bits | if(2 * {votes} > size(hashes), shiftleft(1L, bit), 0L)))""")


def blocks_of(fingerprint: str) -> F.Column:
    """The blocks of a fingerprint, each with its number."""
    mask = (1 << BLOCK_BITS) - 1
    return F.array(*[F.struct(F.lit(k).alias("block"), F.expr(f"int(shiftrightunsigned({fingerprint}, {k * BLOCK_BITS}) & {mask})").alias("value"))
                     for k in range(BLOCKS)])


def find_items(documents: DataFrame, items: DataFrame, id: str = "doc_id", item: str = "item_id") -> DataFrame:
    """Rows (document id, item id, ``start``, ``similarity``) for every item found in a document's ``text``.

    ``start`` is the number of the first matching word, from 0, of the most
    similar place.  Items of fewer than five words, null texts and rows with a
    null id are not searched.  Equal items are each reported.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.where(F.col(id).isNotNull()).select(F.col(id).alias("id"), "text")
    wanted = (items.where(F.col(item).isNotNull()).select(F.col(item).alias("item"), words_of("text").alias("words")).distinct()
              .withColumn("grams", shingles("words")).where(F.size("grams") > 0)
              .withColumn("item_key", F.xxhash64("item", "words")).checkpoint())
    item_grams = wanted.select("item_key", F.size("words").alias("length"), F.explode(F.array_distinct("grams")).alias("gram"))

    # Where a run of an item's shingles begins, a window of the item's length begins.  The outer form of
    # explode keeps the optimiser from computing the shingles a second time to filter out empty arrays.
    places = (texts.select("id", words_of("text").alias("words")).select("id", shingles("words").alias("grams"))
              .select("id", F.posexplode_outer("grams").alias("at", "gram")))
    sought = item_grams
    if sought.count() <= BROADCAST_SHINGLES:
        sought = F.broadcast(sought)
    runs = (places.join(sought, "gram").groupBy("id", "item_key", "length")
            .agg(F.sort_array(F.collect_set("at")).alias("places"))
            .select("id", "length", F.explode(F.expr("filter(places, (at, k) -> k = 0 or places[k - 1] < at - 1)")).alias("start")))
    cuts = runs.groupBy("id").agg(F.collect_set(F.struct("start", "length")).alias("cuts"))
    windows = (texts.join(cuts, "id").select("id", words_of("text").alias("words"), "cuts")
               .select("id", "words", F.explode("cuts").alias("cut"))
               .select("id", "cut.start", "cut.length", F.expr("slice(words, cut.start + 1, cut.length)").alias("words"))
               .withColumn("window", F.xxhash64("id", "start", "words")).checkpoint())

    item_prints = wanted.select("item_key", F.size("words").alias("length"), fingerprint("words").alias("fingerprint"))
    near = (item_prints.select("item_key", "length", F.col("fingerprint").alias("item_print"), F.explode(blocks_of("fingerprint")).alias("part"))
            .select("item_key", "length", "item_print", "part.block", F.col("part.value").alias("exact"),
                    F.explode(F.lit(NEAR_MASKS)).alias("mask"))
            .select("item_key", "length", "item_print", "block", F.expr("exact ^ mask").alias("value")))
    window_prints = (windows.select("window", "length", fingerprint("words").alias("fingerprint"))
                     .select("window", "length", "fingerprint", F.explode(blocks_of("fingerprint")).alias("part"))
                     .select("window", "length", "fingerprint", "part.block", "part.value"))
    pairs = (window_prints.join(near, ["length", "block", "value"]).where(f"bit_count(fingerprint ^ item_print) <= {RADIUS}")
             .select("window", "item_key").distinct())

    # Shingles that many items share say little about any one of them.
    weighted = (item_grams.join(item_grams.groupBy("gram").agg((1 / F.count("*")).alias("weight")), "gram")
                .groupBy("item_key").agg(F.collect_list(F.struct("gram", "weight")).alias("weights")))
    compared = (pairs.join(windows.select("window", "id", "start", F.array_distinct(shingles("words")).alias("found")), "window")
                .join(weighted, "item_key").join(wanted.select("item_key", "item"), "item_key")
                .withColumn("shared", F.expr("aggregate(weights, 0D, (sum, w) -> sum + if(array_contains(found, w.gram), w.weight, 0D))"))
                .withColumn("all", F.expr("""aggregate(weights, 0D, (sum, w) -> sum + w.weight)
                    + size(array_except(found, transform(weights, w -> w.gram)))""")))
    best = (compared.withColumn("similarity", F.expr("shared / all")).where(F.col("similarity") >= SIMILARITY)
            .groupBy("id", "item").agg(F.max(F.struct("similarity", F.expr("-start").alias("before"))).alias("best")))
    return best.select(F.col("id").alias(id), F.col("item").alias(item), F.expr("-best.before").alias("start"), "best.similarity")


def document_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark items found in the documents."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
