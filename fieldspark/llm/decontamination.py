"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed slots, first
words of sentences that may be names into one common word, and the other words
stay, in lower case.  Windows of template words are joined by hash
with those of the benchmark.  Matches on one alignment of an item with a
document form an occurrence; it counts only if its slots are filled
consistently, so that each value of the item always became the same value.  Two
values of the item may become one.  In a window with hardly a telling word, names
have to be the item's own.

Everything is a built-in expression, so the job stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldspark.llm.tables import read

#: Units that may follow a number.
UNITS = (
    "mm cm m km in inch inches ft feet yd yards mi mile miles mg g kg oz lb lbs pounds ton tons ml l litre litres "
    "liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months "
    "year years cent cents dollar dollars euro euros percent kmh mph degrees"
).split()

#: First words of sentences that are no names and stay as they are.
OPENERS = (
    "a an the this that these those there here it he she they we you i his her its their our your my who whom whose what "
    "which when where why how if in on at by for from to of with without after before during while until since as and but "
    "or so then now once finally later next first each every all both some many most any no not one two three is are was "
    "were do does did can could will would should may must has have had let suppose assume given find calculate compute "
    "determine solve write explain"
).split()

#: Words that any text of English, German, French or Spanish holds.
COMMON = (
    "a an the this that these those he she it they we you i his her its their our your is are was were be been has have had do "
    "does did will would can could may must and or but if as than so not no of to in on at by for from with into about "
    "der die das den dem des ein eine einen einem einer er sie es wir ihr ich und oder aber wenn als wie nicht kein zu im am "
    "auf aus bei mit nach von vor um ist sind war hat haben wird "
    "le la les l un une des du de il elle ils elles nous vous je et ou mais si que qui ne pas en au aux dans sur par pour avec "
    "est sont a ont "
    "el los las una unos y o pero no se su sus del al con por para como es son ha han"
).split()

#: Marks before a word say which kind of slot it fills.
NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"
#: Stands for a first word that may be a name.  It is a word, not a slot: capitals
#: do not tell a name there, so its values are not compared.
FIRST = "\x04"

#: What may come before an item in a document, and its number of words.  The
#: first word of the item reads differently after each.
BEFORE = (("", 0), (": ", 0), ("x ", 1))

#: Template words per window.
WINDOW = 6
#: Ordinary words that a window needs for its names to be free.  Where all nouns have
#: capitals, there is often little else than common words, and any text would match.
TELLING = 2
#: Benchmark windows that may be broadcast (about 100 bytes each).
BROADCAST_WINDOWS = 500_000


def template_words(text: Column | str) -> Column:
    """Lower-case words of a text without punctuation, slots marked; null is empty.

    The marks themselves are control characters that texts do not hold; where
    one does, its word counts as a slot.
    """
    t = F.concat(F.lit(". "), F.coalesce(text, F.lit("")))
    # A name is a capitalised word inside a sentence.
    t = F.regexp_replace(t, r" (?<=[\p{Ll},;] )(\p{Lu}\p{L}+)", f" {NAME}$1")
    t = F.regexp_replace(
        t, rf"([.!?][\"'”’)\]]*+\s++[\"'“‘(\[]*+)(?!(?i:{'|'.join(OPENERS)})(?![\p{{L}}\p{{M}}]))\p{{L}}[\p{{L}}\p{{M}}]*+", f"$1{FIRST} "
    )
    t = F.regexp_replace(t, r"([0-9]++(?:[.,][0-9]+)*)", f" {NUMBER}$1 ")
    t = F.lower(t)
    t = F.regexp_replace(t, rf"({NUMBER}[0-9.,]+ +)({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"$1{UNIT}$2")
    t = F.regexp_replace(t, rf"(?:[.,](?![0-9])|[^\p{{L}}\p{{M}}\p{{N}}{NAME}-{FIRST}.,])+", " ")
    return F.filter(F.split(t, " "), lambda w: w != "")


def _is_slot(word: Column) -> Column:
    return word < F.lit("\x04")


def windows(df: DataFrame, key: str, text: str = "text", names: bool = False) -> DataFrame:
    """(key, place, template, slots) of every window of every text.

    ``slots`` has a hash for each word that fills a slot and 0 for the others.
    With ``names``, so has ``names`` where a window's names have to be equal, as it
    holds fewer than ``TELLING`` ordinary words; elsewhere it has only 0.
    Texts with fewer than ``WINDOW`` words have no window.
    """
    words = df.select(key, template_words(F.col(text)).alias("words"))
    nothing = F.lit(0).cast("long")
    hashed = words.select(
        key,
        F.transform("words", lambda w: F.xxhash64(F.when(_is_slot(w), F.substring(w, 1, 1)).otherwise(w))).alias("kinds"),
        F.transform("words", lambda w: F.when(_is_slot(w), F.xxhash64(w)).otherwise(nothing)).alias("values"),
        *([F.col("words")] if names else []),
    )
    # A filter on the number of words would be pushed down and cut every text
    # twice; slice() would copy the whole array for every window.
    steps = range(WINDOW)
    templates = F.transform(
        F.when(F.size("kinds") >= WINDOW, F.sequence(F.lit(0), F.size("kinds") - WINDOW)),
        lambda i: F.xxhash64(*[F.get("kinds", i + k) for k in steps]),
    )
    found = hashed.select(*[c for c in hashed.columns if c != "kinds"], F.posexplode(templates).alias("place", "template"))
    slots = F.array(*[F.get("values", F.col("place") + k) for k in steps]).alias("slots")
    if not names:
        return found.select(key, "place", "template", slots)
    own = F.slice("words", F.col("place") + 1, WINDOW)
    telling = F.size(F.filter(own, lambda w: ~_is_slot(w) & ~w.isin(FIRST, *COMMON))) >= TELLING
    fixed = F.transform(own, lambda w: F.when(~telling & w.startswith(NAME), F.xxhash64(w)).otherwise(nothing))
    return found.select(key, "place", "template", slots, fixed.alias("names"))


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, item_place, template, item_slots, names, window) of the items.

    The first window comes as it reads after each of ``BEFORE``; ``window`` is
    the same for all of these.  Windows that are mostly slots are left out.
    """
    literal = F.size(F.filter("slots", lambda v: v == 0))
    found = None
    for turn, (before, words) in enumerate(BEFORE):
        text = F.concat(F.lit(before), "text").alias("item_text")
        part = windows(benchmark.select("item_id", text), "item_id", "item_text", names=True).where(2 * literal > WINDOW)
        if turn:
            part = part.where(F.col("place") == words)
        part = part.select("item_id", (F.col("place") - words).alias("item_place"), "template", F.col("slots").alias("item_slots"), "names", F.lit(turn).alias("turn"))
        found = part if found is None else found.unionByName(part)
    same = Window.partitionBy("item_id", "item_place")
    return found.withColumn("window", F.min_by("template", "turn").over(same)).drop("turn").distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_ids, share.

    A document holds an item if at least ``share`` of the item's distinct
    template windows occur in it in consistent occurrences; ``share`` in the
    result is the largest over its items.  Clean documents have no row, nor
    have null or short texts.  Items with fewer than ``WINDOW`` words, and
    windows that are mostly slots, say too little to be matched.  Repeated items
    are reported under each of their ids.  Only doc_id, item_id and text are read.
    """
    items = _item_windows(benchmark)
    total = items.groupBy("item_id").agg(F.countDistinct("window").alias("total"))
    if items.count() <= BROADCAST_WINDOWS:
        items, total = F.broadcast(items), F.broadcast(total)

    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["item_slots"] != 0)
    same_names = F.forall(F.arrays_zip("names", "slots"), lambda p: (p["names"] == 0) | (p["names"] == p["slots"]))
    occurrences = (
        windows(docs, "doc_id").join(items, "template").where(same_names)
        .groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set("window").alias("windows"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
        .where(F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["item_slots"]))))
    )
    return (
        occurrences.select("doc_id", "item_id", F.explode("windows").alias("window"))
        .groupBy("doc_id", "item_id").agg(F.countDistinct("window").alias("found"))
        .join(total, "item_id")
        .where(F.col("found") >= F.lit(share) * F.col("total"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max(F.col("found") / F.col("total")).alias("share"))
    )


def run_contaminated(spark: SparkSession, root: str) -> DataFrame:
    return contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))
