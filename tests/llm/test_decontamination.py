"""Benchmark items in documents: verbatim, with other values, and not at all.
All questions are made up for the test."""

from fieldspark.llm.decontamination import contaminated, template_words

ITEM = (
    "On the way to school, Anna buys 12 red apples for 3.5 dollars and walks 4 km. "
    "Later that day Anna sells 12 apples to her friend Boris. How many coins does Boris hold?"
)
OTHER = ITEM.replace("Anna", "Clara").replace("Boris", "Dmitri").replace("12", "57").replace("3.5", "9").replace("4 km", "8 miles")
MIXED = ITEM.replace("day Anna", "day Boris").replace("sells 12", "sells 13")
PLAIN = "The cat sat on the warm mat while rain fell on the old roof all night long"


def test_documents(spark):
    texts = {
        1: f"Some words before. {ITEM} And after.",
        2: f"Intro text here.\n{OTHER}",
        3: MIXED,
        4: "On the way to school I met a friend who sells red apples",
        5: None,
        6: "",
        7: f"x y z. {PLAIN.upper()}!! done",
        8: "12 13 14 15 16 17 18 19 " * 50,
        9: f"{ITEM} {OTHER}",
    }
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(
        [(0, ITEM, 1), (1, PLAIN, 1), (2, "too short", 1), (3, None, 1), (4, PLAIN, 1), (5, "1 2 3 4 5 6 7 8 9", 1)], "item_id long, text string, doc_id int"
    )
    rows = {r.doc_id: r.item_ids for r in contaminated(docs, bench).collect()}
    assert rows == {1: [0], 2: [0], 7: [1, 4], 9: [0]}


def found(spark, item, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    return contaminated(docs, spark.createDataFrame([(0, item)], "item_id long, text string")).count() == 1


def test_two_values_become_one(spark):
    item = "On Monday the baker made 12 loaves of bread, on the next morning he made 7 loaves of bread, and in the evening he sold 5 loaves of bread to the school."
    assert found(spark, item, item.replace("12", "9").replace("7", "9"))


def test_sentences_that_start_with_names(spark):
    item = (
        "Anna has 12 apples in her basket. Boris has 7 apples in his basket. "
        "Clara gives them 5 more apples each. How many apples do they have together now?"
    )
    other = item.replace("Anna", "Dora").replace("Boris", "Emil").replace("Clara", "Fiona")
    assert found(spark, item, other)
    assert found(spark, item, f"Question 5: {other}")


def test_first_word_after_any_text(spark):
    item = "Apples cost less than pears today"
    for before in ("", "Q: ", "Well. ", "we know that ", "12 "):
        assert found(spark, item, before + item)
        assert found(spark, item, before + item.lower())
    assert not found(spark, "What is the capital of France?", "It is the capital of Spain.")


def test_template_words(spark):
    row = spark.createDataFrame([("We saw Maria, who ran 3,000.5m (or 12 km).",)], "t string").select(template_words("t").alias("w")).first()
    assert row.w == ["we", "saw", "\x01maria", "who", "ran", "\x023,000.5", "\x03m", "or", "\x0212", "\x03km"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, PLAIN)], "doc_id long, text string")
    assert contaminated(docs, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert contaminated(some, bench).count() == 0


def test_german_nouns_are_no_names(spark):
    item = "In der Kirche gibt es ein Fest, und in dem Fest wohnt ein Geist mit einem Schwert."
    assert not found(spark, item, "In der Stadt gibt es ein Haus, und in dem Haus wohnt ein Mann mit einem Hund.")
    assert found(spark, item, f"Es war einmal. {item} Und so weiter.")
    sums = "Am Montag kauft die Schule 12 Tische und 30 Stühle, am Dienstag noch 7 Tische. Wie viele Tische hat die Schule dann im Haus?"
    assert found(spark, sums, sums.replace("12", "15").replace("30", "44").replace("7", "9"))
