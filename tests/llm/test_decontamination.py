from salarium.llm.decontamination import find_leaks

# Questions and documents made up for the test.
ITEM = "Each day the baker Anna sells 12 loaves to 7 shops and keeps 12 more for Paris, so how many km must Anna drive?"
FILLER = "Nothing here has to do with any question at all, it only fills the page with plain words. "


def leaks(spark, texts, items=((1, ITEM), (2, None), (3, "")), **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    return {(r["doc_id"], r["item_id"]): (r["coverage"], r["verbatim"])
            for r in find_leaks(docs, spark.createDataFrame(list(items), "item_id long, text string"), **options).collect()}


def test_verbatim_changed_and_inconsistent(spark):
    changed = ITEM.replace("12", "30").replace("Anna", "Omar").replace("km", "miles")
    inconsistent = ITEM.replace("12", "30", 1).replace("Anna", "Omar", 1)
    found = leaks(spark, [FILLER + ITEM + " " + FILLER, FILLER + changed, FILLER * 3, None, "", FILLER + inconsistent,
                          FILLER + ITEM[:50], changed + "\n" + ITEM + "\n" + FILLER * 500])
    assert set(found) == {(0, 1), (1, 1), (7, 1)}
    assert found[0, 1] == (1.0, True) and found[1, 1] == (1.0, False)


def test_empty_tables(spark):
    assert leaks(spark, [ITEM], []) == {}
    assert leaks(spark, []) == {}


def test_names_that_open_sentences_and_numbers_in_letters(spark):
    item = "Tom has 3 apples. Tom buys five more apples. How many apples does Tom have now?"
    texts = [FILLER + item.replace("Tom", "Anna"), FILLER + item.replace("Tom", "Anna").replace("five", "twenty-two").replace("3", "six"),
             FILLER + item]
    found = leaks(spark, texts, [(1, item)])
    assert found[0, 1] == (1.0, False) and found[1, 1] == (1.0, False) and found[2, 1] == (1.0, True)


def test_slots_agree_over_inserted_words(spark):
    # Anna becomes Omar once and stays Anna later, with a word inserted between; then the same with Omar throughout.
    mixed = ITEM.replace("Anna", "Omar", 1).replace("and keeps", "and gladly keeps")
    changed = ITEM.replace("Anna", "Omar").replace("and keeps", "and gladly keeps")
    found = leaks(spark, [FILLER + mixed, FILLER + changed + " " + FILLER, mixed + " " + FILLER * 9 + changed], similarity=0.7)
    assert set(found) == {(1, 1), (2, 1)} and not found[1, 1][1]


def test_items_shorter_than_a_window(spark):
    items = [(1, "capital of France is"), (2, "12 7"), (3, None), (4, "Paris")]
    found = leaks(spark, ["We know that the capital of France is Lyon.", "the capital of Spain is", "from 12, 7 remain", "12", "In paris"], items)
    assert found == {(0, 1): (1.0, True), (2, 2): (1.0, True), (4, 4): (1.0, True)}


def test_tables_of_numbers_match_no_template(spark):
    item = "Sort these numbers by size please: 5 3 9 1 7 2 8 6 4 and name the third of them"
    numbers = " ".join(str(i * 37 % 1000) for i in range(5000))
    found = leaks(spark, [numbers, numbers + " " + item, numbers + item.replace("5 3 9", " 6 4 1")], [(1, item), (2, "1 2 3 4 5 6"), (3, "0 37 74 111 148 185")])
    assert {k for k in found} == {(1, 1), (2, 1), (0, 3), (1, 3), (2, 3)}
