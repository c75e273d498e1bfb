from tests.llm.rows import documents, sentence
from wayfare.llm.decontamination import common_subsequence, find_benchmark_items

ITEMS = [sentence(i, n) for i, n in enumerate([16, 40, 70, 25, 33])]


def found(spark, docs, items=None, **settings):
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in enumerate(items or ITEMS)] + [(90, None, 0), (91, "  ", 0), (92, "?! ... -", 0)],
                                      "item_id long, text string, doc_id int")
    return {(r["doc_id"], r["item_id"]) for r in find_benchmark_items(spark, docs, benchmark, **settings).collect()}


def test_copies_and_paraphrases(spark):
    clean = [f"clean{i} " + sentence(100 + i, 200).replace("a", "o") for i in range(80)]
    put = lambda i, text, at: " ".join(clean[i].split()[:at] + [text] + clean[i].split()[at:])
    # Every fifth word changed, the end kept: made up to stand for a paraphrase.
    words = ITEMS[1].split()
    rewritten = " ".join(f"other{i}" if i % 5 == 2 and i < 35 else w for i, w in enumerate(words))
    texts = clean + [put(0, ITEMS[0] + " ?! ... -", 17), put(1, ITEMS[2].upper() + "!", 50), put(2, rewritten, 130), ITEMS[3], None, "",
                     put(4, ITEMS[4], 31) + " " + ITEMS[0], put(5, " ".join(ITEMS[1].split()[:12]), 9)]
    docs = documents(spark, texts, extra="item_id").repartition(3)
    wanted = {(80, 0), (81, 2), (82, 1), (83, 3), (86, 4), (86, 0)}
    assert found(spark, docs) == wanted
    assert found(spark, docs.union(docs), items_at_once=2) == wanted


def test_item_in_a_third_of_all_documents(spark):
    # Made up: on either side of each copy stands a word that tells far more than the item's own.
    rare = [" ".join(f"rare{i}x{j}" for j in range(4)) + " " + sentence(300 + i, 12) for i in range(25)]
    texts = [sentence(400 + i, 120) for i in range(300)]
    for i in range(100):
        word = f"rare{i // 4}x{i % 4}"
        texts[3 * i] += f" {word} {ITEMS[1]} {word} " + sentence(800 + i, 40)
    assert found(spark, documents(spark, texts, extra="item_id"), [ITEMS[1], *rare]) == {(3 * i, 0) for i in range(100)}


def test_thousands_of_items(spark):
    items = [sentence(1000 + i, 15 + i % 30) for i in range(2000)]
    texts = [" ".join(f"{items[i]} {sentence(5000 + i, 20)}" for i in range(first, 2000, 200)) for first in range(100)]
    assert found(spark, documents(spark, texts, extra="item_id"), items) == {(i % 200, i) for i in range(2000) if i % 200 < 100}


def test_empty_tables(spark):
    docs = documents(spark, ["some text", None])
    assert found(spark, docs.limit(0)) == set() == found(spark, docs, [""])


def test_common_subsequence():
    masks = {1: 0b001, 2: 0b010, 3: 0b100}
    assert common_subsequence(masks, 3, [9, 1, 3, 2, 9, 3]) == 3 and common_subsequence(masks, 3, [3, 2, 1]) == 1
