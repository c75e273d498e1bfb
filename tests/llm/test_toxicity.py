import random

from tests.llm.rows import documents, sentence
from wayfare.llm.toxicity import Lexicon, evidence, fold, learn_lexicon, score_texts

# Made-up insults, so that nothing but the labels can tell them.
INSULTS = ["grobnik", "flumperish", "zarkle"]


def test_folding():
    # Made up: look-alike letters, digits for letters, accents, plain numbers.
    assert fold("Grоbnιk GR0BN1K gröbnïk 2015 $5 $ß").split() == ["grobnik", "grobnik", "grobnik", "sss"]


def test_exceptions_and_longest_entry():
    automaton = Lexicon({"clown": 3.0, "clow": 9.0}).automaton()
    assert evidence(automaton, "such a clown") > 0 == evidence(automaton, "a clown fish")
    assert evidence(automaton, "clown") == evidence(Lexicon({"clown": 3.0}).automaton(), "clown")
    assert evidence(Lexicon({}).automaton(), "clown") == 0


def test_held_out_accuracy(spark):
    rng = random.Random(5)
    texts, toxic = [], []
    for i in range(600):
        words = sentence(i, 60).split()
        toxic.append(int(i % 5 == 0))
        if toxic[-1]:
            for _ in range(3):
                words.insert(rng.randrange(60), rng.choice(INSULTS) + rng.choice(["", "s", "ed"]))
        texts.append(" ".join(words))
    docs = documents(spark, texts + [None, "", "word " * 50_000], extra="score2")
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic[:400])] + [(None, 1), (3, None)], "doc_id long, toxic int")
    lexicon = learn_lexicon(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in score_texts(docs, lexicon).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic[i]) for i in range(400, 600))
    assert all(scores[i] < 0.5 for i in (600, 601, 602))


def test_no_labels(spark):
    docs = documents(spark, ["a", None])
    lexicon = learn_lexicon(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert lexicon.weights == {} and all(r["score"] < 0.5 for r in score_texts(docs, lexicon).collect())
