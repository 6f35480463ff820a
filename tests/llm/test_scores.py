import random
from collections import Counter
from math import log10

from riskpath.llm.quality import features_of, fit_quality, score_quality
from riskpath.llm.suffix_tree import score_texts


def test_quality_of_texts_held_out(spark):
    pick = random.Random(2)
    word = lambda: "".join(pick.choice("abcdeilnorst") for _ in range(pick.randrange(2, 9)))
    good = lambda: " ".join(word() for _ in range(pick.randrange(5, 200))) + "."
    bad = lambda: pick.choice([" ".join(word() + "!!" for _ in range(40)).upper(), (word() + " ") * 30])
    rows = [(i, good() if i % 2 else bad(), i % 2, "x") for i in range(600)]
    odd = [(1000, None, None, None), (1001, "", None, None), (None, "a b", None, None), (1002, "a" * 90_000, None, None)]
    docs = spark.createDataFrame(rows + odd + rows[:2], "doc_id long, text string, quality int, features string")
    featured = docs.withColumn("features", features_of("text"))
    labels = docs.select("doc_id", "quality").where("doc_id < 400 or doc_id is null")
    model = fit_quality(featured.drop("quality"), labels)
    got = score_quality(featured, model).where("doc_id between 400 and 999").collect()
    assert sum((r.score >= 0.5) == r.quality for r in got) >= 0.97 * len(got)
    scored = score_quality(featured, model).collect()
    assert len(scored) == 606 and all(0 <= r.score <= 1 for r in scored)
    unlabelled = fit_quality(featured.drop("quality"), labels.limit(0))
    assert {r.score for r in score_quality(featured, unlabelled).collect()} == {0.5}


def test_context_helps_on_texts_held_out(spark):
    pick = random.Random(6)
    words = {"der": ["Haus", "Baum", "weg"], "the": ["house", "tree", "way"]}
    text = lambda article: " ".join(f"{article} {pick.choice(words[article])}" for _ in range(pick.randrange(1, 60)))
    rows = [(i, text(pick.choice(["der", "the"])), i % 7 == 0, 0) for i in range(400)]
    rows += [(900, None, False, 0), (901, "", True, 0), (902, "never seen \n words", True, 0), (None, "the", False, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, n_tokens int")
    got = {r.doc_id: r for r in score_texts(docs).collect()}
    tokens = {r[0]: [w.lower() for w in (r[1] or "").encode().split()] + [None] for r in rows}
    count = Counter(w for r in rows if not r[2] for w in tokens[r[0]])
    total = sum(count.values())
    for doc, r in got.items():
        assert r.train_tokens == total and r.n_tokens == len(tokens[doc])
        assert r.n_known == sum(w in count for w in tokens[doc])
        base = sum(log10((count[w] + 1) / (total + len(count) + 1)) for w in tokens[doc])
        assert abs(r.base_score - base) < 1e-9
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert score_texts(docs.limit(0)).count() == 0


def test_rare_contexts_count_in_a_large_corpus(spark):
    rows = [(i, "so it goes " * 4000, False) for i in range(60)]
    rows += [(100 + i, "zub nim", False) for i in range(60)]
    rows += [(200 + i, "ka lo mi" if i % 2 else "ke lo mu", False) for i in range(400)]
    rows += [(900, "zub nim", True), (901, "ka lo mi", True), (902, "ka lo mu", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r for r in score_texts(docs).where("held_out").collect()}
    assert got[900].score > got[900].base_score + 6  # one word tells the next
    assert got[901].score > got[902].score + 0.5  # only two words together do
