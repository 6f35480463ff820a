import random

from pyspark.sql import functions as F

from riskpath.llm.spelling import group_variants, words_of


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _brute_force(counts, least=7):
    known = {w: n for w, n in counts.items() if len(w) >= least and n >= 2}
    near = {w: [x for x in known if _one_edit(w, x)] for w in known}
    best = {w: min(x, key=lambda v: (-known[v], v)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if known[b] >= 10 * known[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}


def test_variants_equal_brute_force(spark):
    pick = random.Random(4)  # made-up words over few letters, so that many are one edit apart
    letters = "abcéz"
    counts = {"".join(pick.choices(letters, k=pick.randrange(6, 10))): pick.choice([1, 2, 3, 30, 400])
              for _ in range(250)}
    for word in list(counts)[:120]:
        i = pick.randrange(len(word))
        counts.setdefault(word[:i] + pick.choice(["", "a", "zé"]) + word[i + 1:], pick.choice([2, 5, 45]))
    counts |= {"aaaaaaaa": 3000, "aaaaaaa": 200, "aaaaaaab": 15, "aaaaaab": 2}  # forms of forms
    words = (spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, times int, near string")
             .withColumn("i", F.explode(F.sequence(F.lit(1), "times"))))
    rows = words.unionByName(words.limit(2).withColumn("word", F.lit(None).cast("string")))
    got = group_variants(rows).collect()
    assert len(got) == len({r.word for r in got})
    assert {tuple(r) for r in got} == _brute_force(counts)
    assert group_variants(rows.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Straßenbahn, ABCDEFÉ1abcdefg short łabcdefgh", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(words_of(F.col("text"))).collect()
    assert [r[0] for r in got] == [["straßenbahn", "abcdefÉ", "abcdefg", "abcdefgh"], [], None]
