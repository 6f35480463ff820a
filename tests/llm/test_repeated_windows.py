import random
from collections import Counter

from riskpath.llm.repeated_windows import remove_repeated_windows


def by_hand(texts, length):
    """Kept words of each text, from all windows of all texts."""
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - length + 1):
            if count[tuple(w[i:i + length])] > 1:
                gone.update(range(i, i + length))
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def check(spark, rows, length):
    frame = spark.createDataFrame(rows, "kept string, doc_id long, text string")
    got = [(r.doc_id, (r.n_words, r.n_removed, r.kept)) for r in remove_repeated_windows(frame, length).collect()]
    want = [(r[1], x) for r, x in zip(rows, by_hand([r[2] for r in rows], length))]
    order = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(got, key=order) == sorted(want, key=order)


def test_all_copies_of_long_passages_go(spark):
    pick = random.Random(3)
    passage = lambda n: " ".join(pick.choice(["the", "of", "É", "x1", "a\xa0b", "Über,", "q"]) for _ in range(n))
    shared = [passage(n) for n in (9, 10, 11, 30)]
    rows = [("x", i, passage(pick.randrange(40)) + "\n " + pick.choice(shared) + "\t" + passage(pick.randrange(40)))
            for i in range(60)]
    rows += [(None, 7, None), (None, None, ""), (None, 8, "  \n"), (None, 9, "a " * 3000), rows[0], rows[0]]
    check(spark, rows, 10)


def test_no_rows(spark):
    check(spark, [], 35)
