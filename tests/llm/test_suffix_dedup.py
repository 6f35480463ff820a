import random
from collections import Counter

from riskpath.llm.suffix_dedup import remove_repeated_strings


def by_hand(texts, length):
    """Kept bytes of each text, from all strings of all texts."""
    raw = [(t or "").encode() for t in texts]
    count = Counter(x[i:i + length] for x in raw for i in range(len(x) - length + 1))
    out = []
    for x in raw:
        gone = [False] * len(x)
        for i in range(len(x) - length + 1):
            if count[x[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        out.append((len(x), sum(gone), bytes(b for b, g in zip(x, gone) if not g)))
    return out


def check(spark, rows, length):
    frame = spark.createDataFrame(rows, "part string, doc_id long, text string")
    got = [(r.doc_id, (r.n_bytes, r.n_removed, bytes(r.kept))) for r in remove_repeated_strings(frame, length).collect()]
    want = [(r[1], x) for r, x in zip(rows, by_hand([r[2] for r in rows], length))]
    order = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(got, key=order) == sorted(want, key=order)


def test_edited_copies_lose_what_they_share(spark):
    pick = random.Random(8)
    text = lambda n: "".join(pick.choice("abcdeéß \n") for _ in range(n))
    original, rows = text(900), []
    for i in range(60):  # copies with a few changed characters, cut at any place
        copy = list(original[pick.randrange(300):pick.randrange(500, 900)])
        for _ in range(pick.randrange(5)):
            copy[pick.randrange(len(copy))] = "#"
        rows.append(("x", i, text(pick.randrange(90)) + "".join(copy) + text(pick.randrange(90))))
    rows += [("x", 100 + i, text(300)) for i in range(20)]
    check(spark, rows, 40)
    check(spark, rows, 133)


def test_odd_rows(spark):
    rows = [(None, 1, None), (None, None, ""), (None, 2, "a" * 3000), (None, 3, "ab" * 700), (None, 4, "b" * 39),
            (None, 5, "abcdefghijklm" * 60 + "x"), (None, 5, "é" * 50), (None, 5, "é" * 50)]
    check(spark, rows, 40)
    check(spark, [], 400)
