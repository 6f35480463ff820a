import random

from riskpath.llm.jaccard_join import keep_representatives, near_duplicates


def shingles_of(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows):
    """Set sizes and least reachable ids, from all pairs."""
    sets, group = [shingles_of(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), least[g] if s else r[0]) for r, s, g in zip(rows, sets, group)]


def test_groups_are_those_of_all_pairs(spark):
    pick = random.Random(4)
    passage = lambda n: [pick.choice("abcdefghijklmnop") * pick.randrange(1, 4) for _ in range(n)]
    line, rows = passage(12), []
    for family in range(12):
        text = passage(pick.choice([3, 6, 30, 80, 200]))
        for _ in range(pick.choice([1, 2, 12])):
            if pick.random() < 0.7:  # a chain of edits, so that ends of a group may differ much
                text = list(text)
                text[pick.randrange(len(text))] = "edit"
            rows.append((len(rows) * 7 % 101, " ".join(text + line * pick.randrange(2)).title()))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "One two"), (204, "one TWO"), (None, "one two"),
             (None, "alone here"), (205, "w " * 2000), (206, "w w w w w w"), rows[0], rows[0]]
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, set_key string")
    order = lambda x: tuple((v is None, v or 0) for v in x)
    want = by_hand(rows)
    assert sorted(map(tuple, near_duplicates(frame).collect()), key=order) == sorted(want, key=order)

    kept = [-1 if r.doc_id is None else r.doc_id for r in keep_representatives(frame).collect()]
    assert sorted(kept) == [-1, -1, *sorted({w[0] for w in want if w[0] is not None and w[0] == w[2]})]


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
