import random
import re

from riskpath.llm.decontaminate import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items):
    """Hit words and items of one text, from every pair of windows."""
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(13, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                if item_id is not None:
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words)


def check(spark, docs, items):
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_hit string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(((r.doc_id is None, r.doc_id, r.text or ""), (r.n_words, r.n_hit, r["items"], r.contaminated))
                 for r in contamination(frame, bench).collect())
    want = sorted(((d is None, d, t or ""), by_hand(t, items)) for d, t, _ in docs)
    assert got == want


def test_every_window_is_found(spark):
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "Über", "a"]
    passage = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    items = [(i, passage(n)) for i, n in enumerate([13, 14, 30, 60, 12, 7, 5, 4, 2])]
    items += [(20, items[2][1]), (None, passage(20)), (21, ""), (22, None), (23, "a " * 40)]
    docs = [(0, None, "x"), (1, "", None), (2, " .,; ", None), (3, "a " * 500, None), (3, passage(9), None)]
    for i in range(60):
        cut = words_of(pick.choice(items)[1])
        at = pick.randrange(0, max(1, len(cut) - 12))
        shared = " ".join(cut[at:at + pick.choice([11, 12, 13, 14, 40])])
        docs.append((10 + i % 50, f"{passage(pick.randrange(30))} {shared.upper()}. {passage(pick.randrange(300))}", None))
    check(spark, docs + docs[-5:], items)


def test_empty_tables(spark):
    check(spark, [], [(1, "a b c")])
    check(spark, [(1, "a b c", None)], [])
