import random
import re

import numpy as np
import xxhash

from riskpath.llm import simhash


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(fingerprints):
    """Smallest index reachable over links of two bits, by brute force."""
    close = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
    group = np.arange(len(fingerprints))
    while True:
        least = np.where(close, group, len(group)).min(axis=1)
        if (least == group).all():
            return group
        group = least


def test_fingerprint_equals_plain_counting():
    for text in ("", " \t ", "One", "Ünder a B", "a  b\tc\nd a b c d", "x" * 9000 + " y z", "same same " * 500):
        assert simhash.fingerprint(text.encode()) == _plain_fingerprint(text)


def test_close_values_share_a_chain():
    pick = random.Random(5)
    pairs = [(i, j) for i in range(64) for j in range(i, 64)]
    masks = simhash._chain_masks()
    for i, j in pairs:
        a = pick.getrandbits(64)
        differ = (1 << i) | (1 << j)
        assert any(a & m == (a ^ differ) & m for m in masks)


def test_groups_equal_brute_force(spark):
    pick = random.Random(3)
    values = [pick.getrandbits(64) for _ in range(150)]
    for _ in range(300):  # chains and clusters of close values
        values.append(pick.choice(values) ^ (1 << pick.randrange(64)) ^ (pick.randrange(2) << pick.randrange(64)))
    values = np.array(sorted(set(values)), dtype=np.uint64)
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    group = np.arange(len(values))
    links = [(place[r.a], place[r.b]) for r in simhash.close_fingerprints(frame).collect()]
    assert all(int(values[a] ^ values[b]).bit_count() <= 2 for a, b in links)
    while True:
        before = group.copy()
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if (before == group).all():
            break
    assert (group == _groups(values)).all()


def test_documents_in_groups(spark):
    pick = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    base = [pick.choices(words, k=pick.randrange(1, 90)) for _ in range(25)]
    rows = [(100 + i, " ".join(w)) for i, w in enumerate(base)]
    for i in range(60):  # near copies with one other word
        near = list(pick.choice(base))
        near[pick.randrange(len(near))] = pick.choice(words)
        rows.append((200 + i, " ".join(near)))
    rows += [(7, None), (8, ""), (9, " \n"), (None, "w1 w2"), (100, rows[0][1]), (100, rows[0][1]), (3, "W1 w2")]
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, n long, component string")
    fingerprints = np.array([_plain_fingerprint(t) for _, t in rows], dtype=np.uint64)
    group = _groups(fingerprints)
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in set(group)}
    expected = sorted((str(r[0]), f"{f:016x}", least[g]) for r, f, g in zip(rows, fingerprints, group))
    got = simhash.near_duplicates(docs).withColumn("fingerprint", simhash.as_hex("fingerprint")).collect()
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == expected
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
