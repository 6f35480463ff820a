import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from riskpath.llm.packing import SpacedEncoder, deal, pack_documents

TEXTS = [None, "", " ", "One two  three\n four ", "a" * 3000, "é ß x  y don't 12,5\t\n\n z", "x <|endoftext|> y",
         "ends with space ", "w " * 5000 + "w", "日本語 テキスト 🙂 🙂"]


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_give_back_every_document(spark):
    rows = [(i % 9, t, 7) for i, t in enumerate(TEXTS * 6)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int"), room=256).collect()
    sequences, documents = defaultdict(list), defaultdict(int)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and 0 < p.length <= 256
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id] += p.length
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 256
    used = sum(p.length for p in pieces)
    assert len(sequences) * 256 - used < 256 * spark.sparkContext.defaultParallelism
    size = lambda t: len(tokenizer().encode(t or "", add_special_tokens=False).ids) + 1
    want = defaultdict(int)
    for doc, text, _ in rows:
        want[doc] += size(text)
    assert documents == want
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_ids_are_those_of_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encode = SpacedEncoder(file.read(), keep=5)
    for text in TEXTS[1:] * 2:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer().encode(text, add_special_tokens=False).ids


def test_costs_are_even():
    lengths = np.array([900, 700, 650, 300, 200, 120, 100, 90, 12] * 20)
    places = deal(lengths, 1024, 64)
    cost, covered = defaultdict(float), defaultdict(int)
    for doc, _, length, sequence, _ in places:
        cost[sequence] += length + length**2 / 384
        covered[doc] += length
    assert [covered[i] for i in range(len(lengths))] == lengths.tolist()
    assert max(cost.values()) < 2.5 * min(cost.values())
    assert zlib.crc32(repr(places).encode()) == zlib.crc32(repr(deal(lengths, 1024, 64)).encode())
