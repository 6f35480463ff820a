import numpy as np

from riskpath.llm.corpus_counts import Corpus, packed, unpacked


def test_numbers_of_every_width():
    for numbers in ([], [0, 1, -1], [127, -127], [128], [2**31], [-2**40, 5], [2**63 - 1, -2**63]):
        assert unpacked(packed(np.array(numbers, dtype=np.int64))).tolist() == numbers


def test_counts_beyond_32_bits(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "doc_id long, text string")
    huge = lambda table: (np.full(len(table), 7, dtype=np.uint64), np.full(len(table), 2**31))
    told = Corpus(docs).totals(huge).collect()
    assert [unpacked(r.totals).tolist() for r in told] == [[3 * 2**31]]
    asked = Corpus(docs).totals(huge, bits=32, least=3 * 2**31 + 1).collect()
    assert [unpacked(r.totals).tolist() for r in asked] == [[0]]
