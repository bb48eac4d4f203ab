"""Runs of repeated words, against comparing all words at all distances."""

import hashlib
import random

import numpy as np

from pricelake.llm.jobs import digest_periodic_runs
from pricelake.llm.periodic_runs import find_periodic_runs, find_runs
from tests.llm.frames import no_documents, odd_documents


def all_runs(words, min_exponent, min_length):
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        at = period
        while at < len(words):
            start = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            run = (start - period, at - start + period)
            if run[1] >= max(min_length, min_exponent * period):
                found.setdefault(run, period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_random_words():
    rng = random.Random(3)
    for _ in range(4000):
        kinds, words = rng.choice([1, 2, 3, 5]), []
        while len(words) < rng.randint(0, 90):
            words += [rng.randrange(kinds) for _ in range(rng.randint(1, 9))] * rng.randint(1, 7)
            del words[len(words) - rng.randint(0, 2):]
        exponent, length = rng.choice([(4, 6), (3, 2), (2, 2)])
        assert find_runs(np.array(words, np.int64), exponent, length) == all_runs(words, exponent, length)


def test_runs_of_long_repetitions():
    words = np.tile(np.arange(30_000), 5)
    words[:7] = -1
    assert find_runs(words) == [(0, 7, 1), (7, 149_993, 30_000)]
    assert find_runs(np.zeros(100_000, np.int64)) == [(0, 100_000, 1)]


def test_texts_keep_one_period(spark):
    looped = spark.createDataFrame([(30, "so on we go we\ngo we go we go we stop x x x x x x")], "doc_id long, text string")
    docs = odd_documents(spark).select("doc_id", "text").union(looped)
    rows = {r["doc_id"]: r for r in find_periodic_runs(docs).collect()}
    assert [tuple(r) for r in rows[30]["runs"]] == [(1, 9, 2), (11, 6, 1)]
    assert rows[30]["collapsed"] == "so on we go stop x"
    assert rows[3]["n_words"] == rows[4]["n_words"] == 0 and rows[3]["collapsed"] == ""
    assert rows[6]["runs"] == [] and rows[6]["n_words"] == 30_000
    assert find_periodic_runs(odd_documents(spark)).count() == odd_documents(spark).count()
    assert find_periodic_runs(no_documents(spark)).count() == 0


def test_digest(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b c c c c c c c c"), (2, None)], "doc_id long, text string")
    first, second = digest_periodic_runs(docs).orderBy("doc_id").collect()
    of = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(first) == (1, 2, 0, 8, 2, 4000, of("0,8,2\n8,8,1\n"), of("a b c"))
    assert tuple(second) == (2, 0, None, None, None, None, of(""), of(""))
