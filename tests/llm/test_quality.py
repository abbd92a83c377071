import math
import random
import tracemalloc

import numpy as np
from corpus import documents

from contrail.llm.quality import N_TERMS, VoteParams, count_terms, fit, score_quality, spoil, train


VOCABULARY = """the of and to in that was for with from river bridge market letter winter garden morning station
village history question answer doctor teacher kitchen window mountain summer engine harbour paper council water
bread number street travel season weather building children""".split()


def words(rng: random.Random, n: int) -> list[str]:
    """Words that follow the spelling of a language, unlike words of random letters."""
    return rng.choices(VOCABULARY, k=n)


def shuffled_letters(text: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.sample(w, len(w))) for w in text.split())


def labelled_corpus(spark):
    """Made-up prose with labels: every fourth document is in capitals with marks behind each word."""
    rng = random.Random(8)
    texts = [" ".join(words(rng, rng.randint(20, 200))) for _ in range(400)]
    texts = [t if i % 4 else " ".join(w.upper() + "!!" for w in t.split()) for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    return texts, labels


def test_junk_that_no_label_shows(spark):
    texts, labels = labelled_corpus(spark)
    model = train(documents(spark, list(enumerate(texts))), labels)
    prose = [texts[i] for i in range(400) if i % 4][:40]
    trials = prose + [shuffled_letters(t, i) for i, t in enumerate(prose)] + [(" ".join(t.split()[:9]) + ". ") * 200 for t in prose]
    got = {r.doc_id: r.score for r in score_quality(documents(spark, list(enumerate(trials))), model).collect()}
    assert all(got[i] > 0.9 for i in range(40))
    assert sum(got[i] < 0.3 for i in range(40, 80)) >= 39 and all(got[i] < 0.3 for i in range(80, 120))


def test_scores_equal_a_vote_counted_one_by_one():
    rng = random.Random(2)
    good = [" ".join(words(rng, 40)) for _ in range(30)]
    sample = [(t, 1.0) for t in good] + [(bad, 0.0) for t in good for bad in spoil(t)]
    model = fit(np.array([count_terms(t) for t, _ in sample]), np.array([y for _, y in sample]), VoteParams(dimensions=8))
    trial = [*(" ".join(words(rng, 30)) for _ in range(5)), *spoil(good[0]), "", "x"]
    latent = model.embed(np.array([count_terms(t) for t, _ in sample])).tolist()
    for vector, score in zip(model.embed(np.array([count_terms(t) for t in trial])).tolist(), model.score(np.array([count_terms(t) for t in trial])), strict=True):
        votes = [math.exp(40 * (sum(a * b for a, b in zip(vector, other, strict=True)) - 1)) for other in latent]
        expected = sum(v * y for v, (_, y) in zip(votes, sample, strict=True)) / sum(votes)
        assert abs(score - expected) < 1e-4


def test_training_holds_the_counts_once():
    counts = np.random.default_rng(1).integers(0, 3, (2000, N_TERMS)).astype(np.float32)
    tracemalloc.start()
    fit(counts, np.arange(2000) % 2, VoteParams())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < counts.nbytes / 2


def test_odd_texts_and_repeated_rows(spark):
    texts, labels = labelled_corpus(spark)
    docs = documents(spark, list(enumerate(texts)))
    model = train(docs, labels)
    assert score_quality(docs.where("false"), model).count() == 0
    long = " ".join(words(random.Random(5), 300_000))
    assert len(long) > 1 << 20  # more than one piece
    odd = documents(spark, [(1, None), (2, ""), (3, " \n "), (4, long), (4, long), (5, "a" * 3_000_000)])
    got = sorted((r.doc_id, r.score) for r in score_quality(odd, model).collect())
    assert [i for i, _ in got] == [1, 2, 3, 4, 4, 5] and got[3] == got[4] and got[3][1] > 0.9
    assert got[0][1] == got[1][1] and all(0 <= s <= 1 for _, s in got)


def test_terms():
    def differ(a, b):
        return np.flatnonzero(count_terms(a) != count_terms(b)).size

    assert not count_terms(None).any() and not count_terms("").any()
    assert differ("some words here", "some wodrs here") and not differ("ab cd ef", "ab cd ef")
