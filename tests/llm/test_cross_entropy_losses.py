"""Losses of the two language models against plain counting of every word and pair."""

import math
import random
from collections import Counter

import pytest

from sightline.llm.cross_entropy import PRIOR, SMOOTHING, cross_entropy_difference


def counted(texts):
    words, pairs = Counter(), Counter()
    for text in texts:
        tokens = text.split()
        words.update(tokens)
        pairs.update(zip(tokens, tokens[1:]))
    return words, pairs


def mean_losses(text, sides):
    """Mean loss per word of a text under each side, from the counts of the side's other texts."""
    own = counted([text])
    counts = [counted(side) for side in sides]
    totals, known = [c[0].total() for c in counts], len(set(counts[0][0]) | set(counts[1][0]))
    others = []
    for side in counts:
        member = all(have[k] >= n for have, mine in zip(side, own) for k, n in mine.items())
        others.append([{k: have[k] - n * member for k, n in mine.items()} for have, mine in zip(side, own)])
    tokens, sums = text.split(), [0.0, 0.0]
    for i, word in enumerate(tokens):
        share = (sum(o[0][word] for o in others) + 1) / (sum(totals) + known + 1)
        for s, (words, pairs) in enumerate(others):
            likely = (words[word] + PRIOR) / (totals[s] * share + PRIOR)
            chance = share * likely
            if i:
                before, pair = tokens[i - 1], (tokens[i - 1], word)
                pair_share = (sum(o[1][pair] for o in others) + SMOOTHING * share) / (sum(o[0][before] for o in others) + SMOOTHING)
                chance = pair_share * (pairs[pair] + PRIOR * likely) / (words[before] * pair_share + PRIOR)
            sums[s] -= math.log(chance)
    return [x / len(tokens) for x in sums]


@pytest.mark.parametrize("own_background", [False, True])
def test_losses_equal_plain_counts(spark, own_background):
    rng = random.Random(3)
    # Made-up words; the sides prefer different ones.
    texts = lambda words, n: [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(n)]
    target, background = texts("abcdefgh", 30), texts("efghijklmn", 40)
    docs = [*target[:5], *background[:5], *texts("abxyz", 5), "a", "new", "a a a a"]
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    got = cross_entropy_difference(frame(docs), frame(target), None if own_background else frame(background)).collect()
    assert len(got) == len(docs)
    for row in got:
        want = mean_losses(docs[row.doc_id], [target, docs if own_background else background])
        assert (row.target_loss, row.background_loss) == pytest.approx(want, rel=1e-9)
        assert row.difference == pytest.approx(want[0] - want[1], abs=1e-9)
