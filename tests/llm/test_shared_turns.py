"""Shared beginnings and repair of conversations against brute force.

All turns below are made up for the tests.
"""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from sightline.llm import prefix_trie, turn_repair
from sightline.llm.ordered_digests import ordered_digests

SCHEMA = "conv_id long, turn long, role string, text string, id long, depth string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def brute_trie(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def total(path):
        below = [total(p) for p in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *total(p),
             sha(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(p)))) for p, m in members.items()}


@pytest.mark.parametrize("shard_turns", [4, 40, prefix_trie.SHARD_TURNS])
def test_trie_matches_brute_force(spark, shard_turns):
    rng = random.Random(8)
    common = [("system", "x" * 9), ("user", "hello"), ("assistant", "")]
    convs = {c: common[:rng.randint(0, 3)] + [(rng.choice("ua"), rng.choice(["a", "bb", "é🙂"])) for _ in range(rng.randint(0, 4))] for c in range(300)}
    convs |= {c: convs[7] for c in range(400, 500)} | {900: [("user", str(i)) for i in range(200)]}
    rows = [(c, None if i == 0 else i, role, text or None, 1, "k") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", 1, "k")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*convs, *convs, None]], "conv_id long")
    got = prefix_trie.prefix_trie(turns, ids, shard_turns).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_trie(convs)


def cheapest(turns: str) -> tuple[int, str]:
    """Least (cost, edits) by a search over all edits in order of their cost and letters."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        tail = roles[-1:]
        if at == len(turns) and (not roles or tail == "a"):
            return cost, edits
        if (at, tail) in done:
            continue
        done.add((at, tail))
        fits = {"": "su", "s": "u", "u": "a", "a": "u"}[tail]
        options = [(2, "I", at, r) for r in fits if r != "s"]
        if at < len(turns):
            turn = turns[at]
            options.append((3, "D", at + 1, ""))
            if turn != "x":
                options += [(2 + turn.isupper(), "R", at + 1, r) for r in fits if r != "s"]
                options += [(int(turn.isupper()), "K", at + 1, r) for r in fits if r == turn.lower()]
        for more, edit, after, role in options:
            heapq.heappush(queue, (cost + more, edits + edit, after, role or tail))
    raise AssertionError("no edits complete the conversation")


def test_edits_match_an_exhaustive_search():
    rng = random.Random(3)
    for _ in range(3000):
        turns = "".join(rng.choice("xsuaoSUAO" if rng.random() < 0.5 else "ua") for _ in range(rng.randint(1, 14)))
        edits = turn_repair.best_edits(turns)
        assert (turn_repair.edits_cost(turns, edits), edits) == cheapest(turns), turns
        cuts = sorted({0, len(turns), *rng.sample(range(len(turns)), min(2, len(turns)))})
        blocks = [turns[a:b] for a, b in zip(cuts, cuts[1:])]
        ends = turn_repair.crossings([turn_repair.costs_from(b, list(turn_repair.STATES)) for b in blocks])
        assert "".join(turn_repair.best_edits(b, s, e) for b, s, e in zip(blocks, [0, *ends], ends)) == edits


def test_repaired_conversations(spark, monkeypatch):
    rows = [
        (1, None, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Good day."), (1, 5, "user", "And?  "),
        (2, 1, "user", "One."), (2, 1, "user", "One."), (2, 2, "assistant", None), (2, 3, "assistant", "Tw"),
        (3, 1, None, "Who?"), (4, 1, "assistant", " \t"), (None, 1, "user", "Lost."),
        *[(5, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(20) if i != 7],
    ]
    turns = spark.createDataFrame([(*r, 1, "k") for r in rows], SCHEMA).repartition(3)
    results = []
    for size in (turn_repair.BLOCK_TURNS, 3):
        monkeypatch.setattr(turn_repair, "BLOCK_TURNS", size)
        report, repaired = turn_repair.repair_conversations(turns)
        by_conv = defaultdict(list)
        for r in sorted(repaired.collect()):
            by_conv[r.conv_id].append((r.role, r.text))
        results.append(({r.conv_id: tuple(r)[1:] for r in report.collect()}, dict(by_conv)))
    assert results[0] == results[1]
    report, repaired = results[0]
    assert report == {1: (2, 0, 0, 0, 0, 2, "KKKKI"), 2: (0, 1, 1, 1, 2, 7, "KDDK"), 3: (0, 0, 0, 0, 0, 3, "D"), 4: (0, 1, 0, 0, 0, 3, "D"),
                      5: (1, 0, 0, 0, 1, 2, "K" * 7 + "I" + "K" * 12)}
    assert repaired[2] == [("user", "One."), ("assistant", "Tw")] and 3 not in repaired
    assert repaired[1][-1] == ("assistant", "") and repaired[5][7] == ("assistant", "")


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(none).count() == 0
    assert [f.count() for f in turn_repair.repair_conversations(none)] == [0, 0]


def test_digests_of_ordered_texts(spark):
    rows = [(k, i, None if i == 3 else f"{k}-{i}") for k in (1, 2, 3) for i in range(k * 5)] + [(None, 1, "x")]
    got = ordered_digests(spark.createDataFrame(rows, "k int, i int, t string").repartition(4), "k", ["i"], "t", ";").collect()
    assert {r.k: r.digest for r in got} == {k: sha(";".join("" if i == 3 else f"{k}-{i}" for i in range(k * 5))) for k in (1, 2, 3)}
