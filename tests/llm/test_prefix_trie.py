"""The trie of conversations against one built in plain Python. All turns are made up for the tests."""

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from retail_kpis.llm import prefix_trie


def trie(conversations):
    """Rows of the trie of {id: turns}."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)

    def saved(node):
        return (len(members[node]) - 1) * len(node[-1][1]) if node else 0

    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(n) == len(node) + 1 for n in below), len(childless), sum(map(saved, below)),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_equals_one_built_in_python(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_ROW", 3)
    draw = random.Random(7)
    turns = [("user", "hi"), ("user", "héllo 😀"), ("assistant", "hi"), ("", ""), ("userh", "i")]
    conversations = {c: [draw.choice(turns) for _ in range(draw.randint(0, 5))] for c in range(60)}
    conversations |= {c: turns[:3] for c in range(100, 150)} | {200: []}
    rows = spark.createDataFrame(list(conversations.items()), f"conv_id long, turns {prefix_trie.TURNS}").withColumn("key", F.lit("x"))
    assert Counter(map(tuple, prefix_trie.prefix_trie(rows.repartition(7)).collect())) == Counter(trie(conversations))
    assert prefix_trie.prefix_trie(rows.limit(0)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "assistant", "b"), (1, None, None, "first"), (1, 1, "user", None), (1, 1, "user", None), (None, 1, "user", "lost"),
            (2, 0, "user", "x" * 100_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("turns", F.lit(0))
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.gather_turns(turns).collect()}
    assert got == {1: [("", "first"), ("user", ""), ("user", ""), ("assistant", "b")], 2: [("user", "x" * 100_000)]}


def test_long_conversations_need_no_round_for_each_turn(spark, monkeypatch):
    rounds = []
    original = prefix_trie.work_dir
    monkeypatch.setattr(prefix_trie, "work_dir", lambda *a: rounds.append(original(*a)) or rounds[-1])
    turns = [("user", str(i)) for i in range(300)]
    conversations = {1: turns, 2: turns, 3: [*turns[:3], ("user", "no")], 4: turns[:2]}
    rows = spark.createDataFrame(list(conversations.items()), f"conv_id long, turns {prefix_trie.TURNS}")
    assert Counter(map(tuple, prefix_trie.prefix_trie(rows).collect())) == Counter(trie(conversations))
    assert spark.read.parquet(f"{rounds[0]}/nodes").agg(F.max("depth")).first()[0] == 3
