"""The trie of conversation beginnings against one built turn by turn. All turns are made up for the tests."""

import collections
import hashlib
import random
import re

from pitchlake.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """Node rows for ``{conv_id: [(role, text), ...]}``."""
    members = collections.defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * words
    return sorted((
        convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), children[path], leaves[path], saved[path],
        hashlib.sha256(",".join(str(c) for c in convs if len(conversations[c]) == len(path)).encode()).hexdigest())
        for path, convs in members.items())


def _conversations(turns):
    """Turns (conv_id, turn, role, text) as lists by conversation, in order."""
    found = collections.defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        found[conv].append((role or "", text or ""))
    return dict(found)


def _nodes(spark, turns, ids=None):
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, words string").repartition(3)
    more = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(map(tuple, prefix_trie.trie_nodes(prefix_trie.keyed_turns(table), more).select(*COLUMNS).collect()))


def test_nodes_equal_a_trie_built_turn_by_turn(spark):
    rng = random.Random(2)
    said = ["hi there", "yes", "no  no", "", None, "　x y\n", "tell me more about it"]
    turns = [(conv, n, rng.choice(["user", "assistant", None]) if n > 2 else "user", rng.choice(said[: 2 + n]))
             for conv in range(-3, 260) for n in range(rng.choice([1, 2, 3, 5, 9]))]
    turns += [(conv, n, "user", f"again {n}") for conv in range(1000, 1400) for n in range(4)]  # one common conversation
    turns += [(5000 + conv, n, "user", "long" if n < 70 else f"{conv}") for conv in range(3) for n in range(80 + conv)]
    turns += [(6000, None, "user", "first"), (6000, 1, "b", "x"), (6000, 1, "a", "x"), (6000, 1, "a", "x")]
    conversations = _conversations(turns) | {7000: [], -50: []}
    assert _nodes(spark, turns, [*conversations, 7000, None]) == plain_trie(conversations)


def test_one_conversation_and_none(spark):
    assert _nodes(spark, []) == []
    assert _nodes(spark, [(None, 1, "user", "x")]) == []
    assert _nodes(spark, [], [4, 2]) == plain_trie({2: [], 4: []})
    assert _nodes(spark, [(4, 1, "user", "a b")]) == plain_trie({4: [("user", "a b")]})
