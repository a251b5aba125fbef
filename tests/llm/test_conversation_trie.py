"""The trie against counting every prefix of every conversation."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from paymetrics.llm.conversation_trie import ZFastTrie, build_trie, collect_turns, prefixes, two_fattest


def by_counting(conversations: dict[int, tuple]) -> set[tuple]:
    """Every prefix as (smallest id, depth, parent's smallest id, conversations, ends, children, leaves, saved bytes)."""
    members, children = defaultdict(list), defaultdict(set)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(name)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    below = lambda node: [other for other in members if other[: len(node)] == node]
    size = lambda node: len(node[-1][1].encode()) if node else 0
    return {
        (
            min(names), len(node), min(members[node[:-1]]) if node else None, len(names), sum(conversations[name] == node for name in names), len(children[node]),
            sum(not children[other] for other in below(node)), sum((len(members[other]) - 1) * size(other) for other in below(node)),
        )
        for node, names in members.items()
    }


def test_two_fattest_equals_trying_all():
    power = lambda number: number & -number
    for low in range(40):
        for high in range(low + 1, 41):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=power)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=12), min_size=1, max_size=25))
def test_task_trie_counts_every_prefix(texts):
    trie, counts = ZFastTrie(), defaultdict(int)
    for name, text in enumerate(texts):
        ids = prefixes([("user", letter) for letter in text])
        trie.insert(ids, [0, *(1 for _ in text)], (name, ids[-1]))
        for prefix in ids:
            counts[prefix] += 1
    assert {row[0]: row[4] for row in trie.nodes()} == counts


def test_all_nodes(spark):
    # Made-up chat turns for the test, with copies, shared beginnings and a very long conversation.
    turn = lambda *texts: tuple(("user" if at % 2 == 0 else "assistant", text) for at, text in enumerate(texts))
    conversations = {
        1: turn("hi", "hello", "é?"), 2: turn("hi", "hello"), 3: turn("hi", "hello", "é?"), 4: turn(), 5: turn("hi"), 6: turn("", ""), 7: turn("bye"),
        8: turn(*["again"] * 300), 9: turn(*["again"] * 200, "stop"), 10: turn("hi", "no"), 11: turn("hi", "hello", "é?"),
    }
    schema = "conv_id long, messages array<struct<role string, text string>>, depth int"
    table = spark.createDataFrame([(name, list(turns) or None, 7) for name, turns in conversations.items()] + [(None, [("user", "lost")], 7)], schema)
    trie = build_trie(table.repartition(4))
    found = trie.nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_ends", "n_children", "n_leaves", "saved_bytes").collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == by_counting(conversations)
    assert trie.ends.count() == len(conversations)


def test_repeated_rows_and_text_ids(spark):
    rows = [("b", [("user", "x")]), ("b", [("user", "x")]), ("b", [("user", "y")]), ("a", [(None, None), None])]
    trie = build_trie(spark.createDataFrame(rows, "conv_id string, messages array<struct<role string, text string>>"))
    found = {(row.conv_id, row.depth, row.n_convs, row.n_children, row.n_leaves, row.saved_bytes) for row in trie.nodes.collect()}
    assert found == {("a", 0, 4, 3, 3, 1), ("b", 1, 2, 0, 1, 1), ("b", 1, 1, 0, 1, 0), ("a", 1, 1, 0, 1, 0)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert build_trie(collect_turns(empty)).nodes.count() == 0


def test_turns_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "user", "b"), (None, 0, "user", "d")]
    found = {row.conv_id: [tuple(one) for one in row.messages] for row in collect_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found == {1: [("", "a"), ("user", ""), ("user", "b"), ("user", "c")], None: [("user", "d")]}
