"""The manifest against a plain recursive one."""

import random
from hashlib import sha256

import pytest

from tests.llm.conftest import as_tuples
from transitlab.llm.manifest import dataset_manifest

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """The top digest, and for each leaf its siblings as (before, after) on every level."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % 16
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 16])))
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def expected(rows):
    """(key, leaf): subroot, root and path of every row; of repeated rows the first."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subroots, found = [], {}
    for name in names:
        own = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subroot, paths = tree([leaf(r) for r in own])
        subroots.append((subroot, own, paths))
    root, above = tree([s for s, *_ in subroots])
    for (subroot, own, paths), upper in zip(subroots, above):
        for row, path in zip(own, paths):
            found.setdefault((row[0], leaf(row)), []).append((subroot, root, path + upper))
    return found


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_a_recursive_one(make, levels):
    rng = random.Random(levels)
    rows = [(i, rng.choice(["big", "big", "big", "mid", "Ünï", None]), f"Text {i} 😀") for i in range(700)]
    rows += [(1000, "alone", "A"), (None, "big", "no id"), (5, "big", "again"), (7, "mid", None), (8, "mid", ""), (8, "mid", "")]
    docs = make([(i, text, source) for i, source, text in rows])
    docs = docs.selectExpr("*", "CASE WHEN doc_id % 5 = 0 THEN lower(text) ELSE text END AS now")
    got = as_tuples(dataset_manifest(docs, COLUMNS, received={"text": "now"}, levels=levels))
    want = expected(rows)
    assert len(got) == len(rows)
    original = {(i, leaf((i, s, t))): (i, s, t) for i, s, t in rows}
    for key, own, subroot, root, path, folded, verified in got:
        assert (subroot, root, [tuple(step) for step in path]) in want[key, own]
        i, source, text = original[key, own]
        current = leaf((i, source, text.lower() if i is not None and i % 5 == 0 and text else text))
        for before, after in path:
            current = digest(before, current, after)
        assert folded == current and verified == (current == root)
    assert {v for *_, v in got} == {True, False}


def test_small_and_empty_tables(make):
    one = as_tuples(dataset_manifest(make([(1, "only", "a")]), COLUMNS), "leaf", "subroot", "root", "path", "verified")
    assert one == [(leaf((1, "a", "only")),) * 3 + ([], True)]
    assert dataset_manifest(make([]), COLUMNS).count() == 0
