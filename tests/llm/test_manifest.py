"""The Merkle manifest against a tree built in memory, and proofs of changed rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.manifest import folded, leaf_digest, proof_digest, prove_documents


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, source):
    fields = doc_id, source, "en", len(text or ""), text
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def tree(leaves):
    """The root and each leaf's siblings, level by level."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    siblings = []
    for i in range(len(leaves)):
        found = []
        for level in levels[:-1]:
            first = i // 3 * 3
            found += level[first:i] + level[i + 1:first + 3]
            i //= 3
        siblings.append(found)
    return levels[-1][0], siblings


def expected(rows):
    by_source = {}
    for doc_id, text, source in rows:
        by_source.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, text, source), doc_id))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([r[2] for r in sorted(by_source[name], key=lambda r: r[:3])]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    return sorted(((r[3], r[2], trees[name][0], root, digest(*below, *upper))
                   for name, upper in zip(names, above)
                   for r, below in zip(sorted(by_source[name], key=lambda r: r[:3]), trees[name][1])), key=str)


@pytest.mark.parametrize("step", [6, 2])
def test_proofs_match_a_tree_in_memory(documents, step):
    rows = [(n, f"text {n}\nand more", "big") for n in range(250)]
    rows += [(n, "x" * (n % 7), f"s{n % 5}") for n in range(300, 391)]
    rows += [(400, None, None), (401, "", None), (None, "no id", "big"), (None, None, None), (402, "ü" * 50_000, "Ä"),
             (403, "alone", "z"), rows[0], rows[0], (1, "another text of an id", "big")]
    proofs = prove_documents(documents(rows), step)
    found = proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")),
                          folded(F.col("leaf"), F.col("proof")).alias("again")).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == expected(rows)
    assert all(r.again == r.root for r in found)


def test_a_changed_row_fails(documents):
    rows = [(n, f"line\n{n}", "a" if n % 3 else "b") for n in range(40)]
    changed = F.when(F.col("doc_id") == 7, F.lit("line 7")).otherwise(F.col("text"))
    proofs = prove_documents(documents(rows), now=leaf_digest(text=changed))
    failed = proofs.where(folded(F.col("now"), F.col("proof")) != F.col("root")).collect()
    assert [r.doc_id for r in failed] == [7]


def test_one_row_and_none(documents):
    assert prove_documents(documents([])).count() == 0
    row = prove_documents(documents([(1, "one", "a")])).first()
    assert row.root == row.subroot == row.leaf == leaf(1, "one", "a") and row.proof == ""
