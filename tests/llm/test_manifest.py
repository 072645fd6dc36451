from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventkit.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root over `nodes`, and each one's siblings on the way to it."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            siblings[k] += [nodes[i ^ 1]] if i ^ 1 < len(nodes) else []
            at[k] = i // 2
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def test_van_emde_boas_order():
    assert [at.tolist() for at in manifest.places(4)] == [[0], [1, 2], [3, 6, 9, 12],
                                                          [4, 5, 7, 8, 10, 11, 13, 14]]
    for levels in range(1, 12):
        assert sorted(i for at in manifest.places(levels) for i in at) == list(range(2 ** levels - 1))


@pytest.mark.parametrize("block_levels", [1, 2, manifest.BLOCK_LEVELS])
def test_manifest_equals_a_plain_tree(spark, block_levels):
    names = [None, "", "-", "de", "en", "zh", "é", "🧿"]
    rows = [(i * 3 - 5, names[i % 8] if i % 3 else "en", None if i % 5 == 0 else f"t é {i}", i % 9 or None)
            for i in range(150)]
    rows += [rows[7], (None, "en", "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, n_chars long")
    changed = F.col("n_chars") + F.when(F.col("doc_id") % 7 == 0, 1).otherwise(0)
    got = manifest.checked_rows(docs, {c: F.col(c) for c in docs.columns}, found={"n_chars": changed},
                                block_levels=block_levels).collect()

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row), row))
    order = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([x[2] for x in sorted(groups[name], key=lambda x: x[:3])]) for name in order}
    root, above = tree([trees[name][0] for name in order])
    expected = []
    for name, upper in zip(order, above):
        subroot, below = trees[name]
        for (_, _, own, row), lower in zip(sorted(groups[name], key=lambda x: x[:3]), below):
            whole = row[3] is None or row[0] is None or row[0] % 7 != 0
            expected.append((str(row[0]), own, subroot, root, digest("".join(lower + upper)), whole))
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified)
                  for r in got) == sorted(expected)
    assert all((r.folded_root == root) == r.verified for r in got)


def test_manifest_of_odd_tables(spark, odd_docs, no_docs):
    values = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    rows = manifest.checked_rows(odd_docs, values).collect()
    assert len(rows) == odd_docs.count() and all(r.verified for r in rows)
    assert manifest.checked_rows(no_docs, values).count() == 0
