import re
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest

from mirrorhouse.llm import merkle
from mirrorhouse.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, documents, random_words
from tests.support import get_executed_plan

PARAGRAPHS = [
    "Ünï {} {} {}. Then {} {}!\n".format(*random_words(seed, 5)) for seed in range(98)
]


def plain_root(text):
    """Compute the Merkle root node by node, as a reference implementation."""
    sections, paragraph_hashes = [], b""
    for paragraph in re.findall(r"[^\r\n]*[\r\n]+|[^\r\n]+", text):
        sentences = filter(None, re.split(r"(?<=[.!?] )", paragraph))
        paragraph_hashes += sha256(
            b"".join(sha256(sentence.encode()).digest() for sentence in sentences)
        ).digest()
        if (
            paragraph.count("\n") > 1
            or paragraph_hashes[-1] % merkle.PARAGRAPHS_PER_SECTION == 0
        ):
            sections, paragraph_hashes = [*sections, paragraph_hashes], b""
    return sha256(
        b"".join(
            sha256(section).digest()
            for section in filter(None, [*sections, paragraph_hashes])
        )
    ).hexdigest()


def difference(old, new):
    (diff,) = merkle.compare_trees(
        *(merkle.build_trees(pa.array([text])) for text in (old, new))
    ).to_pylist()
    sides = (old, diff["removed"]), (new, diff["added"])
    removed, added = (
        [text[span["start"] : span["end"]] for span in spans] for text, spans in sides
    )
    return diff["equal"], diff["likeness"], removed, added


def test_short_text_roots_are_unique_and_match_reference():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("é. \n\r", repeat=length)
    ]
    texts.append("".join(PARAGRAPHS))
    roots = merkle.build_trees(pa.array(texts)).field("root").to_pylist()
    assert roots == list(map(plain_root, texts))
    assert len(set(roots)) == len(texts)


def test_tree_diff_reports_only_edited_sentences():
    old = "".join(PARAGRAPHS)
    changed = PARAGRAPHS[70].replace("Then", "Now")
    new = "".join(
        [
            *PARAGRAPHS[:10],
            "New. Here.\n",
            *PARAGRAPHS[10:40],
            *PARAGRAPHS[41:70],
            changed,
            *PARAGRAPHS[71:],
        ]
    )
    is_equal, similarity, removed, added = difference(old, new)
    assert removed == [PARAGRAPHS[40], PARAGRAPHS[70].partition(". ")[2]]
    assert added == ["New. Here.\n", changed.partition(". ")[2]]
    assert not is_equal and similarity == pytest.approx(
        1 - len("".join(removed + added)) / len(old + new)
    )


def test_inserting_paragraph_preserves_other_section_hashes():
    trees = merkle.build_trees(
        pa.array(["".join(PARAGRAPHS), "New.\n" + "".join(PARAGRAPHS)])
    ).to_pylist()
    old_hashes, new_hashes = (
        {node["hash"] for node in tree["sections"]} for tree in trees
    )
    assert len(old_hashes) > 5 and len(old_hashes - new_hashes) <= 1


def test_diff_ignores_moved_text_but_reports_removed_duplicates():
    assert difference("a\nb\n", "b\na\n") == (False, 1, [], [])
    assert difference("a\na\n", "a\n") == (False, pytest.approx(2 / 3), ["a\n"], [])
    assert difference("", "") == (True, 1, [], [])
    assert difference("", "x") == (False, 0, [], ["x"])


def test_fingerprints_edge_case_and_long_texts_without_truncation_or_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(PARAGRAPHS) * 400 + "a",
        "".join(PARAGRAPHS) * 400 + "b",
    ]
    trees_df = merkle.fingerprint(documents(spark, texts), tree="node")
    assert "Exchange" not in get_executed_plan(trees_df)
    roots = [row.root for row in collect_sorted(trees_df.select("doc_id", "node.root"))]
    assert roots == [plain_root(text or "") for text in texts]
    assert merkle.fingerprint(documents(spark, [])).collect() == []


def test_compares_snapshots_using_only_merkle_trees(spark):
    def build_snapshot(tree_col, rows):
        return merkle.fingerprint(
            create_local_dataframe(spark, rows, "doc_id int, text string"),
            tree=tree_col,
        ).drop("text")

    old_df = build_snapshot("old", [(1, "same"), (2, "One. Two."), (3, "gone")])
    new_df = build_snapshot("new", [(1, "same"), (2, "One. 2")])
    rows = collect_sorted(
        merkle.compare(old_df.join(new_df, "doc_id", "left"), "old", "new").select(
            "doc_id", "difference.*"
        )
    )
    assert [(row.equal, row.removed, row.added) for row in rows] == [
        (True, [], []),
        (False, [(5, 9)], [(5, 6)]),
        (False, [(0, 4)], []),
    ]
