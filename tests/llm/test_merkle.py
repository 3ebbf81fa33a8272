"""Test Merkle tree hashing and edit detection against a reference implementation."""

import hashlib
import re
import zlib
from itertools import pairwise
from os.path import commonprefix

import pytest

from stillroom.llm import merkle
from tests.llm import corpus


def digest(level, content):
    return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()


def reference_leaves(line):
    for sentence in re.split("(?<=[.!?] )", line):
        is_short = len(sentence) <= (
            1000 if sentence.rstrip(" ").endswith(tuple(".!?")) else 32
        )
        trigrams = (
            {}
            if is_short
            else {i: sentence[i - 3 : i] for i in range(3, len(sentence))}
        )
        boundaries = [
            i
            for i, x in trigrams.items()
            if x[1] != x[2] and zlib.crc32(x.encode()) % 16 == 0
        ]
        yield from (
            sentence[start:stop]
            for start, stop in pairwise([0, *boundaries, len(sentence)])
        )


def reference_similarity(left, right):
    a, b = (
        {x for line in text.split("\n") for x in reference_leaves(line)}
        for text in (left, right)
    )
    return 1.0 if left == right else sum(map(len, a & b)) / (sum(map(len, a | b)) + 1)


def reference_first_edit(left, right):
    """Return the paragraph index and character offset of the first differing leaf."""
    if left == right:
        return None, None
    trees = [
        [list(reference_leaves(line)) for line in text.split("\n")]
        for text in (left, right)
    ]
    prefix = commonprefix(trees)
    leaves = commonprefix([[*tree, []][len(prefix)] for tree in trees])
    return len(prefix), len(prefix) + sum(
        len(x) for line in (*prefix, leaves) for x in line
    )


def reference_root_hash(text):
    sections, current_section = [], ""
    for line in (text or "").split("\n"):
        leaf_hashes = (
            digest("sentence", sentence) for sentence in reference_leaves(line)
        )
        paragraph_hash = digest("paragraph", "".join(leaf_hashes))
        current_section += paragraph_hash
        if not line or paragraph_hash[0] in "01":
            sections.append(current_section)
            current_section = ""
    hashes = [
        digest("section", section)
        for section in (*sections, current_section)
        if section
    ]
    return digest("document", "".join(hashes))


def test_root_hashes_match_reference_on_edge_case_rows(spark):
    docs = [
        *corpus.EDGE_CASE_DOCS,
        *corpus.NULL_AND_DUPLICATE_ID_DOCS,
        (70, "A. B! C? "),
        (71, "A. B. C? "),
    ]
    result_df = merkle.fingerprint(corpus.frame(spark, docs))
    expected = [(doc_id, reference_root_hash(text)) for doc_id, text in docs]
    assert corpus.rows(result_df, "doc_id", "root") == corpus.sort_rows(expected)
    assert len({root for _, root in expected}) == len({text or "" for _, text in docs})


def test_fingerprint_plan_has_no_shuffle_or_python_udf(spark, tiny):
    plan = corpus.get_physical_plan(
        merkle.fingerprint(spark.read.parquet(f"{tiny}/documents.parquet"))
    )
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ("abc\nde", "abc\nde", 1),
        (None, "", 1),
        ("abc\nde", "xyz", 0),
        ("abcd\nef", "abcd\nxyz", 4 / 10),
        ("abcd\nefghi", "efghi\nabcd", 9 / 10),
        ("One. Two. Three", "One. Two. Six", 10 / 19),
        ("", "\n", 0),
    ],
)
def test_tree_similarity_matches_known_values(spark, left, right, expected):
    pair_df = spark.sql("SELECT string(?) AS a, string(?) AS b", [left, right])
    trees_df = pair_df.selectExpr(
        f"{merkle.tree('a')} AS a", f"{merkle.tree('b')} AS b"
    )
    assert trees_df.selectExpr(merkle.tree_similarity("a", "b")).first()[
        0
    ] == pytest.approx(expected)


def test_locates_edits_in_texts_without_punctuation_or_spaces(spark):
    prose = corpus.generate_text(6, 600)
    japanese = "".join(chr(0x3042 + k * k % 83) for k in range(300))
    texts = [prose, re.sub("[.\n]", " ", prose), japanese, corpus.VERY_LONG_TEXT]
    pairs = [(text, text[: len(text) // 2] + "changed " * 9) for text in texts]
    pairs += [("a", "a"), ("a", "a\nb"), ("a\nb", "a"), ("", "x"), ("A. B", "A. B. C")]
    trees_df = spark.createDataFrame(pairs, "x string, y string")
    trees_df = trees_df.selectExpr(
        "*", f"{merkle.tree('x')} AS a", f"{merkle.tree('y')} AS b"
    )
    diff_exprs = (
        f"{merkle.tree_similarity('a', 'b')} AS near",
        f"{merkle.first_difference('a', 'b')} AS edit",
    )
    columns = ("x", "y", "near", "edit.paragraph_no", "edit.start")
    for x, y, similarity, *edit in (
        trees_df.selectExpr("*", *diff_exprs).select(*columns).collect()
    ):
        assert (similarity, tuple(edit)) == (
            reference_similarity(x, y),
            reference_first_edit(x, y),
        )
        if x in texts:
            assert similarity > 0.2 and 0 <= len(x) // 2 - edit[1] < 200


def test_insertion_changes_few_sections_and_all_edits_are_located(spark):
    lines = corpus.generate_text(4, 2400).split("\n")
    edited = ["new first", *lines[:50], "Kept. New", *lines[51:]]
    lines[50] = "Kept. Changed"
    unchanged_docs = [(2, "same"), (2, "same"), (None, "no id")]
    old_df, new_df = (
        merkle.fingerprint(
            corpus.frame(spark, [(1, "\n".join(text)), *unchanged_docs, extra])
        )
        for text, extra in ((lines, (3, "gone")), (edited, (4, None)))
    )
    before, after = (
        {s.hash for s in df.filter("doc_id = 1").first().sections}
        for df in (old_df, new_df)
    )
    assert len(before) > 15 and len(before - after) <= 3

    edits_df = merkle.locate_edits(old_df, new_df)
    assert corpus.rows(
        edits_df, "doc_id", "change", "paragraph_no", "sentence_no", "n_chars"
    ) == [
        (1, "added", 0, 0, 9),
        (1, "added", 51, 1, 3),
        (1, "removed", 50, 1, 7),
        (3, "removed", 0, 0, 4),
        (4, "added", 0, 0, 0),
    ]


def test_empty_inputs_produce_no_edits(spark):
    empty_df = merkle.fingerprint(corpus.frame(spark, []))
    assert merkle.locate_edits(empty_df, empty_df).count() == 0
