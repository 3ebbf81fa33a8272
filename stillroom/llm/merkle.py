"""Fingerprint documents as Merkle trees of sections and paragraphs, using only Spark SQL functions.

Paragraphs are delimited by line feeds. Their sentences are the leaves, so a long paragraph can
match partially. Sentences that are long or lack terminal punctuation are split further by
content-defined chunking, using a checksum of the last three characters. A section ends at an empty
paragraph, or at one whose hash starts with 0 or 1. All boundaries therefore depend on content
rather than position, and an insertion leaves other subtrees unchanged. All hashes are SHA-256 and
tagged by level: equal roots mean equal texts, and differing subtrees locate the edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillroom.llm.frames import let, with_struct_fields

_HEX_DIGITS = 64
_SENTENCE_BOUNDARY = "'(?<=[.!?] )'"
# Maximum unsplit lengths with and without terminal punctuation, and the mean chunk length.
_MAX_SENTENCE = 1000
_MAX_FRAGMENT = 32
_MEAN_PART = 16


def _hash(level: str, content: str) -> str:
    return f"sha2(concat('{level}:', {content}), 256)"


def _parent_hash(level: str, children: str) -> str:
    return _hash(level, f"array_join({children}.hash, '')")


def _split_into_leaves(sentence: str) -> str:
    trigram = "concat(chars[i - 3], chars[i - 2], chars[i - 1])"
    boundaries = f"""filter(sequence(3, size(chars)), i -> i = size(chars)
        OR chars[i - 1] != chars[i - 2] AND crc32({trigram}) % {_MEAN_PART} = 0)"""
    start = "coalesce(get(cuts, k - 1), 0)"
    chunks = f"transform(cuts, (cut, k) -> array_join(slice(chars, {start} + 1, cut - {start}), ''))"
    has_terminator = f"right(rtrim({sentence}), 1) IN ('.', '!', '?')"
    is_short = (
        f"length({sentence}) <= if({has_terminator}, {_MAX_SENTENCE}, {_MAX_FRAGMENT})"
    )
    chunked = let("chars", f"split({sentence}, '')", let("cuts", boundaries, chunks))
    return f"if({is_short}, array({sentence}), {chunked})"


def tree(text: str) -> str:
    """Build SQL for a text's Merkle tree, as a struct of ``root`` and ``sections``.

    Sections contain ``paragraphs``, which contain ``sentences``; each has a ``hash``. Paragraphs
    also have a zero-based ``paragraph_no`` across the whole text, and sentences have ``n_chars``.
    Null or empty text yields one empty paragraph.
    """
    leaves = f"flatten(transform(split(line, {_SENTENCE_BOUNDARY}), whole -> {_split_into_leaves('whole')}))"
    sentences = f"""transform({leaves},
        sentence -> struct({_hash("sentence", "sentence")} AS hash, length(sentence) AS n_chars))"""
    paragraph = f"""struct(
        i AS paragraph_no, {_parent_hash("paragraph", "own")} AS hash, own AS sentences)"""
    lines = f"split(coalesce(string({text}), ''), chr(10))"
    paragraphs = f"transform({lines}, (line, i) -> {let('own', sentences, paragraph)})"
    boundaries = """filter(sequence(1, size(nodes)),
        i -> i = size(nodes) OR nodes[i - 1].sentences[0].n_chars = 0 OR nodes[i - 1].hash < '2')"""
    start = "coalesce(get(ends, k - 1), 0)"
    section = let(
        "members",
        f"slice(nodes, {start} + 1, stop - {start})",
        f"struct({_parent_hash('section', 'members')} AS hash, members AS paragraphs)",
    )
    grouped = let("ends", boundaries, f"transform(ends, (stop, k) -> {section})")
    sections = let("nodes", paragraphs, grouped)
    root = (
        f"struct({_parent_hash('document', 'branches')} AS root, branches AS sections)"
    )
    return let("branches", sections, root)


def tree_similarity(left: str, right: str) -> str:
    """Build SQL for the similarity of two tree columns: 1 for equal roots, otherwise less.

    This is the length-weighted Jaccard similarity of their distinct leaves. A root mismatch adds
    one character to the denominator, so text that was only reordered still scores below 1.
    """

    def leaf_keys(side: str) -> str:
        # Use string keys: set operations hash strings but compare structs pairwise.
        sentences = f"flatten(flatten({side}.sections.paragraphs).sentences)"
        return f"transform({sentences}, leaf -> concat(leaf.hash, leaf.n_chars))"

    def sum_lengths(set_op: str) -> str:
        return f"""aggregate({set_op}({leaf_keys(left)}, {leaf_keys(right)}), 0L,
            (total, leaf) -> total + bigint(substr(leaf, {_HEX_DIGITS + 1})))"""

    jaccard = f"{sum_lengths('array_intersect')} / ({sum_lengths('array_union')} + 1)"
    return f"if({left}.root = {right}.root, 1D, {jaccard})"


def first_difference(left: str, right: str) -> str:
    """Build SQL for the first difference between two tree columns, or null for equal roots.

    Only the first differing subtree is traversed at each level. The result has ``section_no``,
    ``paragraph_no``, ``sentence_no`` and the character offset ``start``.
    """

    def common_prefix_length(nodes: str) -> str:
        hashes = (f"{nodes.format(side)}.hash" for side in (left, right))
        is_equal = (
            f"array_append(zip_with({', '.join(hashes)}, (a, b) -> a <=> b), false)"
        )
        return f"int(coalesce(array_position({is_equal}, false) - 1, 0))"

    sections = "{}.sections"
    paragraphs = f"get({sections}, s).paragraphs"
    sentences = f"get({paragraphs}, p).sentences"
    prefix_paragraphs = f"""concat(flatten(slice({sections.format(left)}, 1, s).paragraphs),
        coalesce(slice({paragraphs.format(left)}, 1, p), array()))"""
    prefix_leaves = f"""concat(flatten(passed.sentences),
        coalesce(slice({sentences.format(left)}, 1, n), array()))"""
    position = f"""struct(s AS section_no, size(passed) AS paragraph_no, n AS sentence_no,
        aggregate({prefix_leaves}, size(passed), (total, leaf) -> total + leaf.n_chars) AS start)"""
    result_expr = let("passed", prefix_paragraphs, position)
    for name, nodes in (("n", sentences), ("p", paragraphs), ("s", sections)):
        result_expr = let(name, common_prefix_length(nodes), result_expr)
    return f"if({left}.root = {right}.root, NULL, {result_expr})"


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add each text's Merkle tree as ``root`` and ``sections``, replacing any such columns.

    Rows are processed independently, including duplicates and null ids. Null text is treated as
    empty, and long texts are never truncated.
    """
    return with_struct_fields(docs, F.expr(tree("text")))


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute a sentence-level diff between two fingerprinted versions of a corpus.

    Returns ``doc_id``, ``change`` ('removed' or 'added'), and the ``section_no``, ``paragraph_no``,
    ``sentence_no`` and ``n_chars`` of the sentence in the version that contains it. No text is
    read, and each level explodes only the nodes whose hashes differ. Moved content is not reported.
    A document present in only one version is reported as entirely removed or added. Input rows are
    deduplicated, and rows with a null id are dropped because they cannot be joined.
    """
    level_projections = (
        ("posexplode(sections) AS (section_no, node)",),
        ("section_no", "explode(node.paragraphs) AS node"),
        (
            "section_no",
            "node.paragraph_no",
            "posexplode(node.sentences) AS (sentence_no, node)",
        ),
    )
    join_keys = ["doc_id", "hash"]

    def find_unmatched(old: DataFrame, new: DataFrame) -> list[DataFrame]:
        # Use a sort-merge join: Spark underestimates exploded data sizes and might broadcast.
        return [
            a.join(b.hint("merge"), join_keys, "left_anti")
            for a, b in ((old, new), (new, old))
        ]

    def select_roots(df: DataFrame) -> DataFrame:
        roots = df.filter("doc_id IS NOT NULL").selectExpr(
            "doc_id", "root AS hash", "sections"
        )
        return roots.dropDuplicates(join_keys)

    unmatched = find_unmatched(select_roots(before), select_roots(after))
    for projection in level_projections:
        exploded = (side.selectExpr("doc_id", *projection) for side in unmatched)
        unmatched = find_unmatched(
            *(nodes.selectExpr("*", "node.hash") for nodes in exploded)
        )
    position_cols = ("section_no", "paragraph_no", "sentence_no", "node.n_chars")
    removed, added = (
        side.selectExpr("doc_id", f"'{change}' AS change", *position_cols)
        for side, change in zip(unmatched, ("removed", "added"))
    )
    return removed.unionByName(added)
