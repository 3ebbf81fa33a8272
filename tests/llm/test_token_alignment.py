"""Test alignment groups, links and counts against a Python reference using both tokenizers."""

import base64
import hashlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from stillroom.llm import pair_runs, queries
from stillroom.llm.token_alignment import Alignment, load_tokenizers
from tests.llm import corpus

EDGE_CASE_TEXTS = [
    " ",
    "  a   b ",
    "a▁b",
    "<s> </s> <unk> <0x41>",
    "tab\t \n x",
    "-" * 700,
    "�",
]


@cache
def tokenizers():
    lines = corpus.vocabulary_file("byte_bpe_50k.tiktoken").read_bytes().splitlines()
    sp_model = SentencePieceProcessor(
        model_file=str(corpus.vocabulary_file(queries.PIECES_FILE))
    )
    return {
        int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)
    }, sp_model


def reference_groups(text):
    bpe_vocab, sp_model = tokenizers()

    def decode_piece(token):
        piece = sp_model.id_to_piece(token)
        piece_bytes = piece.replace("▁", " ").encode()
        return bytes([int(piece[1:-1], 16)]) if sp_model.is_byte(token) else piece_bytes

    token_ids = corpus.reference_token_ids(f" {text}")[:-1], sp_model.encode(text or "")
    token_bytes = [bpe_vocab[token] for token in token_ids[0]], [
        decode_piece(token) for token in token_ids[1]
    ]
    if not text or any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return []
    end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
    shared_boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
    groups = [([], []) for _ in shared_boundaries]
    for side in (0, 1):
        for token, group_index in zip(
            token_ids[side], np.searchsorted(shared_boundaries, end_offsets[side])
        ):
            groups[group_index][side].append(token)
    return groups


def reference_alignment(docs):
    groups_per_doc = [reference_groups(text) for _, text in docs]
    links_per_doc = []
    for groups in groups_per_doc:
        links_per_doc.append(links := Counter())
        for a_tokens, b_tokens in groups:
            for a, a_count in Counter(a_tokens).items():
                links.update(
                    {(a, b): a_count * n for b, n in Counter(b_tokens).items()}
                )
    doc_freq = Counter(pair for links in links_per_doc for pair in links)
    max_doc_freq = defaultdict(int)
    for (a, _), n in doc_freq.items():
        max_doc_freq[a] = max(max_doc_freq[a], n)
    rows = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                n
                for pair, n in links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(n * doc_freq[pair] for pair, n in links.items()),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )
        for (doc_id, _), groups, links in zip(docs, groups_per_doc, links_per_doc)
    ]
    return rows, [(a, b, n, n == max_doc_freq[a]) for (a, b), n in doc_freq.items()]


@pytest.mark.parametrize("largest", [0, 255, 256, 2**40, 2**63 - 1])
def test_integer_packing_round_trip(largest):
    values = np.array([0, largest, largest // 3])
    assert pair_runs.unpacked(pair_runs.packed(values)).tolist() == values.tolist()


def test_tokenizer_agreement_matches_reference(spark, tiny):
    rows, _ = reference_alignment(corpus.read_docs(tiny))
    expected = [
        (*x[:-1], x[-1] and hashlib.sha256(x[-1].encode()).hexdigest()) for x in rows
    ]
    assert corpus.rows(
        queries.tokenizer_agreement(spark, tiny), "*"
    ) == corpus.sort_rows(expected)


def test_aligns_edge_cases_with_many_spills_and_multilevel_merge(spark):
    prose_docs = [(1000 + seed, corpus.generate_text(seed, 80)) for seed in range(12)]
    docs = [
        *corpus.EDGE_CASE_DOCS,
        *corpus.NULL_AND_DUPLICATE_ID_DOCS,
        *enumerate(EDGE_CASE_TEXTS),
        *prose_docs,
    ]
    docs += [(5, corpus.VERY_LONG_TEXT), (6, "ab" * 150_000)]
    paths = (
        str(corpus.vocabulary_file(x))
        for x in (queries.TOKENIZER_FILE, queries.PIECES_FILE)
    )
    tokenizer_pair = load_tokenizers(spark, *paths)
    alignment = Alignment.of(
        corpus.frame(spark, docs), tokenizer_pair, spill_bytes=400, fan_in=3
    )
    expected_rows, expected_pairs = reference_alignment(docs)
    assert corpus.rows(alignment.documents(), "*") == corpus.sort_rows(expected_rows)
    assert corpus.rows(alignment.pairs(), "*") == corpus.sort_rows(expected_pairs)
