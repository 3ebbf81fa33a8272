"""Test plain PII detection against reference regexes, and obfuscated PII with hand-written cases.

All addresses and numbers in this module are synthetic.
"""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stillroom.llm import personal_data, queries
from tests.llm import corpus

CARD_NUMBER = "4111 1111 1111 1111"
OBFUSCATED_PII = [
    ("email", "jo.doe [at] example [dot] org"),
    ("email", "jo(at)mail(dot)example(dot)org"),
    ("email", "jo at example dot org"),
    ("email", "JO AT EXAMPLE DOT ORG"),
    ("email", "jo.doe at example.org"),
    ("email", "jo dot doe at mail.example dot org"),
    ("email", "jo @ example.org"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "jо@еxаmple.org"),
    ("email", "oﬃce​@​example.org"),
    ("email", "&#106;&#x6F;&#64;example&period;or&#103;"),
    ("email", "jo&commat;example.org"),
    ("email", "jo%40example%2Eorg"),
    ("email", "jo_at_example_dot_org"),
    ("email", "jo (ät) example (Punkt) org"),
    ("email", "jo [arobase] example [point] org"),
    ("email", "jo{arroba}example{punto}org"),
    ("email", "josé@example.com"),
    ("email", "jörg.weiß [at] bücher.example"),
    ("email", "jo at example dot de"),
    ("ip", "10.1O2.1l7.5"),
    ("ip", "one double nine dot 0 dot 2 dot triple one"),
    ("card", "4l11 1II1 1111 1111"),
    ("phone", "%2B1&nbsp;202 555 0143"),
    ("phone", "plus one two zero two triple five zero one double four"),
    ("ip", "192 dot 0 dot 2 dot 17"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("card", "four " + " ".join(["one"] * 15)),
    ("card", "４１１１ 1111 ١١١١ 111 one"),
    ("phone", "plus one two zero two five-five-five 0143"),
    ("phone", "+ vier neun drei null fünf fünf fünf null eins"),
    ("phone", "＋1 202‑555‑0143"),
]
NON_PII_TEXTS = [
    "She looked at the dot on the map",
    "We met at the dot com boom",
    "Buy 3 @ 4.99 each",
    "Download file_1 at example.org",
    "2 + 1234 5678 = x",
    "Get report.pdf at example.org; x + 12345678 is large; aim at red dot in front.",
    "We met at noon. Look at example.org or stay at home.",
    "One or two of the nine came; plus, the dot was red.",
    "un 4111111111111112 et deux",
    "Version 1.2.3 costs 2 + 2 dollars, see 300.1.1.1",
    "Привет, это обычный текст. Точка.",
    "It is one of these: one 4111111111111114.",
    "Sort by created_at_utc.desc, or open look_at_me.png (point) by (point).",
    "Fish &#38; chips at 40% off: a double 7 and a triple one, &#9999999; 1o1.",
]
FRAGMENTS = [
    *"ab1.@+- ()é",
    "255",
    "256",
    "0",
    "b.c",
    CARD_NUMBER,
    "1.2.3",
    "+1 202",
    " at ",
    " dot ",
]
FRAGMENTS += ["one", "two ", "un ", "[at]", "(.)", "​", "＠", "plus ", "_", "Fünf "]
FRAGMENTS += ["&#64;", "&commat;", "&period;", "&#1;", "%40", "_at_", "_dot_", "(ÄT)"]
FRAGMENTS += ["double ", "O"]
fragment_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join)


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(digits):
        luhn_terms = (
            d * 2 - 9 * (d > 4) if k % 2 else d for k, d in enumerate(reversed(digits))
        )
        return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(int, x.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda x: is_valid_card(extract_digits(x))),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda x: 8 <= len(extract_digits(x)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(fragment_texts)
def test_plain_spans_match_reference_and_prefilter_misses_no_spans(text):
    spans = personal_data.find_pii_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert len(personal_data._find_spans_batch(pa.array([text]))[0]) == len(spans)


@pytest.mark.parametrize(("kind", "written"), OBFUSCATED_PII)
def test_obfuscated_pii_span_maps_to_original_offsets(kind, written):
    text = f"😀 ﬁne​, seven eight: {written}; then more"
    [span] = personal_data._find_spans_batch(pa.array([text]))[0].as_py()
    assert (span["kind"], text[span["start"] : span["end"]]) == (kind, written)
    assert personal_data.redact_text(text) == text.replace(written, f"[{kind.upper()}]")


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_text_without_pii_is_not_redacted(text):
    assert personal_data.redact_text(text) == text


def test_overlapping_spans_are_redacted_with_one_tag():
    assert (
        personal_data.redact_text(f"to jo@192.0.2.17, {CARD_NUMBER}.")
        == "to [EMAIL], [CARD]."
    )


def test_plain_span_inside_obfuscated_span_is_still_reported():
    text = "1O2.0.2.1l7"
    assert personal_data.find_pii_spans(text) == [
        ("ip", 0, 11, True),
        ("ip", 2, 9, False),
    ]
    assert personal_data.redact_text(text) == "[IP]"


def test_redacts_pii_adjacent_to_other_numbers():
    card = CARD_NUMBER.replace(" ", "")
    text = f"+1 (202) 555-0143 {card} 7 and +1 202 555 0143 192.0.2.17 {card}"
    assert personal_data.redact_text(text) == "[PHONE] [CARD] 7 and [PHONE] [IP] [CARD]"


def test_long_repetitive_inputs_are_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "7", "7.", "+1", "one ", "a at ", "a@", "0 ", " dot "):
        personal_data.find_pii_spans(fragment * 40_000 + ".0.0.1 @")
    assert time.process_time() - start_time < 20


def test_personal_data_spans_query_matches_reference(spark, tiny, tmp_path):
    texts = [text for _, text in corpus.read_docs(tiny)] + corpus.EDGE_CASE_TEXTS[:12]
    texts.append("😀 a@b.c+d@e.f or jo [at] example.org")
    data_dir = corpus.write_data_dir(tmp_path, list(enumerate(texts)))
    result_df = queries.personal_data_spans(spark, data_dir)
    actual = sorted(result_df.collect())
    for row, text in zip(actual, texts, strict=True):
        spans = reference_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            [x[0] for x in spans].count(kind) for kind in personal_data.KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans == serialized + ",email:17:36" * (row is actual[-1])
    assert corpus.get_physical_plan(result_df).count("ArrowEvalPython") == 1


def test_redaction_preserves_all_rows_and_columns(spark):
    docs = [*corpus.EDGE_CASE_DOCS, *corpus.NULL_AND_DUPLICATE_ID_DOCS]
    docs_df = corpus.frame(spark, [*docs, (1, f"pay {CARD_NUMBER} now")])
    redacted_df = personal_data.redact(docs_df)
    expected = [*((doc_id, text or "") for doc_id, text in docs), (1, "pay [CARD] now")]
    assert redacted_df.columns == docs_df.columns
    assert corpus.rows(redacted_df, "doc_id", "text") == corpus.sort_rows(expected)
    assert personal_data.find(docs_df).filter("size(spans) > 0").count() == 1
