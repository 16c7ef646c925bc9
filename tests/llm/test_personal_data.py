"""Tests for PII span detection and for redacting terms by their disclosure score.

All names, addresses and numbers in this module are synthetic.
"""

import re
from random import Random

from stratafold.llm.personal_data import redact_personal_data
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import sort_rows, rows_of

CARD_NUMBER = "4111 1111 1111 1111"


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    weighted = (
        digit * (1 + index % 2) for index, digit in enumerate(reversed(digits(value)))
    )
    return (
        14 <= len(digits(value)) <= 19
        and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def reference_spans(text):
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_identifier_spans_match_regex_reference(spark, built_ins_only):
    parts = [
        CARD_NUMBER,
        "a@b.c",
        "_x",
        "10.0.0.255",
        "+1 (555) 010-0000",
        "256",
        "007",
        *"@.- +é😀\n4",
    ]
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=9)) for _ in range(400))]
    rows = [*enumerate(texts), (20, texts[20]), (None, "a@b.c_d@e.f")]
    redacted_df = built_ins_only(redact_personal_data(documents(spark, rows))).select(
        "doc_id", "spans", "row"
    )
    actual = [
        (doc_id, [span for span in spans if span["kind"] != "term"], passthrough)
        for doc_id, spans, passthrough in rows_of(redacted_df)
    ]
    assert sort_rows(actual) == sort_rows(
        (n, reference_spans(text), "mine") for n, text in rows
    )


def test_masks_identifiers_in_edge_case_and_very_long_texts(spark):
    filler = (
        f"{random_text(0, 20_000)} {'a' * 100_000} {'1 ' * 30_000}x {'9' * 50_000} y"
    )
    cases = {
        None: None,
        "": "",
        "no one 12.5": "no one 12.5",
        f"😀 ann@mail.test, 10.0.0.1 and {CARD_NUMBER}.": "😀 [EMAIL], [IP] and [CARD].",
        "to x@10.0.0.1 now": "to [EMAIL] now",
        f"{filler} +1 (555) 010-0000": f"{filler} [PHONE]",
        "a@b" + ".c" * 20_000: "[EMAIL]",
        "b@c.d; " * 5000: "[EMAIL]; " * 5000,
    }
    redacted_df = redact_personal_data(documents(spark, list(enumerate(cases)))).select(
        "doc_id", "text"
    )
    assert dict(rows_of(redacted_df)) == dict(enumerate(cases.values()))
    assert redact_personal_data(documents(spark, [])).count() == 0


def test_removes_or_generalises_terms_by_disclosure_score(spark):
    # The email is in 4 of 100 documents, so its information content is log 25. That drops to 0
    # given "Quorn", log 2 given "Elmby" (disclosure 0.78) and log 4 given "nurse" (0.57).
    pii_texts = [
        f"{random_text(n, 3)} nurse Quorn of Elmby at q@mail.test" for n in range(4)
    ]
    pii_texts[0] += f" {random_text(9, 30)} QUORN"
    term_only_texts = [f"Elmby {random_text(n, 5)}" for n in range(10, 14)] + [
        f"a nurse {n}" for n in range(12)
    ]
    duplicates = ["only Zed has z@mail.test"] * 10
    texts = [
        *pii_texts,
        *term_only_texts,
        *duplicates,
        *(f"of {random_text(n, 4)} at" for n in range(30, 100)),
    ]
    redacted_df = redact_personal_data(documents(spark, list(enumerate(texts))))
    actual = {
        doc_id: rest
        for doc_id, *rest in rows_of(redacted_df.select("doc_id", "text", "spans"))
    }

    expected = [
        f"{random_text(n, 3)} nurse  of [NAME] at [EMAIL]" for n in range(4)
    ] + texts[4:]
    expected[0] += f" {random_text(9, 30)} "
    expected[20:30] = ["only Zed has [EMAIL]"] * 10
    assert [actual[doc_id][0] for doc_id in range(100)] == expected
    redactions = [
        (span["kind"], texts[1][span["start"] : span["end"]]) for span in actual[1][1]
    ]
    assert redactions == [
        ("term", "Quorn"),
        ("term", "Elmby"),
        ("email", "q@mail.test"),
    ]


def test_redacts_terms_that_cooccur_at_any_distance_in_enough_distinct_texts(spark):
    body = random_text("body", 30)
    cases = {
        f"Quorn {body} at q@mail.test": f" {body} at [EMAIL]",
        f"{body} Zed at z@mail.test y@mail.test {body}": f"{body}  at [EMAIL] [EMAIL] {body}",
        f"{body} Vex10.0.0.1": f"{body} [IP]",
    }
    expected = {
        f"n{n} {raw}": f"n{n} {redacted}"
        for raw, redacted in cases.items()
        for n in ("x", "y", "z")
    }
    unchanged = [f"nx ny nz {body} at {random_text(n, 3)}" for n in range(90)]
    expected |= dict(zip(unchanged, unchanged))
    expected |= {f"{n} Twice w@mail.test": f"{n} Twice [EMAIL]" for n in ("nx", "ny")}
    redacted_df = redact_personal_data(
        documents(spark, list(enumerate(expected)))
    ).select("doc_id", "text")
    assert dict(rows_of(redacted_df)) == dict(enumerate(expected.values()))
