"""Finding and masking personal data. All addresses, numbers and keys are made up for the tests."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.corpus import (
    TEXT_SCHEMA,
    create_df,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import rows
from tillsight.llm import queries
from tillsight.llm.personal_data import find_spans, redact


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    digits = extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}
FRAGMENTS = [
    *[
        "a@b.c",
        "@",
        "x_y",
        "%",
        "a",
        "é",
        "🙂",
        "\n",
        " ",
        " ",
        "-",
        ".",
        ".",
        "(",
        ")",
        "+",
        "+1",
    ],
    *[
        "1.2.3",
        "10.0.0.1",
        "255",
        "256",
        "007",
        "0",
        "18",
        "5555",
        "424242",
        "4111 1111 1111 1111",
    ],
]


def reference_report(doc_id, text):
    spans = sorted(
        (match.start(), priority, pii_type, match.end())
        for priority, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{pii_type}:{start}:{end}" for start, _, pii_type, end in spans
    )
    counts = (
        sum(span[2] == pii_type for span in spans) for pii_type in REFERENCE_RULES
    )
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def evaluate_on_texts(spark, texts, expression):
    docs = with_conflicting_columns(
        create_df(spark, list(enumerate(texts)), TEXT_SCHEMA)
    )
    return [value for _, value in sorted(docs.select("doc_id", expression).collect())]


def redact_texts(spark, texts):
    return evaluate_on_texts(spark, texts, redact("text", find_spans("text")))


def test_base_pii_types_match_reference_regexes(spark, small_dir, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))) for _ in range(4000)]
    texts += [
        None,
        "",
        *pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist(),
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    report = queries.personal_data_report(spark, str(tmp_path))
    expected = [reference_report(*record) for record in enumerate(texts)]
    assert all(
        sum(row[column_index] for row in expected) > 100 for column_index in range(1, 5)
    )
    assert rows(report.drop("spans")) == expected
    assert not uses_python_udf(report)


def test_redaction_depends_on_checksums_and_context(spark):
    cases = {
        "pay 4111-1111-1111-1111.": "pay [CARD].",
        "pay 4111-1111-1111-1112.": None,
        "to GB82 WEST 1234 5698 7654 32 now": "to [IBAN] now",
        "to DE89370400440532013000": "to [IBAN]",
        "to DE89370400440532013001": None,
        "SSN: 123-45-6789": "SSN: [SSN]",
        "part 123-45-6789": None,
        "SSN: 666-45-6789": None,
        "call (555) 555-0100": "call [LOCAL_PHONE]",
        "call about order 555-555-0100": None,
        'api_key = "0a1b2c3d4e5f6a7b8c9d0e1f"': 'api_key = "[SECRET]"',
        "monkey 0a1b2c3d4e5f6a7b8c9d0e1f": None,
        "🙂 a@example.com, é 192.0.2.1 +1 (555) 555-0100!": "🙂 [EMAIL], é [IP] [PHONE]!",
        "x@192.0.2.1.example.com and 300.0.2.1": "[EMAIL] and 300.0.2.1",
        "": None,
        None: None,
    }
    assert redact_texts(spark, cases) == [
        redacted or text for text, redacted in cases.items()
    ]


def test_context_words_adjust_confidence_score(spark):
    texts = [
        f"{word} 192.0.2.1" for word in ("at", "host", "version", "host" + " " * 40)
    ] + [None]
    assert evaluate_on_texts(spark, texts, find_spans("text")["score"]) == [
        [0.7],
        [1.0],
        [0.55],
        [0.7],
        [],
    ]


def test_redacts_long_texts_in_linear_time_without_stack_overflow(spark):
    size = 200_000
    non_pii_texts = [
        "a" * size + " @",
        "1" * size,
        "1 " * size,
        "+1" + " " * size,
        "1." + "2" * size,
    ]
    repeated_emails = "é a@example.com " * 20_000
    assert redact_texts(
        spark,
        [*non_pii_texts, "x@" + "a." * size + "a", repeated_emails, repeated_emails],
    ) == [
        *non_pii_texts,
        "[EMAIL]",
        *["é [EMAIL] " * 20_000] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert redact_texts(spark, []) == []
