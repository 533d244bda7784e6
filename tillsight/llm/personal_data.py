"""Finding and masking personal data with built-in column functions only.

A regular expression proposes spans, a checksum or range rule confirms them, and the words around
a span raise or lower its score. Nothing is shuffled. The patterns never give characters back and
start only where a run of their characters starts, so the time is linear in a text's length.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    floor,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
)

from tillsight.functions.columns import as_column

MIN_SCORE = 0.5
CONTEXT_CHARS = 32
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.15

# Words that mark a nearby number as something other than personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "build|checksum|commit|invoice|isbn|order|release|serial|sku|tracking|version"
)
_SPANS_TYPE = "array<struct<start:int,end:int,kind:string,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """How one kind of personal data is proposed, confirmed and scored.

    Matches of ``pattern`` are non-empty and hold a digit or an ``@``.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting_words: str


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _always_valid(_match: Column) -> Column:
    return lit(True)


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_card_number(match: Column) -> Column:
    """Whether there are 12 to 19 digits that pass the Luhn check."""

    def weighted(digit: Column, place: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = _extract_digits(match)
    values = transform(reverse(split(digits, "")), weighted)
    total = aggregate(values, lit(0), lambda so_far, value: so_far + value)
    return length(digits).between(12, 19) & (total % 10 == 0)


def _is_iban(match: Column) -> Column:
    """Whether an IBAN leaves remainder 1 modulo 97 once its first four characters go last."""

    def extended(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    remainder = aggregate(split(rotated, ""), lit(0), extended)
    return length(rotated).between(15, 34) & (remainder == 1)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _has_letters_and_digits(match: Column) -> Column:
    return match.rlike("[A-Za-z]") & (length(_extract_digits(match)) >= 3)


# Kinds scored below MIN_SCORE count only beside a supporting word; the others always count.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        0.85,
        "contact|e-?mail|mail|mailto|write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.7,
        "address|client|host|ip|login|server",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        _is_card_number,
        0.75,
        "amex|card|credit|debit|mastercard|payment|visa",
    ),
    Recognizer(
        "phone",
        r"\+[0-9](?:[ ().-]*+[0-9])++",
        _is_phone_number,
        0.7,
        "call|fax|mobile|phone|tel|telephone",
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}\b){2,7}+(?: [0-9]{1,3}\b)?)\b",
        _is_iban,
        0.85,
        "account|bank|iban|transfer",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        _is_social_security_number,
        0.3,
        "social security|ssn|taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _always_valid,
        0.3,
        "call|fax|mobile|phone|tel|telephone",
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        _has_letters_and_digits,
        0.3,
        "apikey|bearer|key|passwd|password|secret|token",
    ),
)


def find_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """The personal data in a whole text, as structs of ``start``, ``end``, ``kind``, ``score``.

    Positions count code points from 0 and the end is exclusive. Each kind's matches are leftmost
    and do not overlap, and a match that fails its rule is not retried in parts. Kinds may overlap;
    spans are ordered by start, then like ``recognizers``. A null or empty text has no spans. As
    an expression of one value, it treats repeated rows alike and ignores other columns.
    """
    text = as_column(text)
    found = concat(
        *(
            _find_recognizer_spans(text, each, rank)
            for rank, each in enumerate(recognizers)
        )
    )
    likely = sort_array(F.filter(found, lambda span: span.score >= min_score))
    spans = transform(likely, lambda span: span.dropFields("rank"))
    return when(text.rlike("[0-9@]"), spans).otherwise(F.array().cast(_SPANS_TYPE))


def redact(text: Column | str, spans: Column | str) -> Column:
    """The text with each of its spans replaced by a label such as ``[EMAIL]``.

    Overlapping spans become one label, that of the first. A text without spans is returned as it
    is, also if it is null.
    """
    text = as_column(text)

    def rewritten(found: Column, characters: Column, covered: Column) -> Column:
        def up_to_label(span: Column, index: Column) -> Column:
            done = coalesce(get(covered, index - 1), lit(0))
            between = array_join(F.slice(characters, done + 1, span.start - done), "")
            label = concat(lit("["), upper(span.kind), lit("]"))
            return when(span.start >= done, concat(between, label))

        rest = substr(text, element_at(covered, -1) + 1)
        return concat(array_join(transform(found, up_to_label), ""), rest)

    def masked(found: Column) -> Column:
        covered = _prefix_scan(found["end"], greatest)
        changed = _evaluate_once([found, split(text, ""), covered], rewritten)
        return when(size(found) > 0, changed).otherwise(text)

    return _evaluate_once([as_column(spans)], masked)


def _find_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """The spans of one kind, with a null for each match that is not confirmed."""

    def located(matches: Column, gaps: Column) -> Column:
        def span(end: Column, index: Column) -> Column:
            match = get(matches, index)
            reach = lit(CONTEXT_CHARS)
            before = get(gaps, index)
            after = get(gaps, index + 1)
            context = concat_ws(" ", right(before, reach), left(after, reach))
            fields = struct(
                (end - length(match)).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, context).alias("score"),
            )
            return when(recognizer.confirms(match), fields)

        steps = transform(
            matches, lambda match, i: length(get(gaps, i)) + length(match)
        )
        return transform(_prefix_scan(steps, operator.add), span)

    def if_any(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        return when(
            size(matches) > 0, _evaluate_once([matches, gaps], located)
        ).otherwise(F.array())

    return _evaluate_once(
        [regexp_extract_all(text, lit(recognizer.pattern), 0)], if_any
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def mentions(words: str) -> Column:
        return context.rlike(rf"(?i)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    bonus = CONTEXT_BONUS * mentions(recognizer.supporting_words)
    penalty = CONTEXT_PENALTY * mentions(_NEGATIVE_CONTEXT_WORDS)
    return F.round(least(recognizer.score + bonus - penalty, lit(1.0)), 2)


def _evaluate_once(values: Sequence[Column], body: Callable[..., Column]) -> Column:
    """``body(*values)`` with each value computed once, however often ``body`` reads it."""
    names = [f"value_{index}" for index in range(len(values))]
    bound = F.array(struct(*(value.alias(name) for value, name in zip(values, names))))
    return transform(bound, lambda row: body(*(row[name] for name in names)))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of a non-empty array of counts, in passes of doubling reach."""

    def widened(so_far: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return transform(
            so_far,
            lambda own, i: combine(own, coalesce(get(so_far, i - reach), lit(0))),
        )

    def scanned(array: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(array)))), array, widened)

    return _evaluate_once([values], scanned)
