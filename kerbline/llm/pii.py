"""Detect and redact personally identifiable information (PII) using only Spark SQL expressions.

A regex finds candidate spans, a validator such as the Luhn or mod-97 checksum checks them, and context words raise
or lower their score. Detection is a single projection, with no Python UDFs and no shuffle.

Every pattern is possessive or bounded, and matches only from the start of a run of its characters. Matching time is
therefore linear in the text length, and a megabyte of digits cannot overflow the stack of Java's regex engine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.sql_text import let, prefix_scan

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
CONTEXT_CHARS = 40
# One point is 0.01 of the final score.
CONTEXT_BOOST_POINTS = 35
CONTEXT_PENALTY_POINTS = 30
CHUNK_CHARS = 1024

HAS_DIGIT = "whole RLIKE '[0-9]'"


def _check_digits_sql(condition: str) -> str:
    return let("digits", "regexp_replace(found, '[^0-9]', '')", condition)


def _digit_sum_sql(term_sql: str) -> str:
    """Build SQL that sums ``term_sql`` over each ``digit`` and its ``place``, zero-based from the right."""
    digits_sql = (
        "transform(split(reverse(digits), ''), symbol -> ascii(symbol) - ascii('0'))"
    )
    return f"aggregate(transform({digits_sql}, (digit, place) -> {term_sql}), 0, (total, term) -> total + term)"


PASSES_LUHN = (
    _digit_sum_sql("IF(place % 2 = 0, digit, 2 * digit - IF(digit > 4, 9, 0))")
    + " % 10 = 0"
)
IS_CARD = _check_digits_sql(
    f"IF(length(digits) BETWEEN 13 AND 19, {PASSES_LUHN}, false)"
)
IS_PHONE = _check_digits_sql("length(digits) BETWEEN 9 AND 15")
IS_ROUTING_NUMBER = _check_digits_sql(
    _digit_sum_sql("digit * array(1, 7, 3)[place % 3]") + " % 10 = 0"
)
IS_IP = (
    "forall(split(found, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"
)
# ISO 13616: with its first four characters moved to the end and letters read as 10 to 35, an IBAN is 1 modulo 97.
IS_IBAN = let(
    "account",
    "replace(found, ' ', '')",
    """length(account) BETWEEN 15 AND 34 AND aggregate(split(substr(account, 5) || left(account, 4), ''), 0,
        (rest, symbol) -> (rest * IF(symbol > '9', 100, 10) + int(conv(symbol, 36, 10))) % 97) = 1""",
)


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    ``confirm`` is a SQL condition on the match, ``found``. ``clue`` is a cheap one on the text, ``whole``, without
    which the pattern cannot match. ``support`` and ``doubt`` list context words, separated by bars.
    """

    kind: str
    pattern: str
    points: int
    support: str
    doubt: str = "order|invoice|serial|tracking|isbn|sku|version"
    confirm: str = "true"
    clue: str = HAS_DIGIT


# These base scores are high enough that the context penalty never takes a valid match below the default threshold.
CONTEXT_FREE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        points=90,
        support="mail|email|contact|courriel|correo",
        doubt="git|ssh|npm",
        clue="contains(whole, '@')",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        points=80,
        support="ip|address|host|client|login",
        doubt="version|release|section",
        confirm=IS_IP,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        points=85,
        support="card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
        confirm=IS_CARD,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        points=80,
        support="phone|tel|call|mobile|fax|telefon",
        confirm=IS_PHONE,
    ),
)

RECOGNIZERS = (
    *CONTEXT_FREE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        points=85,
        support="iban|account|bank|konto|compte|cuenta",
        confirm=IS_IBAN,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+][\x20.-]?)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![.-]?[0-9])",
        points=60,
        support="phone|tel|call|mobile|fax|telefon",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])(?!000|666)[0-8][0-9]{2}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?!-?[0-9])",
        points=55,
        support="ssn|social security|taxpayer",
    ),
    Recognizer(
        "routing_number",
        r"(?<![0-9])[0-9]{9}(?![0-9])",
        points=30,
        support="routing|aba",
        confirm=IS_ROUTING_NUMBER,
    ),
    Recognizer(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4})(?![0-9])",
        points=20,
        support="born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``pii_spans``: each match's ``kind``, ``start``, ``end`` and ``score``, ordered by recognizer and start.

    Offsets are zero-based code point positions, and the end is exclusive. Matches of one kind are leftmost and
    non-overlapping; a match that fails validation is not retried in a shorter form. Spans of different kinds may
    overlap. A null or empty text has no spans. Rows are processed independently, regardless of id or length.
    """
    prefilters = list(dict.fromkeys(recognizer.clue for recognizer in recognizers))
    span_arrays = (
        f"IF(clues[{prefilters.index(rec.clue)}], {_match_spans_sql(rec, min_score)}, array())"
        for rec in recognizers
    )
    spans_sql = let(
        "clues",
        f"array({', '.join(prefilters)})",
        f"CAST(concat({', '.join(span_arrays)}) AS {SPANS_SCHEMA})",
    )
    # Wrapping the search in explode() stops Catalyst from inlining it into every use of its result.
    spans_col = F.explode(
        F.array(F.expr(let("whole", "coalesce(string(text), '')", spans_sql)))
    )
    return docs.drop("pii_spans").select("*", spans_col.alias("pii_spans"))


def _match_spans_sql(recognizer: Recognizer, min_score: float) -> str:
    """Build SQL for one recognizer's validated spans that score at least ``min_score``.

    Spark returns matches without offsets, so these are derived from the lengths of the matches and the gaps.
    """

    def context_match_sql(words: str) -> str:
        return rf"int(context RLIKE r'(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})')"

    context_sql = f"concat(right(gaps[at], {CONTEXT_CHARS}), ' ', left(gaps[at + 1], {CONTEXT_CHARS}))"
    points_sql = f"""{recognizer.points} + {CONTEXT_BOOST_POINTS} * {context_match_sql(recognizer.support)}
        - {CONTEXT_PENALTY_POINTS} * {context_match_sql(recognizer.doubt)}"""
    span_sql = f"""named_struct('kind', '{recognizer.kind}', 'start', ends[at] - length(found), 'end', ends[at],
        'score', greatest(least({let("context", context_sql, points_sql)}, 100), 0) / 100D)"""
    validated_sql = (
        f"transform(matches, (found, at) -> IF({recognizer.confirm}, {span_sql}, NULL))"
    )
    ends_sql = prefix_scan(
        "transform(matches, (found, at) -> length(gaps[at]) + length(found))",
        "{own} + {earlier}",
    )
    filtered_sql = let(
        "ends",
        ends_sql,
        f"filter({validated_sql}, span -> span.score >= {float(min_score)}D)",
    )
    return let(
        "matches",
        f"regexp_extract_all(whole, r'{recognizer.pattern}', 0)",
        f"IF(size(matches) = 0, array(), {let('gaps', f"split(whole, r'{recognizer.pattern}')", filtered_sql)})",
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace the ``pii_spans`` in each ``text`` with a placeholder for their kind, such as ``<email>``.

    Overlapping spans merge into one placeholder, named after the span that starts first. A null text stays null.
    """
    # Indexing by code point scans from the start of the string, so split the text into fixed-length chunks first.
    chunks_sql = f"regexp_extract_all(text, '(?s).{{1,{CHUNK_CHARS}}}', 0)"
    gap_chunks_sql = f"slice(chunks, int(done div {CHUNK_CHARS}) + 1, int((span.start - done) div {CHUNK_CHARS}) + 2)"
    gap_text_sql = f"substr(array_join({gap_chunks_sql}, ''), done % {CHUNK_CHARS} + 1, span.start - done)"
    segment_sql = let(
        "done",
        "coalesce(get(reach, at - 1), 0)",
        f"IF(span.start < done, '', {gap_text_sql} || span.mark)",
    )
    placeholders_sql = """array_append(
        array_sort(transform(pii_spans, span -> named_struct(
            'start', span.start, 'end', span.end, 'mark', concat('<', span.kind, '>')))),
        named_struct('start', length(text), 'end', length(text), 'mark', ''))"""
    running_max_end_sql = prefix_scan(
        "transform(marks, span -> span.end)", "greatest({own}, {earlier})"
    )
    joined_sql = f"array_join(transform(marks, (span, at) -> {segment_sql}), '')"
    redacted_sql = let(
        "chunks",
        chunks_sql,
        let("marks", placeholders_sql, let("reach", running_max_end_sql, joined_sql)),
    )
    return docs.withColumn(
        "text", F.expr(f"IF(size(pii_spans) > 0, {redacted_sql}, text)")
    )
