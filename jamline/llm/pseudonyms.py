"""Format-preserving pseudonymization of PII.

Each value that passes validation for its format is replaced with another valid value of the same length and format,
using a keyed permutation. Equal values map to the same pseudonym across documents regardless of separators, and
distinct values never collide. No mapping table is stored or shuffled; only the key is needed to reverse the mapping.
"""

import re
import string
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamline.llm.corpus import unique_column_name
from jamline.llm.feistel import permute_fields

MIN_KEY_BYTES = 16

# Takes a tweak, the fields of a value and the domain of each field; returns the permuted fields.
Permute = Callable[[str, Sequence, Sequence[Sequence]], list]

# PII patterns, in order of precedence.
_PII_PATTERNS = {
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
    "date": r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}",
    "ip": r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+1 ?\d{3} ?\d{3} ?\d{4}",
    "international_phone": r"\+[2-9](?:[ -]?\d){7,14}",
}
_NUMBER_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in _PII_PATTERNS.items()
)
_EMAIL_PATTERN = (
    r"(?P<email>[\w.%+-]{1,64}+@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24})"
)
_CANDIDATE_REGEX = re.compile(
    rf"(?<!\w)(?:{_EMAIL_PATTERN}|(?:{_NUMBER_PATTERN})(?:(?!\w)|(?=T\d\d:)))", re.ASCII
)

_MIN_ACCOUNT_SYMBOLS = 11
_DATE_ORDINAL_RANGE = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_DATE_FORMATS = {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_FIELDS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
_ALPHABET_BY_CHAR = {
    c: alphabet
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    for c in alphabet
}

_RESULT_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def pseudonymize(docs: DataFrame, key: bytes, *, reverse: bool = False) -> DataFrame:
    """Pseudonymize PII in ``text`` and add ``replaced``, an array of (kind, start, end) spans in code points.

    Supports payment cards (Luhn check), IBANs (mod 97), social security numbers, IPv4 addresses, phone numbers,
    valid dates from 1900 to 2099, and the local part of email addresses. A match that fails validation is left
    unchanged, but an overlapping valid value, such as a card number after a year, is still replaced.
    Null and empty texts are returned unchanged with no spans. Rows are processed independently, so ids, duplicates
    and other columns do not affect the result.

    Set ``reverse`` to restore the original values. If adjacent digit groups have two valid parses, the
    leftmost-longest match is used, so such a value may not be pseudonymized consistently or be restorable.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key must have at least {MIN_KEY_BYTES} bytes")
    permute = partial(permute_fields, key, steps=-1 if reverse else 1)

    @F.arrow_udf(_RESULT_SCHEMA)
    def replace_pii_udf(texts: pa.Array) -> pa.Array:
        results = [
            _replace_pii(text, permute) if text else (None, [])
            for text in texts.to_pylist()
        ]
        return pa.array(results, _RESULT_TYPE)

    # Most texts contain no digit or "@", so prefilter in the JVM to avoid sending them to the Python worker.
    candidate_text = F.when(F.col("text").rlike("[0-9@]"), F.make_valid_utf8("text"))
    tmp_col = unique_column_name(docs)
    output_cols = {
        "text": F.coalesce(F.col(tmp_col)["text"], "text"),
        "replaced": F.col(tmp_col)["spans"],
    }
    return (
        docs.withColumn(tmp_col, replace_pii_udf(candidate_text))
        .withColumns(output_cols)
        .drop(tmp_col)
    )


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    weighted_digits = (
        sum(divmod(int(digit) * (2 - pos % 2), 10))
        for pos, digit in enumerate(reversed(digits))
    )
    return str(-sum(weighted_digits) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    rearranged = "".join(str(int(char, 36)) for char in f"{account}{country}00")
    return f"{98 - int(rearranged) % 97:02d}"


def _replace_pii(text: str, permute: Permute) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, last_end, search_pos = [], [], 0, 0
    while match := _CANDIDATE_REGEX.search(text, search_pos):
        start = match.start()
        if replacement := _pseudonymize_candidate(match, permute):
            kind, pseudonym = replacement
            parts += [text[last_end:start], pseudonym]
            last_end = search_pos = start + len(pseudonym)
            spans.append((kind, start, last_end))
        else:
            search_pos = start + 1
    return "".join([*parts, text[last_end:]]), spans


def _pseudonymize_candidate(
    match: re.Match | None, permute: Permute
) -> tuple[str, str] | None:
    """Return the kind and pseudonym of a match, dropping trailing space-separated groups until it is valid."""
    while match:
        if pseudonym := _PSEUDONYMIZERS[match.lastgroup](match[0], permute):
            return match.lastgroup, pseudonym
        match = _CANDIDATE_REGEX.match(match[0].rpartition(" ")[0])
    return None


def _strip_separators(value: str) -> str:
    return "".join(c for c in value if c in _ALPHABET_BY_CHAR)


def _restore_separators(value: str, chars: str) -> str:
    """Replace the letters and digits in ``value`` with ``chars``, preserving the separators."""
    char_iter = iter(chars)
    return "".join(next(char_iter) if c in _ALPHABET_BY_CHAR else c for c in value)


def _permute_within_char_classes(tweak: str, chars: str, permute: Permute) -> str:
    return "".join(permute(tweak, chars, [_ALPHABET_BY_CHAR[c] for c in chars]))


def _pseudonymize_card(value: str, permute: Permute) -> str | None:
    digits = _strip_separators(value)
    if digits[-1] != luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_within_char_classes(
        f"card {digits[0]}", digits[1:-1], permute
    )
    return _restore_separators(value, payload + luhn_check_digit(payload))


def _pseudonymize_iban(value: str, permute: Permute) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = _strip_separators(value[4:])
    if len(account) < _MIN_ACCOUNT_SYMBOLS or check_digits != iban_check_digits(
        country, account
    ):
        return None
    account = _permute_within_char_classes(f"iban {country}", account, permute)
    return _restore_separators(
        value, country + iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(value: str, permute: Permute) -> str | None:
    fields = [int(field) for field in value.split("-")]
    if not all(field in domain for field, domain in zip(fields, _SSN_FIELDS)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*permute("ssn", fields, _SSN_FIELDS))


def _pseudonymize_ip(value: str, permute: Permute) -> str | None:
    octets = value.split(".")
    domains = [_OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    if not all(int(octet) in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, permute("ip", [int(octet) for octet in octets], domains)))


def _pseudonymize_phone(value: str, permute: Permute) -> str:
    """Permute a phone number, preserving whether the area code and exchange start with 2-9 (are dialable)."""
    digits = _strip_separators(value)
    prefix, number = digits[:-10], digits[-10:]
    domains = [string.digits] * 10
    for pos in (0, 3):
        domains[pos] = "01" if number[pos] in "01" else "23456789"
    return _restore_separators(
        value, prefix + "".join(permute("phone", number, domains))
    )


def _pseudonymize_international_phone(value: str, permute: Permute) -> str:
    digits = _strip_separators(value)
    return _restore_separators(
        value,
        digits[:3]
        + _permute_within_char_classes(f"phone {digits[:3]}", digits[3:], permute),
    )


def _pseudonymize_date(value: str, permute: Permute) -> str | None:
    date_format = _DATE_FORMATS[value.lstrip(string.digits)[0]]
    fields = dict(
        zip(re.findall("[Ymd]", date_format), map(int, re.findall(r"\d+", value)))
    )
    try:
        ordinal = date(fields["Y"], fields["m"], fields["d"]).toordinal()
    except ValueError:
        return None
    return (
        date.fromordinal(*permute("date", [ordinal], [_DATE_ORDINAL_RANGE])).strftime(
            date_format
        )
        if ordinal in _DATE_ORDINAL_RANGE
        else None
    )


def _pseudonymize_email(value: str, permute: Permute) -> str:
    local_part, domain = value.split("@")
    pseudonym = _restore_separators(
        local_part,
        _permute_within_char_classes(
            f"email {domain.lower()}", _strip_separators(local_part.lower()), permute
        ),
    )
    return (
        "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(local_part, pseudonym)
        )
        + f"@{domain}"
    )


_PSEUDONYMIZERS = {
    "email": _pseudonymize_email,
    "iban": _pseudonymize_iban,
    "date": _pseudonymize_date,
    "ip": _pseudonymize_ip,
    "ssn": _pseudonymize_ssn,
    "card": _pseudonymize_card,
    "phone": _pseudonymize_phone,
    "international_phone": _pseudonymize_international_phone,
}
