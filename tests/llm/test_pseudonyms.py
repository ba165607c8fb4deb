"""Pseudonymization tests. All names, numbers and keys are synthetic."""

import ipaddress
import re
from datetime import date, datetime

import pytest

from jamline.llm.corpus import load_table
from jamline.llm.feistel import FeistelPermutation
from jamline.llm.pseudonyms import iban_check_digits, luhn_check_digit, pseudonymize
from jamline.llm.queries import PSEUDONYM_KEY_CONF, pseudonymize_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df, read_texts, with_conflicting_columns

KEY = b"a made-up key for the tests"
PII_TYPES_BY_VALUE = {
    "4111 1111 1111 1111": "card",
    "4111-1111-1111-1111": "card",
    "4111111111111111": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "123-45-6789": "ssn",
    "192.0.2.17": "ip",
    "+1 (415) 555-0100": "phone",
    "415.555.0100": "phone",
    "+44 20 7946 0958": "international_phone",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "jo.doe7@mail.example.com": "email",
    "Jo.Doe7@mail.example.com": "email",
}
PII_NEAR_MISSES = (
    "4111111111111112, DE88 3704 0044 0532 0130 00, 666-45-6789, 123-00-6789, 192.0.2.256, 1.2.3.4.5, 1983-02-29, "
    "1492-10-12, 13/13/2001, version 3.0, x4111111111111111, ４１５.５５５.０１００, @home"
)


@pytest.fixture(scope="module")
def pseudonyms(spark):
    docs_df = make_df(
        spark,
        [(doc_id, f"😀 ({value}).") for doc_id, value in enumerate(PII_TYPES_BY_VALUE)],
    )
    rows = pseudonymize(docs_df, KEY).orderBy("doc_id").collect()
    assert [row.replaced for row in rows] == [
        [(pii_type, 3, 3 + len(value))]
        for value, pii_type in PII_TYPES_BY_VALUE.items()
    ]
    return {value: row.text[3:-2] for value, row in zip(PII_TYPES_BY_VALUE, rows)}


def symbols(value):
    return re.sub(r"\W", "", value)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 256, 1001])
def test_feistel_permutation_is_an_invertible_single_cycle(size):
    permutation = FeistelPermutation(KEY, "test", size)
    permuted = [permutation.move(value, 1) for value in range(size)]
    assert [permutation.move(value, -1) for value in permuted] == list(range(size))
    assert {permutation.move(0, steps) for steps in range(size)} == set(range(size))
    if size > 100:
        assert permuted != [
            FeistelPermutation(KEY + b"!", "test", size).move(value, 1)
            for value in range(size)
        ]


def test_pseudonyms_differ_from_originals_and_preserve_format(pseudonyms):
    def to_format_mask(value):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", value)))

    assert all(
        value != pseudonym and to_format_mask(value) == to_format_mask(pseudonym)
        for value, pseudonym in pseudonyms.items()
    )


def test_pseudonyms_are_valid_and_consistent_across_formats(pseudonyms):
    [card] = {
        symbols(pseudonym)
        for value, pseudonym in pseudonyms.items()
        if value.startswith("4111")
    }
    assert (card[0], card[-1]) == ("4", luhn_check_digit(card[:-1]))
    iban = pseudonyms["GB82WEST12345698765432"]
    assert iban[:4] == "GB" + iban_check_digits("GB", iban[4:])
    assert ipaddress.ip_address(pseudonyms["192.0.2.17"])
    assert symbols(pseudonyms["+1 (415) 555-0100"]) == "1" + symbols(
        pseudonyms["415.555.0100"]
    )
    pseudonym_date = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (
        datetime.strptime(pseudonyms["29.02.1984"], "%d.%m.%Y").date() == pseudonym_date
    )
    assert (
        datetime.strptime(pseudonyms["02/29/1984"], "%m/%d/%Y").date() == pseudonym_date
    )
    assert (
        pseudonyms["Jo.Doe7@mail.example.com"].lower()
        == pseudonyms["jo.doe7@mail.example.com"]
    )


def test_preserves_near_misses_nulls_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, PII_NEAR_MISSES),
        (1, PII_NEAR_MISSES),
        (None, None),
        (2, ""),
        (3, "9" * 200_000),
        (4, "a." * 100_000 + "@"),
    ]
    result_df = pseudonymize(with_conflicting_columns(make_df(spark, rows)), KEY)
    assert_same_rows(
        result_df.select("doc_id", "text", "replaced", "_"),
        [(*row, [], "extra") for row in rows],
    )


def test_adjacent_numbers_do_not_prevent_pii_detection(spark):
    cases = [
        ("member since 2021 {} thanks", "4111 1111 1111 1111"),
        ("ref AB12 {}", "4111 1111 1111 1111"),
        ("{} 100 euros", "BE68 5390 0754 7034"),
        ("{} BANK 2021 EUR", "BE68 5390 0754 7034"),
    ]
    texts = [
        text for template, value in cases for text in (value, template.format(value))
    ]
    pseudonymized = [
        row.text
        for row in pseudonymize(make_df(spark, enumerate(texts)), KEY)
        .orderBy("doc_id")
        .collect()
    ]
    assert set(pseudonymized).isdisjoint(texts)
    assert pseudonymized[1::2] == [
        template.format(pseudonym)
        for (template, _), pseudonym in zip(cases, pseudonymized[::2])
    ]


def test_corpus_pii_is_replaced_and_reversible_with_key(spark, corpus_dir):
    session = spark.newSession()
    session.conf.set(PSEUDONYM_KEY_CONF, KEY.decode())
    pseudonymized_df = pseudonymize_documents(session, corpus_dir)
    texts = read_texts(corpus_dir)
    pii_pattern = re.compile(r"\S+@\S+|\d+\.\d+\.\d+\.\d+|\(\d+\) \d+-\d+")
    leak_flags = [
        value in row.text
        for row in pseudonymized_df.collect()
        for value in pii_pattern.findall(texts[row.doc_id] or "")
    ]
    assert leak_flags and not any(leak_flags)
    assert_same_rows(
        pseudonymize(pseudonymized_df, KEY, reverse=True).select("doc_id", "text"),
        texts.items(),
    )


def test_rejects_short_key(spark, corpus_dir):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(load_table(spark, corpus_dir, "documents"), b"short")
