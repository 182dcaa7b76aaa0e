"""Tests that PII surrogates preserve entity type, format and identity. All PII and secrets here are fictitious."""

from __future__ import annotations

import re

from branchbook.llm.entities import GIVEN_NAMES
from branchbook.llm.surrogates import replace_with_surrogates
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    with_conflicting_columns,
)


def apply_surrogates(spark, texts, key=b"test"):
    result_df = replace_with_surrogates(create_df(spark, enumerate(texts)), key)
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
    return [
        text for _, text in sorted(collect_rows(result_df.select("doc_id", "text")))
    ]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def test_each_entity_type_preserves_format_and_maps_consistently(spark, either_join):
    (
        female_names,
        male_names,
        russian_female_names,
        russian_male_names,
        _,
        greek_male_names,
    ) = ("|".join(group) for group in GIVEN_NAMES)
    expected_patterns = {
        "Write to ann.lee7@mail.example.com.": r"Write to [a-z]{3}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com\.",
        "ANN.LEE7@MAIL.EXAMPLE.COM!!": r"[A-Z]{3}\.[A-Z]{3}\d@[A-Z]{4}\.[A-Z]{7}\.COM!!",
        "+1 (201) 555-0123": r"\+1 \([1-9]\d\d\) \d{3}-\d{4}",
        "201.555.0123": r"\d{3}\.\d{3}\.\d{4}",
        "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
        "4111111111111111": r"4\d{15}",
        "GB82 WEST 1234 5698 7654 32": r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d",
        "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
        "почта@пример.рф": r"[а-я]{5}@[а-я]{6}\.рф",
        "at 192.0.2.44, then": r"at (1\d\d|2[0-4]\d|25[0-5])\.\d\.\d\.\d\d, then",
        "id 078-05-1120": r"id \d{3}-\d\d-\d{4}",
        'MY_TOKEN = "00ff00ff00ff00ff"': r'MY_TOKEN = "(\d\d[a-f]{2}){4}"',
        "Mary Smith met John Smith. Ms. Smith, or Mary": rf"({female_names}) ([A-Z][a-z]+) met ({male_names}) \2\. Ms\. \2, or \1",
        "Ольга Петрова и Иван Петров": rf"({russian_female_names}) [А-Я][а-я]+ова и ({russian_male_names}) [А-Я][а-я]+ов",
        "Νικόλαος Παππάς": rf"({greek_male_names}) [Α-Ω]\w+ς",
    }
    actual = apply_surrogates(spark, expected_patterns)
    for (text, pattern), surrogate in zip(expected_patterns.items(), actual):
        assert re.fullmatch(pattern, surrogate) and surrogate != text, (text, surrogate)
    assert not re.search("Mary|Smith|Ольга|Петров|Παππάς", " ".join(actual))
    assert actual[1][:-2].lower() in actual[0]
    assert (
        extract_digits(actual[2])[1:] == extract_digits(actual[3])
        and extract_digits(actual[4]) == actual[5]
    )
    assert (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(actual[5][::-1])
        )
        % 10
        == 0
    )
    iban = actual[6].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_multi_word_names_are_fully_replaced(spark):
    female_names, male_names = ("|".join(group) for group in GIVEN_NAMES[:2])
    expected_patterns = {
        "Prof. Dr. Quint said so": r"Prof\. Dr\. \w+ said so",
        "Mrs. Zelda Quint, or Quint": r"Mrs\. \w+ (\w+), or \1",
        "Mary Zelda Quint": rf"({female_names}) \w+ \w+",
        "John F. Quint": rf"({male_names}) F\. \w+",
        "Hans von der Quint": rf"({male_names}) von der \w+",
        "Mr. Zelda Mrs. Quint": r"Mr\. \w+ Mrs\. \w+",
    }
    for (text, pattern), surrogate in zip(
        expected_patterns.items(), apply_surrogates(spark, expected_patterns)
    ):
        assert re.fullmatch(pattern, surrogate), (text, surrogate)
        assert not re.search("Quint|Zelda", surrogate), surrogate


def test_network_and_street_addresses_preserve_format(spark):
    expected_patterns = {
        "[2001:db8::8a2e:7334]:80": r"\[\d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{4}\]:80",
        "2001:DB8::8A2E:7334": r"[\dA-F:]{19}",
        "2001:db8:0:0:0:0:2:1.": r"\d{4}:[a-f]{2}\d(:\d){6}\.",
        "mac 00:00:5e:00:53:af": r"mac \d\d:\d\d:\d[a-f]:\d\d:\d\d:[a-f]{2}",
        "at 221 Old Quint Street, upstairs": r"at [1-9]\d\d [A-Z][a-z]+ [A-Z][a-z]+ Street, upstairs",
    }
    non_pii_text = "items[1::2] at 12:30:45, face::add, 3 Big Roads"
    *actual, unchanged = apply_surrogates(spark, [*expected_patterns, non_pii_text])
    for (text, pattern), surrogate in zip(expected_patterns.items(), actual):
        assert re.fullmatch(pattern, surrogate) and surrogate != text, (text, surrogate)
    assert actual[1].lower() in actual[0] and "Quint" not in actual[4]
    assert unchanged == non_pii_text


def test_surrogates_are_unique_and_disjoint_from_inputs_in_small_value_space(spark):
    addresses = [
        f"{a}@{b}.de" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnop"
    ]
    surrogates, reversed_surrogates = (
        text.split()
        for text in apply_surrogates(
            spark, [" ".join(addresses), " ".join(reversed(addresses))]
        )
    )
    assert surrogates == reversed_surrogates[::-1]
    assert len(set(surrogates)) == len(addresses) and not set(surrogates) & set(
        addresses
    )
    assert all(re.fullmatch(r"[a-z]+@[a-z]\.de", address) for address in surrogates)


def test_surrogates_are_deterministic_and_depend_on_key(spark):
    texts = ["someone@example.com"]
    assert (
        apply_surrogates(spark, texts)
        == apply_surrogates(spark, texts)
        != apply_surrogates(spark, texts, key=b"other")
    )


def test_edge_case_rows_and_non_pii_text(spark):
    non_pii_text = "Version 1.2.3.4.5 of 2024-01-15, 999.1.1.1, order 4111111111111112, token = none. Mary Mary. Public Domain"
    long_text = "a.b-c " * 50_000 + "x." * 50_000 + " "
    rows = [
        (1, None),
        (2, ""),
        (3, non_pii_text),
        *[(4, "me@example.org")] * 2,
        (4, "other"),
        (None, "me@example.org"),
    ]
    rows.append((5, long_text + "me@example.org"))
    result_df = replace_with_surrogates(
        with_conflicting_columns(create_df(spark, rows)), b"test"
    )
    actual = collect_rows(result_df.select("doc_id", "text", "n_replaced"))
    surrogate = dict(row[:2] for row in actual)[None]
    assert surrogate != "me@example.org"
    expected = [
        (
            doc_id,
            text and text.replace("me@example.org", surrogate),
            (text or "").count("@"),
        )
        for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert_conflicting_columns_preserved(result_df)
    assert replace_with_surrogates(create_df(spark, []), b"test").collect() == []
