"""Surrogates keep an entity's form, are the same everywhere and never meet."""

import re

from pyspark.sql import functions as F

from flightdeck.llm import surrogates

# All personal data here are made up for the test.
MADE_UP = {
    "jane.doe@example.org": r"[a-z]{4}\.[a-z]{3}@\S+",
    "+49 (30) 1234-5678": r"\+49 \(\d\d\) \d{4}-\d{4}",
    "192.168.17.4": r"(\d{1,3}\.){3}\d{1,3}",
    "4111-1111-1111-1111": r"(\d{4}-){3}\d{4}",
    "123-45-6789": r"\d{3}-\d\d-\d{4}",
    "Mrs. Anna Petrova": r"Mrs\. [A-Z][a-z]{3} [A-Z][a-z]{5}a",
    "Señor Иванов": r"Señor [А-Я][а-я]{4}в",
}


def _replaced(spark, texts, key="k"):
    docs = spark.createDataFrame([(n, t, "x", "y") for n, t in enumerate(texts)], "doc_id long, text string, found string, value string")
    return [tuple(r)[1:] for r in sorted(surrogates.replace_personal(docs, key).collect())]


def test_surrogates_keep_type_and_format(spark):
    found = _replaced(spark, [f"see {entity}, please" for entity in MADE_UP])
    for (text, n), (entity, form) in zip(found, MADE_UP.items()):
        assert n == 1 and entity not in text and re.fullmatch(f"see {form}, please", text), text


def test_one_entity_has_one_surrogate_everywhere(spark):
    a, b = "Mr. Smith wrote to a.b@c.org", "a.b@c.org answered Mr. Smith and Mr. Smith read it"
    (first, n), (second, m) = _replaced(spark, [a, b])
    name, mail = re.fullmatch(r"(Mr\. \w+) wrote to (\S+)", first).groups()
    assert second == f"{mail} answered {name} and {name} read it" and (n, m) == (2, 3)
    assert _replaced(spark, [a], key="another")[0][0] != first


def test_domestic_phones_and_quoted_keys_are_replaced(spark):
    made_up = ["(555) 123-4567", "555-123-4567", "030 1234 5678", "(030) 1234-5678", "06 12 34 56 78", '"password": "hunter2222"']
    for (text, n), entity in zip(_replaced(spark, [f"see {e}, please" for e in made_up]), made_up):
        assert n == 1 and entity not in text and re.sub(r"\w", "x", text) == re.sub(r"\w", "x", f"see {entity}, please"), text
    others = ["on 01-02-2024 10:30", "1 000 000 000 stars", "2024-01-02 1030", "vol. 12 (2019) 123-145"]
    assert _replaced(spark, others) == [(text, 0) for text in others]


def test_all_mentions_of_a_name_share_its_surrogates(spark):
    texts = ["Mrs. Anna Petrova left. Petrova's car stayed, and Anna-Petrova too", "Mr. John Smith met Mr. Smith", "Petrovas and Smith"]
    (first, n), (second, m), last = _replaced(spark, texts)
    assert re.fullmatch(r"Mrs\. (\w+) (\w+) left\. \2's car stayed, and \1-\2 too", first) and n == 3 and "Petrova" not in first
    assert re.fullmatch(r"Mr\. \w+ (\w+) met Mr\. \1", second) and m == 2 and "Smith" not in second
    assert last == (texts[2], 0)


def test_many_short_entities_stay_distinct(spark):
    names = [f"Mr. {a}{b}{c}" for a in "ABCDEF" for b in "aeiou" for c in "lmn"]  # few surrogates to choose from
    found = [text for text, _ in _replaced(spark, names)]
    assert len(set(found)) == len(names) and not set(found) & set(names)


def test_entities_without_letters_or_digits_still_change(spark):
    (masked, n), = _replaced(spark, ["password: ********"])
    assert n == 1 and masked.startswith("password: *") and masked != "password: ********"


def test_odd_documents(odd_documents, odd_texts, no_documents):
    found = {r.doc_id: r for r in surrogates.replace_personal(odd_documents, "k").collect()}
    assert {n: (r.text, r.n_replaced) for n, r in found.items()} == {n: (t or "", 0) for n, t in odd_texts}
    assert surrogates.replace_personal(no_documents, "k").count() == 0


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "1.2.3.4"), (None, "1.2.3.4"), (2, "1.2.3.4")], "doc_id long, text string")
    found = surrogates.replace_personal(docs, "k")
    assert found.count() == 3 and found.select("text").distinct().count() == 1 and found.where(F.col("text") == "1.2.3.4").isEmpty()
