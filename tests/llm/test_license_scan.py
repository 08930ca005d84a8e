import re

import pytest

from roadlens.llm.license_scan import NAMES, NOTICES, find_licenses

WORDS = "the license of apache mit by cc gnu general public work is under terms river stone".split()


def by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(k, label) for name, label in NAMES.items() for k in range(len(words)) if words[k:k + len(name.split())] == name.split()]
    return len(words), sorted(found)


def test_names_are_found_like_by_hand(spark, odd, empty):
    # Texts made up for the test.
    texts = ["", None, "MIT", "MIT-License mit license MIT\nLICENSE", "Éapache license apache licenseé apache  license", "cc by cc by", "x" * 3_000_000 + " cc by",
             "CC", "by", "gnu general public gnu general public license", "apache\x00license 日本 mit license"]
    texts += [" ".join(WORDS[(k * k + j * j * 7 + j) % len(WORDS)] for j in range(300)) for k in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {row.doc_id: (row.n_words, sorted((x["first"], x.label) for x in row.found if x.is_name)) for row in find_licenses(docs).collect()}
    assert found == {k: by_hand(text) for k, text in enumerate(texts)}
    assert sorted((row.doc_id or 0, row.n_words) for row in find_licenses(odd).collect()) == sorted((row.doc_id or 0, by_hand(row.text)[0]) for row in odd.collect())
    assert find_licenses(empty).count() == 0


def test_notices_are_found_with_changes(spark):
    filler = "river of the stone under the work is to the light " * 400
    edited = NOTICES["mit"].replace("free of charge", "without any charge").replace("a copy", "one more copy")
    texts = [filler + text + " " + filler for text in [*NOTICES.values(), edited, NOTICES["bsd"][:60]]] + [filler, NOTICES["gpl"] + ". " + NOTICES["isc"]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: {x.label for x in row.found if not x.is_name} for row in find_licenses(docs).collect()}
    assert found == dict(enumerate([{label} for label in NOTICES] + [{"mit"}, set(), set(), {"gpl", "isc"}]))


def test_template_of_one_word_is_refused(odd):
    with pytest.raises(ValueError, match="two words"):
        find_licenses(odd, names={"license": "any"})
