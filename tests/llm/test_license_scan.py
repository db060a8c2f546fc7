"""The licence scan on texts made up for the tests and, for its phrases, on whole documents."""

import re

from moodscope.llm.license_scan import NOTICES, PHRASES, scan_document_licenses, scan_licenses


def phrase_places(text):
    """``start, label`` of every phrase, word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
              if words[at : at + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


def expected(text):
    n_words, places = phrase_places(text)
    starts = [start for start, _ in places] or [None]
    return n_words, len(places), starts[0], starts[-1], sorted({label for _, label in places})


ODD = [
    None, "", "\n\t-- ", "MIT License", "mit-license MIT  license, the mit license", "gnu general public\nlicense cc by apache license",
    "mit licenses", "é🎉 cc by cc by", "cc\x0bBY", "summit license", "ſ K mit license",
]


def test_phrases_match_word_by_word(spark, data_root):
    odd = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(ODD)], "doc_id long, text string, words string, n_base int")
    found = {row.doc_id: tuple(row)[1:6] for row in scan_licenses(odd).collect()}
    assert found == {i: expected(text) for i, text in enumerate(ODD)}
    assert scan_licenses(odd.limit(0)).count() == 0

    folder = f"{data_root}/sf0.01"
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in scan_document_licenses(spark, folder).collect():
        assert (*tuple(row)[1:5], [label for label in row.base_labels.split(",") if label]) == expected(texts[row.doc_id])
        assert set(row.base_labels.split(",")) <= {*row.labels.split(","), ""} and 0 <= row.score <= 1


def test_notices_are_found_whole_with_changes_and_not_in_pieces(spark):
    notices = [notice for _, notice, _ in NOTICES]
    free = [next(word for word in notice.split() if word not in " ".join(keys).split()) for _, notice, keys in NOTICES]
    changed = [re.sub(rf"\b{word}\b", "zzz", notice, count=1) for word, notice in zip(free, notices)]
    shuffled = [" ".join(sorted(notice.split(), key=len)) for notice in notices]
    texts = [f"{'word ' * i}{text.upper()}. more" for i, text in enumerate(notices + changed + shuffled)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row for row in scan_licenses(table).collect()}
    for i, (label, _, _) in enumerate(NOTICES):
        assert label in found[i].labels and found[i].score == 1
        assert label in found[i + len(NOTICES)].labels
        assert found[i + 2 * len(NOTICES)].labels == found[i + 2 * len(NOTICES)].base_labels
    other = spark.createDataFrame([(1, "licensed under the apache license version 1 0")], "doc_id long, text string")
    assert scan_licenses(other).collect()[0].labels == ["apache"]
