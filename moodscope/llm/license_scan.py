"""Finds licence notices in documents by their rarest words.

Few words of a notice are rare in the documents. An index lists, for those with the
highest inverse document frequency, the notices and the places in them where
they stand. A document's words are looked up in it; each entry says where the notice would
begin, and a notice is there if most of its rare words agree on one beginning
and the document has the notice's key phrases.

All of it is Spark SQL expressions, computed next to the scan: only the document
counts of the notices' words are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.sources.io import read_table

# Short phrases that prove a licence by themselves, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label, notice and the phrases without which the notice is another one.
NOTICES = [
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", ["gnu general public license version 3"]),
    ("gpl-2.0", "this work is licensed under the gnu general public license version 2", ["gnu general public license version 2"]),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
            "license as published by the free software foundation", ["gnu general public license"]),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
             "public license as published by the free software foundation", ["gnu lesser general public license"]),
    ("agpl", "it under the terms of the gnu affero general public license as published by the free software foundation",
     ["gnu affero general public license"]),
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license version 2 0"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files", ["permission is hereby granted free of charge"]),
    ("mit", "released under the mit license", ["mit license"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     ["with or without fee is hereby granted"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met", ["redistribution and use in source and binary forms"]),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license v 2 0"]),
    ("cc-by-4.0", "licensed under cc by 4 0", ["cc by 4 0"]),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", ["cc by sa 4 0"]),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", ["cc by nc 4 0"]),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license", ["commons attribution 4 0"]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["unencumbered software"]),
]

RARE_WORDS = 6
MIN_SHARE = 0.8
# Room for the number of a beginning, which may lie in front of the document, below that of its notice.
BEGINNINGS, EARLIEST = 40, 1 << 20


def plain_words(text: Column) -> Column:
    """Lower-case words of letters, digits and non-ASCII characters, joined by one space."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-/:-`{-\x7F]+", " "))


def has_phrase(words: Column, phrase: str) -> Column:
    return F.contains(F.concat(F.lit(" "), words, F.lit(" ")), F.lit(f" {phrase} "))


def document_counts(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows of ``words`` each word of the vocabulary occurs."""
    found = F.array_distinct(F.filter(F.split("words", " "), lambda word: word.isin(vocabulary)))
    return {row.word: row["count"] for row in words.select(F.explode(found).alias("word")).groupBy("word").count().collect()}


def rare_postings(notices: list[tuple], counts: dict[str, int], rare_words: int = RARE_WORDS) -> tuple[dict[str, list[int]], list[int]]:
    """The index, ``word -> entries``, and the number of rare words of each notice.

    A word counts at its first place in a notice. An entry is the notice's number,
    shifted, less the word's place: adding the word's place in a document gives a number for notice and beginning.
    """
    index: dict[str, list[int]] = {}
    sizes = []
    for number, (_, notice, _) in enumerate(notices):
        words = notice.split()
        rare = sorted(set(words), key=lambda word: (counts.get(word, 0), word))[:rare_words]
        sizes.append(len(rare))
        for word in rare:
            index.setdefault(word, []).append((number << BEGINNINGS) + EARLIEST - words.index(word))
    return index, sizes


def agreeing_words(words: Column, index: dict[str, list[int]], notices: int) -> Column:
    """For each notice the most rare words that agree on one beginning."""
    entries = F.map_from_arrays(F.lit(list(index)), F.array(*[F.lit(entry).cast("array<bigint>") for entry in index.values()]))
    looked_up = F.transform(F.split(words, " "), lambda word, at: F.when(
        word.isin(list(index)), F.transform(F.element_at(entries, word), lambda entry: entry + at)))
    beginnings = F.sort_array(F.flatten(F.filter(looked_up, lambda found: found.isNotNull())))
    # Equal beginnings are neighbours now, so one walk finds the longest run of each notice.
    start = F.struct(F.lit(-1).cast("bigint").alias("last"), F.lit(0).alias("run"), F.array_repeat(F.lit(0), notices).alias("most"))

    def walk(state: Column, beginning: Column) -> Column:
        run = F.when(beginning == state["last"], state["run"] + 1).otherwise(1)
        notice = F.shiftright(beginning, BEGINNINGS)
        most = F.when(run > F.get(state["most"], notice), F.transform(
            state["most"], lambda longest, number: F.when(number == notice, run).otherwise(longest))).otherwise(state["most"])
        return F.struct(beginning.alias("last"), run.alias("run"), most.alias("most"))

    return F.aggregate(beginnings, start, walk, lambda state: state["most"])


def scan_licenses(documents: DataFrame, text: str = "text", id_column: str = "doc_id", phrases: dict[str, str] = PHRASES,
                  notices: list[tuple] = NOTICES, rare_words: int = RARE_WORDS, min_share: float = MIN_SHARE) -> DataFrame:
    """Licence labels of every document, with the places of the phrases that prove one.

    Returns ``doc_id``; ``n_words``; ``n_base``, the places where a phrase's words
    stand beside each other; ``first_word`` and ``last_word``, the first and last of
    those, counted from 0 (NULL without any); ``base_labels``, those phrases' labels;
    ``labels``, also those of the notices found; and ``score``, the largest share of a found
    notice's rare words in place, 1 for a phrase and 0 without labels.

    Labels are distinct, sorted arrays. NULL and empty texts have no words. Repeated rows
    are scanned each by itself, and further columns are ignored.
    """
    worded = documents.select(F.col(id_column).alias("doc_id"), plain_words(F.col(text)).alias("words"))
    vocabulary = sorted({word for _, notice, _ in notices for word in notice.split()})
    index, sizes = rare_postings(notices, document_counts(worded, vocabulary), rare_words)

    padded = F.concat(F.lit(" "), F.col("words"), F.lit(" "))
    place = f"(?= (?:{'|'.join(phrases)}) )"
    scanned = worded.select(
        "doc_id", "words",
        F.regexp_count(padded, F.lit(place)).alias("n_base"),
        agreeing_words(F.col("words"), index, len(notices)).alias("agreeing"),
    )

    def word_number(before: str) -> Column:
        head = F.regexp_extract(padded, f"(?s)^{before}{place}", 0)
        return F.when(F.col("n_base") > 0, F.length(head) - F.length(F.replace(head, F.lit(" "), F.lit("")))).cast("bigint")

    base = [F.when((F.col("n_base") > 0) & has_phrase(F.col("words"), phrase), F.lit(label)) for phrase, label in phrases.items()]
    shares = []
    for number, ((_, _, keys), size) in enumerate(zip(notices, sizes)):
        share = F.get("agreeing", F.lit(number)) / size
        proven = share >= min_share
        for key in keys:
            proven = proven & has_phrase(F.col("words"), key)
        shares.append(F.when(proven, share))
    judged = scanned.select(
        "doc_id",
        F.when(F.col("words") == "", 0).otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1)
        .cast("bigint").alias("n_words"),
        F.col("n_base").cast("bigint").alias("n_base"),
        word_number(".*?").alias("first_word"), word_number(".*").alias("last_word"),
        F.array_compact(F.array(*base)).alias("base"), F.array(*shares).alias("shares"),
    )
    found = F.zip_with("shares", F.lit([label for label, _, _ in notices]), lambda share, label: F.when(share.isNotNull(), label))
    return judged.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.sort_array(F.array_distinct("base")).alias("base_labels"),
        F.sort_array(F.array_union("base", F.array_compact(found))).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.array_max("shares"), F.lit(0.0))).alias("score"),
    )


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of all documents, as comma-separated text."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")})
