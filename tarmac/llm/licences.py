"""Find licence notices in documents.

Two looks at the same words.  Fixed phrases are counted wherever their words
stand in a row.  Whole notices are found through a positional index of their
words: for each notice whose key phrase a document has, the notice's words
rarest over all documents are looked up, each gives the places where the
notice would begin, and only places that two of them agree on are compared
word for word.  So many words are looked up that a notice with enough of its
words in place has two of them, whatever else the document holds.  A notice
counts when its key phrase is there and enough of its words, weighted by
rarity, stand in place.

Everything here is a column expression; the index is as small as the notices.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.running import running_totals

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label, key phrase, and notice, as their words stand in a text.
NOTICES = [
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "apache license", "licensed under the apache license version 2 0"),
    ("apache-2", "in compliance with the license", "you may not use this file except in compliance with the license"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "attribution noncommercial", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("gpl-3", "gnu general public license version 3", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "gnu general public license",
     "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("mpl-2", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("bsd", "redistributions of source code",
     "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
]
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: str | Column) -> Column:
    """A text's words, lower-case, each with one blank before it; digits,
    letters and non-ASCII characters make words."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), NO_WORD, " ")))


def _plain_notices(notices: Iterable[tuple[str, str, str]]) -> list[tuple[str, str, list[str]]]:
    """Label, key phrase and words of each notice, in the form of :func:`plain_words`."""
    plain = [(label, *(re.sub(NO_WORD, " ", text.lower()).split() for text in (key, notice))) for label, key, notice in notices]
    for label, key, words in plain:
        if not key or len(words) < 2:
            raise ValueError(f"a notice of {label!r} needs a key phrase and two words")
    return [(label, " ".join(key), words) for label, key, words in plain]


def _count(words: Column) -> Column:
    """The number of words in a piece of :func:`plain_words`."""
    return F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))


def _strides(phrase: str) -> Column:
    """The words from the end of each place of a phrase in ``plain`` to the next."""
    size = len(phrase.split())
    parts = F.split("plain", rf" {phrase}(?= |\z)")
    before = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: _count(part) + size)
    return F.when(F.contains("plain", F.lit(f" {phrase}")), before).otherwise(F.array().cast("array<int>"))


def word_rarity(docs: DataFrame, words: list[str]) -> dict[str, float]:
    """How rare each of the words is: the logarithm of all documents over
    those that have it."""
    has = F.array_intersect(F.split(plain_words("text"), " "), F.lit(words))
    counts = docs.select(F.explode(F.concat(has, F.array(F.lit("")))).alias("word")).groupBy("word").count().collect()
    seen = {row["word"]: row["count"] for row in counts}
    return {word: math.log((1 + seen.get("", 0)) / (1 + seen.get(word, 0))) + 1e-6 for word in words}


def looked_up(words: list[str], rarity: dict[str, float], least: float) -> list[int]:
    """The places of a notice's rarest words, so many that two of them stand
    wherever at least ``least`` of the notice's weight does."""
    ranked = sorted(range(len(words)), key=lambda at: (-rarity[words[at]], at))
    weights = [rarity[words[at]] for at in ranked]
    spare = (1 - least) * sum(weights) + 1e-9
    enough = (n for n in range(2, len(words)) if sum(weights[1:n]) > spare)
    return ranked[: next(enough, len(words))]


def licence_notices(docs: DataFrame, least: float = 0.8, notices: Iterable[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """Licence phrases and notices of every document.

    ``notices`` holds the label, a phrase that must be there, and the text of
    each notice, up to whole licences; case and punctuation don't matter.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where one of
    ``PHRASES`` stands), ``first_word`` and ``last_word`` (the first and last
    such place, in words from 0; NULL without one), ``base_labels``, ``labels``
    (with those of ``notices`` found by at least ``least`` of their weight;
    both sorted and joined by commas) and ``score`` (1 with a phrase, else the
    best notice's share, else 0).

    NULL and empty texts have no words and no labels.  Every row is looked at
    by itself, repeated ids too; the work for a very long one grows with its
    length.  Other columns are ignored.
    """
    known = _plain_notices(notices)
    rarity = word_rarity(docs, sorted({word for _, _, words in known for word in words}))
    index: dict[str, list[Column]] = {}
    rare = []
    for k, (_, key, words) in enumerate(known):
        places = looked_up(words, rarity, least)
        for at in places:
            index.setdefault(words[at], []).append(F.struct(F.lit(k).alias("notice"), F.lit(at).alias("at")))
        own = F.lit(sorted({words[at] for at in places}))
        rare.append(F.when(F.contains("plain", F.lit(f" {key}")), own).otherwise(F.array().cast("array<string>")))
    postings = F.create_map(*[x for word, own in index.items() for x in (F.lit(word), F.array(*own))])

    rows = docs.select("doc_id", plain_words(F.coalesce("text", F.lit(""))).alias("plain"))
    rows = rows.withColumn("plain", F.when(F.col("plain") == " ", "").otherwise(F.col("plain")))
    rows = rows.withColumns({f"strides {phrase}": _strides(phrase) for phrase in PHRASES})
    rows = rows.withColumns({f"places {phrase}": F.transform(running_totals(f"strides {phrase}"), lambda end: end - len(phrase.split()))
                             for phrase in PHRASES})
    keys = reduce(lambda a, b: a | b, [F.contains("plain", F.lit(f" {key}")) for key in sorted({key for _, key, _ in known})])
    rows = rows.withColumn("words", F.when(keys, F.split(F.ltrim("plain"), " ")))

    # The words to look up, and where a notice could begin for each.
    rows = rows.withColumn("rare", F.when(F.col("words").isNotNull(), F.array_distinct(F.concat(*rare))))
    rows = rows.withColumn("at", F.when(
        F.size("rare") > 0, F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array_contains("rare", F.get("words", i)))))
    rows = rows.withColumn("starts", F.flatten(F.transform("at", lambda i: F.transform(
        postings[F.get("words", i)], lambda x: F.struct(x["notice"].alias("notice"), (i - x["at"]).alias("start"))))))

    def share(k: int) -> Column:
        """The best place of one notice that two looked-up words agree on."""
        _, key, wanted = known[k]
        total = sum(rarity[word] for word in wanted)
        own = F.array_sort(F.transform(F.filter("starts", lambda x: x["notice"] == k), lambda x: x["start"]))
        next_one = F.slice(own, F.lit(2), F.greatest(F.size(own), F.lit(1)))
        agreed = F.array_distinct(F.array_compact(F.zip_with(own, next_one, lambda a, b: F.when(a == b, a))))

        def weight(start: Column) -> Column:
            stands = F.transform(F.lit(wanted), lambda word, i: F.get("words", start + i) == word)
            shares = F.zip_with(stands, F.lit([rarity[word] / total for word in wanted]), lambda there, own: F.when(there, own).otherwise(0.0))
            return F.aggregate(shares, F.lit(0.0), lambda a, b: a + b)

        found = F.array_max(F.transform(agreed, weight))
        return F.when(F.contains("plain", F.lit(f" {key}")), F.coalesce(found, F.lit(0.0))).otherwise(0.0)

    rows = rows.withColumn("shares", F.when(F.size("starts") > 1, F.array(*map(share, range(len(known))))))
    labels = F.filter(F.transform(F.lit([label for label, _, _ in known]), lambda label, i: F.when(F.get("shares", i) >= least, label)),
                      lambda label: label.isNotNull())
    base = F.array_compact(F.array(*[F.when(F.size(f"places {phrase}") > 0, label) for phrase, label in PHRASES.items()]))
    places = F.concat(*[F.col(f"places {phrase}") for phrase in PHRASES])
    best = F.coalesce(F.array_max("shares"), F.lit(0.0))
    return rows.select(
        "doc_id", _count(F.col("plain")).cast("long").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce(F.when(F.col("shares").isNotNull(), labels), F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size(places) > 0, 1.0).when(best >= least, F.least(best, F.lit(1.0))).otherwise(0.0).alias("score"))
