"""Recognise licences in texts through an index of the positions of their rare words.

Each licence has a notice of its own.  Document frequencies, counted over all
documents, tell which words of a notice are rarest.  A document is looked up by
the rare words that it contains: two of them that stand as far apart as in the
notice give the place where the notice would begin, and there its mandatory
phrase must follow word by word.  Everything is a DataFrame expression over one
row, so documents need no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.text import split_words

#: Rarest words by which a notice is looked up.
ANCHORS = 3
#: ASCII characters that separate words of lower-case text.
BETWEEN = "".join(c for c in map(chr, range(128)) if not (c.isdigit() or c.islower()))


@dataclass(frozen=True)
class Notice:
    """A licence's words, the phrase among them that must be there, and its label."""

    label: str
    text: str
    phrase: str
    named: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def phrase_at(self) -> int:
        return len(self.text[:self.text.index(self.phrase)].split())


#: ``named`` notices are bare licence names.
NOTICES = (
    Notice("mit", "mit license", "mit license", named=True),
    Notice("apache", "apache license", "apache license", named=True),
    Notice("gpl", "general public license", "general public license", named=True),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2",
           "gnu general public license version 2"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3",
           "gnu general public license version 3"),
    Notice("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Notice("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of "
           "this software and associated documentation files", "hereby granted free of charge"),
    Notice("isc-text", "permission to use copy modify and or distribute this software for any purpose "
           "with or without fee is hereby granted", "with or without fee is hereby granted"),
    Notice("bsd-text", "redistribution and use in source and binary forms with or without modification "
           "are permitted provided that the following conditions are met", "source and binary forms"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
           "mozilla public license v 2 0"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "unencumbered software released into the public domain"),
)


def _words(text: Column) -> Column:
    """Words of the text in lower case.

    Lower-casing other letters than A-Z as well changes no word boundary.
    """
    return split_words(F.lower(text), BETWEEN)


def _list(values: list) -> Column:
    return F.array(*map(F.lit, values))


def rare_words(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> dict[str, list[str]]:
    """Per notice its words that fewest documents contain, rarest first.

    Counts every document; words that no document has come last.  Only words that
    a notice has once give a position.
    """
    known = sorted({w for n in notices for w in n.words})
    seen = docs.select(F.explode(F.array_intersect(_words(F.col("text")), _list(known))).alias("word"))
    frequency = {r["word"]: r["count"] for r in seen.groupBy("word").count().collect()}
    return {n.text: sorted({w for w in n.words if n.words.count(w) == 1},
                           key=lambda w: (w not in frequency, frequency.get(w, 0), w))[:ANCHORS] for n in notices}


def find_licenses(docs: DataFrame, column: str = "license", notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """The documents with one more column, a struct of the licences that ``text`` names.

    ``n_words`` counts words; ``found`` lists the notices in the order of
    ``notices``, each with its ``label``, ``named``, the word positions ``starts``
    at which its phrase begins, and ``share``, the largest share of the notice's
    words that stand in place.  A null text is empty.  ``column`` must not be a
    column of ``docs``.
    """
    anchors = rare_words(docs, notices)
    index = sorted({w for chosen in anchors.values() for w in chosen})
    words, hits = f"{column} words", f"{column} hits"
    rows = docs.withColumn(words, _words(F.col("text")))
    rows = rows.withColumn(hits, F.filter(
        F.transform(F.col(f"`{words}`"), lambda w, i: F.when(w.isin(index), F.struct(
            w.alias("word"), i.alias("at")))), lambda hit: hit.isNotNull()))
    text, hits_column = F.col(f"`{words}`"), F.col(f"`{hits}`")

    def begins(notice: Notice, anchor: str) -> Column:
        own = F.filter(hits_column, lambda hit: hit.word == anchor)
        return F.transform(own, lambda hit: hit["at"] - notice.words.index(anchor) + notice.phrase_at)

    def match(notice: Notice) -> Column:
        pairs = [F.array_intersect(begins(notice, a), begins(notice, b))
                 for a, b in combinations(anchors[notice.text], 2)]
        phrase = notice.phrase.split()
        places = F.filter(reduce(F.array_union, pairs), lambda at: (at >= 0) & (
            F.slice(text, F.greatest(at, F.lit(0)) + 1, len(phrase)) == _list(phrase)))
        return F.struct(F.lit(notice.label).alias("label"), F.lit(notice.named).alias("named"),
                        F.array_sort(places).alias("starts"),
                        _list(notice.words).alias("notice"), F.lit(notice.phrase_at).alias("phrase_at"))

    def share(x: Column) -> Column:
        def in_place(at: Column) -> Column:
            return F.size(F.filter(F.transform(x.notice, lambda w, i: F.get(
                text, at - x.phrase_at + i) == w), lambda same: same)) / F.size(x.notice)
        return F.array_max(F.transform(x.starts, in_place))

    found = F.filter(F.array(*map(match, notices)), lambda x: F.size(x.starts) > 0)
    matched = f"{column} matched"
    rows = rows.withColumn(matched, F.when(F.size(hits_column) > 1, found))
    told = F.transform(F.coalesce(F.col(f"`{matched}`"), F.array()), lambda x: F.struct(
        x.label.alias("label"), x.named.alias("named"), x.starts.alias("starts"), share(x).alias("share")))
    return rows.withColumn(column, F.struct(F.size(text).cast("long").alias("n_words"), told.alias("found"))
                           ).drop(words, hits, matched)


def license_report(docs: DataFrame) -> DataFrame:
    """Per document, where it names a licence and which ones it carries."""
    found = find_licenses(docs.select("doc_id", "text"), "license").select("doc_id", "license.*")
    named = F.filter("found", lambda x: x.named)
    starts = F.flatten(F.transform(named, lambda x: x.starts)).cast("array<bigint>")

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda x: x.label))), ",")

    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x.share)), F.lit(0.0)).alias("score"))
