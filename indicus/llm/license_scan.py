"""Find license notices in documents by MinHash, then check them shingle by shingle.

A text's windows hold two shingles of five words and overlap by one. A window's MinHash values, one per
band, are looked up among those of the templates' windows. A template of two or more shingles shares
whole windows with its copies and is always found. One of a single shingle is either there as a whole or
not at all, so it is looked up itself; one of fewer than five words is a single shingle of its own length.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common notices, as authors are told to put them into their files, and license texts. Of a text, only what
#: tells it from others is listed: the parts shared by its variants, or the opening of a long one.
LICENSES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"),
    "MIT": ("Released under the MIT License", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software."""),
    "BSD": ("""
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
        of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""",),
    "ISC": ("""
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "GPL": ("under the terms of the GNU General Public License as published by the Free Software Foundation",),
    "LGPL": ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",),
    "AGPL": ("under the terms of the GNU Affero General Public License as published by the Free Software Foundation",),
    "GPL-2.0": ("GNU General Public License Version 2, June 1991",),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3",
                "GNU General Public License Version 3, 29 June"),
    "LGPL-2.1": ("GNU Lesser General Public License Version 2.1, February 1999",),
    "LGPL-3.0": ("GNU Lesser General Public License Version 3, 29 June 2007",),
    "AGPL-3.0": ("GNU Affero General Public License Version 3, 19 November 2007",),
    "CC0-1.0": ("Creative Commons Legal Code CC0 1.0 Universal",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0",),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License",),
    "CC-BY-SA-4.0": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Mozilla Public License Version 2.0 1. Definitions"),
    "All-Rights-Reserved": ("All rights reserved",),
}

SHINGLE, BANDS = 5, 8
WORD = r"[\p{L}\p{N}]+"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def shingles(w: Column, size: int | Column = SHINGLE) -> Column:
    """Hashes of all runs of ``size`` words; letter case and punctuation don't count."""
    return F.transform(F.slice(w, size, F.size(w)), lambda _, i: F.xxhash64(F.array_join(F.slice(w, i + 1, size), " ")))


def _mixed(s: Column) -> Column:
    """The shingles hashed anew for each band."""
    return F.array(*[F.transform(s, lambda x: F.xxhash64(F.lit(b), x)) for b in range(BANDS)])


def _min_hashes(mixed: Column, i: Column) -> list[Column]:
    """MinHash of each band for the window that starts at shingle ``i``."""
    return [F.least(F.get(mixed[b], i), F.get(mixed[b], i + 1)) for b in range(BANDS)]


def find_licenses(docs: DataFrame, templates: dict[str, str | tuple[str, ...]] = LICENSES, containment: float = 0.8, text: str = "text",
                  into: str = "licenses") -> DataFrame:
    """``docs`` with an array column ``into``: each license found, its containment and the word it starts near.

    A license is found where at least the share ``containment`` of its template's shingles occurs within
    the template's length. A license found more than once in a text is listed once, at its best place,
    the first of equals, also if it has several templates. Null and empty texts have none. Templates without
    words are never found. They become part of the query plan, which suits some thousands of them.
    """
    spark = docs.sparkSession
    texts = [(name, text) for name, own in templates.items() for text in ([own] if isinstance(own, str) else own)]
    rows = spark.createDataFrame(texts, "name string, text string").select("name", words(F.col("text")).alias("w")).where("size(w) > 0")
    rows = rows.withColumn("size", F.least(F.size("w"), F.lit(SHINGLE)))
    rows = rows.withColumn("s", shingles(F.col("w"), F.col("size"))).withColumn("mixed", _mixed(F.col("s")))
    windows = F.when(F.size("s") > 1, F.sequence(F.lit(0), F.size("s") - 2)).otherwise(F.array().cast("array<int>"))
    rows = rows.select("name", "w", "size", "s", F.flatten(F.transform(windows, lambda i: F.array(*_min_hashes(F.col("mixed"), i)))).alias("keys")).collect()
    none = F.array().cast("array<struct<license:string,containment:double,start:int>>")
    if not rows:
        return docs.withColumn(into, none)
    short = sorted({r["size"] for r in rows} - {SHINGLE})
    by_band = [sorted({k for r in rows for k in r["keys"][b::BANDS]}) for b in range(BANDS)]

    def short_runs(w: Column, size: int) -> Column:
        """Null without all words of a template of this size, as in most texts."""
        held = [reduce(and_, [F.array_contains(w, x) for x in sorted(set(r["w"]), key=len, reverse=True)]) for r in rows if r["size"] == size]
        return F.when(_any(held), shingles(w, size))

    def scan(w: Column) -> Column:
        runs = F.struct(shingles(w).alias(f"of{SHINGLE}"), *[short_runs(w, k).alias(f"of{k}") for k in short])
        return _once(runs, lambda r: _once(starts(r[f"of{SHINGLE}"]), lambda at: listed(r, at)))

    def starts(s: Column) -> Column:
        places = _once(_mixed(s), lambda m: F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: _any([
            value.isin(keys) for value, keys in zip(_min_hashes(m, i), by_band)])))
        return F.when(F.size(s) > 0, places).otherwise(F.array().cast("array<int>"))

    def listed(runs: Column, at: Column) -> Column:
        best: dict[str, list[Column]] = {}
        for r in rows:
            s = runs[f"of{r['size']}"]
            best.setdefault(r["name"], []).append(
                _best_place(s, at, r["name"], r["s"], containment) if len(r["s"]) > 1 else _place(s, r["name"], r["s"][0]))
        found = F.array(*[F.array_max(F.array(*places)) for places in best.values()])
        return F.transform(F.filter(found, lambda m: m.isNotNull()), lambda m: F.struct(
            m["license"].alias("license"), m["containment"].alias("containment"), (-m["before"]).alias("start")))

    return docs.withColumn(into, F.coalesce(_once(words(F.col(text)), scan), none))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def _match(containment: Column, at: Column, name: str) -> Column:
    return F.struct(containment.alias("containment"), (-at).alias("before"), F.lit(name).alias("license"))


def _place(s: Column, name: str, own: int) -> Column:
    """The first place of a template of one shingle; null if nowhere."""
    at = F.array_position(s, F.lit(own)).cast("int")
    return F.when(at > 0, _match(F.lit(1.0), at - 1, name))


def _best_place(s: Column, starts: Column, name: str, own: list[int], containment: float) -> Column:
    """Where a template is contained best, among the windows that hold one of its shingles; null if nowhere."""
    n, wanted = len(own), F.array(*map(F.lit, sorted(set(own))))

    def at(i: Column) -> Column:
        near = F.slice(s, F.greatest(i - n + 1, F.lit(0)) + 1, F.lit(2 * n))
        return _match(F.size(F.array_intersect(wanted, near)) / F.size(wanted), i, name)

    retrieved = F.filter(starts, lambda i: F.arrays_overlap(wanted, F.slice(s, i + 1, 2)))
    return F.array_max(F.filter(F.transform(retrieved, at), lambda m: m["containment"] >= containment))


def _any(tests: list[Column]) -> Column:
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out
