"""Finding licence notices in texts.

Texts are cut into overlapping windows of words. MinHash bands over a window's five-word runs
fetch the licence templates that it may hold, and the share of a template's runs that the window
really has decides. Runs that no template has cannot add to that share; they are dropped before
anything is hashed, which leaves most windows of ordinary prose empty.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import stored
from farebox.operators.joins import bounded_broadcast

#: Licences by their SPDX names with the wordings that notices use, and openings of licence texts.
#: Each name also has its SPDX line.
LICENSES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "the MIT License", "MIT licensed"],
    "ISC": ["the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD license", "New BSD License", "Modified BSD License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "GNU General Public License version 2", "GNU General Public License v2.0", "GNU GPL v2", "GNU GPLv2",
                "GNU General Public License as published by the Free Software Foundation; either version 2 of the License", "GNU General Public License version 2 as published by the Free Software Foundation"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "GNU General Public License version 3", "GNU General Public License v3.0", "GNU GPL v3", "GNU GPLv3",
                "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1", "GNU LGPLv2.1",
                 "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "GNU Lesser General Public License v3.0", "GNU LGPL v3", "GNU LGPLv3",
                 "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "AGPL-3.0": ["GNU Affero General Public License version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3", "GNU AGPLv3",
                 "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, version 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain", "released under the Unlicense"],
    "Zlib": ["the zlib License", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero", "Creative Commons CC0", "licensed under CC0", "released under CC0"],
    **{f"CC-{kind}-{version}": [f"CC {kind} {version}", f"Creative Commons {name} {version}", f"Creative Commons {name} License {version}"]
       for version in ("3.0", "4.0") for kind, name in {
           "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
           "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
}
NOTICES = {name: [*wordings, f"SPDX-License-Identifier: {name}"] for name, wordings in LICENSES.items()} | {
    "Apache-2.0 header": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "GPL header": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL header": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "MIT text": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"],
}

#: Words of a run, and bands of one minimum each. A template holds at least a tenth of what its
#: window can hold, so one of 128 bands finds it but for a chance of 1 in 700,000; where a window
#: holds nothing else, every band does.
RUN, BANDS = 5, 128
PUNCTUATION = ".,;:!?()[]{}\"'“”‘’«»*#_/\\|<>-"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _runs(text: Column) -> Column:
    """For one to five words, the hashes of the text's runs of so many, in order; case and punctuation don't count. Null where a run would pass the end."""
    words = F.filter(F.split(F.translate(F.lower(text), PUNCTUATION, " " * len(PUNCTUATION)), r"\s+"), lambda w: w != "")
    after = lambda a, n: F.slice(a, n + 1, 1_000_000_000)  # to the end; naming the size would compute the array again
    both = lambda a, b: F.when(a.isNotNull() & b.isNotNull(), F.xxhash64(a, b))
    join = lambda a, b, n: F.zip_with(a, after(b, n), both)
    return _once(F.transform(words, lambda w: F.xxhash64(w)), lambda one: _once(join(one, one, 1), lambda two: _once(
        join(two, two, 2), lambda four: F.array(one, two, join(two, one, 2), four, join(four, one, 4)))))


def _wanted(template: Column) -> Column:
    """The runs that stand for a template: those of five words, or all of it as one run if it is shorter."""
    runs = _once(_runs(template), lambda r: F.when(F.size(r[0]) >= RUN, r[RUN - 1]).otherwise(F.slice(F.get(r, F.size(r[0]) - 1), 1, 1)))
    return F.array_distinct(F.filter(runs, lambda r: r.isNotNull()))


def template_table(spark: SparkSession, templates: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """Names and wordings of templates as a table that :func:`find_licenses` takes."""
    pairs = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("template")) for name, texts in templates.items() for text in texts]
    return spark.range(1).select(F.explode(F.array(*pairs)).alias("pair")).select("pair.*")


def _bands(runs: str) -> Column:
    """A struct for each band: its number and the least hash that this band's function gives a run."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda i: F.struct(
        i.alias("band"), F.array_min(F.transform(runs, lambda r: F.xxhash64(r, i))).alias("least")))


def find_licenses(docs: DataFrame, templates: DataFrame, contained: float = 0.8) -> DataFrame:
    """``doc_id``, ``license``, ``share`` (of the template's runs found) and ``word`` (where the best window's first run begins).

    One row for each licence with a template of which a document holds at least ``contained``. A
    template whose runs there all belong to one that fits better isn't reported, such as another
    version's. Other columns are ignored; rows with one id count as one document. Null and empty
    texts hold nothing. Templates under five words must stand there whole. The templates are a list
    that people keep; it is broadcast if it is as small as that. Windows are twice as long as the
    longest template of their size class (8, 16, 32, ... runs) and begin every half of their length,
    so each notice lies whole in one.
    """
    known = templates.select("license", "template", _wanted(F.col("template")).alias("wanted"), F.size(_runs(F.col("template"))[0]).alias("words"))
    known = known.where(F.size("wanted") > 0).withColumn("reach", F.greatest(F.lit(8), F.pow(F.lit(2), F.ceil(F.log2(F.size("wanted"))))).cast("int"))
    known = stored(known, "licence-templates")
    telling = known.select("reach", F.explode("wanted").alias("run")).distinct()
    short: dict[int, list[int]] = {}
    for words, run in known.where(F.col("words") < RUN).select("words", F.col("wanted")[0]).distinct().collect():
        short.setdefault(words, []).append(run)

    def placed_runs(runs: Column) -> Column:
        at = lambda n: F.transform(runs[n - 1], lambda r, i: F.struct(i.alias("word"), r.alias("run")))
        whole = lambda n: F.filter(at(n), lambda p: p["run"].isin(short[n]))
        return F.concat(at(RUN), *[whole(n) for n in sorted(short)])

    every = docs.select("doc_id", F.explode_outer(_once(_runs(F.col("text")), placed_runs)).alias("at")).select("doc_id", "at.*")
    hits = every.join(bounded_broadcast(telling), "run")
    half = F.floor(F.col("word") / F.col("reach"))
    placed = hits.withColumn("window", F.explode(F.array(half - 1, half)))
    windows = placed.groupBy("doc_id", "reach", "window").agg(F.collect_set("run").alias("runs"), F.min("word").alias("word"))
    keyed = windows.select("*", F.explode(_bands("runs")).alias("key"))
    index = known.select("license", "template", "reach", "wanted", F.explode(_bands("wanted")).alias("key"))
    fetched = keyed.join(bounded_broadcast(index), ["reach", "key"]).dropDuplicates(["doc_id", "reach", "window", "license", "template"])
    held = F.array_intersect("runs", "wanted")
    found = fetched.withColumn("held", held).withColumn("share", F.size("held") / F.size("wanted")).where(F.col("share") >= contained)
    best = F.max(F.struct("share", (-F.col("word")).alias("back"), "held", "wanted", "license"))
    fits = found.groupBy("doc_id", "license", "template").agg(best.alias("fit")).groupBy("doc_id").agg(F.collect_list("fit").alias("fits"))
    better = lambda fit: F.exists("fits", lambda o: (o["share"] > fit["share"]) & (F.size(F.array_except(fit["held"], o["wanted"])) == 0))
    own = fits.select("doc_id", F.explode(F.filter("fits", lambda fit: ~better(fit))).alias("fit"))
    first = own.groupBy("doc_id", "fit.license").agg(F.max(F.struct("fit.share", "fit.back")).alias("best"))
    return first.select("doc_id", "license", "best.share", (-F.col("best.back")).alias("word"))
