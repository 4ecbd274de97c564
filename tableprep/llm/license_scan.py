"""Licences of files: notices matched to templates, and inherited from directories.

Notices are the lines of a file that speak of licences, or a whole licence file. A
notice and the templates are sparse vectors of words weighted by how rare these are
among all notices; the template at the smallest angle names the licence. A licence
file is compared as a whole, and its paragraphs and lines one by one, as it may hold
a full licence or name one amid other text. A file without a notice takes the licence
of the nearest directory above that has a licence file. Equal notices are scored once
and directories are joined instead of files, so neither a common notice nor a large
folder gathers its files in one task.
"""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm.shared import written

#: Opening words of common licence texts and the notices that stand for them, then the full texts.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3"),
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License, version 2"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted. Neither the name of the copyright holder nor the names of its contributors may be used to endorse. BSD 3-Clause License"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted. BSD 2-Clause License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License. CC BY 4.0"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License. CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License. CC BY-NC 4.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Proprietary", "All rights reserved."),
    *sorted((text.name.removesuffix(".txt"), text.read_text("utf-8")) for text in resources("tableprep.llm").joinpath("licenses").iterdir()),
]
#: Many licences open with this one's words, so it names a licence file only when nothing else does.
RESERVED = "Proprietary"
SPEAKS = "(?i)licen[sc]e|copyright|all rights reserved|public domain|permission is hereby|redistribut|creative commons|CC BY"
LICENSE_FILE = "(?i)(^|/)(licen[sc]e|copying|notice)([.-][^/]*)?$"
LEAST_SCORE = 0.5
#: What ends a line, and a paragraph.
BREAK, GAP = r"\\n", r"\\n\\s*\\n"


def terms(column: str) -> Column:
    return F.regexp_extract_all(F.lower(column), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def notice_scores(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """The best template for each notice: key, license, score (cosine of TF-IDF vectors).

    ``notices`` has distinct texts in notice, and their md5 is the key; a notice may
    be long, so its words do not carry it. ``templates`` has license and text.
    Ties go to the first licence by name.
    """
    given = notices.select(F.md5("notice").alias("key"), F.explode(terms("notice")).alias("term")).groupBy("key", "term").agg(F.count("*").alias("tf"))
    given = written(given, "notice-words")
    known = templates.select("license", F.xxhash64("text").alias("id"), F.explode(terms("text")).alias("term")).groupBy("license", "id", "term").agg(F.count("*").alias("tf"))
    total = given.agg((F.count_distinct("key") + 1).alias("total"))
    seen = given.groupBy("term").agg(F.count("*").alias("df"))

    def weighted(rows: DataFrame, *keys: str) -> DataFrame:
        rows = rows.join(seen, "term", "left").join(F.broadcast(total)).withColumn("w", F.expr("tf * (1 + ln((1 + total) / (1 + coalesce(df, 0))))"))
        size = rows.groupBy(*keys).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("size"))
        return rows.join(size, list(keys)).select(*keys, "term", (F.col("w") / F.col("size")).alias("w"))

    pairs = weighted(given, "key").join(weighted(known, "license", "id").withColumnRenamed("w", "v"), "term")
    scores = pairs.groupBy("key", "license", "id").agg(F.sum(F.col("w") * F.col("v")).alias("score"))
    best = scores.groupBy("key").agg(F.min(F.struct((-F.round("score", 9)).alias("far"), "license")).alias("best"))
    return best.select("key", F.col("best.license").alias("license"), (-F.col("best.far")).alias("score"))


def scan(files: DataFrame, templates: DataFrame | None = None, least: float = LEAST_SCORE) -> DataFrame:
    """The licence of each file of ``files`` (path, text, and other columns, which stay).

    Adds license, license_score and license_from: ``notice`` (the file's own),
    ``directory`` (inherited) or null. A notice less similar than ``least`` to all
    templates counts as none. Null texts have no notice, null paths inherit
    nothing. If a directory has several licence files, the clearest counts, ties
    by name. Columns of these three names are replaced.
    """
    files = files.drop("license", "license_score", "license_from")
    templates = templates or files.sparkSession.createDataFrame(TEMPLATES, "license string, text string")
    speaking = f"filter(split({{}}, '{{}}'), part -> part rlike '{SPEAKS}')"
    lines = f"array_join({speaking.format('text', BREAK)}, '\\n')"
    notice = F.expr(f"nullif(if(path rlike '{LICENSE_FILE}', trim(text), if(text rlike '{SPEAKS}', {lines}, '')), '')")
    whole = f"coalesce(path rlike '{LICENSE_FILE}', false)"
    named = files.withColumn("__notice", notice).withColumn("__key", F.expr(f"concat(md5(__notice), if({whole}, '/', ''))")).withColumn("__dir", F.expr("regexp_extract(path, '^(.*)/[^/]*$', 1)"))
    parts = f"concat(array(__notice, {lines.replace('text', '__notice')}), {speaking.format('__notice', BREAK)}, {speaking.format('__notice', GAP)})"
    notices = named.where("__notice is not null").select("__key", "__notice").distinct()
    parts = notices.select("__key", F.explode(F.expr(f"array_distinct(if(__key like '%/', {parts}, array(__notice)))")).alias("notice"))
    scores = notice_scores(parts.select("notice").distinct(), templates).where(F.col("score") >= least)
    best = F.min(F.struct((F.col("license") == RESERVED).alias("last"), (-F.col("score")).alias("far"), "license")).alias("best")
    best = parts.select("__key", F.md5("notice").alias("key")).join(scores, "key").groupBy("__key").agg(best)
    # Every use of the scores below reads this table.
    scores = written(best.selectExpr("__key as key", "best.license as license", "-best.far as score"), "notice-scores")
    scores = scores.selectExpr("key as __key", "license as __own", "score as __score")

    own = named.where(f"path rlike '{LICENSE_FILE}'").select("__dir", "__key").distinct().join(scores, "__key")
    above = own.groupBy("__dir").agg(F.min(F.struct((-F.col("__score")).alias("far"), F.col("__own").alias("license"))).alias("best"))
    parents = named.where("path is not null").select("__dir").distinct().withColumn("part", F.expr("split(__dir, '/')"))
    parents = parents.select(F.col("__dir").alias("dir"), F.explode(F.expr("transform(sequence(0, size(part)), n -> struct(n as depth, array_join(slice(part, 1, n), '/') as up))")).alias("a"))
    nearest = parents.join(above, F.expr("a.up = __dir")).groupBy("dir").agg(F.max_by("best", "a.depth").alias("__up"))

    found = named.join(scores, "__key", "left").join(nearest.withColumnRenamed("dir", "__dir"), "__dir", "left")
    columns = [F.col(f"`{c}`") for c in files.columns]
    return found.select(
        *columns,
        F.expr("coalesce(__own, __up.license) as license"),
        F.expr("coalesce(__score, -__up.far) as license_score"),
        F.expr("case when __own is not null then 'notice' when __up is not null then 'directory' end as license_from"),
    )
