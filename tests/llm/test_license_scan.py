"""Licence notices and inheritance on a small made-up tree."""

from hashlib import md5

from tableprep.llm.license_scan import TEMPLATES, notice_scores, scan


def test_tree(spark):
    files = [
        ("a/LICENSE", "Apache License\nVersion 2.0. Licensed under the Apache License", "Apache-2.0", "notice"),
        ("a/x.py", "code", "Apache-2.0", "directory"),
        ("a/b/c/y.py", None, "Apache-2.0", "directory"),
        ("a/b/z.py", "some words\nReleased under the MIT License.\nmore", "MIT", "notice"),
        ("a/d/COPYING.txt", "This program is free software: redistribute it under the terms of the GNU General Public License, version 3", "GPL-3.0", "notice"),
        ("a/d/e/y.py", "", "GPL-3.0", "directory"),
        ("ab/x.py", "all of it", None, None),
        ("top.py", "All rights reserved.", "Proprietary", "notice"),
        (None, "plain", None, None),
        ("a/LICENSE", "Apache License\nVersion 2.0. Licensed under the Apache License", "Apache-2.0", "notice"),
        ("ab/LICENSE", "", None, None),
        ("q/w.txt", "You need a driving license for this.", None, None),
    ]
    table = spark.createDataFrame([(p, t, i) for i, (p, t, _, _) in enumerate(files)], "path string, text string, license int")
    table = table.selectExpr("*", "license as i")
    got = {r.i: (r.license, r.license_from) for r in scan(table).collect()}
    assert got == {i: (license, source) for i, (_, _, license, source) in enumerate(files)}
    assert scan(table.limit(0)).count() == 0


def test_licence_files(spark):
    full = [(license, text) for license, text in TEMPLATES if len(text) > 1000]
    assert {"MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0"} <= {license for license, _ in full}
    # Made-up holder and prose.
    owned = [(license, "Copyright (c) 2021 Jo Example\nAll rights reserved.\n\n" + " ".join(text.split())) for license, text in full]
    prose = "\n".join(f"Part {i} tells of rivers, harbours and the long way to market town {i}." for i in range(60))
    amid = [("MIT", f"{prose}\nReleased under the MIT License.\n{prose}"), ("Apache-2.0", f"{prose}\n\nLicensed under the Apache\nLicense, Version 2.0.\n\n{prose}"), (None, prose)]
    want = full + owned + amid
    rows = [row for i, (_, text) in enumerate(want) for row in ((f"{i}/LICENSE", text), (f"{i}/src/x.py", "code"))]
    got = {r.path: r.license for r in scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {path: license for i, (license, _) in enumerate(want) for path in (f"{i}/LICENSE", f"{i}/src/x.py")}


def test_every_template_finds_itself(spark):
    known = spark.createDataFrame(TEMPLATES, "license string, text string")
    found = {r.key: (r.license, r.score) for r in notice_scores(known.selectExpr("text as notice"), known).collect()}
    assert all(found[md5(text.encode()).hexdigest()][0] == license and found[md5(text.encode()).hexdigest()][1] > 0.999 for license, text in TEMPLATES)
