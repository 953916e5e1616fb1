from lutetia.llm.licenses import license_texts, scan_licenses

SCHEMA = "doc_id long, path string, text string, license string"


def test_notices_and_nearest_licence_file(spark):
    plain = "int main() { return 0; }\nthe licensed driver of version 2.0 stands under a tree"
    rows = [
        (1, "a/LICENSE", "Project\nReleased under the MIT License.\n"),
        (2, "a/b/c/x.py", plain),
        (3, "a/b/COPYING.txt", "x\r\nThis work is licensed under the GNU General Public License, version 3."),
        (4, "a/y.py", "# Licensed under the Apache License, Version 2.0.\n" + plain),
        (5, "a/z.py", None),
        (6, "top.py", plain),
        (7, None, plain),
        (8, "ab/q.py", ""),
    ] + [(100 + i, f"other/{i}", plain) for i in range(50)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = {r["doc_id"]: (r["license"], r["origin"]) for r in scan_licenses(docs).collect()}
    assert {k: found[k] for k in range(1, 9)} == {
        1: ("MIT", "own"), 2: ("GPL-3.0-only", "inherited"), 3: ("GPL-3.0-only", "own"), 4: ("Apache-2.0", "own"),
        5: ("MIT", "inherited"), 6: (None, None), 7: (None, None), 8: (None, None)}
    assert len(found) == len(rows) and {found[100 + i] for i in range(50)} == {(None, None)}


def test_notices_inside_longer_lines_and_over_two_lines(spark):
    # Made-up files: each common word stands in all others, so that it weighs little.
    plain = "this file is for the driver see under c a of in work and license details"
    texts = ["Copyright (c) 2024 Jane Doe. Released under the MIT License.",
             "This file is released under the MIT License, see LICENSE for details.",
             "# This work is licensed under the GNU General\n# Public License, version 3, or so we say",
             "The driver was released under a tree, see the license of this file."]
    docs = spark.createDataFrame([(i, f"x/{i}", t, "") for i, t in enumerate(texts + [plain] * 300)], SCHEMA)
    found = {r["doc_id"]: (r["license"], round(r["score"], 6)) for r in scan_licenses(docs).collect() if r["license"]}
    assert found == {0: ("MIT", 1.0), 1: ("MIT", 1.0), 2: ("GPL-3.0-only", 1.0)}


def test_licence_texts_titles_headers_and_tags(spark):
    # Made-up files around real licence texts.
    owner = "Copyright (c) 2024 Jane Doe\n\n"
    texts = {name: owner + text for name, [text] in license_texts().items()}
    rows = [(f"{name}/LICENSE", text, name) for name, text in texts.items()] + [(f"{name}/src/a.c", "int a;", name) for name in texts]
    gnu = ("/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {} Public License as"
           " published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version. */")
    rows += [
        ("t1/LICENSE", "MIT License", "MIT"), ("t2/COPYING", "GNU GENERAL PUBLIC LICENSE", "GPL-1.0-or-later"),
        ("t3/LICENSE.md", "BSD 3-Clause License\n" + owner, "BSD-3-Clause"),
        ("h1.c", gnu.format("General"), "GPL-3.0-or-later"), ("h2.c", gnu.format("Lesser General"), "LGPL-3.0-or-later"),
        ("h3.c", texts["MIT"].replace("\n", "\n// "), "MIT"), ("h4.c", texts["BSD-2-Clause"], "BSD-2-Clause"),
        ("h5.c", texts["BSD-3-Clause"].replace("the copyright holder nor", "Jane Doe nor"), "BSD-3-Clause"),
        ("s1.c", "/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */", "GPL-2.0-only WITH Linux-syscall-note"),
        ("s2.html", "<!-- SPDX-License-Identifier: (MIT OR Apache-2.0) -->", "(MIT OR Apache-2.0)"),
        ("p.txt", "The MIT License is short, and the work of the public is free.", None),
    ] + [(f"x/{i}", "this is the work of a public office and it is in the city or under a tree", None) for i in range(300)]
    docs = spark.createDataFrame([(i, path, text, "") for i, (path, text, _) in enumerate(rows)], SCHEMA)
    found = {r["path"]: r["license"] for r in scan_licenses(docs).collect()}
    assert found == {path: expected for path, _, expected in rows}


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
