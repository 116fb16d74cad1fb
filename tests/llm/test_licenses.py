"""Licence notices and folders."""

from __future__ import annotations

from channelsync.llm.licenses import file_licenses


def test_notices_and_folders(spark):
    story = "Once there was a house.\n"
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", story), ("a/b/own.txt", story + "Licensed under the Apache License, Version 2.0."),
        ("a/b/c/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."), ("a/b/c/d/y.txt", None), ("a/b/z.txt", ""),
        ("ab/q.txt", story * 20000), ("top.txt", "a licence to tell a story that has nothing else to do with any of these"), (None, story), ("a/b/z.txt", ""),
        ("a/b/own2.txt", "Licensed under CC BY-NC 4.0."),
    ]
    files = spark.createDataFrame([(*r, "x") for r in rows], "path string, text string, license string")
    got = sorted(((r.path, r.license, r.licensed_by) for r in file_licenses(files).collect()), key=str)
    gpl, mit = ("GPL-3.0-only", "a/b/c/COPYING.txt"), ("MIT", "a/LICENSE")
    assert got == sorted([
        ("a/LICENSE", *mit), ("a/b/c/x.txt", *gpl), ("a/b/own.txt", "Apache-2.0", "a/b/own.txt"), ("a/b/c/COPYING.txt", *gpl),
        ("a/b/c/d/y.txt", *gpl), ("a/b/z.txt", *mit), ("a/b/z.txt", *mit), ("ab/q.txt", None, None), ("top.txt", None, None), (None, None, None),
        ("a/b/own2.txt", "CC-BY-NC-4.0", "a/b/own2.txt"),
    ], key=str)
    assert file_licenses(files.limit(0)).count() == 0


def test_headers_of_source_files(spark):
    gnu = (
        "/*\n * This {0} is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {1}General Public License as published by\n"
        " * the Free Software Foundation; either version {2} of the License, or\n * (at your option) any later version.\n */\nint x;"
    )
    rows = [
        ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        ("# SPDX-License-Identifier: Apache-2.0\nimport os", "Apache-2.0"),
        ("/* SPDX-License-Identifier: (GPL-2.0-only OR Zlib) */", "(GPL-2.0-only OR Zlib)"),
        (gnu.format("program", "", "2"), "GPL-2.0-or-later"),
        (gnu.format("library", "Lesser ", "2.1"), "LGPL-2.1-or-later"),
        ("# under the terms of the GNU General Public License version 2 as\n# published by the Free Software Foundation.", "GPL-2.0-only"),
        ("// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.", "BSD-3-Clause"),
        (" * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n * are met:", "BSD-3-Clause"),
    ]
    files = spark.createDataFrame([(f"{k}.c", text) for k, (text, _) in enumerate(rows)], "path string, text string")
    got = {r.path: r.license for r in file_licenses(files).collect()}
    assert got == {f"{k}.c": name for k, (_, name) in enumerate(rows)}
