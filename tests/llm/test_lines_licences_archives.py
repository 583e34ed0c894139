"""Line rules, licences and page archives, on rows made up for the tests."""

import hashlib
import io
import math
import re
import textwrap
import zipfile
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import archives, licence_templates, licences, line_rules

ODD = [None, "", " \n ", "a b c d e f g h " * 2, "x " * 40, "one two three four five six seven eight nine\n" * 3, "a#b $c\n\na#b $c", " ".join(map(str, range(5000)))]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered.update(range(i, i + 8))
    lines = [line for line in (text or "").split("\n") if line.strip()]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_match_plain_python(spark):
    docs = spark.createDataFrame([(i, t, None, 3) for i, t in enumerate(ODD)], "doc_id BIGINT, text STRING, source STRING, n_words INT")
    out = line_rules.judge_documents(docs)
    assert {r["doc_id"]: tuple(r)[1:6] for r in out.collect()} == {i: plain_counts(t) for i, t in enumerate(ODD)}
    assert line_rules.judge_documents(docs.limit(0)).count() == 0


def test_boilerplate_lines_go_and_depleted_texts_too(spark):
    notice = "This notice stands at the foot of every page of the site and has more than twenty words in it, so that it could pass alone."
    own = lambda i: " ".join(f"word{i}x{j}" for j in range(25))
    rows = [(i, f"{own(i)}\n{notice}", "site") for i in range(30)] + [(90, notice + "\nand more", "site"), (91, notice, "elsewhere")]
    rows += [(100 + i, f"{own(500)}\n{own(501)}", "site") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    kept = {r["doc_id"]: r["text"] for r in line_rules.clean_documents(docs).collect()}
    assert kept[3] == own(3)
    assert 90 not in kept and kept[91] == notice
    # Thirty copies of one text are one text, so its lines are no boilerplate.
    assert all(100 + i in kept for i in range(30))


def test_a_footer_goes_from_a_large_host_and_a_short_line_stays(spark):
    footer = "All rights reserved by the owners of this site."
    rows = [(i, " ".join(f"word{i}x{j}" for j in range(25)) + (f"\n{footer}\nRead more" if i < 25 else "")) for i in range(2000)]
    # Digits count as equal in lines, so the texts' own words are spelt in letters.
    docs = spark.createDataFrame([(i, text.translate(str.maketrans("0123456789", "abcdefghij")), "site") for i, text in rows], "doc_id BIGINT, text STRING, source STRING")
    kept = {r["doc_id"]: r["text"] for r in line_rules.clean_documents(docs).collect()}
    assert len(kept) == 2000 and all(footer not in text for text in kept.values())
    assert sum(text.endswith("\nRead more") for text in kept.values()) == 25


def test_licences_by_notice_and_by_directory(spark):
    apache = "Licensed under the Apache License, Version 2.0."
    files = [
        ("a/LICENSE", apache), ("a/x.py", "code"), ("a/b/c/y.py", None), ("a/b/LICENSE.txt", "Released under the MIT License."),
        ("a/z.py", f"code\n{apache}"), ("q.py", "no licence is given here"), (None, None), ("a/x.py", "code"),
        ("a/gpl.c", "text\nThis work is licensed under the GNU General Public License, version 3."),
    ]
    out = licences.file_licences(spark.createDataFrame(files, "path STRING, text STRING")).collect()
    assert sorted((r["path"] or "", r["licence"], r["found_in"], r["basis"]) for r in out) == [
        ("", None, None, "none"),
        ("a/LICENSE", "Apache-2.0", "a/LICENSE", "file"),
        ("a/b/LICENSE.txt", "MIT", "a/b/LICENSE.txt", "file"),
        ("a/b/c/y.py", "MIT", "a/b/LICENSE.txt", "directory"),
        ("a/gpl.c", "GPL-3.0", "a/gpl.c", "header"),
        ("a/x.py", "Apache-2.0", "a/LICENSE", "directory"),
        ("a/x.py", "Apache-2.0", "a/LICENSE", "directory"),
        ("a/z.py", "Apache-2.0", "a/z.py", "header"),
        ("q.py", None, None, "none"),
    ]


def test_full_texts_wrapped_headers_and_tags(spark):
    text = {name: (licence_templates.TEXTS / f"{name}.txt").read_text() for name in licence_templates.NAMES}
    wrapped = lambda name, mark: "\n".join(mark + line for line in textwrap.wrap(text[name], 70))
    gnu = """This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or\n(at your option) any later version."""
    # Holders and the licence of an unlisted kind are made up for the test.
    unlisted = "The Example Terms\n\nYou may look at these files on Sundays, as long as the licence fee is paid in full."
    files = {f"{name}/LICENSE": (f"Copyright (c) 2019, Jo Example\n{body}", name) for name, body in text.items()}
    files |= {
        "LICENSE": (text["Apache-2.0"], "Apache-2.0"),
        "BSD-3-Clause/x.c": ("int x;", "BSD-3-Clause"),
        "mit.py": ("import os\n" + wrapped("MIT", "# ") + "\nx = 1", "MIT"),
        "mit.js": ("/*\n" + text["MIT"] + "*/\nlet x = 1", "MIT"),
        "bsd.c": ("/*\n" + wrapped("BSD-2-Clause", " * ") + "\n */\nint x;", "BSD-2-Clause"),
        "bsd.py": ('"""Tools.\n\n' + text["BSD-3-Clause"] + '"""\nx = 1', "BSD-3-Clause"),
        "gpl.sql": ("select 1;\n-- " + gnu.replace("\n", "\n-- "), "GPL-2.0"),
        "gpl.txt": ("A tool.\n\n" + gnu + "\n\nUse it with care.", "GPL-2.0"),
        "tag.c": ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        "tag.h": ("/* SPDX-License-Identifier: (gpl-2.0-or-later OR MIT) */", "GPL-2.0 OR MIT"),
        "tag.sh": ("#!/bin/sh\n# SPDX-License-Identifier: BSD-4-Clause", "BSD-4-Clause"),
        "own/LICENSE": (unlisted, None),
        "own/deep/x.c": ("int x;", None),
        "code/license.py": ("x = 1", "Apache-2.0"),
    }
    rows = [(path, body) for path, (body, _) in files.items()]
    out = licences.file_licences(spark.createDataFrame(rows, "path STRING, text STRING")).collect()
    assert {r["path"]: r["licence"] for r in out} == {path: licence for path, (_, licence) in files.items()}


def test_tags_keep_whole_expressions_and_count_only_as_notices(spark):
    files = {
        "a.c": ("// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;", "MIT OR Apache-2.0"),
        "b.c": ("/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) */", "GPL-2.0 WITH Classpath-exception-2.0"),
        "c.m4": ("dnl SPDX-License-Identifier: (MIT AND ISC) OR Zlib", "(MIT AND ISC) OR Zlib"),
        "d.py": ("#!/bin/python\n# SPDX-License-Identifier: gpl-3.0-only or later texts", "GPL-3.0"),
        "docs/README.md": ("Add `SPDX-License-Identifier: GPL-3.0-only` to the first line of a file.", None),
    }
    out = licences.file_licences(spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path STRING, text STRING")).collect()
    assert {r["path"]: r["licence"] for r in out} == {path: licence for path, (_, licence) in files.items()}


def test_a_notice_s_similarity_is_that_of_plain_vectors_and_does_not_depend_on_others(spark):
    known = licence_templates.templates()
    words = lambda text: Counter(w for w in re.split("[^a-z0-9]+", text.lower()) if w)
    using = Counter(w for _, text in known for w in words(text))
    vector = lambda text: {w: (1 + math.log(n)) * math.log(1 + len(known) / (using[w] or 1)) for w, n in words(text).items()}
    size = lambda v: math.sqrt(sum(x * x for x in v.values()))
    cosine = lambda a, b: sum(x * b.get(w, 0) for w, x in a.items()) / (size(a) * size(b))
    # Holders and unrelated notices are made up for the test.
    texts = ["Copyright 2020 Jo Example. " + (licence_templates.TEXTS / "ISC.txt").read_text(), "# Licensed under the Apache License, Version 2.0", "permission to enter"]
    others = [f"permission number {i} of garden {i * 7}" for i in range(300)]
    for scan in (texts, texts + others):
        found = licences.template_similarity(spark.createDataFrame([(t,) for t in scan], "notice string"), known)
        ids = spark.createDataFrame([(t,) for t in texts], "text string").select("text", F.xxhash64("text").alias("id"))
        rows = {r["text"]: r for r in ids.join(found, "id").collect()}
        for text in texts:
            best = max(cosine(vector(text), vector(other)) for _, other in known)
            assert math.isclose(rows[text]["cosine"], best, abs_tol=2e-6)
        assert [rows[t]["licence"] for t in texts[:2]] == ["ISC", "Apache-2.0"]


def test_pages_come_back_from_their_archives(spark, tmp_path):
    long, odd = "<p>é</p>" * 50, "line\r\n\r\nline" * 20
    pages = [(1, "http://a", "short"), (2, None, "short"), (3, "http://c d", long), (4, "", long), (5, "http://e", None), (6, "http://f", odd), (7, "http://g", "x" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")
    packages = archives.write_packages(table, str(tmp_path / "out"))
    packages.write.parquet(str(tmp_path / "packages"))
    out = archives.read_packages(spark.read.parquet(str(tmp_path / "packages"))).collect()
    assert len(out) == len(pages)
    for r in out:
        html = (pages[int(r["id"]) - 1][2] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html), hashlib.sha256(html).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", "3") if r["id"] == "4" else ("response", None))
        assert r["payload"] == (None if r["id"] == "4" else html)
    empty = archives.write_packages(table.limit(0), str(tmp_path / "none"))
    assert archives.read_packages(empty).count() == 0


def test_records_have_the_fields_that_the_standard_asks_for():
    own = {"id": "2", "url": "http://a", "digest": "00", "bytes": 3, "date": "2025-01-02T03:04:05Z"}
    response, revisit = (next(archives.parse_records(archives.record(**own, payload=p, first=f)))[0] for p, f in (("abc", None), (None, "1")))
    for fields in (response, revisit):
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= fields.keys()
    assert revisit["WARC-Profile"] == archives.REVISIT_PROFILE and "WARC-Profile" not in response


def test_ranges_are_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "TASK_RANGES", 2)
    pages = spark.range(60).selectExpr("id page_id", "'http://a' url", "repeat(string(id), 99) html").repartition(6)
    archives.write_packages(pages, str(tmp_path / "out")).write.parquet(str(tmp_path / "packages"))
    records = archives.read_packages(spark.read.parquet(str(tmp_path / "packages")))
    assert records.rdd.getNumPartitions() == 3
    assert records.count() == 60


def test_directories_of_both_widths_are_read():
    for wide in (False, True):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as package:
            with package.open("a", "w", force_zip64=wide) as member:
                member.write(b"first")
            package.writestr("b/c", b"second", compress_type=zipfile.ZIP_STORED)
            package.comment = b"note"
        file = pa.PythonFile(io.BytesIO(data.getvalue()), "r")
        members = archives.package_members(file)
        assert {n: file.read_at(m.size, m.start) for n, m in members.items()} == {"a": b"first", "b/c": b"second"}


def test_a_wide_directory_entry_replaces_only_full_fields():
    extra = b"\x07\x00\x01\x00x" + b"\x01\x00\x10\x00" + (5 << 32).to_bytes(8, "little") + (6 << 32).to_bytes(8, "little")
    assert archives._wide(extra, 0xFFFFFFFF, 7, 0xFFFFFFFF) == [5 << 32, 7, 6 << 32]
