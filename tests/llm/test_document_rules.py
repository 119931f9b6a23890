"""Quality rules, line dedup, licence notices and URL rules on small tables made for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from farebox.llm import line_dedup
from farebox.llm.licenses import find_licenses, template_table
from farebox.llm.line_dedup import chunks_of, remove_repeated_chunks
from farebox.llm.quality import clean_documents
from farebox.llm.url_rules import judge_urls, rule_table

PROSE = " ".join(f"word{i} and{i}" for i in range(40)) + "."


def docs(spark, texts, extra=""):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return frame.withColumn(extra, F.lit("mine")) if extra else frame


def test_clean_text_is_kept_as_it_is_and_junk_goes(spark):
    table = " | ".join(f"cell{i}" for i in range(80))
    rows = clean_documents(docs(spark, [PROSE, table, f"{PROSE}\nAll rights reserved.\n{PROSE.upper()}", None, "", " \n", "a b c " * 40])).collect()
    assert [r.kept for r in rows] == [True, False, True, False, False, False, False]
    assert rows[0].text == PROSE and rows[2].text == f"{PROSE}\n{PROSE.upper()}" and rows[2].n_lost_words == 3
    assert rows[3].text is None and rows[3].n_words == 0 and rows[6].base_failed
    assert rows[1].n_symbols == 79 and rows[6].n_repeat_words == 120


def test_quality_counts_repeated_lines_and_replaces_clashing_columns(spark):
    out = clean_documents(docs(spark, ["a b\nc\n\na b\na b"], extra="kept"))
    row = out.first()
    assert row.n_dup_lines == 2 and row.word_chars == 7 and row.kept is False and out.columns.count("kept") == 1
    assert clean_documents(docs(spark, ["x"]).limit(0)).count() == 0


def test_other_scripts_and_marked_up_prose_are_kept(spark):
    # Made-up words in three scripts, each text one long line that ends in its script's own full stop.
    scripts = [" ".join(f"{word}{i}" for i in range(60)) + stop for word, stop in (("शब्द", "।"), ("كلمة", "؟"), ("词语", "。"))]
    marked = f"# Heading 1\n{PROSE}\n### Parts\n* one\n> two words\n{PROSE.upper()}"
    unstopped = " ".join(f"शब्द{i}" for i in range(60))
    rows = clean_documents(docs(spark, [*scripts, marked, unstopped, f"{PROSE}\n# # # $ $"])).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] * 4 + [False, True]
    assert [r.text for r in rows[:4]] == [*scripts, marked] and rows[5].text == PROSE


def counts_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_equal_brute_force(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b ", "é ", "词", "\n", "# ", "|", "\t", "\u00a0", "a b c\n"]) for _ in range(rng.randint(0, 200))) for _ in range(150)]
    rows = clean_documents(docs(spark, texts)).orderBy("doc_id").collect()
    for text, r in zip(texts, rows):
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts_of(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_chunks_join_to_the_text(spark):
    texts = ["", "\n", "a\n\nb", "\x01a\n\x02b\n\x01\n\n", "x" * 300 + "\ny\n" + "z" * 250 + "\n"]
    frame = docs(spark, texts).select("text", F.array_join(chunks_of(F.col("text")), "\n").alias("again"))
    assert all(r.text == r.again for r in frame.collect())


def test_shared_passage_stays_in_the_first_document_only(spark):
    passage = " ".join(f"shared{i}" for i in range(60)) + "."
    own = [" ".join(f"own{d}x{i}" for i in range(70)) + "." for d in range(4)]
    texts = [own[0], f"{own[1]}\n{passage}", f"{passage}\n{own[2]}", None, "", f"{own[3]}\n{passage}", own[0]]
    out = {r.doc_id: r for r in remove_repeated_chunks(docs(spark, texts, extra="row")).collect()}
    assert [out[i].text for i in range(7)] == [own[0], texts[1], own[2], None, "", own[3], own[0]]
    assert out[2].removed_chars == len(passage) + 1 and out[6].removed_chars == 0 and out[0].row == "mine"


def test_repeated_rows_and_short_lines_stay(spark):
    frame = docs(spark, ["hello there\n" + PROSE, "hello there\nother"])
    out = remove_repeated_chunks(frame.unionAll(frame))
    assert out.count() == 4 and out.where("removed_chars > 0").count() == 0
    assert remove_repeated_chunks(frame.limit(0)).count() == 0


def test_shared_passages_of_short_lines_go_whole(spark):
    words = [f"shared{i}" for i in range(60)]
    texts = []
    for n in (5, 7, 10):
        passage = "\n".join(" ".join(words[i * 60 // n:(i + 1) * 60 // n]) + f" in{n}" for i in range(n))
        texts += [f"{passage}\n{PROSE}{n}", f"first{n}\n\n{passage}\nlast{n} " + "own " * 200]
    texts += [f"{PROSE}\nits end\nmore", f"{'mine ' * 150}\n{PROSE}\nits end\nother"]
    common = [f"a short line that many have {i}" for i in range(12)]
    texts += [f"{line}\n{i} alone" for i, line in enumerate(common)] + ["\n".join(common)]
    out = {r.doc_id: r.text for r in remove_repeated_chunks(docs(spark, texts)).collect()}
    for i, n in enumerate((5, 7, 10)):
        assert out[2 * i] == texts[2 * i] and out[2 * i + 1] == f"first{n}\n\nlast{n} " + "own " * 200
    assert out[6] == texts[6] and out[7] == f"{'mine ' * 150}\nother"
    assert [out[i] for i in range(8, len(texts))] == texts[8:]


def test_passages_go_whatever_share_of_a_document_they_make_up(spark):
    passage = "\n".join(" ".join(f"shared{i}x{j}" for j in range(12)) for i in range(20))
    own = [" ".join(f"own{d}x{i}" for i in range(30)) for d in range(3)]
    texts = [f"{own[0]}\n{passage}", f"{own[1]}\n{passage}", passage[:600].rpartition("\n")[0] + "\na quote", f"{own[1]}\n{passage}", f"{own[0]}\n{passage}", passage]
    out = {r.doc_id: r for r in remove_repeated_chunks(docs(spark, texts)).collect()}
    assert [out[i].text for i in range(6)] == [texts[0], own[1], "a quote", own[1], texts[0], ""]
    assert out[5].removed_chars == len(passage)


def test_a_very_long_line_after_many_short_ones_passes(spark):
    script = "x" * 20_000_000
    texts = ["\n".join(["a"] * 95) + f"\n{script}\nmine", f"{PROSE}\n{script}", "b\n" * 50_000 + "end"]
    out = remove_repeated_chunks(docs(spark, texts)).select("doc_id", F.xxhash64("text").alias("h"), "removed_chars")
    expected = docs(spark, [texts[0], PROSE, "b\n" * 50_000 + "end"]).select("doc_id", F.xxhash64("text").alias("h"))
    assert out.join(expected, ["doc_id", "h"]).count() == 3
    assert {r.doc_id: r.removed_chars for r in out.collect()} == {0: 0, 1: len(script) + 1, 2: 0}


def test_lines_with_one_hash_are_told_apart_by_their_bytes(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "line_hash", lambda line: F.length(line).cast("long"))
    same, one, other = "s" * 300, "a" * 250, "b" * 250
    texts = [f"{same}\n0\n{one}", f"{same}\n12\n{other}", f"{one}\n345"]
    out = {r.doc_id: r.text for r in remove_repeated_chunks(docs(spark, texts)).collect()}
    assert out == {0: texts[0], 1: f"12\n{other}", 2: texts[2]}


def brute_force_removal(texts, long=200):
    """Takes each run of whole lines with ``long`` characters out of all texts but the first that has it."""
    lines, first = [t.split("\n") for t in texts], {}
    spans = lambda ls: [(i, j) for i in range(len(ls)) for j in range(i + 1, len(ls) + 1) if sum(map(len, ls[i:j])) + j - i > long]
    for d, ls in enumerate(lines):
        for i, j in spans(ls):
            first.setdefault(tuple(ls[i:j]), d)
    out = []
    for d, ls in enumerate(lines):
        lost = {k for i, j in spans(ls) if first[tuple(ls[i:j])] < d and texts[first[tuple(ls[i:j])]] != texts[d] for k in range(i, j)}
        out.append("\n".join(line for k, line in enumerate(ls) if k not in lost))
    return out


def test_removal_equals_brute_force_on_mixed_lines(spark):
    rng = random.Random(5)
    pool = ["", "x", *(f"line {i} " + "w" * rng.choice([5, 30, 60, 120, 198, 199, 200, 230]) for i in range(25))]
    passages = [[rng.choice(pool) for _ in range(rng.randint(1, 9))] for _ in range(8)]
    texts = ["\n".join(line for _ in range(rng.randint(1, 5)) for line in rng.choice([*passages, [rng.choice(pool)]])) for _ in range(60)]
    out = {r.doc_id: r.text for r in remove_repeated_chunks(docs(spark, texts)).collect()}
    assert [out[i] for i in range(len(texts))] == brute_force_removal(texts)


def test_notices_are_found_wherever_they_stand(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"
    texts = [PROSE, f"{PROSE}\nReleased under the MIT License.", f"{PROSE} {notice.upper()} {PROSE}", None, "", "Released under",
             "Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0."]
    found = {(r.doc_id, r.license): r for r in find_licenses(docs(spark, texts, extra="license"), template_table(spark)).collect()}
    assert set(found) == {(1, "MIT"), (2, "MIT text"), (6, "Apache-2.0"), (6, "CC-BY-NC-4.0")}
    assert found[1, "MIT"].word == 80 and found[2, "MIT text"].share == 1.0
    assert find_licenses(docs(spark, ["x"]).limit(0), template_table(spark)).count() == 0


def test_common_wordings_name_their_own_licence_only(spark):
    notices = {
        "Licensed under the MIT License": "MIT", "SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0", "under CC BY-SA 4.0": "CC-BY-SA-4.0", "CC0 1.0": "CC0-1.0",
        "subject to the terms of the Mozilla Public License, v. 2.0": "MPL-2.0",
        "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "LGPL-2.1",
    }
    found = find_licenses(docs(spark, [f"{PROSE}\n{notice}.\n{PROSE}" for notice in notices]), template_table(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(notices.values()))


def test_longest_rule_wins_for_hosts_and_subdomains(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("a+b.net", "block")]
    urls = [None, "", "no scheme.org/", "http://Example.ORG/es/x?y#z", "https://www.example.org/en/15", "http://example.org/en/2",
            "http://badexample.org/es/", "http://org", "http://x.a+b.net", "http://aab.net/", "http://u.org/?q=http://example.org/es/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")

    def judge(url):
        m = re.search("://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [(rule, v) for rule, v in rules for h, slash, rest in [rule.partition("/")]
                if (host == h or host.endswith("." + h)) and path.startswith(slash + rest)]
        return host, path, *(max(fits, key=lambda f: len(f[0])) if fits else (None, "allow"))

    out = judge_urls(pages.unionAll(pages), rule_table(spark, rules)).orderBy("page_id").collect()
    assert len(out) == 2 * len(urls)
    assert [(r.host, r.path, r.rule, r.verdict) for r in out[::2]] == [judge(u) for u in urls]
