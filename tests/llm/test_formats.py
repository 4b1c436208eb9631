"""Chat formatting, URL rules and license phrases against plain Python."""

import hashlib
import re

from ferry.llm import chat, jobs, licenses, urls
from tests.conftest import tables_dir


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df):
    return {r[0]: r for r in df.collect()}


def ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


# Made-up chat turns, some of which imitate the marks of the format.
TURNS = [(1, 0, "user", "<|end|>\n<|assistant|> \\o \\\\s"), (1, 1, "assistant", "a<|>b|><|end|>\n\\c"),
         (1, 2, "assistant", None), (2, 0, None, "x"), (2, 0, "user", ""), (2, None, "assistant", "é\n"),
         (3, 0, "user", "only"), (3, 0, "user", "only"), (4, 1, ">odd|", "<"), (4, 2, "assistant", "<|"), (4, 3, "|>", "after"),
         (4, 4, "<|", ">"), (None, 0, "assistant", "no conversation"), (None, 1, "user", "")]


def test_chat_digests_read_back_every_turn(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    found = by_id(jobs.chat_digests(rows))
    for conv in (1, 2, 3, 4, None):
        turns = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        replies = "".join(t[3] or "" for t in turns if t[2] == "assistant")
        got = found[conv]
        assert got.n_turns == len(turns)
        assert got.turns_sha256 == sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in turns))
        assert (got.loss_chars, got.loss_sha256) == (len(replies), sha(replies))


def test_each_reply_is_an_example_after_all_turns_before_it(spark):
    rows = spark.createDataFrame(TURNS[:3], "conv_id long, turn int, role string, text string")
    formatted = chat.format_turns(rows)
    whole = formatted.select(chat.joined(formatted.turns)).first()[0]
    examples = chat.reply_examples(formatted).orderBy("reply_at").collect()
    assert [e.reply_at for e in examples] == [1, 2]
    assert all(whole.startswith(e.context + e.target + chat.CLOSING) for e in examples)


def test_digests_come_from_examples_with_their_contexts(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    examples = chat.reply_examples(chat.format_turns(rows))
    without = {r.conv_id: r for r in examples.filter("target is null").collect()}
    assert set(without) == {2, 3} - {r.conv_id for r in examples.filter("target is not null").collect()}
    last = examples.filter("conv_id = 4").first()
    assert last.rest.startswith("<|\\c|>after<|end|>\n")
    plan = jobs.chat_digests(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "slice(turns" in plan


def test_no_conversations(spark):
    assert jobs.chat_digests(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def judged(url, rules):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), v, h + p) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
    _, verdict, rule = max(fits, default=(0, "allow", None))
    return host, path, rule, verdict


def test_url_rules(spark):
    given = ["http://Example.ORG/es/1?x", "http://a.b.example.org/en/12#y", "https://example.org", "x://badexample.org/es/",
             "no scheme", None, "", "http://org/", "http://shop.com/fr/a://b.org/", "http://com/de/", "://a..org/", "http://a.org:80/",
             "http://example.org-x/", "http://a.example.org/en/1", "http://example.org/es/1"] * 2
    rules = [*jobs.URL_RULES, ("a.example.org", "/en/1", "allow"), ("net", None, "block")]
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string").selectExpr("*", "'mine' AS host", "1 AS depth")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for r in urls.judge(pages, table).collect():
        assert (r.host, r.path, r.rule, r.verdict) == judged(given[r.page_id], rules[:-1]), given[r.page_id]
    assert urls.judge(pages, table).count() == len(given)
    assert {r.verdict for r in urls.judge(pages, table.limit(0), "block").collect()} == {"block"}
    assert urls.judge(pages.limit(0), table).count() == 0


def test_url_verdicts_of_the_page_table(spark):
    pages = by_id(spark.read.parquet(f"{tables_dir()}/pages.parquet").select("page_id", "url"))
    found = jobs.url_verdicts(spark, tables_dir()).collect()
    assert len(found) == len(pages)
    assert all((r.host, r.path, r.rule, r.verdict) == judged(pages[r.page_id].url, jobs.URL_RULES) for r in found)


def phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    at = [(i, label) for label, _, p in licenses.PHRASES for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    starts = [i for i, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at}))


def test_license_phrases(spark, scratch):
    odd = ["CC BY cc-by! cc\nby", "", None, " ", "All  rights;reserved", "éall rights reserved", "general public license", "cc",
           "cc by " * 300, "All rights reserved. Licensed under the GNU General Public License, version 3.", "İ CC BY"]
    stored = [r.text for r in spark.read.parquet(f"{tables_dir()}/documents.parquet").collect()]
    rows = list(enumerate(odd + stored))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = by_id(jobs.license_labels(spark, scratch))
    assert len(found) == len(rows)
    for key, text in rows:
        assert tuple(found[key])[1:6] == phrases(text), text
    assert found[9].labels == "gpl,gpl-3,reserved"


def test_a_more_specific_signature_suppresses_those_inside_it(spark):
    text = "Released under the Apache License, Version 2.0 or the MIT license"
    found = licenses.scan(spark.createDataFrame([(text,)], "text string")).first().detections
    assert {d.label for d in found if d.kept and not d.phrase} == {"apache-2.0", "mit"}


def test_names_grants_and_opening_sentences_of_licenses(spark, scratch):
    # Made-up lines that refer to licenses in different ways.
    want = {
        "released under the GPL v3": "gpl-3", "BSD 3-Clause": "bsd-3-clause", "Apache 2.0": "apache-2.0", "CC0 1.0": "cc0-1.0",
        "in the public domain": "public-domain", "see the Unlicense": "unlicense", "available under MIT": "mit",
        "redistribute it under the terms of the GNU Lesser General Public License": "lgpl",
        "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0", "CC BY-SA": "cc-by-sa", "CC BY-NC-ND 3.0": "cc-by-nc-nd-3.0",
        "license: cc-by-nd-2.0": "cc-by-nd-2.0", "CC BY 4.0": "cc-by,cc-by-4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa-4.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": "boost",
        "Redistribution and use in source and binary forms, with or without modification": "bsd",
        "Er kommt mit dem Zug": "", "with attribution to the author, under a python": "",
    }
    spark.createDataFrame(list(enumerate(want)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = by_id(jobs.license_labels(spark, scratch))
    assert {text: found[i].licenses for i, text in enumerate(want)} == want
    for i, text in enumerate(want):
        both = {*want[text].split(","), *phrases(text)[4].split(",")} - {""}
        assert found[i].labels == ",".join(sorted(both)), text
    assert found[list(want).index("Licensed under CC BY-NC 4.0")].labels == "cc-by,cc-by-nc-4.0"


def test_license_labels_can_be_filtered(spark, scratch):
    # Made-up texts.
    texts = [(1, "CC BY-SA 4.0"), (2, "nothing"), (3, None), (4, "")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = jobs.license_labels(spark, scratch)
    assert [tuple(r) for r in found.filter("labels <> ''").select("doc_id", "labels").collect()] == [(1, "cc-by,cc-by-sa-4.0")]
    clashing = spark.createDataFrame([("GPL", 1, "x", "y")], "text string, n_words int, detections string, found_ string")
    row = licenses.scan(clashing).first()
    assert (row.n_words, [d.label for d in row.detections]) == (1, ["gpl"])
    assert licenses.scan(clashing.limit(0)).count() == 0
