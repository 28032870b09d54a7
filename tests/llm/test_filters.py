"""Secrets, URLs, benchmark passages, toxicity, model scores and the pipeline on made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.samples import documents, odd_texts, sentence
from vitrine.llm import decontamination, secret_scan, toxicity, url_reputation
from vitrine.llm.packing import vocabulary_file


def credential(seed, size=40, letters="0123456789abcdef"):
    """A made-up credential."""
    return "".join(random.Random(seed).choices(letters, k=size))


def test_patterns_and_learned_formats(spark):
    mixed = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789"
    texts = [f"{sentence(s)} token = \"{credential(s, 32, mixed)}\" {sentence(s + 1)} page-{s}.example.com/item" for s in range(150)]
    bare, plain = f"é {credential(999, 32, mixed)} end", "see page-12.example.com/item and worldwide-meeting-2024"
    texts += [bare, plain, "PassWord: 'abc' passwd=abcdef AKIA" + "Z9" * 10 + " " + "0af" * 8, None, ""]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in secret_scan.scan_secrets(docs, secret_scan.learn_formats(docs)).collect()}
    assert got[150].spans == "format:2:34" and got[151].spans == ""
    assert (got[152].n_assign, got[152].n_access, got[152].n_hex) == (1, 1, 1)
    assert got[152].spans == "assign:16:29,access:30:54,hex:55:79"
    assert got[152].base_sha256 == hashlib.sha256(got[152].spans.encode()).hexdigest()
    assert got[153].spans == got[154].spans == "" and all(got[i].n_assign == 1 for i in range(150))
    masked = {r.doc_id: r for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[150].text == "é [secret] end" and masked[150].n_chars == 14 and masked[151].text == plain
    assert masked[153].text is None and secret_scan.mask_secrets(docs).columns == docs.columns
    nothing = docs.limit(0)
    assert secret_scan.scan_secrets(nothing, secret_scan.learn_formats(nothing)).count() == 0


def test_a_credential_around_a_fixed_match_is_masked_whole(spark):
    mixed = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789"
    texts = [f"{sentence(s)} token = \"{credential(s, 48, mixed)}\" {sentence(s + 1)}" for s in range(150)]
    inner = credential(7, 24)
    texts.append(f"key {credential(8, 12, mixed)}{inner}{credential(9, 12, mixed)} end")
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in secret_scan.scan_secrets(docs, secret_scan.learn_formats(docs)).collect()}
    assert got[150].n_hex == 1 and "format:4:52" in got[150].spans
    assert {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}[150] == "key [secret] end"


def plain_spans(text):
    """Matches of the fixed patterns by a walk over the characters."""
    lower, out, at = "".join(c.lower() if "A" <= c <= "Z" else c for c in text), [], 0
    value = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")

    def run(i, allowed):
        while i < len(text) and text[i] in allowed:
            i += 1
        return i
    while at < len(text):
        end = None
        for word in ("password", "passwd", "secret", "token", "apikey", "api_key"):
            if lower.startswith(word, at):
                for i in {at + len(word), at + len(word) + (text[at + len(word):at + len(word) + 1] in ("'", '"'))}:
                    i = run(i, " ")
                    if text[i:i + 1] not in (":", "="):
                        continue
                    i = run(i + 1, " ")
                    i += text[i:i + 1] in ("'", '"')
                    i = i if text[i - 1:i] in ("'", '"') else run(i, " ")
                    if run(i, value) > i:
                        end = (i, run(i, value))
        if end:
            if end[1] - end[0] >= 6:
                out.append((at, 0, end[1]))
            at = end[1]
        else:
            at += 1
    for kind, start, rest, size in ((1, "AKIA", set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 20), (2, "", set("0123456789abcdef"), 24)):
        at = 0
        while at < len(text):
            stop = run(at + len(start), rest) if text.startswith(start, at) else at
            if stop > at + len(start):
                if stop - at >= size:
                    out.append((at, kind, stop))
                at = stop
            else:
                at += 1
    return sorted(out)


def test_fixed_patterns_equal_a_walk_over_the_characters():
    draw = random.Random(6)
    pool = ["password", "ToKen", "api_key", "APIKEY", "secret", "AKIA", "=", ":", " ", "'", '"', "\n", "é", "0af" * 8, "Z9" * 8, "abc", "x-1"]
    for _ in range(4000):
        text = "".join(draw.choices(pool, k=draw.randint(1, 12)))
        assert [s[:3] for s in secret_scan.pattern_spans(text)] == plain_spans(text), text


def test_url_rules_and_reputation(spark):
    urls = ["http://A.Example.org/es/1", "https://example.org/en/12?q", "http://example.org/en/2", "http://x.com/de/1", "http://x.com/fr/#a",
            "http://org", "ftp://notexample.org/es/", None, "no-host", "http://bad.example.net/x", "http://new.example.net?x/y"]
    bad = [(100 + i, f"http://bad.example.net/{i}") for i in range(60)] + [(200 + i, f"http://good.example.net/{i}") for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)) + bad, "page_id long, url string").selectExpr("*", "'x' as host", "1 as bad")
    outcomes = spark.createDataFrame([(i, int(i < 200)) for i, _ in bad] + [(0, None)], "page_id long, bad int")
    got = {r.page_id: r for r in url_reputation.judge_urls(pages, outcomes).collect()}
    assert [got[i].rule for i in range(11)] == ["example.org/es/", "example.org/en/1", "org/", "com/de/", "com/fr/", None, "org/", None, None, None, None]
    assert [got[i].verdict for i in range(11)] == ["block", "block", "allow", "block", "allow", "allow", "allow", "allow", "allow", "block", "allow"]
    assert (got[0].host, got[0].path, got[10].host, got[10].path, got[8].host) == ("a.example.org", "/es/1", "new.example.net", "", "")
    assert got[200].verdict == "allow" and got[100].bad_rate > got[10].bad_rate > got[200].bad_rate
    assert url_reputation.judge_urls(pages.limit(0), outcomes).count() == 0
    assert url_reputation.judge_urls(pages, outcomes.limit(0)).where("verdict = 'block'").count() == 3


def test_hosts_under_suffixes_of_two_labels(spark):
    bad = [(i, f"http://h{i % 3}.bad.co.uk/{i}") for i in range(90)]
    good = [(100 + i, f"http://www.shop{i % 30}.co.uk/{i}") for i in range(300)]
    pages = spark.createDataFrame([*bad, *good, (500, "http://new.bad.co.uk/"), (501, "http://new.co.uk/")], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int(i < 100)) for i, _ in bad + good], "page_id long, bad int")
    got = {r.page_id: r.verdict for r in url_reputation.judge_urls(pages, outcomes, rules=()).collect()}
    assert (got[500], got[501]) == ("block", "allow")
    rules = {"co.uk", "*.ck", "!www.ck"}
    assert [url_reputation.split_host(h, rules) for h in ("a.b.co.uk", "co.uk", "a.b.com", "a.b.c.ck", "x.www.ck", "")] == [
        ("b.co.uk", "co.uk"), ("co.uk", "co.uk"), ("b.com", "com"), ("b.c.ck", "c.ck"), ("www.ck", "ck"), ("", "")]


def test_passages_equal_a_comparison_at_every_place():
    draw = random.Random(8)
    opening = sentence(77, 5)
    items = [(i, f"{opening if i % 3 else ''} {sentence(300 + i, draw.choice([5, 6, 7, 8, 20, 40]))}".strip()) for i in range(40)]
    items += [(40 + i, sentence(400 + i, n)) for i, n in enumerate([4, 5, 5, 6, 6, 7, 7, 8, 9, 12])]
    texts = []
    for _ in range(300):
        words = draw.choice(items)[1].split()
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = "changed"
        texts.append(f"{opening} {sentence(draw.random(), 9)} {' '.join(words)} {sentence(draw.random(), 9)}")
    index = decontamination.PassageIndex(items, 13, 0.8)
    found = {(t, i) for t, i, *_ in index.passages(texts)}
    for t, text in enumerate(texts):
        words = text.split()
        for i, (_, item) in enumerate(items):
            item, hit = item.split(), False
            size = min(13, len(item))
            for a in range(len(words) - size + 1):
                for b in range(len(item) - size + 1):
                    hit = hit or sum(x == y for x, y in zip(words[a:a + size], item[b:b + size])) >= 0.8 * size
            assert ((t, i) in found) == hit, (text, item)


def test_a_common_opening_costs_little():
    opening = sentence(78, 6)
    items = [(i, f"{opening} {sentence(5000 + i, 30)}") for i in range(2000)]
    texts = [f"{sentence(i, 50)} {opening} {sentence(9000 + i, 50)}" for i in range(500)] + [items[7][1]]
    index = decontamination.PassageIndex(items, 13, 0.8)
    start = time.process_time()
    assert [(t, i) for t, i, *_ in index.passages(texts)] == [(500, 7)]
    assert time.process_time() - start < 10


@pytest.mark.parametrize("words,substituted", [(13, 2), (15, 3), (20, 4)])
def test_masks_tolerate_substitutions(words, substituted):
    for places in itertools.combinations(range(words), substituted):
        assert any(all(m[o] == "0" or at + o not in places for o in range(len(m)))
                   for m in decontamination.MASKS for at in range(words - len(m) + 1)), places


def test_benchmark_passages_are_found(spark):
    items = [sentence(100 + i, 30) for i in range(5)]
    changed = items[1].split()
    for i in (3, 9, 16, 22):
        changed[i] = "other"
    hidden = [f"{sentence(1)} {items[0].upper()}! {sentence(2)}", " ".join(changed), " ".join(items[2].split()[5:20]),
              f"{items[3]} {sentence(3)} {items[4]}"]
    docs = documents(spark, hidden + odd_texts() + [" ".join(items[0].split()[:8])])
    rows = [(i, t) for i, t in enumerate(items)] + [(9, None), (10, ""), (11, "too short"), (0, items[0])]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    got = decontamination.benchmark_passages(docs, benchmark).dropDuplicates(["doc_id", "item_id"]).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 0), (1, 1), (2, 2), (3, 3), (3, 4)}
    assert next((r.first_word, r.words, r.equal_words) for r in got if r.doc_id == 0) == (40, 30, 30)
    assert decontamination.clean_of(docs, benchmark).count() == docs.count() - 4
    assert decontamination.clean_of(docs, benchmark.limit(0)).count() == docs.count()


def labelled(spark):
    """Made-up texts; insulting ones hold invented insults near the second person."""
    texts = [f"{sentence(s)} you {'grumbag' if s % 2 else 'snortling'} {sentence(s + 5000, 10)}" if s % 5 == 0 else sentence(s) for s in range(600)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(600)] + [(9999, 1, 1), (3, 1, None)], "doc_id long, quality int, toxic int")
    return documents(spark, texts + odd_texts()), labels


def test_toxicity_on_held_out_rows(spark):
    docs, labels = labelled(spark)
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    held = [r for r in rows.values() if r.held_out and r.doc_id < 600]
    assert len(held) > 80 and np.mean([r.predicted == (r.doc_id % 5 == 0) for r in held]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows.values())
    assert [rows[600 + i].predicted for i in range(3)] == [0, 0, 0]
    assert {r.score for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels.limit(0))).collect()} == {0.0}
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0


def test_isotonic_steps_rise():
    at, p = toxicity.isotonic(np.array([1.0, 2, 3, 4, 5]), np.array([0.0, 1, 0, 1, 1]))
    assert (np.diff(p) >= 0).all() and p[0] == 0 and p[-1] == 1 and len(at) == len(p)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    docs, labels = labelled(spark)
    benchmark = spark.createDataFrame([(0, sentence(1))], "item_id long, text string")
    for name, rows in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_next = stage(spark, docs, str(tmp_path))
        assert docs_next.columns == docs.columns, name
        docs = docs_next.checkpoint()
        kept.append(docs.count())
    # 120 toxic texts; then copies of sentences 1 and the empty texts; then the benchmark's text.
    assert kept[1] == kept[0] - 120 and kept[2] < kept[1] and kept[3] == kept[2] - 1 and kept[4] == kept[3]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == kept[4]
