"""The training-data operators against plain brute-force versions on small rows built here."""

from __future__ import annotations

import gzip
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rowtide.llm import forest, jobs, language, licenses, packing, pagetext, quality, simhash, topk, unigram, warc
from rowtide.llm.components import components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, found string"


def docs(spark, texts, lang="en"):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), 0.5, "x") for i, t in texts], DOCS)


ODD_TEXTS = [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (4, "word"), (5, "x" * 200_000), (6, "!!! 123")]


def test_patience_alignment():
    assert licenses.rising([3, 1, 2, 5, 4]) in ([1, 2, 4], [1, 2, 3])
    a, b = "the x y the z end".split(), "the y x q z end".split()
    pairs = licenses.align(tuple(a), tuple(b))
    assert all(a[i] == b[j] for i, j in pairs) and len(pairs) == 4
    assert pairs == sorted(pairs) and [j for _, j in pairs] == sorted(j for _, j in pairs)


def test_license_scan(spark):
    mit = licenses.TEMPLATES["MIT"][2]
    long = "Words before. " * 50 + mit.replace("sublicense, ", "").replace("\n", " ") + " Words after." * 50
    found = licenses.scan(docs(spark, [(1, "A. Released under the MIT License.\nB. Released under the MIT License."),
                                       (2, long), (3, "the license of the version under the work"), *ODD_TEXTS[:3]]))
    rows = {(r.doc_id, r.start): r for r in found.collect()}
    assert sorted(r.doc_id for r in rows.values()) == [1, 1, 2]
    assert {r.license for r in rows.values()} == {"MIT"}
    assert rows[1, 3].stop == 33 and min(r.coverage for r in rows.values()) > 0.95
    assert licenses.scan(docs(spark, []).where("false")).count() == 0


def licenses_in(text):
    return [name for name, *_ in licenses.Scanner(licenses.templates(), 0.8).scan(text)]


def test_license_after_a_word_of_its_notice():
    assert licenses_in("Version 1.2. Licensed under the Apache License, Version 2.0.") == ["Apache-2.0"]
    assert licenses_in("In general: This work is licensed under the GNU General Public License, version 3.") == [
        "GPL-3.0-only"]


def test_license_name_must_match_and_any_other_word_may_miss():
    assert licenses_in("Distributed under the MIT License.") == ["MIT"]
    assert "MIT" not in licenses_in("Licensed under the Zlib License.")
    assert licenses_in("Licensed under the Unheard-of License.") == []
    words = "granted to all who ask for it".split()
    for missing in words[:6]:
        scanner = licenses.Scanner(licenses.templates({"X": (" ".join(words),)}), 6 / 7)
        assert scanner.scan(" ".join(w for w in words if w != missing)), missing


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
%s
THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT
OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
GNU = """This library is free software: you can redistribute it and/or modify it under the
terms of the GNU %s Public License as published by the Free Software Foundation, either
version %s of the License%s."""


def test_licenses_with_much_the_same_text():
    third = """3. The name of the author may not be used to endorse or promote products derived
   from this software without specific prior written permission."""
    later = ", or (at your option) any later version"
    assert licenses_in(BSD % "") == ["BSD-2-Clause"]
    assert licenses_in(BSD % third) == ["BSD-3-Clause"]
    for kind, version, name in (("General", "2", "GPL-2.0"), ("General", "3", "GPL-3.0"), ("Affero General", "3", "AGPL-3.0"),
                                ("Lesser General", "2.1", "LGPL-2.1"), ("Lesser General", "3", "LGPL-3.0")):
        assert licenses_in(GNU % (kind, version, later)) == [f"{name}-or-later"]
        assert licenses_in(GNU % (kind, version, "")) == [f"{name}-only"]
    assert licenses_in("Released under GPLv3+. Some words. Licensed under the Zlib License.") == ["GPL-3.0-or-later", "Zlib"]


def test_missing_end_tags_do_not_hide_the_text_after_a_frame_element():
    def kept(page):
        return [b.text for b in pagetext.blocks(page)]
    assert kept('<p class="ad">Buy<p>Article text') == ["Article text"]
    assert kept('<p class="ad">Buy<h2>Title</h2>Text') == ["Title", "Text"]
    assert kept('<ul><li class="ad">Buy<li>One<li>Two</ul>') == ["One", "Two"]
    assert kept('<ul><li class="menu">A<ul><li>B</li></ul>C</li><li>D</ul>') == ["D"]
    assert kept('<dl><dt class="ad">Buy<dd class="ad">now<dt>Term<dd>Meaning</dl>') == ["Term", "Meaning"]
    assert kept('<table><tbody class="ad"><tr><td>Buy<tbody><tr class="ad"><td>now<tr><td>Cell</table>') == ["Cell"]
    assert kept('<table><tr><td><p class="ad">Buy<td>Cell</table>') == ["Cell"]
    assert kept('<hr class="nav">Text') == ["Text"]


def test_near_duplicates_of_texts_that_share_an_id(spark):
    texts = [" ".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=200)) for seed in range(5)]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[1]), (4, texts[2]), (4, texts[3]), (5, texts[4]),
            (5, texts[4])]
    kept = corpus_pipeline.without_near_duplicates(spark, docs(spark, rows), "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted(
        [(1, texts[0]), (2, texts[1]), (4, texts[2]), (4, texts[3]), (5, texts[4])])


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://a", "<p>é</p>"), (2, "http://a b\r\nX: y", "<p>é</p>"), (3, None, None), (4, "u", ""),
         (5, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n"), (6, "u", "<p>é</p>")],
        "page_id bigint, url string, html string")
    path = str(tmp_path / "w")
    warc.write_pages(pages, path)
    rows = {r.record_id: r for r in warc.read_archives(spark, path, payloads=True).collect()}
    assert len(rows) == 6 and all(r.problem is None for r in rows.values())
    kinds = {int(k[10:-1]): (r.type, r.refers_to and int(r.refers_to[10:-1])) for k, r in rows.items()}
    assert kinds == {1: ("revisit", 6), 2: ("revisit", 6), 6: ("response", None), 3: ("revisit", 4),
                     4: ("response", None), 5: ("response", None)}
    assert rows["<urn:page:6>"].payload.decode() == "<p>é</p>" and rows["<urn:page:1>"].payload_bytes == 9
    warc.write_pages(pages, path + "2", revisit_bytes=1)
    assert warc.read_archives(spark, path + "2").where("type = 'revisit'").count() == 2


def _record(n: int, payload: bytes) -> bytes:
    return b"WARC/1.0\r\nWARC-Record-ID: %d\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (n, len(payload), payload)


def test_archives_of_pages_without_id_and_with_clashing_columns(spark, tmp_path):
    rows = [(None, "u", "same", 1, 2, 3), (None, "u", "same", 1, 2, 3), (5, "u", "same", 1, 2, 3), (4, None, "same", 1, 2, 3),
            (5, "u", "other", 1, 2, 3), (6, "u", None, 1, 2, 3)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, response int, revisit int, page int")
    warc.write_pages(pages, str(tmp_path / "a"))
    back = warc.read_archives(spark, str(tmp_path / "a"))
    assert back.where("problem is not null").count() == 0
    assert sorted((r.record_id, r.type, r.refers_to) for r in back.collect()) == [
        ("<urn:page:4>", "revisit", "<urn:page:5>"), ("<urn:page:5>", "response", None), ("<urn:page:5>", "response", None),
        ("<urn:page:6>", "response", None), ("<urn:page:>", "response", None), ("<urn:page:>", "response", None)]
    warc.write_pages(pages.where("false"), str(tmp_path / "b"))


@pytest.mark.parametrize("pack", [lambda r: r, gzip.compress])
def test_salvage_recovers_later_records(pack):
    """The damage is made up for the test."""
    parts = [pack(_record(i, b"payload %d" % i * 20)) for i in range(5)]
    broken = parts[1][:40] + b"\x00\x07" + parts[1][45:]
    data = parts[0] + broken + parts[2] + parts[3] + parts[4][:-30]
    found = list(warc.salvage(data))
    assert [r.headers.get("warc-record-id") for r in found] == ["0", None, "2", "3", None]
    assert [r.start for r in found[1:]] == [r.stop + (0 if pack is gzip.compress or r.problem else 4) for r in found[:-1]]
    assert found[1].problem and found[4].problem and found[4].stop == len(data)
    assert list(warc.salvage(b"")) == []


def _vectors(spark, rows, name):
    return spark.createDataFrame(rows, f"id bigint, {name}")


def test_exact_top_k(spark):
    rng = np.random.default_rng(3)
    dense = rng.integers(-3, 4, (60, 8))
    dense[10:30] = dense[10]                       # ties
    rows = [(i, [int(t) for t in np.flatnonzero(v)], [int(w) for w in v[v != 0]]) for i, v in enumerate(dense)]
    table = _vectors(spark, rows, "terms array<int>, weights array<bigint>")
    got = topk.top_k(table.where("id % 7 = 0"), table, 5).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 60, 7):
        order = sorted((-int(dense[q] @ dense[i]), i) for i in range(60) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(order)]
    assert [tuple(r) for r in got] == want
    assert topk.top_k(table.where("id = 0"), table.where("id < 3"), 5).count() == 2
    assert topk.top_k(table.where("false"), table, 5).count() == 0


def test_forest_finds_most_neighbours(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(1500, 24))
    points[100:500] = points[100]                  # a third of all rows are copies
    table = _vectors(spark, [(i, p.tolist()) for i, p in enumerate(points)], "vector array<double>")
    got = forest.nearest(table.where("id % 50 = 0"), table, 10).toPandas()
    hits = 0
    for q, found in got.groupby("query_id"):
        distance = np.sqrt(((points - points[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(1500), distance)) if i != q][:10]
        hits += len(set(order) & set(found.vec_id))
        assert np.allclose(found.sort_values("rank").score, np.sort(distance[found.vec_id]))
    assert hits >= 0.9 * 300 and len(got) == 300


def test_components(spark):
    random.seed(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (300, 200), (200, 250)]
    random.shuffle(links)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    want = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 150)} | {250: 200, 300: 200}
    assert {k: v for k, v in got.items() if k != v} == want


def _simhash(text: str) -> int:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i:i + 4]) for i in range(len(w) - 3)] or [" ".join(w)] * bool(w)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    random.seed(2)
    words = ["Alpha", "béta", "gamma", "delta", "eps", "zeta", "eta"]
    base = [random.choice(words) for _ in range(400)]
    texts = [(i, " ".join(base[:399] + [str(i % 9)])) for i in range(10, 40)]     # near copies of each other
    texts += [(i, " ".join(random.choices(words, k=30))) for i in range(40, 80)] + ODD_TEXTS
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    prints = {(i, f"{_simhash(t):016x}"): _simhash(t) for i, t in texts}
    assert got.keys() == prints.keys()
    for start in prints:
        group, todo = {start}, [start]
        while todo:
            at = todo.pop()
            near = {k for k, p in prints.items() if k not in group and (p ^ prints[at]).bit_count() <= 4}
            group |= near
            todo += near
        assert got[start] == min(i for i, _ in group)


def test_tiles_link_all_that_is_near():
    rng = np.random.default_rng(4)
    a = rng.integers(0, 1 << 12, 300).astype(np.uint64)
    b = rng.integers(0, 1 << 12, 200).astype(np.uint64)
    parent = dict(simhash.spanning_links(a, b, 2))
    both = np.concatenate([a, b])
    for i in range(300):
        for j in np.flatnonzero(np.bitwise_count(b ^ a[i]) <= 2) + 300:
            assert parent.get(i, i) == parent.get(int(j), int(j))
    assert len(parent) < len(both)


def test_packing_round_trip(spark):
    file = jobs.tokenizer_file("byte_bpe_50k.json").decode()
    tokenizer = Tokenizer.from_str(file)
    texts = [*ODD_TEXTS[:4], (7, "Some words, and\n  more 🎉 <|endoftext|>" * 9), (8, "a b c d " * 40)]
    rows = packing.pack(docs(spark, texts), file, size=32).collect()
    for i, text in texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in mine] == list(np.cumsum([0] + [r.length for r in mine])[:-1])
        assert sum(r.length for r in mine) == len(ids) and all(r.length == 32 for r in mine[1:])
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in mine)
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 32


def test_best_fit_closes_the_fullest():
    bins = packing.BestFit(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 5, 8, 4, 2)] == [(0, 0), (1, 0), (1, 7), (2, 0), (3, 0), (2, 5), (3, 8)]


def test_language_mixture(spark):
    en, de = "the cat and the dog went with them ", "der hund und die katze sind nicht hier "
    train = docs(spark, [(i, en * 3) for i in range(5)]).union(docs(spark, [(i, de * 3) for i in range(5)], "de"))
    model = language.fit(train.union(docs(spark, [(9, None)])).union(docs(spark, [(9, "x")], None)))
    assert model.languages == ("de", "en")
    texts = [(11, en), (12, de), (13, en * 20 + de * 10), *ODD_TEXTS]
    found = {r.doc_id: r.l for r in docs(spark, texts).select("doc_id", language.identify(F.col("text"), model).alias("l")).collect()}
    assert (found[11].lang, found[12].lang) == ("en", "de") and found[11].score == 1
    assert sorted(found[13].languages) == ["de", "en"] and 0.5 < found[13].score < 0.8
    assert all(found[i].lang == "und" and found[i].score == 0 for i in (1, 2, 3, 6))
    assert language.fit(train.where("false")).languages == ()


def test_quality_rules(spark):
    good = [(i, f"This is a plain text about thing {i} and it has some words in it.") for i in range(60)]
    bad = [(i, f"Word### other&&& thing{i}*** more$$$ again%%% last###") for i in range(60, 100)]
    stats = quality.statistics(F.col("text"))
    rows = docs(spark, good + bad).select("doc_id", *(c.alias(n) for n, c in stats.items()))
    model = quality.fit(rows.withColumn("y", (F.col("doc_id") < 60).cast("int")), list(stats), "y", trees=4)
    assert model.rules
    scored = docs(spark, good + bad + [(i + 100, t) for i, t in ODD_TEXTS]).select(
        "doc_id", model.score(stats).alias("p"))
    found = {r.doc_id: r.p for r in scored.collect()}
    assert min(found[i] for i in range(60)) > 0.5 > max(found[i] for i in range(60, 100))
    assert all(0 <= p <= 1 for p in found.values())
    assert quality.fit(rows.withColumn("y", F.lit(None).cast("int")), list(stats), "y").rules == ()


def test_rules_of_trees():
    text = ("Tree 0 (weight 1.0):\n    If (feature 0 <= 0.5)\n     If (feature 1 <= 2.0)\n      Predict: 0.0\n"
            "     Else (feature 1 > 2.0)\n      Predict: 1.0\n    Else (feature 0 > 0.5)\n     Predict: 1.0\n")
    assert quality.tree_rules(text, ["a", "b"]) == {
        (("a", "<=", 0.5),), (("a", ">", 0.5),), (("a", "<=", 0.5), ("b", "<=", 2.0)), (("a", "<=", 0.5), ("b", ">", 2.0))}


PROSE = "It was the best of times and it was the worst of times, so they said that all of it was true. "


def test_main_text():
    page = (f"<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
            f"<div class='cookie-notice'>{PROSE}</div><article><h1>A &amp; B</h1><p>{PROSE}<p>Short\n one.<br>More"
            f"<div class=comments><p>{PROSE}</div><form>Name</form></article><aside>{PROSE}</aside><footer>F</footer>")
    assert pagetext.main_text(page) == f"A & B\n\n{PROSE.strip()}\n\nShort one. More"
    plain = (f"<body><div><a href=a>One</a> <a href=b>Two</a></div><h2>Head</h2><div>{PROSE}</div><div>Yes.</div>"
             f"<div>{PROSE}</div><ul><li><a href=c>{PROSE}</a></ul>")
    assert pagetext.main_text(plain) == f"Head\n\n{PROSE.strip()}\n\nYes.\n\n{PROSE.strip()}"
    for odd in ("", "<", "<p", "<!--", "&#0; <b", "<script>x", "</p></p>", "<a \"" * 500):
        assert isinstance(pagetext.main_text(odd), str)


def _as_unigram(proto: bytes) -> bytes:
    """The same model file with its type set to unigram, so that the library segments by scores."""
    def varint(at):
        value = shift = 0
        while True:
            value |= (proto[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if proto[at - 1] < 128:
                return value, at

    def fields(at, end):
        while at < end:
            start = at
            tag, at = varint(at)
            if tag & 7 == 2:
                size, body = varint(at)
                at = body + size
            elif tag & 7 == 0:
                body, (_, at) = at, varint(at)
            else:
                body, at = at, at + (4 if tag & 7 == 5 else 8)
            yield tag >> 3, start, body, at

    for number, _, body, end in fields(0, len(proto)):
        if number == 2:
            for inner, _, value, _ in fields(body, end):
                if inner == 3:
                    return proto[:value] + b"\x01" + proto[value + 1:]
    raise ValueError("no model type")


#: Made-up paragraphs in languages with and without a list of stop words.
ARTICLES = {
    "it": "Il treno per la costa parte ogni mattina alle sette e arriva prima di mezzogiorno, se non piove sulle montagne.",
    "ru": "Поезд на побережье уходит каждое утро в семь часов и приходит до полудня, если в горах нет сильного дождя.",
    "ja": "海岸へ向かう列車は毎朝七時に出発し、山で雨が降らなければ正午前に到着します。乗客は窓から湖と古い町並みを眺めることができ、駅では地元の果物も売られています。",
    "pl": "Pociąg na wybrzeże odjeżdża codziennie rano o siódmej i przyjeżdża przed południem, jeśli w górach nie pada deszcz.",
    "fi": "Juna rannikolle lähtee joka aamu seitsemältä ja saapuu ennen puoltapäivää, ellei vuorilla sada kovasti vettä.",
    "en": "The train to the coast leaves at seven every morning and is there before noon if it does not rain in the hills.",
}


@pytest.mark.parametrize("lang", ARTICLES)
def test_articles_in_any_language(lang):
    text, menu = ARTICLES[lang], "<nav><a href=a>Home</a></nav><ul><li><a href=b>One more page to look at</a></ul>"
    assert pagetext.main_text(f"{menu}<div><p>{text}</p><p>{text}</p></div><footer>{text}</footer>") == f"{text}\n\n{text}"


def test_linked_titles_and_references_inside_an_article():
    page = ("<article><h1><a href=x>Title</a></h1><p>" + ARTICLES["en"] + "</p><p><a href=y>A reference that is all link</a>"
            "</article>")
    assert pagetext.main_text(page) == f"Title\n\n{ARTICLES['en']}\n\nA reference that is all link"


def test_many_unclosed_hidden_elements():
    assert pagetext.main_text("<svg>" * 50_000 + "<article><p>Text</p></article>") == "Text"


def test_unigram_matches_the_library(spark):
    proto = _as_unigram(jobs.tokenizer_file("piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=proto)
    texts = ["Hello world, this is  a   test.", " lead", "é ü 漢字 🎉🎉 x", "a\nb\tc", "tail  ", "1² + 2³.", "word" * 300, ""]
    got = [np.frombuffer(b, "<u4").tolist() for b in unigram.encode_texts(proto, texts)]
    assert got == library.encode(texts)
    rows = docs(spark, [*enumerate(texts, 10), *ODD_TEXTS]).select("text", unigram.encode(F.col("text"), proto).alias("ids"))
    assert all(r.text == r.back for r in rows.select("text", unigram.decode(F.col("ids"), proto).alias("back")).collect())


def test_pipeline_on_odd_rows(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = spark.read.parquet(f"{root}/documents.parquet")
    odd = spark.createDataFrame([(10**6 + i, t, None, None, None) for i, t in ODD_TEXTS], table.schema)
    for rows in (table.union(odd).withColumns({c: F.lit("x") for c in ("fingerprint", "row_key", "doc")}), table.where("false")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, rows, root)
            assert kept.columns == rows.columns and kept.exceptAll(rows).isEmpty()
    last = corpus_pipeline.STAGES[-1][1](spark, table.union(odd), root)
    assert last.select("doc_id").distinct().count() == table.union(odd).select("doc_id").distinct().count()
