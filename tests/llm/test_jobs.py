"""The text operators on whole table folders, against plain Python, and the pipeline that chains them."""

from __future__ import annotations

import hashlib
import math
import re
import shutil
from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paylake.llm import jobs, near_copies, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts(tables_small) -> dict[int, str]:
    table = pq.read_table(f"{tables_small}/documents.parquet", columns=["doc_id", "text"])
    return {r["doc_id"]: r["text"] or "" for r in table.to_pylist()}


def test_urls_follow_the_longest_rule(spark, tables_small):
    urls = {r["page_id"]: r["url"] for r in pq.read_table(f"{tables_small}/pages.parquet").to_pylist()}
    got = jobs.judged_urls(spark, tables_small).collect()
    assert sorted(r.page_id for r in got) == sorted(urls)
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    for r in got:
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        assert (r.host, r.path) == (lower(host), path)
        fits = [rule for rule in rules if f".{lower(host)}".endswith("." + rule.partition("/")[0])
                and path.startswith("/" + rule.partition("/")[2])]
        assert r.rule == max(fits, key=len, default=None)
        assert r.verdict == rules[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_quality_scores_never_see_held_out_labels(spark, tables_small, scratch):
    shutil.copy(f"{tables_small}/documents.parquet", scratch)
    labels = jobs.table(spark, tables_small, "labels")
    labels.withColumn("quality", F.when(jobs.held_out(3, 1), 1 - F.col("quality")).otherwise(F.col("quality"))).write.parquet(
        f"{scratch}/labels.parquet")
    got = {r.doc_id: r for r in jobs.quality_scored(spark, tables_small).collect()}
    turned = {r.doc_id: r for r in jobs.quality_scored(spark, scratch).collect()}
    assert {i: r.score for i, r in got.items()} == pytest.approx({i: r.score for i, r in turned.items()})
    assert all(r.held_out == (crc32(str(i).encode()) % 3 == 1) and r.predicted == (r.score >= 0.5) for i, r in got.items())
    known = {r.doc_id: r.quality for r in labels.collect() if got[r.doc_id].held_out}
    assert sum(got[i].predicted == q for i, q in known.items()) >= 0.9 * len(known)


def test_language_scores_count_training_texts_only(spark, tables_small, texts):
    tokens = {i: [*WORD.findall(lower(text)), None] for i, text in texts.items()}
    held = {i for i in texts if crc32(str(i).encode()) % 10 == 0}
    counts = Counter(t for i, own in tokens.items() if i not in held for t in own)
    total = counts.total()
    for r in jobs.language_scored(spark, tables_small).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id in held, len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_repeated_passages_equal_brute_force(spark, tables_small, texts):
    data = {i: text.encode() for i, text in texts.items()}
    seen = Counter(hashlib.blake2b(text[k : k + 400], digest_size=12).digest() for text in data.values() for k in range(len(text) - 399))
    for r in jobs.without_repeats(spark, tables_small).collect():
        text = data[r.doc_id]
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if seen[hashlib.blake2b(text[k : k + 400], digest_size=12).digest()] > 1:
                gone[k : k + 400] = b"\1" * 400
        kept = bytes(b for b, out in zip(text, gone, strict=True) if not out)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (
            len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())


def test_fixed_patterns_are_found_as_written(spark, tables_small, texts):
    assign = re.compile("""(?i:(password|passwd|secret|token|api_?key))["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    for r in jobs.found_secrets(spark, tables_small).collect():
        text = texts[r.doc_id]
        spans = [(*m.span(), 0) for m in assign.finditer(text) if len(m[2]) >= 8]
        spans += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        spans.sort(key=lambda s: (s[0], s[2]))
        written = [f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, b, kind in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("literal")] == written
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == kind for *_, k in spans) for kind in range(3))


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_pipeline_stages_keep_the_columns_and_clean_texts(spark, tables, request, monkeypatch):
    folder = request.getfixturevalue(tables)
    kept = []

    def watched(stage):
        def run(spark, docs, tables_dir):
            kept.append(docs)
            return stage(spark, docs, tables_dir)
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, folder)
    assert all(docs.columns == kept[0].columns and dict(docs.dtypes) == dict(kept[0].dtypes) for docs in kept)
    sizes = [docs.count() for docs in kept]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] == sizes[-2] > sizes[0] / 3
    last = {r.doc_id: r for r in kept[-1].collect()}
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(last)
    for r in last.values():
        spans = secrets.secret_spans(r.text)[1]
        assert not [r.text[a:b] for a, b, _ in spans if "[secret]" not in r.text[a:b]]
        assert r.text is None or "[secret]" not in r.text or r.n_chars == len(r.text)


def test_one_document_of_each_class_stays(spark, tables_small):
    docs = jobs.table(spark, tables_small, "documents")
    firsts = {r.class_id for r in jobs.near_copy_classes(spark, tables_small).collect()}
    left = near_copies.first_of_each(docs).collect()
    assert sorted(r.doc_id for r in left) == sorted(firsts)


def test_remaining_queries_cover_their_tables(spark, tables_small, texts):
    assert {r.doc_id for r in jobs.importance_selected(spark, tables_small).collect()} == set(texts)
    assert {r.doc_id for r in jobs.packed_sequences(spark, tables_small).collect()} == set(texts)
    assert {r.doc_id for r in jobs.fingerprint_components(spark, tables_small).collect()} == set(texts)
    reserved = {i for i, text in texts.items() if "all rights reserved" in text.lower()}
    found = {r.doc_id for r in jobs.license_notices(spark, tables_small).where("license = 'All rights reserved'").collect()}
    assert found == reserved
    assert jobs.leaked_items(spark, tables_small).count() > 0
    assert jobs.compressed_vectors(spark, tables_small).count() == jobs.table(spark, tables_small, "embeddings").count()
