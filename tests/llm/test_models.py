"""Learned operators by their accuracy on held-out rows; fingerprints by what must be equal."""

from __future__ import annotations

import hashlib
import math
import re
import time
from collections import Counter

import pytest
from feedpulse.llm import fingerprints, language, quality, secrets
from feedpulse.llm.bytepairs import read_tokenizer


def test_languages_of_held_out_texts(spark, small):
    docs = language.read_documents(spark, small).select("doc_id", "lang")
    found = language.document_languages(spark, small).join(docs, "doc_id").where("held_out").collect()
    assert sum(row.lang == row.lang_pred for row in found) > 0.95 * len(found)


def test_mixed_text_is_cut_into_spans_and_odd_texts_are_undetermined(spark, small):
    docs = language.read_documents(spark, small)
    learned = language.learn_languages(docs)
    texts = {row.lang: row.text[:150] for row in docs.where("n_chars > 400").collect()}
    spans = language.language_spans(texts["en"] + " " + texts["es"], learned)
    assert [name for name, _ in spans] == ["en", "es"]
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !!"), (4, texts["de"] * 50)], "doc_id long, text string")
    found = {row.doc_id: row.lang_pred for row in language.identify_languages(odd, learned).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "de"}


def test_signs_and_emoji_belong_to_no_span(spark, small):
    docs = language.read_documents(spark, small)
    learned = language.learn_languages(docs)
    text = docs.where("lang = 'en' AND n_chars > 400").first().text[:200]
    found = language.language_spans(f"“{text}” 🦊", learned)
    assert [name for name, _ in found] == ["en"]
    assert found[0][1][0].isalpha() and found[0][1][-1].isalpha()
    rows = spark.createDataFrame([(1, f"“{text}” 🦊"), (2, None), (3, "“”"), (1, "")], "spans int, text string")
    labelled = language.label_spans(rows.withColumnRenamed("spans", "id"), learned).collect()
    assert [[tuple(span) for span in row.spans] for row in labelled] == [found, [], [], []]


def test_without_labels_every_language_is_undetermined(spark):
    schema = "doc_id long, text string, lang string"
    for rows in ([], [(1, "some text", None), (2, None, "en")]):
        docs = spark.createDataFrame(rows, schema)
        learned = language.learn_languages(docs)
        found = language.identify_languages(docs, learned).collect()
        assert [(row.lang_pred, row.score) for row in found] == [("und", 0.0)] * len(rows)
        assert language.label_spans(docs, learned).where("size(spans) > 0").count() == 0


def test_quality_of_held_out_texts(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    found = quality.document_quality(spark, small).join(labels, "doc_id").where("held_out").collect()
    assert sum(row.predicted == row.quality for row in found) > 0.9 * len(found)


def test_next_document_and_equal_texts_in_fingerprints(spark):
    texts = {5: "alpha beta gamma " * 20, 9: None, 2: "alpha beta gamma " * 20, 7: "délta", 1: "one two three four"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {
        row.doc_id: row
        for row in fingerprints.edited_fingerprints(docs, fingerprints.learn_lexicon(docs)).collect()
    }
    order = sorted(texts, reverse=True)
    for doc, after in zip(order, [*order[1:], order[0]]):
        text, other = texts[doc] or "", texts[after] or ""
        third = len(text) // 3
        assert found[doc].edited == text[: len(text) - third] + other[:third]
    assert found[5].fingerprint == found[2].fingerprint != found[1].fingerprint


def test_an_edited_text_equals_the_document_of_the_same_text(spark):
    common = [f"common{k}" for k in range(40)]
    texts = [(i, " ".join(common + [f"w{i}x{k}" for k in range(40)])) for i in range(60)] + [(99, " ".join(common))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    lexicon = fingerprints.learn_lexicon(docs)
    edited = fingerprints.edited_fingerprints(docs, lexicon).select("doc_id", "edited", "edited_fingerprint").collect()
    again = spark.createDataFrame([(row.doc_id, row.edited) for row in edited], "doc_id long, text string")
    found = {row.doc_id: row.fingerprint for row in fingerprints.edited_fingerprints(again, lexicon).collect()}
    assert found == {row.doc_id: row.edited_fingerprint for row in edited}


def test_an_empty_table_has_no_fingerprints(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.edited_fingerprints(docs, fingerprints.learn_lexicon(docs)).count() == 0


def test_large_group_of_near_copies_keeps_its_terms(spark):
    own = lambda i: [f"w{i}x{k}" for k in range(60)]
    texts = [(i, " ".join([*own(0)[:30], f"edit{i}", *own(0)[31:]] if i % 3 == 0 else own(i))) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = fingerprints.edited_fingerprints(docs, fingerprints.learn_lexicon(docs)).collect()
    assert min(row.near_edited for row in found if row.doc_id % 3 == 0) > 0.2
    near = spark.createDataFrame([row for row in texts if row[0] % 3 == 0], "doc_id long, text string")
    found = fingerprints.edited_fingerprints(near, fingerprints.learn_lexicon(docs)).collect()
    assert min(row.near_next for row in found) > 0.5


def test_text_of_common_words_and_its_edited_form_use_the_same_terms(spark):
    common = " ".join(f"common{k}" for k in range(60))
    texts = [(i, common if i % 12 == 2 else "".join(f"w{i}x{k} " for k in range(300)) + common) for i in range(100)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = fingerprints.edited_fingerprints(docs, fingerprints.learn_lexicon(docs)).where("doc_id % 12 = 2").collect()
    assert sum(row.near_edited for row in found) / len(found) > 0.2


def test_values_assigned_to_credential_names_are_candidates(spark):
    # Made-up strings for the test; none is a real credential.
    text = """password = "p4$s w!" and secret: hunter!, {"api_key":'abcdefghijklmnopqrstuvwx'} token=x"""
    found = secrets.find_candidates(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [row.value for row in found] == ["p4$s w!", "hunter!", "abcdefghijklmnopqrstuvwx", "x"]
    assert all(math.isfinite(x) for row in found for x in row.features)


def test_forest_tells_secrets_from_other_strings(spark):
    # Made-up strings for the test; none is a real credential.
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'the token = "{digest(i)}" and file /data/run/{i:020d}/part') for i in range(60)]
    found = secrets.find_candidates(spark.createDataFrame([*rows, (99, None)], "doc_id long, text string"))
    labelled = found.where("doc_id < 40").selectExpr("features", "int(length(value) = 40) AS is_secret")
    scored = secrets.confirm_secrets(found.where("doc_id >= 40"), labelled).collect()
    assert len(scored) >= 40
    assert all((row.probability >= 0.5) == (len(row.value) == 40) for row in scored)


def test_long_texts_of_names_and_hashes_take_seconds(spark):
    # Made-up strings for the test; none is a real credential.
    hashes = " ".join(hashlib.sha1(str(i).encode()).hexdigest() for i in range(4000))
    docs = spark.createDataFrame([(1, "key=" * 250_000), (2, "key='" * 50_000), (3, hashes)], "doc_id long, text string")
    began = time.monotonic()
    found = Counter(row.doc_id for row in secrets.find_candidates(docs).select("doc_id").collect())
    assert time.monotonic() - began < 20
    assert found[1] == 1 and found[3] == 4000


def test_secrets_of_held_out_documents(spark, small):
    found = secrets.document_secrets(spark, small)
    known = secrets.find_candidates(language.read_documents(spark, small)).select("doc_id", "start", secrets.assigned_to_name().alias("named"))
    rows = found.join(known, ["doc_id", "start"]).where("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 3 = 1").collect()
    right = sum(row.named and row.is_secret for row in rows)
    assert right > 0.9 * sum(row.is_secret for row in rows)
    assert right > 0.9 * sum(row.named for row in rows)
