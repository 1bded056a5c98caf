"""Operators that learn: held-out accuracy on made-up documents, and odd rows."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from pitwall.llm import domain, labels, language_id, quality, queries, toxicity
from pitwall.llm.labels import labelled_sample
from pitwall.store import shared_root
from tests.llm.conftest import prose


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts in two languages; every fourth holds an invented insult, every third is shouted."""
    rows = []
    for i in range(800):
        text = prose(i, 20 + i % 60, "de" if i % 2 else "en")
        toxic, good = int(i % 4 == 0), int(i % 3 != 0)
        if toxic:
            text += f" grumblo{'abcdefgh'[i // 4 % 8]} you"
        rows.append((i, text if good else text.upper().replace(" ", "!! "), "de" if i % 2 else "en", len(text), toxic, good))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, toxic int, quality int").cache()


@pytest.mark.parametrize("module,label", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_on_held_out_documents(corpus, module, label):
    documents, known = corpus.drop("toxic", "quality"), corpus.select("doc_id", "toxic", "quality")
    model = module.fit(documents, known)
    truth = {r.doc_id: r[label] for r in known.collect()}
    found = module.score(documents, model).collect()
    assert len(found) == 800 and all(r.held_out == is_held_out(r.doc_id) and 0 <= r.score <= 1 for r in found)
    assert np.mean([r.predicted == truth[r.doc_id] for r in found if r.held_out]) > 0.93


@pytest.mark.parametrize("module,label", [(toxicity, "toxic"), (quality, "quality")])
def test_thresholds_use_all_labelled_documents(corpus, monkeypatch, module, label):
    counted = []
    best = module.best_threshold
    monkeypatch.setattr(module, "best_threshold", lambda logits, truth, *count: counted.append(np.sum(count or len(truth))) or best(logits, truth, *count))
    module.fit(corpus.drop("toxic", "quality"), corpus.select("doc_id", label), per_label=50)
    known = sum(not is_held_out(i) for i in range(800))
    assert counted[0] == known - 80  # the model learned from 80 of its 100


def test_samples_hold_long_documents(spark, monkeypatch):
    """Made-up documents with columns named like the sample's own; one is very long."""
    rows = [(i, "word " * (40_000 if i == 7 else 20), i % 2, "x", 0.5, 3) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int, label string, weight double, place int")
    sample = labelled_sample(documents, documents.select("doc_id", "toxic"), "toxic", 100)
    known = [i for i in range(60) if not is_held_out(i)]
    assert 7 in known and sample.num_rows == len(known) and max(map(len, sample.column("text").to_pylist())) == 200_000
    assert toxicity.score(documents, toxicity.fit(documents.withColumn("lang", documents["label"]), documents.select("doc_id", "toxic"))).count() == 60
    monkeypatch.setattr(labels, "FITTED_CHARS", 250)
    assert labelled_sample(documents.where("doc_id != 7"), documents.select("doc_id", "toxic"), "toxic", 100).num_rows == 6


def test_languages_of_held_out_documents(corpus, documents):
    model = language_id.fit(corpus)
    truth = {r.doc_id: r.lang for r in corpus.select("doc_id", "lang").collect()}
    found = language_id.predict(corpus, model).collect()
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in found if r.held_out]) > 0.97
    odd = {r.doc_id: r.lang_pred for r in language_id.predict(documents, model).collect()}
    assert odd[4] == odd[5] == odd[6] == "und" and odd[10] == "en"


def test_documents_of_the_target_domain_lose_less(corpus):
    german = corpus.where("lang = 'de'")
    models = domain.fit(german.where("doc_id % 5 != 0"), corpus)
    found = domain.score(corpus, models).collect()
    new = [(r.doc_id % 2 == 1, r.score) for r in found if r.doc_id % 5 == 0]
    assert max(s for own, s in new if own) < min(s for own, s in new if not own)


def test_every_word_pair_has_its_own_count(spark):
    """Made-up texts of very many distinct words, against counts in dictionaries."""
    rng = random.Random(5)
    texts = [" ".join(f"w{chr(97 + n % 26)}{'abcdefghij'[n % 10]}{n:b}".translate({48: "x", 49: "y"}) for n in rng.choices(range(300_000), k=4000)) for _ in range(150)]
    texts += [texts[0] + " " + texts[1], "", "alone"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in domain.score(table, domain.fit(table.where("doc_id < 60"), table)).collect()}
    split = [t.split() for t in texts]
    counts = [(Counter(w for t in part for w in t), Counter(p for t in part for p in pairwise(t))) for part in (split[:60], split)]
    known = {w for w, n in counts[0][0].items() if n > 1}
    size = counts[0][0].total()
    for doc_id in (0, 70, 150, 152):
        losses = []
        for words, pairs in counts:
            scale = size / words.total()
            unknown = sum(n for w, n in words.items() if w not in known) * scale
            loss = 0
            for before, word in pairwise([None, *split[doc_id]]):
                share = ((words[word] * scale if word in known else unknown) + 1) / (size + len(known) + 1)
                given = words[before] * scale if before in known else 0
                seen = pairs[before, word] * scale if {before, word} <= known else 0
                loss -= math.log((seen + domain.SMOOTHING * share) / (given + domain.SMOOTHING))
            losses.append(loss / len(split[doc_id]))
        own = found[doc_id]
        assert (own.target_loss, own.background_loss) == pytest.approx(losses, rel=1e-9) and own.n_words == len(split[doc_id])
    assert len(found) == len(texts) and found[151].score == found[151].n_words == 0


def stored_bytes(folder: str) -> int:
    return sum(f.stat().st_size for f in Path(folder).rglob("*") if f.is_file())


def test_scoring_a_corpus_keeps_no_table_of_its_pairs(spark, documents, nothing, tmp_path):
    """Made-up texts whose word pairs are nearly all different, so that a table of them is larger than the texts' words."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    texts = [(i, " ".join(rng.choices(words, k=3000)), i % 3 == 0) for i in range(150)]
    spark.createDataFrame(texts, "doc_id long, text string, quality boolean").write.parquet(f"{tmp_path}/documents.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    table.selectExpr("doc_id", "int(quality) AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    before = stored_bytes(shared_root(spark))
    assert queries.domain_scores(spark, str(tmp_path)).count() == len(texts)
    assert stored_bytes(shared_root(spark)) - before < 3 * 150 * 3000
    for corpus, target in ((table, table.where("quality")), (documents, table), (table, documents), (documents, nothing), (nothing, table)):
        ways = domain.score_corpus(corpus, target), domain.score(corpus, domain.fit(target, corpus))
        one, other = (sorted(map(repr, way.collect())) for way in ways)
        assert one == other and len(one) == corpus.count()


def test_odd_rows_and_nothing_to_learn_from(corpus, documents, nothing):
    known_labels = corpus.select("doc_id", "toxic", "quality")
    plain = documents.withColumn("lang", documents["component"]).withColumn("n_chars", documents["doc_id"])
    for module in (toxicity, quality):
        for known in (known_labels, known_labels.limit(0)):
            model = module.fit(plain, known)
            assert module.score(plain, model).count() == documents.count()
    kept = toxicity.drop_toxic(documents, toxicity.fit(corpus, known_labels))
    assert kept.columns == documents.columns and {4, 5, 6} <= {r.doc_id for r in kept.collect()}
    assert language_id.predict(documents, language_id.fit(corpus.limit(0))).where("lang_pred != 'und'").isEmpty()
    assert domain.score(documents, domain.fit(nothing, nothing)).count() == documents.count()
