"""Operators with one right result, against brute force over small made-up texts."""

import hashlib
import os
import re

import pytest
import tiktoken

from pitwall.llm import bpe, decontamination, fingerprints, jaccard_join, repeated_bytes, repeated_windows
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def rows(frame) -> list:
    return sorted(map(tuple, frame.collect()), key=str)


def order(doc_id) -> float:
    return float("inf") if doc_id is None else doc_id


def test_token_ids_equal_those_of_tiktoken(documents, odd_texts):
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ranks = {token: i for i, token in enumerate(tokens)}
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for doc_id, text in odd_texts:
        ids = known.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(text or "")))
    assert rows(bpe.round_trip_digests(documents, tokens)) == sorted(expected, key=str)
    encoded = {r.doc_id: r.ids for r in bpe.encode_documents(documents, tokens).collect()}
    assert encoded[10] == known.encode_ordinary(dict(odd_texts)[10])


def test_fingerprints_of_edited_texts(documents, odd_texts):
    once = dict(odd_texts)
    ids = sorted(once, key=lambda i: float("-inf") if i is None else i, reverse=True)
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(documents).collect()}
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        if i == 7:  # occurs twice, so it follows itself
            continue
        text, following = once[i] or "", once[after] or ""
        cut = len(text) // 3
        assert found[i].edited_sha256 == sha(text[: len(text) - cut] + following[:cut])
        assert found[i].n_chars == len(text)
        assert 0 <= found[i].near_next <= 1
    assert found[1].fingerprint == found[2].fingerprint != found[10].fingerprint
    assert 0.6 < found[10].near_edited < 0.7
    assert found[3].near_next == 0 or found[2].near_next == 1


def test_removed_windows_start_earlier(documents, odd_texts):
    texts = sorted(dict(odd_texts).items(), key=lambda row: order(row[0]))
    first, expected = {}, {}
    for doc_id, text in texts:
        words, removed = WORD.findall(text or ""), set()
        for at in range(len(words) - 19):
            if first.setdefault(tuple(words[at : at + 20]), (doc_id, at)) != (doc_id, at):
                removed.update(range(at, at + 20))
        kept = " ".join(w for i, w in enumerate(words) if i not in removed)
        expected[doc_id] = (doc_id, len(words), len(removed), sha(kept))
    assert rows(repeated_windows.digests(documents)) == sorted((expected[i] for i, _ in odd_texts), key=str)


def test_cutting_repeats_leaves_other_texts_alone(documents, odd_texts):
    once = dict(odd_texts)
    left = {r.doc_id: r.text for r in repeated_windows.cut_repeats(documents).collect()}
    assert 2 not in left and left[4] is None and left[1] == once[1] and left[6] == once[6]
    assert once[9].startswith(left[9]) and len(left[9]) < len(once[9])
    assert repeated_windows.cut_repeats(documents).columns == documents.columns


@pytest.mark.parametrize("together", [2048, 2])
def test_groups_of_similar_documents(monkeypatch, documents, odd_texts, together):
    monkeypatch.setattr(jaccard_join, "TOGETHER", together)
    sets = {}
    for doc_id, text in odd_texts:
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]), key=order)
                root = {i: low if r == high else r for i, r in root.items()}
    expected = sorted(((i, len(sets[i]), root[i]) for i, _ in odd_texts), key=str)
    assert rows(jaccard_join.groups(documents, 4, 85)) == expected


def test_benchmark_passages(spark, documents, odd_texts):
    once = dict(odd_texts)
    items = [("b", " ".join(once[8].split()[3:20])), ("a", once[8].upper()), ("c", "I'll"), ("d", None), ("e", "?!"), ("f", "12 ½")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    windows = {}
    for item, text in items:
        words = split.findall((text or "").translate(lower))
        width = min(10, len(words))
        for at in range(len(words) - width + 1 if words else 0):
            windows.setdefault(tuple(words[at : at + width]), set()).add(item)
    expected = []
    for doc_id, text in odd_texts:
        words, hit, found = split.findall((text or "").translate(lower)), set(), set()
        for width in {len(w) for w in windows}:
            for at in range(len(words) - width + 1):
                if own := windows.get(tuple(words[at : at + width])):
                    hit.update(range(at, at + width))
                    found |= own
        expected.append((doc_id, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    assert rows(decontamination.report(documents, benchmark)) == sorted(expected, key=str)
    clean = decontamination.drop_contaminated(documents, benchmark)
    assert {r.doc_id for r in clean.collect()} == {row[0] for row in expected if not row[5]}


def test_empty_tables(spark, nothing):
    tokens = [bytes([i]) for i in range(256)]
    benchmark = spark.createDataFrame([], "item_id string, text string")
    for result in (
        bpe.round_trip_digests(nothing, tokens), fingerprints.compare_with_edits(nothing), repeated_windows.digests(nothing),
        repeated_windows.cut_repeats(nothing), repeated_bytes.digests(nothing), jaccard_join.groups(nothing), jaccard_join.drop_near_copies(nothing),
        decontamination.report(nothing, benchmark),
    ):
        assert result.count() == 0


def test_removed_strings_start_in_an_earlier_document(documents, odd_texts):
    texts = sorted(dict(odd_texts).items(), key=lambda row: order(row[0]))
    first, expected = {}, {}
    for doc_id, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], doc_id) != doc_id:
                gone[at : at + 50] = b"\1" * 50
        spans = sum(1 for i in range(len(data)) if gone[i] and (i == 0 or not gone[i - 1]))
        expected[doc_id] = (doc_id, len(data), sum(gone), spans, sha(bytes(b for i, b in enumerate(data) if not gone[i])))
    assert rows(repeated_bytes.digests(documents)) == sorted((expected[i] for i, _ in odd_texts), key=str)


def test_texts_without_an_id_of_their_own(spark):
    """Made-up texts, several without an id and two with the same one, are documents of their own."""
    base, clean, short, item = prose(21, 90), prose(22, 70), prose(23, 25), prose(24, 40)
    texts = [(1, base), (None, base + " end"), (None, clean), (None, short), (5, item), (5, prose(25, 60)), (5, base), (5, "few")]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    left = lambda frame: {r.text for r in frame.collect()}
    every = {text for _, text in texts}
    assert left(jaccard_join.drop_near_copies(table)) == every - {base + " end"} and jaccard_join.drop_near_copies(table).count() == 6
    found = rows(jaccard_join.groups(table).select("doc_id", "component_id"))
    assert found == sorted([(1, 1), (None, 1), (None, None), (None, None), (5, 5), (5, 5), (5, 1), (5, 5)], key=str)
    benchmark = spark.createDataFrame([("a", item)], "item_id string, text string")
    assert left(decontamination.drop_contaminated(table, benchmark)) == every - {item}
    assert {clean, short, item, "few", base} <= left(repeated_windows.cut_repeats(table))
    for module in (repeated_windows, repeated_bytes):
        whole = [r for r in module.digests(table).collect() if not r.n_removed]
        assert len(whole) == 6 and {sha(t) for t in (base, clean, short, item, "few")} <= {r.kept_sha256 for r in whole}
