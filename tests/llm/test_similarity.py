"""The similarity join against a comparison of all pairs, and its parts."""

import numpy as np
import pyarrow as pa

from delaylab.llm.chunk_dedup import chunk_ends, repeated_passages, without_repeats
from delaylab.llm.components import connected_components
from delaylab.llm.hashing import text_bytes, word_hashes
from delaylab.llm.similarity_join import similar_documents
from tests.llm.rows import frame, prose


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _edited(text, places):
    words = text.split()
    for p in places:
        words[p % len(words)] = f"edit{p}"
    return " ".join(words)


def test_join_equals_comparison_of_all_pairs(spark):
    texts, n = {}, 0
    for seed in range(25):
        base = prose(seed, 20 + 12 * seed)
        for k in range(8):
            texts[n] = _edited(base, [7 * j for j in range(k)])
            n += 3
    texts |= {1: "Two words", 4: "two  WORDS", 7: None, 10: prose(1, 4), 13: prose(1, 5)}
    passage = prose(99, 60)
    texts |= {2000 + i: passage + " " + prose(200 + i, 90) for i in range(30)}
    sets = {i: _shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in texts:
        for j in texts:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), find(i)) for i in texts}
    assert len({c for _, c in found.values()}) < len(texts) - 50


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a int, b int")).collect())
    assert {n for n, r in found.items() if r == 0} == set(range(1, 41)) and {n for n, r in found.items() if r == 100} == set(range(101, 160))


def test_equal_words_have_equal_hashes_wherever_they_are():
    texts = pa.array(["Ab cd", None, "", "x" * 3_000_000 + " AB", "cd\tab"]).slice(0)
    hashes, at = word_hashes(texts)
    assert at.tolist() == [0, 2, 2, 2, 4, 6]
    assert hashes[0] == hashes[3] == hashes[5] and hashes[1] == hashes[4] and len(set(hashes.tolist())) == 3


def test_chunks_resist_insertions():
    text = prose(5, 400)
    data, ends = text_bytes(pa.array([text, "inserted first " + text]))
    to = chunk_ends(data, ends)
    chunks = [data[a:b].tobytes() for a, b in zip(np.append(0, to[:-1]), to)]
    first, second = chunks[: (to <= ends[1]).sum()], chunks[(to <= ends[1]).sum() :]
    assert b"".join(first).decode() == text
    assert len(set(first) - set(second)) <= 2 < 20 < len(first)


def test_repeated_passages_are_found_and_cut(spark):
    passage = prose(50, 55)
    texts = {1: prose(1, 80) + " " + passage, 2: prose(2, 80), 3: "é " + prose(3, 70) + " " + passage + " " + prose(4, 70), 4: passage}
    found = repeated_passages(frame(spark, texts)).collect()
    assert {(r.doc_id, r.first_id) for r in found} == {(3, 1), (4, 1)}
    assert all(texts[r.doc_id][r.start : r.end] in texts[1] for r in found)
    left = {r.doc_id: r.text for r in without_repeats(frame(spark, texts)).collect()}
    assert left[1] == texts[1] and left[2] == texts[2]
    assert len(texts[3]) - len(left[3]) == sum(r.end - r.start for r in found if r.doc_id == 3)


def test_a_repeated_id_with_another_text_hides_no_link(spark):
    base = prose(7, 120)
    rows = [(1, base), (1, prose(8, 120)), (1, base), (2, _edited(base, [3])), (3, prose(9, 90))]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.component_id for r in found) == [1, 1, 1, 1, 3]


def test_quoted_passages_make_no_links(spark):
    shared = [prose(300 + i, 60) for i in range(6)]
    texts = {i: f"{shared[i % 6]} {prose(400 + i, 40)} {shared[(i + 1) % 6]}" for i in range(60)}
    assert all(r.component_id == r.doc_id for r in similar_documents(frame(spark, texts)).collect())
