"""Near-duplicates and repeated lines against brute force, with odd rows."""

from itertools import combinations

import numpy as np
import xxhash

from shelfsight.llm import line_dedup, simhash_dedup, vector_dedup
from shelfsight.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, removed string, component_id string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "clash", "clash") for i, t in rows], DOCS)


def _components(nodes, links):
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def test_components_of_long_chains_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(3, 2), (50, 60), (60, 55), (7, 7), (70, 70)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 50: 50, 55: 50, 60: 50}


def test_vectors_link_as_brute_force_says(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((12, 8))
    vectors = [(b + rng.standard_normal(8) * 0.12).tolist() for b in np.repeat(base, 6, 0)]
    vectors += [vectors[0], vectors[0], (np.array(vectors[1]) * 3).tolist()]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] * 8, [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_duplicates(frame, window=16).collect()}
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a, b in combinations(range(len(x)), 2) if x[a] @ x[b] >= 0.95]
    least = _components(range(len(rows)), links)
    assert got == {i: (sum(i in pair for pair in links), least[i], least[i] == i) for i in range(len(rows))}


def test_close_pairs_are_found_among_many_vectors_that_point_almost_the_same_way(spark):
    rng = np.random.default_rng(8)

    def unit(x):
        return x / np.linalg.norm(x, axis=-1, keepdims=True)

    centre, apart = unit(rng.standard_normal(128)), unit(rng.standard_normal((2000, 128)))
    near = unit(apart[:300] + 0.7 * unit(rng.standard_normal((300, 128))))
    x = unit(np.sqrt(0.92) * centre + np.sqrt(0.08) * np.vstack([apart, near]))
    assert 0.91 < np.median(x[:1000] @ x[1000:2000].T) < 0.93
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    component = {r.vec_id: r.component_id for r in vector_dedup.near_duplicates(frame, window=128).collect()}
    links = np.argwhere(np.triu(x @ x.T >= 0.95, 1)).tolist()
    assert len(links) >= 300
    assert sum(component[a] == component[b] for a, b in links) >= 0.99 * len(links)


def test_no_vectors(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_dedup.near_duplicates(frame).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c d", "b c d É", "c d É f")]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 1.5)
    assert simhash_dedup.fingerprint("A b\tC  d É f") == want
    assert simhash_dedup.fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash_dedup.fingerprint(" \n") == 0


def test_all_fingerprints_within_reach_are_connected(spark):
    rng = np.random.default_rng(9)
    prints = {int(x) for x in rng.integers(0, 1 << 63, 40)}
    for start in list(prints)[:20]:
        for _ in range(6):
            start ^= sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 6), replace=False))
            prints.add(start)
    links = [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 4]
    near = simhash_dedup.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "bits long"))
    found = [(r.a, r.b) for r in near.collect()]
    assert all((a ^ b).bit_count() <= 4 * len(prints) for a, b in found)
    assert _components(prints, found) == _components(prints, links)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text), (9, text + " more"), (4, None), (2, ""), (8, "something else entirely in here"), (None, text)]
    kept = simhash_dedup.keep_one_of_each(_docs(spark, rows))
    assert kept.columns == _docs(spark, rows).columns
    assert {r.doc_id for r in kept.collect()} == {3, 2, 8}
    assert simhash_dedup.keep_one_of_each(_docs(spark, [])).count() == 0


def test_exactly_one_row_of_each_group_stays_whatever_the_ids(spark):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(200)) for w in ("red", "green", "blue", "grey"))
    rows = [(1, one), (None, one), (None, two), (2, one), (2, three), (5, four), (5, four), (6, four), (None, "x y z"), (None, "x y z")]
    kept = simhash_dedup.keep_one_of_each(_docs(spark, rows)).collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted([(one, 1), (two, 0), (three, 2), (four, 5), ("x y z", 0)])


def test_later_copies_of_a_line_go_and_are_reported(spark):
    line = "this very line stands in more than one document"
    rows = [(2, f"A start.\n{line.upper()}  \nAn end."), (1, f"{line}\nshort line"), (3, line), (4, None), (5, ""), (6, "short line"), (7, f"x\n{line}\n{line}")]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(_docs(spark, rows), min_words=8).collect()}
    assert {i: r.text for i, r in got.items()} == {1: rows[1][1], 2: "A start.\nAn end.", 3: "", 4: None, 5: "", 6: "short line", 7: "x"}
    assert [tuple(s) for s in got[2].removed] == [(9, 9 + len(line) + 2)]
    assert len(got[7].removed) == 2 and got[1].removed == [] and got[1].component_id == "clash"


def test_a_passage_inside_other_lines_goes_with_its_short_sentences(spark):
    passage = "Here is the passage that several documents have in common. Yes. It holds a short sentence, and this long one too."
    rows = [(1, f"Yes. {passage} Then the first text goes on."), (2, f"Another text begins. {passage} Yes. It ends."), (3, "Yes. No. Yes. This text has nothing in common with any other.")]
    rows.append((4, f"Unrelated words\n{passage}\nNo. More of them follow here until the very end."))
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(_docs(spark, rows), min_words=8).collect()}
    assert {i: r.text for i, r in got.items()} == {1: rows[0][1], 2: "Another text begins. Yes. It ends.", 3: rows[2][1], 4: "Unrelated words\nNo. More of them follow here until the very end."}
    start = rows[1][1].index(passage)
    assert [tuple(s) for s in got[2].removed] == [(start, start + len(passage) + 1)]


def test_passages_in_long_sentences_short_lines_and_unspaced_scripts_go(spark):
    passage = " ".join(f"word{i * i % 97}x{i}" for i in range(80))
    listed = "\n".join(f"item {i} of the list" for i in range(6))
    chinese = "今天我们在图书馆里读了一本关于古代历史的书"
    rows = [(1, f"It begins {passage} and ends"), (2, f"Another start with {passage} then other words"), (3, passage.replace("word0x0", "changed"))]
    rows += [(4, f"First\n{listed}"), (5, f"{listed}\nLast"), (6, f"{chinese}。"), (7, f"你好。{chinese}。"), (8, "你好。")]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(_docs(spark, rows), min_words=8).collect()}
    assert all(got[i] == rows[i - 1][1] for i in (1, 4, 6, 8))
    assert got[2].startswith("Another start with") and got[2].endswith("then other words")
    assert len(got[2].split()) < 50 and len(got[3].split()) < 50
    assert len(got[5].split("\n")) <= 3 and got[5].endswith("Last")
    assert got[7] == "你好。"


def test_shared_passages_go_and_stock_phrases_stay(spark):
    passage = ". ".join(f"The {w} report names {w} figures for every {w} region and year" for w in ("first", "second", "third", "fourth", "fifth", "sixth"))
    rows = [(1, f"One text. {passage}. Thank you for your attention."), (2, f"Another one. {passage}. Thank you for your attention."), (3, "It ends here. Thank you for your attention.")]
    rows += [(4, None), (5, passage[:60]), (5, passage[:60])]
    got = [(r.doc_id, r.text, len(r.removed)) for r in line_dedup.remove_repeated_lines(_docs(spark, rows)).collect()]
    assert sorted(r[0] for r in got) == [1, 2, 3, 4, 5, 5]
    assert all(text == dict(rows)[i] and not n for i, text, n in got if i != 2)
    (left,) = [text for i, text, _ in got if i == 2]
    assert left.startswith("Another one. ") and len(left) < len(rows[1][1]) / 2


def test_a_shared_passage_goes_from_its_first_sentence_to_its_last(spark):
    passage = " ".join(f"The {w} sentence has exactly nine words about {w}s." for w in ("lake", "hill", "road", "tree", "bird", "farm"))
    again = " ".join(["Round and round it goes."] * 12)
    rows = [(1, f"One text begins. {passage} It goes on."), (2, f"Another text begins. {passage} It ends."), (3, again)]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(_docs(spark, rows)).collect()}
    assert (got[1].text, got[2].text) == (rows[0][1], "Another text begins. It ends.")
    start = rows[1][1].index(passage)
    assert [tuple(s) for s in got[2].removed] == [(start, start + len(passage) + 1)]
    assert got[3].text.strip() == " ".join(["Round and round it goes."] * 5)


def test_no_documents(spark):
    assert line_dedup.remove_repeated_lines(_docs(spark, [])).count() == 0
