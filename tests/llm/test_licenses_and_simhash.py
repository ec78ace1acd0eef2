import random
from itertools import combinations

import xxhash

from clickweave.llm.components import connected_components
from clickweave.llm.licenses import NOTICES, scan_licenses
from clickweave.llm.simhash import fingerprint_links, keep_one_per_group, near_duplicate_groups

DOCS = "doc_id bigint, text string, component_id string"


def test_licence_phrases_and_notices(spark):
    mit = NOTICES[0][1]
    half = " ".join(mit.split()[:12])
    rows = [(1, "Released under the MIT License. Under the mit-license!", ""), (2, None, ""), (3, "", ""),
            (4, "x " * 50_000 + "CC BY-NC 4.0", ""), (5, "intro " + mit.upper() + " end", ""), (6, half, ""),
            (7, "Licensed under the GNU General Public License, version 3.", ""), (8, "under the the mit license", ""),
            (1, "Released under the MIT License. Under the mit-license!", ""),
            (9, "Élan cc by ncé", ""), (None, "apache license version 2 version 2", "")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert (got[1].n_words, got[1].n_phrases, got[1].first_word, got[1].last_word) == (9, 2, 1, 5)
    assert got[1].labels == ["mit"] and got[1].score == 1
    assert (got[2].n_words, got[2].labels, got[2].score, got[2].first_word) == (0, [], 0, None)
    assert got[3].n_words == 0
    assert (got[4].n_phrases, got[4].first_word, got[4].labels) == (1, 50_000, ["cc-by-nc"])
    assert got[5].phrase_labels == [] and got[5].labels == ["mit"]
    assert [(s.label, s.first_word, s.last_word) for s in got[5].spans] == [("mit", 1, len(mit.replace("/", " ").split()))]
    assert got[6].labels == [] and 0 < got[6].score < 0.6
    assert got[7].labels == ["gpl-3"] and got[7].phrase_labels == []
    assert got[8].n_phrases == 0
    assert got[9].n_phrases == 0 and got[9].n_words == 4
    assert got[None].phrase_labels == ["apache-2"]
    assert scan_licenses(spark.createDataFrame([], DOCS)).count() == 0


def test_a_fragment_before_a_notice_does_not_hide_it(spark):
    gpl = NOTICES[3][1]
    rows = [(1, f"GNU General Public License\n\n{gpl}", ""), (2, f"{gpl} {gpl}", "")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    spans = lambda r: [(s.label, s.first_word, s.last_word, s.coverage) for s in r.spans]
    assert spans(got[1]) == [("gpl-3", 4, 45, 1)]
    assert spans(got[2]) == [("gpl-3", 0, 41, 1), ("gpl-3", 42, 83, 1)]
    # The run "a b c" stands twice in this notice; its second place is the one that continues the chain.
    twice = scan_licenses(spark.createDataFrame([(1, "p q r s other a b c", "")], DOCS), {}, [("made-up", "a b c p q r s a b c", ())])
    assert spans(twice.first()) == [("made-up", 0, 7, 0.7)]


def test_notices_need_the_words_that_set_them_apart(spark):
    # made-up texts about licences that resemble known ones
    other = ["research done under the MIT umbrella", "Apache License, Version 1.1",
             "licensed under the GNU General Public License, version 2", "licensed under the GNU General Public License",
             "GNU Lesser General Public License, version 3",
             "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
             NOTICES[3][1].replace("version 3", "version 2"), NOTICES[3][1].replace("GNU General", "GNU Affero General"),
             NOTICES[1][1].replace("2.0", "1.1")]
    rows = [(-i - 1, t, "") for i, t in enumerate(other)] + [(i, f"so: {t} and more", "") for i, (_, t, _) in enumerate(NOTICES)]
    got = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert [got[-i - 1] for i in range(len(other))] == [[]] * len(other)
    assert [got[i] for i in range(len(NOTICES))] == [[label] for label, _, _ in NOTICES]


def test_licence_phrases_equal_brute_force(spark):
    rng = random.Random(5)
    words = "under the mit license apache version 2 cc by nc x".split()
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    rows = [(i, " ".join(rng.choice(words) if rng.random() < .6 else rng.choice(list(phrases)) for _ in range(60)), "")
            for i in range(200)]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    for i, text, _ in rows:
        w = text.split()
        starts = [(k, p) for p in phrases for k in range(len(w)) if w[k:k + len(p.split())] == p.split()]
        assert got[i].n_phrases == len(starts)
        assert got[i].first_word == min((k for k, _ in starts), default=None)
        assert got[i].last_word == max((k for k, _ in starts), default=None)
        assert got[i].phrase_labels == sorted({phrases[p] for _, p in starts})


def naive_fingerprint(text):
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    grams = [b" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def naive_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join("".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(120)) for _ in range(12)]
    rows = [(i, t, "") for i, t in enumerate(base)]
    for k in range(160):  # made-up near copies: a word or two differ
        w = rng.choice(base).split()
        for _ in range(rng.randint(0, 2)):
            w[rng.randrange(len(w))] = "zz"
        rows.append((100 + k, " ".join(w), ""))
    rows += [(900, None, ""), (901, "", ""), (902, "One word", ""), (903, "one  WORD", ""), (0, base[0], ""),
             (None, base[1], ""), (904, "é " * 30_000, "")]
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    prints = {t: naive_fingerprint(t) for _, t, _ in rows}
    distinct = sorted(set(prints.values()))
    label = naive_components(distinct, [(a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= 4])
    first = {}
    for i, t, _ in rows:
        k = label[prints[t]]
        first[k] = min(first.get(k, 10**9), 10**9 if i is None else i)
    assert sorted((r.doc_id or 0, r.fingerprint % 2**64, r.component_id) for r in got) == \
        sorted((i or 0, prints[t], first[label[prints[t]]]) for i, t, _ in rows)
    kept = keep_one_per_group(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(first.values())
    assert keep_one_per_group(spark.createDataFrame([], DOCS)).count() == 0


def test_large_buckets_are_compared_in_blocks(spark):
    rng = random.Random(9)
    centre = rng.getrandbits(63)
    values = {centre ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 7))) for _ in range(500)}
    df = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    pairs = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 4]
    want = naive_components(values, pairs)
    for block in (40, 10_000):
        links = fingerprint_links(df, 4, block)
        assert all((a ^ b).bit_count() <= 4 for a, b in links.collect())
        got = {v: v for v in values} | {r.node: r.component for r in connected_components(links).collect()}
        assert got == want


def test_components_of_a_long_chain(spark):
    n = 300
    order = random.Random(1).sample(range(n), n)
    links = spark.createDataFrame([*zip(order, order[1:]), (7, 7), (1000, 1001), (1001, 1000)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(n)}, 1000: 1000, 1001: 1000}
